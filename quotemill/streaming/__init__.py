"""Streaming jobs that keep tables up to date as payloads arrive.

Late payloads are always accepted, so there are no watermarks. State keyed by symbol and date does not grow with the
number of responses and lives in Spark's state store. State keyed by request or snapshot lives in the job's tables,
where each micro-batch reads only the partitions it affects. Applying batches is idempotent and order-independent,
which makes restarts safe.
"""
