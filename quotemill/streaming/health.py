"""Hourly health metrics for the quote service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, hour

from quotemill.plans.payloads.verdicts import with_rejection_reason
from quotemill.sources.table import ParquetTable, PartitionKey
from quotemill.streaming.job import StreamJob
from quotemill.workspace import checkpoint

_HOUR_SCHEMA = "fetch_date date, fetch_hour int"


class FetchHealth(StreamJob):
    """Count requests per clock hour: total, usable, failed, and those whose response had no bars.

    Each request's outcome is appended to a ledger, from which the date partitions affected by a batch are recomputed.
    Duplicate payloads share a timestamp, so they land in the same partition and are deduplicated even if they are late.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        partition_keys = [PartitionKey("fetch_date")]
        counts_schema = (
            "requests bigint, usable bigint, failed bigint, bad_answers bigint"
        )
        self.table = ParquetTable(
            spark,
            f"{folder}/hours",
            f"{_HOUR_SCHEMA}, {counts_schema}",
            partition_keys,
            ["fetch_hour"],
        )
        self.ledger = ParquetTable(
            spark,
            f"{folder}/outcomes",
            f"{_HOUR_SCHEMA}, payload_id bigint, reason string",
            partition_keys,
        )

    def apply(self, payloads: DataFrame) -> None:
        outcomes_df = checkpoint(
            with_rejection_reason(payloads).select(
                col("fetched_at").cast("date").alias("fetch_date"),
                hour("fetched_at").alias("fetch_hour"),
                "payload_id",
                "reason",
            )
        )
        if affected_partitions := self.ledger.partitions_of(outcomes_df):
            self.ledger.append(outcomes_df, affected_partitions)
            hourly_counts_df = (
                self.ledger.read(affected_partitions)
                .distinct()
                .groupBy("fetch_date", "fetch_hour")
                .agg(
                    count("*").alias("requests"),
                    count_if(col("reason").isNull()).alias("usable"),
                    count_if(col("reason") == "request_failed").alias("failed"),
                    count_if(col("reason") != "request_failed").alias("bad_answers"),
                )
            )
            self.table.replace(affected_partitions, hourly_counts_df)
