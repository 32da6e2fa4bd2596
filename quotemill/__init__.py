"""Quotemill: ingest, store, validate and analyse monthly stock price histories on Spark."""

__version__ = "0.1.0"
