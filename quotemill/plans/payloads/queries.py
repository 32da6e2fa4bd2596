"""Queries on the landed payloads in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.payloads import bars, layouts
from quotemill.sources.inputs import read_input


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union extracted bars, stored history and landed payloads into one typed table, keeping duplicates."""
    feeds = (
        read_input(spark, data_dir, name)
        for name in ("monthly_bars", "price_history", "payloads")
    )
    return bars.union_all_feeds(*feeds)


def payload_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the field layouts (names and order) in the service's responses to detect schema drift."""
    return layouts.layout_counts(read_input(spark, data_dir, "payloads"))


def payload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each usable payload's bar count, date range and parse failures to catch bad data before a load."""
    return bars.summarize_payloads(read_input(spark, data_dir, "payloads"))


def misbound_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars corrupted by reordered response fields, with their correct values resolved by name."""
    return layouts.find_misbound_bars(read_input(spark, data_dir, "payloads"))
