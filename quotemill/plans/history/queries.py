"""Queries on the snapshot history in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.history import evolution
from quotemill.sources.inputs import read_input

DEFAULT_AS_OF_DAY = date(2024, 2, 28)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months that each snapshot added, removed, redated or restated."""
    return evolution.differences(read_input(spark, data_dir, "price_history"))


def history_as_of(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_AS_OF_DAY
) -> DataFrame:
    """Return the point-in-time history as of a given date, excluding later corrections."""
    return evolution.as_of(read_input(spark, data_dir, "price_history"), day)


def daily_closes_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily closes from the month-to-date bar captured in each snapshot."""
    return evolution.daily_closes(read_input(spark, data_dir, "price_history"))
