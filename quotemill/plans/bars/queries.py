"""Queries on the monthly bars in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.bars import checks, rollups, trends, variation
from quotemill.sources.inputs import read_input


def monthly_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous row's close and the percent change from it to every bar."""
    return variation.with_variation(read_input(spark, data_dir, "monthly_bars"))


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close and its percent change from the previous bar, keeping ties."""
    return variation.latest_values(read_input(spark, data_dir, "monthly_bars"))


def distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars and count the occurrences of each."""
    return checks.deduplicate_with_counts(read_input(spark, data_dir, "monthly_bars"))


def conflicting_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with multiple distinct bars, which an exact-duplicate check would miss."""
    return checks.find_conflicting_bars(read_input(spark, data_dir, "monthly_bars"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series, where a row-to-row change spans more than one month."""
    return checks.gaps(read_input(spark, data_dir, "monthly_bars"))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months that open far from the previous close, which suggests a stock split or a bad price."""
    return checks.find_price_jumps(read_input(spark, data_dir, "monthly_bars"))


def filled_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes over missing months so that every change spans exactly one month."""
    return trends.forward_fill_months(read_input(spark, data_dir, "monthly_bars"))


def trailing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing 1-, 3-, 12- and 60-month percent change."""
    return trends.compute_trailing_changes(read_input(spark, data_dir, "monthly_bars"))


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 12-month average, high, low and volatility for each symbol and month."""
    return trends.compute_rolling_statistics(
        read_input(spark, data_dir, "monthly_bars")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery months."""
    return trends.compute_max_drawdowns(read_input(spark, data_dir, "monthly_bars"))


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-month exponential moving average of each symbol's closes."""
    return trends.compute_ema(read_input(spark, data_dir, "monthly_bars"))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll monthly bars up into quarterly and yearly bars, with the period-over-period change."""
    return rollups.roll_up(read_input(spark, data_dir, "monthly_bars"))
