"""Deduplication of raw bars to one row per symbol and calendar month.

Raw bars contain duplicates, conflicting rows and stale mid-month rows, and may be heavily skewed toward one
symbol. Rows are reduced by symbol and month before the shuffle. Each symbol then has at most one row per
calendar month, which keeps the downstream per-symbol windows safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, when

from quotemill.functions.changes import month_number, month_start, percent_change
from quotemill.operators.selection import max_row_per_key
from quotemill.schemas import BAR_ORDER


def series_window() -> WindowSpec:
    """Return a per-symbol window ordered by month. Range frames over it count calendar months, not rows."""
    return Window.partitionBy("symbol").orderBy("month_number")


def drop_null_keys(bars_df: DataFrame) -> DataFrame:
    """Drop rows with a null symbol or date."""
    return bars_df.filter("symbol IS NOT NULL AND date_from IS NOT NULL")


def month_bars(bars_df: DataFrame, order_by: Sequence[str] = BAR_ORDER) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts highest per symbol and ``month`` (its first day)."""
    keyed_df = drop_null_keys(bars_df).select(
        "symbol", month_start("date_from").alias("month"), *order_by
    )
    return max_row_per_key(keyed_df, ["symbol", "month"], order_by).withColumn(
        "month_number", month_number("month")
    )


def monthly_closes(bars_df: DataFrame) -> DataFrame:
    """Return the latest positive close per symbol and month, breaking ties by the highest close."""
    return month_bars(bars_df.filter("close > 0"), ["date_from", "close"])


def previous_month_value(col_name: str) -> Column:
    """Return the symbol's ``col_name`` value for the previous calendar month, or null if that month is missing."""
    window = series_window()
    is_consecutive = lag("month_number").over(window) == col("month_number") - 1
    return when(is_consecutive, lag(col_name).over(window))


def with_monthly_change(closes_df: DataFrame) -> DataFrame:
    """Add the month-over-month percent ``change`` to monthly closes. It is null after a gap."""
    lagged_df = closes_df.withColumn("_previous", previous_month_value("close"))
    return lagged_df.withColumn("change", percent_change("close", "_previous")).drop(
        "_previous"
    )


def monthly_changes(bars_df: DataFrame) -> DataFrame:
    """Return the monthly closes that have a non-null month-over-month ``change``."""
    return with_monthly_change(monthly_closes(bars_df)).filter("change IS NOT NULL")
