"""Data quality checks on extracted bars: duplicates, conflicts, invalid values, gaps and price jumps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    months_between,
    size,
    sort_array,
    when,
)

from quotemill.functions.changes import month_start
from quotemill.plans.bars.months import previous_month_value, drop_null_keys, month_bars
from quotemill.schemas import BAR_COLUMNS

# Maps each rejection reason to a SQL predicate that matches invalid bars. The first match is reported.
VALIDATION_RULES = {
    "missing_key": "symbol IS NULL OR date_from IS NULL",
    "missing_value": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL",
    "bad_price": "least(open, high, low, close) <= 0",
    "bad_range": "high < low OR least(open, close) < low OR greatest(open, close) > high",
    "bad_volume": "volume < 0",
}


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def audit_duplicates(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``total_rows``, ``distinct_rows`` and ``has_duplicates`` in one scan, optionally per ``group_by``."""
    return (
        deduplicate_with_counts(df)
        .groupBy(*group_by)
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("total_rows"),
            count("*").alias("distinct_rows"),
        )
        .withColumn("has_duplicates", col("total_rows") != col("distinct_rows"))
    )


def find_conflicting_bars(bars_df: DataFrame) -> DataFrame:
    """Return the months in which a symbol has more than one distinct bar."""
    day_bitmask = expr("bit_or(shiftleft(1L, dayofmonth(date_from)))")
    return (
        deduplicate_with_counts(drop_null_keys(bars_df).select("symbol", *BAR_COLUMNS))
        .groupBy("symbol", month_start("date_from").alias("month"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            bit_count(day_bitmask).cast("bigint").alias("dates"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter("versions > 1")
    )


def first_failed_rule() -> Column:
    """Return the name of the first rule in :data:`VALIDATION_RULES` that a bar fails, or null if it is valid."""
    return coalesce(
        *(
            when(expr(predicate), reason)
            for reason, predicate in VALIDATION_RULES.items()
        )
    )


def validate_bars(bars_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bars into valid rows and rejected rows with a ``reason``. Each input row appears in exactly one."""
    validated_df = bars_df.withColumn("reason", first_failed_rule())
    return validated_df.filter("reason IS NULL").drop("reason"), validated_df.filter(
        "reason IS NOT NULL"
    )


def gaps(bars_df: DataFrame) -> DataFrame:
    """Return each range of consecutive missing months between a symbol's first and last month."""
    # A symbol's set of months is bounded by the calendar, so it is shuffled as one small row.
    months_df = (
        drop_null_keys(bars_df)
        .groupBy("symbol")
        .agg(sort_array(collect_set(month_start("date_from"))).alias("held"))
    )
    adjacent_months = arrays_zip("held", F.slice("held", 2, size("held")))
    return (
        months_df.select("symbol", inline(adjacent_months).alias("before", "after"))
        .select(
            "symbol",
            add_months("before", 1).alias("first_missing"),
            add_months("after", -1).alias("last_missing"),
            (months_between("after", "before").cast("int") - 1).alias("months"),
        )
        .filter("months > 0")
    )


def find_price_jumps(
    bars_df: DataFrame, low_ratio: float = 0.5, high_ratio: float = 1.5
) -> DataFrame:
    """Return the months where the prior month's close / open is at most ``low_ratio`` or at least ``high_ratio``."""
    return (
        month_bars(
            bars_df.filter("open > 0 AND close > 0"), ["date_from", "close", "open"]
        )
        .select(
            "symbol",
            "month",
            previous_month_value("close").alias("previous_close"),
            "open",
        )
        .withColumn("ratio", col("previous_close") / col("open"))
        .filter((col("ratio") <= low_ratio) | (col("ratio") >= high_ratio))
    )
