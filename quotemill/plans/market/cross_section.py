"""Cross-sectional rankings and summaries of monthly changes across all symbols.

Each month has a row for every symbol in the market, so a month is never collected into a single task. Exact
ranks use a distributed sort, and everything else is pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    percentile_approx,
    row_number,
    stack,
    when,
)

from quotemill.functions.changes import percent_change
from quotemill.operators.ordering import with_rank
from quotemill.plans.bars.months import monthly_changes, monthly_closes, series_window

UNKNOWN_SECTOR = "unknown"


def rank_top_movers(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` gainers and losers per month, breaking ties by symbol."""
    rank_window = Window.partitionBy("month", "side").orderBy(
        F.abs("change").desc(), "symbol"
    )
    return (
        monthly_changes(bars)
        .filter("change <> 0")
        .withColumn("side", when(col("change") > 0, "gainer").otherwise("loser"))
        .select(
            "month",
            "side",
            row_number().over(rank_window).alias("rank"),
            "symbol",
            "close",
            "change",
        )
        .filter(col("rank") <= count)
    )


def sector_summary(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute monthly breadth, mean change and exact median change for each sector and for the whole market."""
    sector = coalesce("sector", lit(UNKNOWN_SECTOR))
    levels = stack(
        lit(2), lit("sector"), sector, lit("market"), lit(None).cast("string")
    )
    changes = (
        monthly_changes(bars)
        .join(symbols.select("symbol", "sector"), "symbol", "left")
        .select("month", levels.alias("level", "sector"), "change")
    )
    group_keys = ["month", "level", "sector"]
    is_median_row = F.abs(col("rank") * 2 - col("group_size") - 1) <= 1
    return (
        with_rank(changes, group_keys, ["change"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("symbol_count"),
            count_if(col("change") > 0).alias("advancers"),
            count_if(col("change") < 0).alias("decliners"),
            avg("change").alias("mean_change"),
            avg(when(is_median_row, col("change"))).alias("median_change"),
        )
    )


def compute_change_quantiles(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate each month's 5th, 50th and 95th percentile change, with relative rank error 1 / ``accuracy``."""
    return (
        monthly_changes(bars)
        .groupBy("month")
        .agg(
            F.count("*").alias("symbol_count"),
            percentile_approx("change", [0.05, 0.5, 0.95], accuracy).alias("found"),
        )
        .selectExpr(
            "month",
            "symbol_count",
            "found[0] AS p05",
            "found[1] AS p50",
            "found[2] AS p95",
        )
    )


def quintile_from_rank() -> Column:
    """Return the zero-based quintile of a ranked row within its group."""
    return expr("int(5 * (rank - 1) div group_size)")


def backtest_momentum(bars: DataFrame, lookback: int = 12) -> DataFrame:
    """Compute the mean next-month change per month and quintile of trailing ``lookback``-month change.

    Quintiles use only past data to avoid look-ahead bias: a symbol without a next close stays in its quintile
    but is not counted in ``followed``.
    """

    def close_at(month_offset: int) -> Column:
        return F.max("close").over(
            series_window().rangeBetween(month_offset, month_offset)
        )

    signals = (
        monthly_closes(bars)
        .withColumns({"earlier": close_at(-lookback), "next": close_at(1)})
        .filter("earlier IS NOT NULL")
        .select(
            "month",
            "symbol",
            percent_change("close", "earlier").alias("signal"),
            percent_change("next", "close").alias("next_change"),
        )
    )
    return (
        with_rank(signals, ["month"], ["signal", "symbol"])
        .groupBy("month", (quintile_from_rank() + 1).alias("quintile"))
        .agg(
            F.count("*").alias("symbol_count"),
            F.count("next_change").alias("followed"),
            avg("next_change").alias("mean_next_change"),
        )
    )
