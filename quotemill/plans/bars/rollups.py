"""OHLCV aggregation: trades into monthly bars, and monthly bars into quarterly and yearly bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_sum,
    when,
)

from quotemill.functions.changes import month_start, percent_change
from quotemill.functions.text import finite_or_null
from quotemill.plans.bars.months import month_bars


def _close_percent_change(*series_keys: str) -> Column:
    return percent_change(
        "close",
        lag("close").over(Window.partitionBy(*series_keys).orderBy("date_from")),
    )


def roll_up(
    bars_df: DataFrame, periods: Sequence[str] = ("quarter", "year")
) -> DataFrame:
    """Aggregate to one bar per symbol and calendar period, with the ``change`` from the prior one. Ignores nulls."""

    def date_if_not_null(col_name: str) -> Column:
        return when(col(col_name).isNotNull(), col("date_from"))

    period_starts = array(
        *(struct(lit(period), trunc("month", period)) for period in periods)
    )
    # Repartition by symbol so that the aggregation and the window share one shuffle.
    monthly_df = month_bars(bars_df).repartition("symbol")
    return (
        monthly_df.select("*", inline(period_starts).alias("period", "period_start"))
        .groupBy("symbol", "period", "period_start")
        .agg(
            count("*").alias("months"),
            F.max("date_from").alias("date_from"),
            min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", date_if_not_null("close")).alias("close"),
            # Sum as decimal so that partial sums may exceed 64 bits; the result is null only if the total overflows.
            F.sum(col("volume").cast("decimal(19, 0)"))
            .try_cast("bigint")
            .alias("volume"),
        )
        .withColumn("change", _close_percent_change("symbol", "period"))
    )


def bars_from_trades(trades_df: DataFrame, sequence_cols: Sequence[str]) -> DataFrame:
    """Aggregate trades (symbol, day, price, quantity) into monthly bars with their ``monthly_variation``.

    Trades within a day are ordered by ``sequence_cols``, then price. Quantities are truncated to whole shares,
    and a volume that overflows 64 bits is null. Trades without a symbol, a day or a finite price are ignored.
    """
    sort_key = struct("day", *sequence_cols, "price")
    quantity = coalesce(finite_or_null(col("quantity")), lit(0.0))
    shares = quantity.try_cast("bigint")
    return (
        trades_df.filter(
            col("symbol").isNotNull()
            & col("day").isNotNull()
            & finite_or_null(col("price")).isNotNull()
        )
        .groupBy("symbol", month_start("day").alias("month"))
        .agg(
            F.max("day").alias("date_from"),
            F.min(sort_key)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(sort_key)["price"].alias("close"),
            when(count(shares) == count("*"), try_sum(shares)).alias("volume"),
        )
        .drop("month")
        .withColumn("monthly_variation", _close_percent_change("symbol"))
    )
