"""Per-symbol trends in monthly closes: forward fill, trailing changes, moving averages and drawdowns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from quotemill.functions.changes import percent_change
from quotemill.plans.bars.months import (
    monthly_closes,
    series_window,
    with_monthly_change,
)


def forward_fill_months(bars_df: DataFrame) -> DataFrame:
    """Return a close for every month from a symbol's first to its last, forward-filling missing months."""
    window = series_window()
    months_to_next = coalesce(
        lead("month_number").over(window) - col("month_number"), lit(1)
    )
    is_filled = col("step") > 0
    return (
        monthly_closes(bars_df)
        .withColumns(
            {"months_held": months_to_next, "previous": lag("close").over(window)}
        )
        .withColumn("step", explode(sequence(lit(0), col("months_held") - 1)))
        .select(
            "symbol",
            add_months("month", "step").alias("month"),
            "close",
            is_filled.alias("filled"),
            when(is_filled, 0.0)
            .otherwise(percent_change("close", "previous"))
            .alias("change"),
        )
    )


def compute_trailing_changes(
    bars_df: DataFrame, horizons: Sequence[int] = (1, 3, 12, 60)
) -> DataFrame:
    """Return each symbol's latest monthly close and its percent change over each horizon, in exact calendar months."""

    def close_at(months_back: int) -> Column:
        return F.max(when(col("months_back") == months_back, col("close")))

    latest_month = F.max("month_number").over(Window.partitionBy("symbol"))
    return (
        monthly_closes(bars_df)
        .withColumn("months_back", latest_month - col("month_number"))
        .groupBy("symbol")
        .agg(
            F.max("month").alias("month"),
            close_at(0).alias("close"),
            *(
                percent_change(close_at(0), close_at(months)).alias(f"change_{months}m")
                for months in horizons
            ),
        )
    )


def compute_rolling_statistics(
    bars_df: DataFrame, window_months: int = 12
) -> DataFrame:
    """Compute the mean, high and low close and the volatility of changes over a trailing calendar-month window."""
    window = series_window().rangeBetween(1 - window_months, 0)
    return with_monthly_change(monthly_closes(bars_df)).select(
        "symbol",
        "month",
        count("close").over(window).alias("months"),
        avg("close").over(window).alias("mean_close"),
        F.max("close").over(window).alias("high_close"),
        F.min("close").over(window).alias("low_close"),
        stddev_samp("change").over(window).alias("volatility"),
    )


def compute_max_drawdowns(bars_df: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery months.

    Tied peaks or troughs resolve to the earliest. A symbol with no drawdown gets 0 and null months.
    """
    expanding_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    running_peak = F.max(struct("close", -col("month_number"), "month")).over(
        expanding_window
    )
    drawdown = struct(
        percent_change("close", "peak.close").alias("depth"), "month", "peak"
    )
    is_recovered = (col("month") > col("trough.month")) & (
        col("close") >= col("trough.peak.close")
    )

    def min_month_if_drawdown(month: Column) -> Column:
        return F.min(when(col("trough.depth") < 0, month))

    return (
        monthly_closes(bars_df)
        .withColumn("peak", running_peak)
        .withColumn("trough", F.min(drawdown).over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.min("trough.depth").alias("max_drawdown"),
            min_month_if_drawdown(col("trough.peak.month")).alias("peak_month"),
            min_month_if_drawdown(col("trough.month")).alias("trough_month"),
            min_month_if_drawdown(when(is_recovered, col("month"))).alias(
                "recovery_month"
            ),
        )
    )


def compute_ema(bars_df: DataFrame, span: int = 12) -> DataFrame:
    """Compute the exponential moving ``average`` of monthly closes, with smoothing factor 2 / (span + 1).

    The EMA is recursive and cannot be expressed as a window function, so each symbol's closes are collected
    into an array and folded. Missing months are skipped and cause no decay.
    """

    def append_ema(acc: Column, close: Column) -> Column:
        previous_ema = coalesce(try_element_at(acc, lit(-1)), close)
        return concat(
            acc, array(previous_ema + (close - previous_ema) * 2 / (span + 1))
        )

    ema_values = aggregate("closes.close", array().cast("array<double>"), append_ema)
    return (
        monthly_closes(bars_df)
        .groupBy("symbol")
        .agg(sort_array(collect_list(struct("month", "close"))).alias("closes"))
        .select(
            "symbol", inline(arrays_zip("closes", ema_values)).alias("row", "average")
        )
        .select("symbol", "row.month", "row.close", "average")
    )
