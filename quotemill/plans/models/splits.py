"""Detect stock splits in unadjusted bars and back-adjust the history.

A month normally opens near the previous close, so a split appears as a price break close to a simple ratio: n-for-1,
1-for-n, or a ratio of two small integers. A matching shift in volume confirms the split and allows a looser fit. This
confirmation is optional because some feeds already split-adjust historical volumes.

A misplaced decimal point also causes a break, but it puts the price outside its bar's low-high range. Such a price is
treated as invalid and estimated from the range instead. If the whole bar is mis-scaled, the break reverses in the next
month. Breaks that are not splits are flagged and left unadjusted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    exp,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log10,
    product,
    rint,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from quotemill.functions.changes import percent_change
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.plans.bars.months import month_bars, series_window
from quotemill.schemas import PRICE_COLUMNS

# Tolerance for normal price movement, as a log return: overnight and per missing month.
OVERNIGHT_MOVE = 0.04
MONTHLY_MOVE = 0.12
# Window length in months, and the typical difference in mean log volume between two such windows.
VOLUME_MONTHS = 6
VOLUME_DRIFT = 0.15
# Maximum old and new share counts in a split ratio (swapped for reverse splits). n-for-1 and 1-for-n are unbounded.
MAX_OLD_SHARES, MAX_NEW_SHARES = 4, 10


def validated_price(price_col: str) -> Column:
    """Return a bar's open or close, or null if it is non-positive or outside the bar's low-high range."""
    return expr(
        f"CASE WHEN {price_col} > 0 AND coalesce({price_col} BETWEEN least(low, high) AND greatest(low, high) "
        f"OR low IS NULL OR high IS NULL, true) THEN {price_col} END"
    )


def nearest_split(log_break: Column, uncertainty: Column | float = 0.0) -> Column:
    """Return the best-fit ``ratio`` of new to old shares, and its ``parts``, for ln(price before / price after).

    Candidates are the price ratio rounded to quarters, thirds, halves, ones, fives, tens and so on. If two fit about
    equally well given the price ``uncertainty``, the one with smaller terms is preferred. ``parts`` is the smaller
    term of the integer ratio: 4 for a 5-for-4 split and 1 for a 12-for-1 split.
    """
    price_ratio = exp(least(F.abs(log_break), lit(700.0)))
    magnitude = F.pow(10.0, floor(log10(price_ratio * (1 + OVERNIGHT_MOVE))))
    fractions = (lit(1 / denominator) for denominator in range(1, MAX_OLD_SHARES + 1))
    steps = array(*fractions, lit(5.0), greatest(magnitude / 2, lit(1.0)), magnitude)

    def build_candidate(step: Column) -> Column:
        units = greatest(rint(price_ratio / step), lit(1.0))
        error = log(units * step / price_ratio) / (OVERNIGHT_MOVE / 4 + uncertainty)
        cost = when((step < 1) & (units > MAX_NEW_SHARES), float("inf")).otherwise(
            error * error / 4 + log(units)
        )
        ratio = F.pow(units * step, signum(log_break))
        return struct(
            cost.alias("cost"),
            ratio.alias("ratio"),
            greatest(1 / step, lit(1.0)).alias("parts"),
        )

    return when(log_break.isNotNull(), array_min(transform(steps, build_candidate)))


def _estimate_log_price(price_col: str) -> Column:
    """Estimate a bar's log open or close as an interval with midpoint ``middle`` and half-width ``margin``."""
    low, high = (
        log(coalesce(validated_price(price_col), col(bound)))
        for bound in ("low", "high")
    )
    return struct(
        ((low + high) / 2).alias("middle"), (F.abs(high - low) / 2).alias("margin")
    )


def _with_price_breaks(monthly_bars: DataFrame) -> DataFrame:
    """Add the ``log_break`` at the start of each month, its uncertainty (``doubt``) and the ``volume_step``."""
    window = series_window()
    previous_end = lag("end").over(window)
    start = col("start")
    missing_months = col("month_number") - lag("month_number").over(window) - 1
    log_volume_after = avg("traded").over(window.rowsBetween(0, VOLUME_MONTHS - 1))
    log_volume_before = avg("traded").over(window.rowsBetween(-VOLUME_MONTHS, -1))
    return monthly_bars.withColumns(
        {
            "start": _estimate_log_price("open"),
            "end": _estimate_log_price("close"),
            "traded": log("volume"),
        }
    ).select(
        *monthly_bars.columns,
        (previous_end["middle"] - start["middle"]).alias("log_break"),
        (
            previous_end["margin"]
            + start["margin"]
            + MONTHLY_MOVE * sqrt(missing_months)
        ).alias("doubt"),
        (log_volume_after - log_volume_before).alias("volume_step"),
    )


def with_split_ratio(monthly_bars: DataFrame) -> DataFrame:
    """Add the ``split_ratio`` that took effect at the start of each month, or 1 if there was no split.

    ``unexplained_break`` flags months that open far from the previous close without a detected split.
    """
    window = series_window()
    log_break = col("log_break")
    uncertainty = col("doubt")
    # The significance threshold grows with the uncertainty of the two prices.
    is_significant = coalesce(
        F.abs(log_break) > 3 * (OVERNIGHT_MOVE + uncertainty), lit(False)
    )
    reversals = (
        F.abs(log_break + shift("log_break").over(window)) <= OVERNIGHT_MOVE
        for shift in (lag, lead)
    )
    is_reversed = greatest(*reversals, lit(False))
    breaks = _with_price_breaks(monthly_bars).withColumns(
        {"stands_out": is_significant, "undone": is_reversed}
    )
    fitted = with_column_no_pushdown(
        breaks, "fit", when(col("stands_out"), nearest_split(log_break, uncertainty))
    )
    ratio = col("fit.ratio")
    volume_step = col("volume_step")
    volume_confirmed = F.abs(volume_step - log(ratio)) < least(
        F.abs(volume_step), lit(2 * VOLUME_DRIFT)
    )
    # Fractional ratios are more closely spaced than integer ones, so a tighter tolerance avoids chance matches.
    tolerance = (
        when(volume_confirmed, OVERNIGHT_MOVE).otherwise(
            OVERNIGHT_MOVE / col("fit.parts")
        )
        + uncertainty
    )
    # Uncertain prices always match some fraction, so thirds and quarters then require volume confirmation.
    is_reliable = volume_confirmed | (col("fit.parts") <= 2) | (uncertainty == 0)
    is_split = coalesce(
        (F.abs(log_break - log(ratio)) <= tolerance) & is_reliable & ~col("undone"),
        lit(False),
    )
    return fitted.select(
        *monthly_bars.columns,
        when(is_split, ratio).otherwise(1.0).alias("split_ratio"),
        (col("stands_out") & ~is_split).alias("unexplained_break"),
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Return one split-adjusted bar per symbol and month.

    ``adjustment`` is the product of all later split ratios; prices are divided by it and volumes are
    multiplied by it. ``change`` is relative to the previous bar, and null if either close is invalid.
    """
    later_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("month_number"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = col("adjustment")
    adjusted_volume = when(adjustment == 1, col("volume")).otherwise(
        rint(col("volume") * adjustment).try_cast("bigint")
    )
    return (
        with_split_ratio(month_bars(bars))
        .withColumn(
            "adjustment", coalesce(product("split_ratio").over(later_window), lit(1.0))
        )
        .withColumn("held", try_divide(validated_price("close"), adjustment))
        .select(
            "symbol",
            "month",
            "date_from",
            *(
                try_divide(price_col, adjustment).alias(price_col)
                for price_col in PRICE_COLUMNS
            ),
            adjusted_volume.alias("volume"),
            "split_ratio",
            "adjustment",
            percent_change("held", lag("held").over(series_window())).alias("change"),
            "unexplained_break",
        )
    )
