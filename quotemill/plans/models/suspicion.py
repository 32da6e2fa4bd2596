"""Anomaly scoring for bars, used to prioritize them for review.

Four signals compare a bar with the symbol's previous two years and with the market in the same month, each
normalized by its typical magnitude. The score is their root sum of squares: about 1.5 for a normal bar and
rarely above 6. A bar that fails a validation rule gets an additional fixed penalty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from quotemill.functions.changes import month_start
from quotemill.operators.skew import salted_join
from quotemill.plans.bars.checks import first_failed_rule
from quotemill.plans.bars.months import month_bars, series_window
from quotemill.plans.models.splits import nearest_split, validated_price
from quotemill.workspace import checkpoint

LOOKBACK_MONTHS = 24

# Penalties for failing a validation rule. Invalid values cost more because, unlike missing ones, they can go unnoticed.
IMPOSSIBLE_VALUE_PENALTY = 100.0
MISSING_VALUE_PENALTY = 10.0

# Caps the signal for a gap that matches a common split ratio, which merits review but is not severe.
SPLIT_SIGNAL = 5.0

# Typical magnitudes on a natural log scale. The priors replace a missing history and smooth a short one.
_PRIOR_MONTHS = 3
_PRIOR_MOVE = 0.09
_PRIOR_VOLUME_SPREAD = 0.5
_OVERNIGHT_GAP = 0.01
_RANGE_SPREAD = 0.5
_MIN_RANGE = 0.005

_METRICS = {
    "move": "try_divide(close, open)",
    "span": f"ln(try_divide(high, low)) + {_MIN_RANGE}",
    "traded": "volume + 1D",
}


def _with_log_metrics(bars: DataFrame) -> DataFrame:
    """Add the logarithms of each bar's open-to-close move, price range and volume."""
    return bars.withColumns(
        {name: expr(f"ln({expression})") for name, expression in _METRICS.items()}
    )


def _compute_baselines(bars: DataFrame) -> DataFrame:
    """Compute baselines per symbol and month from the market and the symbol's prior valid months with nonzero volume."""
    symbol_window = series_window()
    lookback_window = symbol_window.rangeBetween(-LOOKBACK_MONTHS, -1)
    is_valid_and_traded = first_failed_rule().isNull() & (col("volume") > 0)
    monthly_metrics = (
        _with_log_metrics(month_bars(bars))
        .withColumns({name: when(is_valid_and_traded, col(name)) for name in _METRICS})
        .withColumn("trusted_close", validated_price("close"))
    )

    def smoothed_rms(sum_of_squares: Column, count: Column, prior: float) -> Column:
        return sqrt(
            (coalesce(sum_of_squares, lit(0.0)) + _PRIOR_MONTHS * prior**2)
            / (count + _PRIOR_MONTHS)
        )

    sample_size = F.count("move").over(lookback_window)
    symbol_baselines = checkpoint(
        monthly_metrics.select(
            "symbol",
            "month",
            "move",
            lag("trusted_close").over(symbol_window).alias("previous_close"),
            (col("month_number") - lag("month_number").over(symbol_window) - 1).alias(
                "skipped"
            ),
            smoothed_rms(
                F.sum(F.pow("move", 2)).over(lookback_window), sample_size, _PRIOR_MOVE
            ).alias("usual_move"),
            avg("span").over(lookback_window).alias("usual_span"),
            avg("traded").over(lookback_window).alias("usual_traded"),
            smoothed_rms(
                var_pop("traded").over(lookback_window) * sample_size,
                sample_size,
                _PRIOR_VOLUME_SPREAD,
            ).alias("traded_spread"),
        )
    )
    # One row per month, so this is small enough to broadcast.
    market_baselines = symbol_baselines.groupBy("month").agg(
        percentile_approx("move", 0.5, 1000).alias("market_move")
    )
    return symbol_baselines.drop("move").join(broadcast(market_baselines), "month")


def score(bars: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` and a ``signal`` column naming the failed rule or, if none, the strongest signal."""
    log_gap = log(try_divide("previous_close", "open"))
    expected_gap = _OVERNIGHT_GAP + col("usual_move") * sqrt("skipped")
    split_ratio = nearest_split(col("log_break"), expected_gap)["ratio"]
    # Skip the split ratio lookup for small gaps, where the split signal could never be the lower of the two.
    is_large_gap = F.abs("log_break") > SPLIT_SIGNAL * expected_gap
    split_adjusted_signal = when(
        is_large_gap,
        F.abs(col("log_break") - log(split_ratio)) / expected_gap + SPLIT_SIGNAL,
    )
    signals = {
        "price_move": (col("move") - coalesce("market_move", lit(0.0)))
        / col("usual_move"),
        "opening_gap": least(F.abs("log_break") / expected_gap, split_adjusted_signal),
        "price_range": (col("span") - col("usual_span")) / _RANGE_SPREAD,
        "volume_level": (col("traded") - col("usual_traded")) / col("traded_spread"),
    }
    strongest_signal = greatest(
        *(struct(col(name).alias("size"), lit(name).alias("name")) for name in signals)
    )
    anomaly_score = sqrt(sum(F.pow(name, 2) for name in signals))
    penalty = (
        when(col("reason").isNull(), 0.0)
        .when(col("reason").startswith("missing"), MISSING_VALUE_PENALTY)
        .otherwise(IMPOSSIBLE_VALUE_PENALTY)
    )
    bars_with_month = bars.withColumn("month", month_start("date_from"))
    return (
        _with_log_metrics(
            salted_join(
                bars_with_month, _compute_baselines(bars), ["symbol", "month"], "left"
            )
        )
        .withColumns({"log_break": log_gap, "reason": first_failed_rule()})
        .withColumns(
            {
                name: coalesce(F.abs(signal), lit(0.0))
                for name, signal in signals.items()
            }
        )
        .select(
            *bars.columns,
            (anomaly_score + penalty).alias("score"),
            coalesce("reason", strongest_signal["name"]).alias("signal"),
        )
    )
