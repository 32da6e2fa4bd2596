"""Forecast next month's price range, ln(high / low).

The model is a ridge regression of the log range on its trailing averages over 1, 3, 12 and 60 months.
The log transform keeps a bad price from dominating the fit and makes the forecast a median, which
minimises absolute error.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    trunc,
    when,
)

from quotemill.plans.bars.months import previous_month_value, month_bars, series_window
from quotemill.workspace import checkpoint

LOOKBACKS = (1, 3, 12, 60)

# Offset added before taking the logarithm, to avoid log(0) in months with no price movement.
_MIN_RANGE = 0.005
# L2 penalty that shrinks the weights towards a simple average; about as influential as a few dozen training rows.
_RIDGE_PENALTY = 5.0


def _build_examples(bars: DataFrame) -> DataFrame:
    """Build an example for each month where it and the previous month have a range. Features use only past months."""
    ranges = month_bars(
        bars.filter("low > 0 AND high >= low"), ["date_from", "high", "low"]
    )
    ratio = col("high") / col("low")
    features = {
        f"mean_{months}m": avg("label").over(series_window().rangeBetween(-months, -1))
        for months in LOOKBACKS
    }
    return (
        ranges.withColumn(
            "actual",
            when(ratio < float("inf"), log(ratio)).otherwise(log("high") - log("low")),
        )
        .withColumn("label", log(col("actual") + _MIN_RANGE))
        .withColumns({"previous": previous_month_value("actual"), **features})
        .filter("previous IS NOT NULL")
        .select("symbol", "month", "actual", "previous", "label", *features)
    )


def _fit_ridge(training: DataFrame, features: list[str]) -> list[float]:
    """Return the weights followed by the intercept. Only their offset from a simple average is fitted and penalised."""
    terms = [*map(col, features), lit(1.0)]
    prior = np.array([*[1 / len(features)] * len(features), 0.0])
    residual = col("label") - sum(terms[:-1]) / len(features)
    products = (
        coalesce(F.sum(left * right), lit(0.0))
        for left in terms
        for right in [*terms, residual]
    )
    moments = np.array(training.agg(*products).first()).reshape(len(terms), -1)
    return (
        prior
        + np.linalg.solve(
            moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), moments[:, -1]
        )
    ).tolist()


def backtest(bars: DataFrame, test_months: int = 12) -> DataFrame:
    """Hold out the dataset's last ``test_months`` months, train on the rest, and forecast each held-out month."""
    valid_bars = bars.filter("symbol IS NOT NULL AND low > 0 AND high >= low")
    first_test_month = valid_bars.agg(
        add_months(trunc(F.max("date_from"), "month"), 1 - test_months)
    ).scalar()
    examples = checkpoint(
        _build_examples(bars).withColumn("tested", col("month") >= first_test_month)
    )
    features = [f"mean_{months}m" for months in LOOKBACKS]
    *weights, intercept = _fit_ridge(examples.filter("NOT tested"), features)
    predicted = sum(
        (col(name) * weight for name, weight in zip(features, weights)), lit(intercept)
    )
    # ln(high / low) is below e**8 for any two doubles, so the cap only prevents overflow from an extreme fit.
    forecast = greatest(exp(least(predicted, lit(8.0))) - _MIN_RANGE, lit(0.0))
    return examples.filter("tested").select(
        "symbol", "month", "actual", "previous", forecast.alias("forecast")
    )
