"""The equal-weighted market index and each symbol's beta against it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    product,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from quotemill.plans.bars.months import monthly_changes


def market_changes(changes: DataFrame) -> DataFrame:
    """Compute the count and unweighted mean of each month's changes. The result is small, with one row per month."""
    return changes.groupBy("month").agg(
        count("*").alias("symbol_count"), avg("change").alias("mean_change")
    )


def index_levels(bars: DataFrame, base: float = 100.0) -> DataFrame:
    """Compound the mean monthly changes into an index ``level`` that equals ``base`` before the first month."""
    # The unpartitioned window is safe because there is only one row per month.
    growth = product(1 + col("mean_change") / 100).over(Window.orderBy("month"))
    return market_changes(monthly_changes(bars)).withColumn("level", growth * base)


def _variance_unless_constant(col_name: str) -> Column:
    """Return the population variance, or null for a constant column, where rounding error could make it nonzero."""
    return when(F.min(col_name) < F.max(col_name), var_pop(col_name))


def compute_betas(bars: DataFrame, min_months: int = 24) -> DataFrame:
    """Regress each symbol's changes on the market's by least squares, returning beta, alpha and correlation."""
    changes = monthly_changes(bars).select("symbol", "month", "change")
    covariance = covar_pop("change", "mean_change")
    market_variance = _variance_unless_constant("mean_change")
    beta = try_divide(covariance, market_variance)
    stddev_product = sqrt(market_variance) * sqrt(_variance_unless_constant("change"))
    return (
        changes.join(broadcast(market_changes(changes)), "month")
        .groupBy("symbol")
        .agg(
            count("*").alias("months"),
            beta.alias("beta"),
            (avg("change") - beta * avg("mean_change")).alias("alpha"),
            try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(col("months") >= min_months)
    )
