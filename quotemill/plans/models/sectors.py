"""Infer a symbol's sector from its price changes.

Each sector's mean monthly move is computed from its training symbols. A symbol is assigned to the sector
with which it has the highest partial correlation, controlling for the market's move. Every fifth labelled
symbol is held out so that accuracy can be evaluated on each run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    inline,
    lit,
    median,
    mode,
    nanvl,
    nullifzero,
    size,
    sqrt,
    struct,
    tanh,
    try_divide,
    var_pop,
    when,
)

from quotemill.operators.ordering import with_rank
from quotemill.operators.selection import max_row_per_key
from quotemill.operators.skew import broadcast_if_small
from quotemill.plans.bars.months import monthly_changes
from quotemill.workspace import checkpoint

# Moves saturate at this multiple of a symbol's median absolute change, so a split or a bad price cannot dominate.
_SATURATION = 3.0


def _build_change_series(
    bars: DataFrame, symbols: DataFrame, min_months: int
) -> DataFrame:
    """Collect ``changes``, sector and median nonzero absolute change (``typical``) per symbol with enough history."""
    return (
        monthly_changes(bars)
        .groupBy("symbol")
        .agg(
            median(nullifzero(F.abs("change"))).alias("typical"),
            collect_list(struct("month", "change")).alias("changes"),
        )
        .filter(size("changes") >= min_months)
        .join(symbols.select("symbol", "sector"), "symbol", "left")
    )


def _moves(series: DataFrame, *columns: str) -> DataFrame:
    move = nanvl(
        coalesce(tanh(col("change") / (_SATURATION * col("typical"))), lit(0.0)),
        lit(0.0),
    )
    return series.select(*columns, "typical", inline("changes")).select(
        *columns, "month", move.alias("move")
    )


def _partial_correlation(x: str, y: str, control: str) -> Column:
    def partial_covariance(a: str, b: str) -> Column:
        explained = try_divide(
            covar_pop(a, control) * covar_pop(b, control), var_pop(control)
        )
        return covar_pop(a, b) - explained

    # A sector that makes up the whole market has no residual variance; the floor avoids amplifying rounding error.
    stddev_product = sqrt(
        greatest(partial_covariance(x, x) * partial_covariance(y, y), lit(1e-12))
    )
    return partial_covariance(x, y) / stddev_product


def infer_sectors(
    bars: DataFrame, symbols: DataFrame, min_months: int = 36, hold_out_every: int = 5
) -> DataFrame:
    """Return the ``predicted_sector`` of each symbol whose ``role`` is ``held_out`` or ``unlabelled``.

    A symbol with no months in common with any training symbol falls back to the most common sector.
    """
    series = checkpoint(_build_change_series(bars, symbols, min_months))
    labelled = with_rank(
        series.filter("sector IS NOT NULL").select("symbol"), [], ["symbol"]
    )
    role = when(col("rank") % hold_out_every == 0, "held_out").otherwise("training")
    series = series.join(
        labelled.select("symbol", role.alias("role")), "symbol", "left"
    ).fillna({"role": "unlabelled"})
    training = series.filter("role = 'training'")
    to_predict = series.filter("role <> 'training'").drop("sector")

    month_window = Window.partitionBy("month")
    sector_moves = (
        _moves(training, "sector")
        .groupBy("month", "sector")
        .agg(F.sum("move").alias("total"), count("*").alias("members"))
        .select(
            "month",
            "sector",
            (col("total") / col("members")).alias("sector_move"),
            (
                F.sum("total").over(month_window) / F.sum("members").over(month_window)
            ).alias("market_move"),
        )
    )
    # Weight by the number of overlapping months so that a sector with a short history does not rank first by chance.
    score = _partial_correlation("move", "sector_move", "market_move") * sqrt(
        count("*")
    )
    scores = (
        _moves(to_predict, "symbol")
        .join(broadcast_if_small(sector_moves), "month")
        .groupBy("symbol", "sector")
        .agg(score.alias("score"))
    )
    most_common_sector = training.agg(mode("sector", deterministic=True)).scalar()
    return (
        to_predict.select("symbol", "role")
        .join(
            max_row_per_key(scores, ["symbol"], ["score", "sector"]), "symbol", "left"
        )
        .select(
            "symbol",
            "role",
            coalesce("sector", most_common_sector).alias("predicted_sector"),
        )
    )
