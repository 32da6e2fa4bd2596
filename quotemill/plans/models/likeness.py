"""Symbol similarity: nearest neighbours by correlation and clustering by return and risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    stddev_samp,
    struct,
    trunc,
)

from quotemill.operators.clustering import k_means
from quotemill.operators.neighbours import nearest_neighbours
from quotemill.operators.ordering import with_rank
from quotemill.plans.bars.months import drop_null_keys, monthly_changes
from quotemill.workspace import checkpoint


def recent_change_vectors(bars: DataFrame, months: int) -> DataFrame:
    """Build a mean-centred unit vector per symbol (``id``) from its changes in the dataset's last ``months`` months.

    The dot product of two such vectors is the symbols' correlation. Symbols with a missing change or with
    constant changes are excluded.
    """
    last_month = (
        drop_null_keys(bars)
        .filter("close > 0")
        .agg(trunc(F.max("date_from"), "month"))
        .scalar()
    )
    # Include one extra month to provide the previous close for the first change.
    recent_bars = bars.filter(col("date_from") >= add_months(last_month, -months))
    return (
        monthly_changes(recent_bars)
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("month", "change")))["change"].alias(
                "changes"
            ),
            avg("change").alias("mean"),
        )
        .filter(
            (size("changes") == months) & (array_min("changes") < array_max("changes"))
        )
        .selectExpr("symbol", "transform(changes, change -> change - mean) AS centred")
        .selectExpr(
            "*",
            "sqrt(aggregate(centred, 0D, (total, value) -> total + value * value)) AS length",
        )
        .selectExpr(
            "symbol AS id", "transform(centred, value -> value / length) AS vector"
        )
    )


def find_most_similar(
    bars: DataFrame, count: int = 5, months: int = 36, **search_options: float
) -> DataFrame:
    """Find each symbol's ``count`` nearest neighbours by correlation of recent changes.

    The search is approximate, but the correlations are exact. ``search_options`` go to :func:`nearest_neighbours`.
    """
    neighbours = nearest_neighbours(
        recent_change_vectors(bars, months), count, **search_options
    )
    return neighbours.selectExpr(
        "id AS symbol", "rank", "neighbour", "similarity AS correlation"
    )


def cluster_by_risk(
    bars: DataFrame,
    num_clusters: int = 5,
    min_months: int = 24,
    clip_limit: float = 50.0,
) -> DataFrame:
    """Compute each symbol's mean change and volatility, and assign a k-means ``cluster`` on those two features.

    Changes are clipped to +/- ``clip_limit`` percent so that a split or a bad price does not create its own
    cluster. Clusters are initialised as equal-sized volatility buckets.
    """
    clipped = greatest(least("change", lit(clip_limit)), lit(-clip_limit))
    features = (
        monthly_changes(bars)
        .groupBy("symbol")
        .agg(
            avg(clipped).alias("mean_change"),
            stddev_samp(clipped).alias("volatility"),
            F.count("*").alias("n"),
        )
        .filter(col("n") >= min_months)
        .drop("n")
    )
    ranked = with_rank(features, [], ["volatility", "symbol"])
    bucketed = checkpoint(
        ranked.select(
            *features.columns,
            expr(f"int({num_clusters} * (rank - 1) div group_size) AS slice"),
        )
    )
    return k_means(
        bucketed, ["mean_change", "volatility"], col("slice"), num_clusters
    ).drop("slice")
