"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every vertex merges into the vertex with the smallest hash among itself and its neighbours.
The graph shrinks by a constant factor per iteration on average, so even a long chain converges quickly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quotemill.operators.skew import fits_broadcast, salted_join
from quotemill.workspace import checkpoint


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return checkpoint(ordered.distinct())


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``vertex`` to the ``label`` of the vertex it merges into."""
    # Two iterations with the same hash seed collapse a star of any size; reseeding each time would only halve it.
    priorities = (
        struct(
            xxhash64(lit(iteration // 2), endpoint).alias("hash"),
            col(endpoint).alias("name"),
        )
        for endpoint in "ab"
    )
    endpoints = edges.select(
        least(*priorities).alias("best"), explode(array("a", "b")).alias("vertex")
    )
    return checkpoint(
        endpoints.groupBy("vertex").agg(F.min("best")["name"].alias("label"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, use_broadcast: bool
) -> DataFrame:
    lookup = labels.select(col("vertex").alias(column), col("label").alias("_label"))
    joined = (
        df.join(broadcast(lookup), column, "left")
        if use_broadcast
        else salted_join(df, lookup, [column], "left")
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its component ``label``, given undirected edges ``a``, ``b``.

    The label is one of the component's vertices. Vertices that have only a self-loop are omitted.
    """
    edges = _normalize_edges(edges)
    contractions, use_broadcast = [], False
    while edges.count():
        targets = _find_merge_targets(edges, len(contractions))
        use_broadcast = use_broadcast or fits_broadcast(targets)
        contractions.append((targets, use_broadcast))
        edges = _normalize_edges(
            _relabel(
                _relabel(edges, "a", targets, use_broadcast),
                "b",
                targets,
                use_broadcast,
            )
        )
    if not contractions:
        return edges.toDF("vertex", "label")
    labels, use_broadcast = contractions.pop()
    for targets, targets_fit_broadcast in reversed(contractions):
        labels = checkpoint(_relabel(targets, "label", labels, use_broadcast))
        use_broadcast = targets_fit_broadcast
    return labels
