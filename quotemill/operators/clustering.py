"""k-means initialised from an existing cluster assignment, with one aggregation over the points per iteration.

MLlib's DataFrame k-means does not accept an initial assignment. Starting from one makes the clusters
deterministic and guarantees a result no worse than that assignment.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, expr, lit, struct

Centroids = dict[int, list[float]]

# Each iteration moves a centroid this multiple of the distance to its cluster mean. Any factor below 2 still reduces
# the sum of squared distances, and overshooting roughly halves the iterations needed for slowly drifting centroids.
OVER_RELAXATION_FACTOR = 1.8


def _nearest(columns: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` id."""
    centroids_sql = ", ".join(
        f"named_struct('cluster', {cluster}, 'at', array({', '.join(f'{value!r}D' for value in centroid)}))"
        for cluster, centroid in centroids.items()
    )
    distance_sql = " + ".join(
        f"power(`{name}` - centre.at[{axis}], 2)" for axis, name in enumerate(columns)
    )
    # The centroids are constant-folded into one literal, so every iteration reuses the same generated code.
    struct_sql = f"named_struct('distance', {distance_sql}, 'cluster', centre.cluster)"
    return expr(f"array_min(transform(array({centroids_sql}), centre -> {struct_sql}))")


def _compute_centroids(
    points: DataFrame, columns: Sequence[str], cluster: Column, condition: Column
) -> tuple[Centroids, float]:
    """Compute the mean of each ``cluster`` and the fraction of points matching ``condition`` in a single pass."""
    cluster_stats = (
        points.select(*columns, cluster.alias("cluster"), condition.alias("counted"))
        .groupBy("cluster")
        .agg(count("*"), count_if("counted"), array(*map(avg, columns)))
        .collect()
    )
    fraction = sum(matched for _, _, matched, _ in cluster_stats) / max(
        1, sum(size for _, size, _, _ in cluster_stats)
    )
    return {
        cluster_id: mean for cluster_id, _, _, mean in sorted(cluster_stats)
    }, fraction


def _find_farthest_splittable_point(
    points: DataFrame, columns: Sequence[str], centroids: Centroids
) -> list[float] | None:
    """Return the point farthest from its centroid among clusters with at least two distinct points, if any."""
    nearest = _nearest(columns, centroids)
    point = array(*columns)
    clusters = (
        points.groupBy(nearest["cluster"])
        .agg(
            F.max(struct(nearest["distance"], point)).alias("far"),
            (F.min(point) < F.max(point)).alias("varied"),
        )
        .filter("varied")
        .collect()
    )
    return max(row["far"] for row in clusters)[1] if clusters else None


def k_means(
    points: DataFrame,
    columns: Sequence[str],
    initial_assignment: Column,
    k: int,
    settled: float = 0.01,
) -> DataFrame:
    """Add a ``cluster`` column from 0 to k - 1 by refining ``initial_assignment`` with Lloyd's algorithm.

    ``points`` is scanned once per iteration and should be checkpointed. ``settled`` is the convergence tolerance:
    iteration stops once at most that fraction of points is closer to another cluster's mean than to its own.
    Convergence is guaranteed because every iteration reduces the sum of squared distances. All k clusters are
    non-empty if there are at least k distinct points.
    """
    assignment = initial_assignment
    means, _ = _compute_centroids(points, columns, initial_assignment, lit(False))
    centroids = means
    for iteration in itertools.count() if means else ():
        is_misassigned = assignment != _nearest(columns, means)["cluster"]
        empty_clusters = [cluster for cluster in range(k) if cluster not in means]
        seed_point = (
            _find_farthest_splittable_point(points, columns, means)
            if empty_clusters
            else None
        )
        if seed_point is not None:
            centroids = {**means, empty_clusters[0]: seed_point}
        else:
            centroids = {
                cluster: [
                    old + OVER_RELAXATION_FACTOR * (new - old)
                    for old, new in zip(centroids[cluster], mean)
                ]
                for cluster, mean in means.items()
            }
        next_assignment = _nearest(columns, centroids)["cluster"]
        means, misassigned_fraction = _compute_centroids(
            points, columns, next_assignment, is_misassigned
        )
        # The initial assignment may split identical points, and one that needed reseeding has an empty cluster.
        if iteration > 0 and seed_point is None and misassigned_fraction <= settled:
            break
        assignment = next_assignment
    return points.withColumn("cluster", assignment)
