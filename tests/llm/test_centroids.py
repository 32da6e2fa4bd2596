"""Test k-means with ns-bounds against a brute-force implementation of Lloyd's algorithm."""

import hashlib

import numpy as np
import pytest
from pyspark.errors import PySparkException

from quotemill.llm import centroids, queries
from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def squared_distances(vectors, centres):
    return ((vectors[:, None] - centres) ** 2).sum(axis=2)


def reference_kmeans(rows, num_clusters, rounds, scale, seed):
    rows = sorted(
        rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    vectors = np.floor(np.array([vector for _, vector in rows]) * scale).astype(
        np.int64
    )
    centres = vectors[:num_clusters].copy()
    for _ in range(rounds):
        assignments = squared_distances(vectors, centres).argmin(axis=1)
        for cluster in set(assignments):
            centres[cluster] = (
                vectors[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    assignments, distances = squared_distances(vectors, centres).argmin(
        axis=1
    ), squared_distances(vectors, centres).min(axis=1)
    digests = [sha256(",".join(map(str, centre))) for centre in centres.tolist()]
    return [
        (
            row[0],
            cluster,
            distance,
            distances[assignments == cluster].sum(),
            distances.sum(),
            digests[cluster],
        )
        for row, cluster, distance in zip(rows, assignments, distances)
    ]


def replay_assignments(vectors, history):
    """Yield the cluster assignments and the number of distance evaluations for each iteration."""
    assignments = np.zeros(len(vectors), np.int32)
    bounds, last_evaluated = np.zeros((2, len(vectors), history.shape[1]), np.int64)
    for iteration in range(len(history)):
        assignments = centroids.reassign(
            vectors, assignments, bounds, last_evaluated, history[: iteration + 1]
        )
        yield assignments, (last_evaluated == iteration).sum()


@pytest.mark.parametrize("size", [3, 100, 10**8])
def test_bound_pruning_preserves_nearest_centroid_and_tie_breaking(size):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size, (2000, 3))
    step = 1 + size // 20
    history = rng.integers(-size, size, (12, 3)) + rng.integers(
        -step, step + 1, (15, 12, 3)
    ).cumsum(axis=0)
    for centres, (assignments, _) in zip(history, replay_assignments(vectors, history)):
        assert np.array_equal(
            assignments, squared_distances(vectors, centres).argmin(axis=1)
        )


def test_oscillating_centroids_need_no_extra_distance_evaluations():
    # Each centroid moves 780 in total, many times the gap between clusters, but its net displacement never exceeds 20.
    vectors = np.array([[0, 0], [3, 1], [100, 0], [98, 2]])
    history = np.array(
        [
            [[0, 20 * (iteration % 2)], [100, -20 * (iteration % 2)]]
            for iteration in range(40)
        ]
    )
    assert [count for _, count in replay_assignments(vectors, history)] == [8] + [
        0
    ] * 39


def test_handles_invalid_vectors_ties_and_empty_clusters(spark, as_on_a_cluster):
    grid = np.random.default_rng(0).integers(-2, 2, (60, 2)) / 2 - 0.1
    valid_rows = [
        *enumerate(grid.tolist()),
        (0, grid[0].tolist()),
        (1, [9.0, 9.0]),
        (None, [0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    df = create_df(
        spark, valid_rows + list(enumerate(invalid_vectors, 100)), VECTORS_SCHEMA
    ).repartition(5)
    result = centroids.cluster_vectors(
        df.selectExpr("*", "1 AS cluster", "2 AS vector"), 20, 3, dimensions=2, scale=2
    )
    expected = reference_kmeans(valid_rows, 20, 3, scale=2, seed=0)
    assert len({row[1] for row in expected}) < 20
    assert_same_rows(collect_sorted_rows(result.described()), expected)


@pytest.mark.parametrize("rounds", [0, 4])
def test_extreme_components_do_not_overflow_when_packed_or_summed_across_batches(
    spark, rounds
):
    extreme_vectors = (
        np.random.default_rng(1).choice([-1.5e9, 1.5e9], (300, 1))
        * np.linspace(0.8, 1, 300)[:, None]
    )
    rows = list(enumerate(extreme_vectors.tolist()))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = centroids.cluster_vectors(
            create_df(spark, rows, VECTORS_SCHEMA).repartition(3),
            12,
            rounds,
            dimensions=1,
            scale=1,
        )
    assert_same_rows(
        collect_sorted_rows(result.described()),
        reference_kmeans(rows, 12, rounds, scale=1, seed=0),
    )


@pytest.mark.parametrize("rows", [[(4, [0.5])], [(4, [0.5]), (5, [-0.5])]])
def test_handles_fewer_vectors_than_clusters(spark, rows):
    result = centroids.cluster_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), 40, 5, dimensions=1
    )
    assert_same_rows(
        collect_sorted_rows(result.described()),
        reference_kmeans(rows, 40, 5, scale=256, seed=0),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_empty_result_without_valid_vectors(spark, rows):
    assert (
        centroids.cluster_vectors(
            create_df(spark, rows, VECTORS_SCHEMA), 4, 2, dimensions=2
        )
        .described()
        .collect()
        == []
    )


def test_raises_when_distances_overflow_int64(spark):
    with pytest.raises(PySparkException, match="smaller scale"):
        centroids.cluster_vectors(
            create_df(spark, [(1, [1e30])], VECTORS_SCHEMA), 4, 2, dimensions=1
        )


def test_matches_reference_on_sample_data(spark, large_sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{large_sample_dir}/embeddings.parquet"),
        "vec_id",
        "embedding",
    )
    assert_same_rows(
        collect_sorted_rows(queries.vector_clusters(spark, large_sample_dir)),
        reference_kmeans(rows, 40, 5, scale=256, seed=2),
    )
