"""Test cover tree invariants, and compare embedding deduplication with a brute-force pairwise search."""

import numpy as np
import pytest

from quotemill.llm import cover_tree, embedding_dedup, queries
from tests.support import assert_same_rows, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_vectors(seed, count, dimensions=8):
    """Generate vectors around a few cluster centres, ranging from exact duplicates to widely scattered points."""
    rng = np.random.default_rng(seed)
    noise_scale = rng.choice([0, 1e-9, 0.01, 0.2, 0.5], (count, 1))
    centres = np.random.default_rng(0).normal(size=(6, dimensions))
    return centres[rng.integers(6, size=count)] + noise_scale * rng.normal(
        size=(count, dimensions)
    )


def cosine_similarities(left, right):
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def brute_force_dedup(rows, threshold=0.93):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (cosine_similarities(vectors, vectors) >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while not np.array_equal(
        updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
        component_ids,
    ):
        component_ids = updated_ids
    return list(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
            (ids == component_ids).tolist(),
        )
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, order = cover_tree.build_tree(generate_clustered_vectors(1, 500))
    distances = cover_tree.chord_distance(
        cosine_similarities(tree.vectors, tree.vectors)
    )
    assert sorted(order) == list(range(500))
    for node in np.flatnonzero(tree.reach > 2 * cover_tree.TOLERANCE):
        children, _ = tree.below(np.array([node]))
        centres = tree.start[children]
        radius = 2.0 ** (np.ceil(np.log2(tree.reach[node])) - 1)
        assert [*centres, tree.stop[node]] == [tree.start[node], *tree.stop[children]]
        assert tree.reach[node] == pytest.approx(
            distances[centres[0], centres[0] : tree.stop[node]].max(), abs=1e-7
        )
        assert tree.reach[children].max() <= radius
        assert (
            distances[np.ix_(centres, centres)][np.triu_indices(len(centres), 1)].min()
            > radius
        )


@pytest.mark.parametrize("threshold", [-1, 0.2, 0.93, 0.9999])
@pytest.mark.parametrize("same", [True, False])
def test_traversal_yields_each_matching_pair_exactly_once(threshold, same):
    left = cover_tree.build_tree(generate_clustered_vectors(2, 400))[0]
    right = (
        left if same else cover_tree.build_tree(generate_clustered_vectors(3, 300))[0]
    )
    match_counts = np.zeros((len(left.vectors), len(right.vectors)), int)
    for nodes in cover_tree.find_linked_nodes(left, right, threshold):
        for a, b in zip(*nodes):
            match_counts[
                left.start[a] : left.stop[a], right.start[b] : right.stop[b]
            ] += 1
    select_pairs = np.triu if same else np.asarray
    assert np.array_equal(
        select_pairs(match_counts),
        select_pairs(cosine_similarities(left.vectors, right.vectors) >= threshold),
    )


@pytest.mark.parametrize("dimensions", [2, 64, 3000])
def test_float32_rounding_does_not_affect_pairs_near_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    base_vectors, orthogonal_vectors = np.linalg.qr(
        rng.normal(size=(200, dimensions, 2))
    )[0].transpose(2, 0, 1)
    target_cosines = 0.93 + rng.choice([-1e-12, 1e-12], (200, 1))
    (left, left_order), (right, right_order) = map(
        cover_tree.build_tree,
        (
            base_vectors,
            target_cosines * base_vectors
            + np.sqrt(1 - target_cosines**2) * orthogonal_vectors,
        ),
    )
    match_counts = np.zeros((200, 200), int)
    for nodes in cover_tree.find_linked_nodes(left, right, 0.93):
        for a, b in zip(*nodes):
            match_counts[
                np.ix_(
                    left_order[left.start[a] : left.stop[a]],
                    right_order[right.start[b] : right.stop[b]],
                )
            ] += 1
    assert np.array_equal(match_counts.diagonal(), target_cosines[:, 0] > 0.93)


def test_tight_clusters_match_without_enumerating_pairs():
    vectors = np.eye(16).repeat(200, axis=0) + 0.005 * np.random.default_rng(0).normal(
        size=(3200, 16)
    )
    tree = cover_tree.build_tree(vectors)[0]
    assert sum(len(a) for a, _ in cover_tree.find_linked_nodes(tree, tree, 0.93)) == 16


@pytest.mark.parametrize("node_points", [40, 8192])
def test_skewed_label_results_are_independent_of_partitioning(spark, node_points):
    labels = [0] * 500 + [1] * 70 + [2] * 29 + [3]
    rows = list(
        zip(range(-50, 550), generate_clustered_vectors(4, 600).tolist(), labels)
    )
    result_df = embedding_dedup.find_near_duplicate_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), node_points=node_points
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows)


def test_large_near_duplicate_cluster_is_partitioned_and_skips_traversal(
    spark, as_on_a_cluster
):
    vectors = 1 + np.random.default_rng(5).normal(size=(300, 4)) * np.repeat(
        [[1e-3], [1e-15]], 150, axis=0
    )
    points = create_df(
        spark, list(enumerate(vectors.tolist())), "point bigint, vector array<double>"
    )
    members, pairs, partial_results = embedding_dedup._partition_points(
        points.selectExpr("*", "2L AS weight", "'' AS node"), 0.93, 120
    )
    assert pairs.isEmpty() and max(
        collect_sorted_rows(members.groupBy("node").count(), "count")
    ) <= (120,)
    assert collect_sorted_rows(partial_results[0].groupBy("point").sum("links")) == [
        (point, 600) for point in range(300)
    ]


def test_handles_edge_case_vectors(spark, as_on_a_cluster):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 0.0],
        [float("inf"), 0.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    # Cover a cosine similarity of exactly 0.8, extreme magnitudes, a duplicate row and null IDs.
    rows += [
        (5, [1e300, 0.0], 1),
        (6, [5e-324, 0.0], 1),
        (7, [4.0, 3.0], 3),
        (7, [4.0, 3.0], 3),
        (8, [1.0, 0.0], 3),
    ]
    rows += [(None, [2.0, 0.0], 1), (None, [-1.0, 0.0], 1)]
    expected_groups = [
        (5, 2, 5, True),
        (6, 2, 5, False),
        (None, 2, 5, False),
        (None, 0, None, True),
    ]
    expected_groups += [(7, 2, 7, True), (7, 2, 7, True), (8, 2, 7, False)]
    vectors = create_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS point", "3 AS n_links", "4 AS node"
    )
    assert_same_rows(
        collect_sorted_rows(embedding_dedup.find_near_duplicate_vectors(vectors, 0.8)),
        expected_singletons + expected_groups,
    )


def test_handles_empty_input(spark):
    assert (
        embedding_dedup.find_near_duplicate_vectors(
            create_df(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_data_matches_brute_force(spark, large_sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{large_sample_dir}/embeddings.parquet"),
        "vec_id",
        "embedding",
        "label",
    )
    assert collect_sorted_rows(
        queries.near_duplicate_vectors(spark, large_sample_dir)
    ) == brute_force_dedup(rows)
