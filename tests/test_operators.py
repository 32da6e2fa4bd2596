"""Test the generic operators against brute-force results on data with hot keys, duplicates and nulls."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, spark_partition_id

from quotemill.operators import correlation, neighbours
from quotemill.operators.clustering import k_means
from quotemill.operators.components import connected_components
from quotemill.operators.correlation import correlation_edges, pair_correlations
from quotemill.operators.ordering import sort_into_ranges, with_lag, with_rank
from quotemill.operators.selection import prune_to_top_values
from quotemill.operators.skew import BROADCAST_SETTING, find_hot_keys, salted_join
from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture
def skewed():
    """Return skewed rows: a third are duplicates of a single row, and null is also a hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 5 + [f"k{i}" for i in range(8)]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, *range(6)]),
            rng.choice([None, 1.0, 2.0, 3.0]),
        )
        for _ in range(800)
    ]
    return rng.sample(rows + [("hot", 3, 2.0)] * 400, 1200)


def create_repartitioned_df(spark, rows):
    return create_df(spark, rows, "key string, step int, value double").repartition(6)


def test_find_hot_keys_returns_only_skewed_keys(spark, skewed, as_on_a_cluster):
    hot_keys = find_hot_keys(create_repartitioned_df(spark, skewed), ["key"])
    assert {row["_key"]["key"] for row in hot_keys.table.collect()} == {"hot", None}
    assert (
        find_hot_keys(spark.range(100).withColumn("key", col("id") % 20), ["key"])
        is None
    )


def test_range_partitions_are_sorted_and_split_duplicates(
    spark, skewed, as_on_a_cluster
):
    sorted_df = sort_into_ranges(
        create_repartitioned_df(spark, skewed), ["key", "step", "value"]
    )
    actual = sorted_df.withColumn("range", spark_partition_id()).collect()
    assert [tuple(row[:3]) for row in actual] == sorted(skewed, key=nulls_first)
    assert max(np.bincount([row["range"] for row in actual])) < 300


def test_lag_across_range_partitions(spark, skewed, as_on_a_cluster):
    expected = []
    for _, group in itertools.groupby(
        sorted(skewed, key=nulls_first), lambda row: row[0]
    ):
        rows = list(group)
        expected += [
            (*row, previous)
            for row, previous in zip(rows, [None, *(row[2] for row in rows)])
        ]
    result_df = with_lag(
        create_repartitioned_df(spark, skewed),
        ["key"],
        ["step", "value"],
        "value",
        "previous",
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_lag_spreads_duplicates_from_one_partition_across_tasks(spark):
    df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1D AS value"
    )
    result_df = with_lag(df, ["key"], ["value"], "value", "previous").where("key = 0")
    partition_counts = (
        result_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.count("previous"))
        .collect()
    )
    assert sum(row[2] for row in partition_counts) == 29_999
    assert max(row[1] for row in partition_counts) <= 10_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_across_range_partitions(spark, skewed, as_on_a_cluster, keys):
    expected = []
    for _, group in itertools.groupby(
        sorted(skewed, key=nulls_first), lambda row: row[: len(keys)]
    ):
        rows = list(group)
        expected += [(*row, rank, len(rows)) for rank, row in enumerate(rows, start=1)]
    order_cols = ["key", "step", "value"][len(keys) :]
    assert_same_rows(
        collect_sorted_rows(
            with_rank(create_repartitioned_df(spark, skewed), keys, order_cols)
        ),
        expected,
    )


def test_pruning_keeps_all_ties_for_top_values(spark, skewed):
    pruned_df = prune_to_top_values(
        create_repartitioned_df(spark, skewed), ["key"], "step", 2
    ).where("step >= 4")
    assert_same_rows(
        collect_sorted_rows(pruned_df), [row for row in skewed if row[1] in (4, 5)]
    )


def test_pruning_distributes_tied_duplicates_evenly(spark, as_on_a_cluster):
    df = spark.range(0, 900_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id AS step"
    )
    pruned_df = prune_to_top_values(
        df.withColumn("step", expr("if(key = 0, 7, step)")), ["key"], "step", 2
    )
    partition_counts = [
        row["count"]
        for row in pruned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        300_000 < sum(partition_counts) < 320_000
        and max(partition_counts) < 2 * sum(partition_counts) / 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_on_a_cluster, how):
    df = create_repartitioned_df(spark, skewed)
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("absent", 5)],
        "key string, found int",
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["key"], how))


def test_salted_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, -1, id) AS key"
    )
    joined_df = salted_join(df, spark.range(-1, 6000).selectExpr("id AS key"), ["key"])
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


def reference_components(edges):
    components = []
    for edge in map(set, edges):
        components = [component for component in components if not component & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return {frozenset(component) for component in components}


@pytest.mark.parametrize("broadcast_rows", ["40", "100000"])
def test_connected_components_of_long_chain_star_and_pairs(spark, broadcast_rows):
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    edges += [("hub", f"s{i}") for i in range(100)] + [
        ("x", "y"),
        ("y", "x"),
        ("p", "q"),
        ("p", "p"),
    ]
    with settings(spark, {BROADCAST_SETTING: broadcast_rows}):
        labels_df = connected_components(create_df(spark, edges, "a string, b string"))
    actual = labels_df.groupBy("label").agg(collect_list("vertex")).collect()
    assert {frozenset(row[1]) for row in actual} == reference_components(edges)


@pytest.fixture
def series():
    """Return correlated series with gaps, plus constant, partly constant and large-offset series."""
    rng = np.random.default_rng(2)
    factors = rng.normal(size=(3, 30))
    values = {
        f"s{n:02}": factors[n % 3] + rng.normal(size=30) * rng.uniform(0.3, 1.5)
        for n in range(25)
    }
    values |= {
        "flat": np.full(30, 0.1),
        "zero": np.zeros(30),
        "offset": 1e6 + factors[0],
    }
    series_with_gaps = {
        name: {t: float(v) for t, v in enumerate(row) if rng.random() < 0.8}
        for name, row in values.items()
    }
    return series_with_gaps | {
        "late": {t: 0.7 if t < 30 else float(t) for t in range(40)},
        "short": {1: 1.0, 2: 2.0},
    }


def create_members_and_series_dfs(spark, series):
    members = [*((1, name) for name in series), (1, "without a series"), (2, "s00")]
    rows = [
        (name, list(points), list(points.values())) for name, points in series.items()
    ]
    return (
        create_df(spark, members, "group int, item string"),
        create_df(spark, rows, "item string, times array<int>, values array<double>"),
    )


def brute_force_pairs(series, min_overlap):
    for a, b in itertools.combinations(sorted(series), 2):
        common_times = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[name][time] for time in common_times] for name in (a, b))
        if len(common_times) >= min_overlap:
            yield a, b, len(common_times), (
                np.corrcoef(x, y)[0, 1].item()
                if len(set(x)) > 1 < len(set(y))
                else None
            )


@pytest.mark.parametrize("block_size", [4, 512])
def test_pair_correlations_return_each_pair_once(spark, series, block_size):
    result_df = pair_correlations(
        *create_members_and_series_dfs(spark, series), 18, block_size
    )
    assert_same_rows(collect_sorted_rows(result_df), brute_force_pairs(series, 18))


@pytest.mark.parametrize("block_size", [4, 512])
def test_correlation_edges_preserve_connected_components(spark, series, block_size):
    expected = [
        (a, b) for a, b, _, corr in brute_force_pairs(series, 18) if (corr or 0) >= 0.6
    ]
    actual = collect_sorted_rows(
        correlation_edges(
            *create_members_and_series_dfs(spark, series), 18, 0.6, block_size
        )
    )
    assert set(actual) <= set(itertools.combinations(sorted(series), 2))
    assert reference_components(actual) == reference_components(expected)


def test_small_groups_are_packed_into_shared_tiles(spark, series):
    _, series_df = create_members_and_series_dfs(spark, series)
    names = sorted(series)
    members = [
        (group, names[(group + offset) % 25])
        for group in range(1000)
        for offset in range(3)
    ]
    members = create_df(spark, members, "group int, item string")
    assert correlation._group_into_tiles(members, series_df, 512).count().count() == 2
    rows_by_pair = {row[:2]: row for row in brute_force_pairs(series, 18)}
    group_items = (
        sorted(names[(group + offset) % 25] for offset in range(3))
        for group in range(1000)
    )
    expected = [
        rows_by_pair[pair]
        for items in group_items
        for pair in itertools.combinations(items, 2)
        if pair in rows_by_pair
    ]
    assert_same_rows(
        collect_sorted_rows(pair_correlations(members, series_df, 18)), expected
    )


def generate_unit_vectors(count, seed=3):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(8, 36))[rng.integers(8, size=count)] * 0.6 + rng.normal(
        size=(count, 36)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_neighbour_recall(spark, vectors, **search_options):
    rows = [(f"{i:05}", vector) for i, vector in enumerate(vectors.tolist())]
    vectors_df = create_df(spark, rows, "id string, vector array<double>")
    result_pdf = (
        neighbours.nearest_neighbours(vectors_df.repartition(4), 5, **search_options)
        .toPandas()
        .sort_values(["id", "rank"])
    )
    k = min(5, len(vectors) - 1)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    query_ids = result_pdf["id"].astype(int).to_numpy()
    neighbour_ids = result_pdf["neighbour"].astype(int).to_numpy()
    assert result_pdf["rank"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert not result_pdf.duplicated(["id", "neighbour"]).any()
    assert result_pdf.equals(
        result_pdf.sort_values(
            ["id", "similarity", "neighbour"], ascending=[True, False, True]
        )
    )
    np.testing.assert_allclose(
        result_pdf["similarity"], similarities[query_ids, neighbour_ids], atol=1e-9
    )
    return np.mean(
        similarities[query_ids, neighbour_ids]
        >= np.sort(similarities, axis=1)[query_ids, -k] - 1e-9
    )


def test_nearest_neighbours_reach_target_recall(spark):
    assert compute_neighbour_recall(spark, generate_unit_vectors(4000)) >= 0.9


def test_nearest_neighbours_recall_with_duplicates_and_short_runs(spark):
    vectors = generate_unit_vectors(900)
    vectors[::3] = vectors[0]
    assert compute_neighbour_recall(spark, vectors, tables=2, run_length=60) >= 0.9


@pytest.mark.parametrize("count", [2, 6])
def test_nearest_neighbours_are_exact_for_small_inputs(spark, count):
    assert compute_neighbour_recall(spark, generate_unit_vectors(count)) == 1


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (5, 5), (7, 5)])
def test_k_means_uses_as_many_clusters_as_possible(spark, distinct, clusters):
    rows = [(0.1, 0.3)] * 40 + [(0.1 * i, 0.3) for i in range(2, distinct + 1)]
    labelled_rows = [(*row, i * 5 // len(rows)) for i, row in enumerate(rows)]
    points_df = create_df(spark, labelled_rows, "x double, y double, s int")
    assignments = set(
        collect_sorted_rows(k_means(points_df, ["x", "y"], col("s"), 5), "x", "cluster")
    )
    assert len(assignments) == distinct
    assert len({cluster for _, cluster in assignments}) == clusters


def test_k_means_runs_until_convergence(spark):
    values = np.random.default_rng(5).exponential(size=200)
    points_df = create_df(
        spark,
        [(value, i % 3) for i, value in enumerate(values.tolist())],
        "x double, s int",
    )
    result_pdf = k_means(points_df, ["x"], col("s"), 3, settled=0).toPandas()
    centroids = result_pdf.groupby("cluster")["x"].mean().to_numpy()
    assert (
        np.abs(result_pdf["x"].to_numpy()[:, None] - centroids).argmin(axis=1)
        == result_pdf["cluster"]
    ).all()
