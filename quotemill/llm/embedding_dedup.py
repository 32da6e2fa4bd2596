"""Find near-duplicate embeddings with a cosine similarity self-join based on dual cover tree traversal.

1. Deduplicate identical vectors into weighted points.
2. Build the top of each label's tree in Spark, level by level, until every node fits in a task. Candidate node pairs
   are expanded at each level, and resolved early when their covering radii prove that all or none of their points match.
3. Build a cover tree for each remaining node and write it to a file. Tasks receive the file names of the unresolved
   pairs and traverse those trees, which avoids shuffling each vector once per candidate pair.

Fully linked node pairs add to their points' link counts and emit one edge per point, so a large cluster of
near-duplicates is never expanded into pairs. The result is exact. Pruning depends on the data: for vectors spread
uniformly over many dimensions, the cost is quadratic in the number of points per label.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from quotemill.llm import files
from quotemill.llm.batches import union_components
from quotemill.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree,
    chord_distance,
    find_linked_nodes,
)
from quotemill.llm.vectors import lists_to_matrix, is_finite_nonzero
from quotemill.operators.components import connected_components
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.operators.skew import lookup_join, salted_join
from quotemill.workspace import checkpoint, new_scratch_path, materialize_as_parquet

_MAX_CHILDREN = 16
# Each row adds ``links`` to the link count of ``point`` and puts it in the same component as ``other``.
_MATCHES_SCHEMA = "point bigint, links bigint, other bigint"


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, product: acc + product
    )


def _chord_distance(a: Column, b: Column) -> Column:
    """Return the chord distance between two structs with ``vector`` and ``norm`` fields."""
    return sqrt(
        greatest(
            2 - 2 * _dot(a["vector"], b["vector"]) / (a["norm"] * b["norm"]), lit(0.0)
        )
    )


def _deduplicate_points(df: DataFrame) -> DataFrame:
    """Return one row per ``digest``, with a unique ``point`` ID, its row count as ``weight`` and its root ``node``."""
    root_key = to_json(struct("label", size("embedding").alias("size")))
    deduplicated = df.groupBy("digest").agg(
        first(root_key).alias("node"),
        first("embedding").cast("array<double>").alias("vector"),
        count("*").alias("weight"),
        F.min("vec_id").alias("least_id"),
    )
    # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
    max_abs = array_max(transform("vector", lambda x: F.abs(x)))
    with_scale = with_column_no_pushdown(
        deduplicated, "unit", F.pow(2, least(floor(log2(max_abs)), lit(1023)))
    )
    columns = {
        "vector": transform("vector", lambda x: x / col("unit")),
        "point": monotonically_increasing_id(),
    }
    return materialize_as_parquet(
        with_scale.withColumns(columns).drop("unit"), "points"
    )


def _split_oversized_nodes(
    members: DataFrame, oversized: DataFrame, level: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each point in an ``oversized`` node to the nearest child centre, and return the points and child nodes."""
    vector_with_norm = struct(
        "vector", sqrt(_dot(col("vector"), col("vector"))).alias("norm")
    )
    members = lookup_join(members, oversized.select("node", "parts"), ["node"])
    sample_rank = row_number().over(
        Window.partitionBy("node").orderBy(xxhash64("point", lit(level)), "point")
    )
    sampled = (
        members.withColumn("draw", sample_rank)
        .filter(col("draw") <= _MAX_CHILDREN)
        .filter("draw <= parts")
    )
    centres = checkpoint(
        sampled.select(
            "node",
            concat_ws("/", "node", "draw").alias("child"),
            vector_with_norm.alias("centre"),
        )
    )
    candidates = centres.groupBy("node").agg(
        collect_list(struct("child", "centre")).alias("offers")
    )

    def score_candidate(candidate: Column) -> Column:
        # Break ties by hash so that numerically indistinguishable points are still split across children.
        distance = _chord_distance(col("place"), candidate["centre"]).alias("distance")
        return struct(
            distance,
            xxhash64("point", candidate["child"]),
            candidate["child"].alias("node"),
        )

    with_candidates = with_column_no_pushdown(
        salted_join(members, candidates, ["node"]), "place", vector_with_norm
    )
    nearest = with_column_no_pushdown(
        with_candidates, "nearest", array_min(transform("offers", score_candidate))
    )
    assigned = materialize_as_parquet(
        nearest.select("point", "weight", "vector", "nearest.node", "nearest.distance"),
        "points",
    )
    child_stats = assigned.groupBy("node").agg(
        count("*").alias("points"),
        F.sum("weight").alias("weight"),
        F.min("point").alias("point"),
        F.max("distance").alias("reach"),
    )
    return assigned.drop("distance"), child_stats.join(
        centres.toDF("parent", "node", "centre"), "node"
    )


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, threshold: float
) -> DataFrame:
    """Return the child pairs ``a``, ``b`` that may contain a match, flagged as ``linked`` if all their points match."""
    bounding_ball = struct("node", "weight", "point", "reach", "centre")
    join_sides = (
        children.select(col("parent").alias(side), bounding_ball.alias(f"{side}_ball"))
        for side in "ab"
    )
    child_pairs = (
        pairs.join(next(join_sides), "a")
        .join(next(join_sides), "b")
        .filter("a <> b OR a_ball.node <= b_ball.node")
    )
    a = col("a_ball")
    b = col("b_ball")
    max_distance = float(chord_distance(threshold))
    margin = a["reach"] + b["reach"] + TOLERANCE
    candidates = with_column_no_pushdown(
        child_pairs, "apart", _chord_distance(a["centre"], b["centre"])
    ).filter(col("apart") - margin <= max_distance)
    is_fully_linked = (col("apart") + margin <= max_distance).alias("linked")
    return checkpoint(
        candidates.select(
            a.dropFields("centre").alias("a"),
            b.dropFields("centre").alias("b"),
            is_fully_linked,
        )
    )


def _fully_linked_matches(linked_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the matches for fully linked node pairs: one row per point and two per pair."""
    symmetric_pairs = linked_pairs.select("a", "b").union(
        linked_pairs.filter("a.node <> b.node").select("b", "a")
    )
    link_counts = symmetric_pairs.groupBy("a.node", col("a.point").alias("other")).agg(
        F.sum("b.weight").alias("links")
    )
    point_matches = lookup_join(
        members.select("node", "point"), checkpoint(link_counts), ["node"]
    )
    return point_matches.select("point", "links", "other").union(
        symmetric_pairs.select("a.point", lit(0), "b.point")
    )


def _partition_points(
    points: DataFrame, threshold: float, node_points: int
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Partition points into task-sized nodes. Return the assignments, unresolved node pairs and matches found so far."""
    members = points.select("point", "weight", "vector", "node")
    nodes = checkpoint(members.groupBy("node").agg(count("*").alias("points")))
    pairs = nodes.selectExpr("node AS a", "node AS b")
    matches = []
    fits_in_task = col("points") <= node_points
    num_splits = ceil(1.5 * col("points") / node_points)
    leaf_members = members.limit(0)
    while not (oversized := nodes.filter(~fits_in_task)).isEmpty():
        leaf_members = leaf_members.unionByName(
            lookup_join(
                members,
                nodes.filter(fits_in_task).select("node"),
                ["node"],
                "left_semi",
            )
        )
        members, children = _split_oversized_nodes(
            members, oversized.withColumn("parts", num_splits), len(matches)
        )
        unchanged = nodes.filter(fits_in_task).withColumn("parent", col("node"))
        nodes = checkpoint(children.unionByName(unchanged, allowMissingColumns=True))
        # An unsplit root has no bounding ball and is only paired with itself.
        root_pairs = nodes.filter("centre IS NULL").selectExpr("node AS a", "node AS b")
        child_pairs = _expand_child_pairs(
            pairs, nodes.filter("centre IS NOT NULL"), threshold
        )
        matches.append(
            _fully_linked_matches(
                child_pairs.filter("linked"), leaf_members.unionByName(members)
            )
        )
        pairs = root_pairs.union(
            child_pairs.filter("NOT linked").select("a.node", "b.node")
        )
    return leaf_members.unionByName(members), pairs, matches


def _write_cover_trees(members: DataFrame, folder: str) -> DataFrame:
    """Build and write a cover tree for each ``node``, and return the node with its ``file`` name."""

    def write_tree(points: pa.Table) -> pa.Table:
        tree, order = build_tree(lists_to_matrix(points["vector"]))
        file_name = files.write_arrays(
            folder,
            points["point"].to_numpy()[order],
            points["weight"].to_numpy()[order],
            *tree,
        )
        return pa.table({"node": points["node"][:1], "file": [file_name]})

    return checkpoint(
        members.groupBy("node").applyInArrow(write_tree, "node string, file string")
    )


class _MatchAccumulator:
    """Accumulates link counts for the nodes of one cover tree during a traversal."""

    def __init__(
        self, points: np.ndarray, weights: np.ndarray, *tree_arrays: np.ndarray
    ):
        self.points = points
        self.tree = CoverTree(*tree_arrays)
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        self.weights = prefix_sums[self.tree.stop] - prefix_sums[self.tree.start]
        self.links = np.zeros_like(self.weights)

    def per_point(self, skipped: int = 0) -> np.ndarray:
        """Sum the link counts of the nodes containing each point, excluding each node's first ``skipped`` points."""
        deltas = np.zeros(len(self.points) + 1, np.int64)
        np.add.at(deltas, self.tree.start + skipped, self.links)
        np.subtract.at(deltas, self.tree.stop, self.links)
        return np.cumsum(deltas)[:-1]


def _match_trees(
    accumulators: list[_MatchAccumulator], threshold: float
) -> pa.RecordBatch:
    """Return the matches between two trees, or within a single tree."""
    left, right = accumulators[0], accumulators[-1]
    points = np.concatenate([acc.points for acc in accumulators])
    roots = np.arange(len(points))
    right_offset = len(points) - len(right.points)
    for a, b in find_linked_nodes(left.tree, right.tree, threshold):
        np.add.at(left.links, a, right.weights[b])
        np.add.at(right.links, b, left.weights[a] * ((left is not right) | (a != b)))
        union_components(roots, left.tree.start[a], right.tree.start[b] + right_offset)
    # All points in a linked node share a component, so union each point after the first with its predecessor.
    chained_indices = np.flatnonzero(
        np.concatenate([acc.per_point(skipped=1) for acc in accumulators])
    )
    union_components(roots, chained_indices - 1, chained_indices)
    link_counts = np.concatenate([acc.per_point() for acc in accumulators])
    return pa.record_batch(
        {"point": points, "links": link_counts, "other": points[roots]}
    ).filter(link_counts > 0)


def _match_tree_pairs(
    batches: Iterator[pa.RecordBatch], folder: str, threshold: float
) -> Iterator[pa.RecordBatch]:
    read_cached = lru_cache(3)(partial(files.read_arrays, folder))
    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        yield _match_trees(
            [
                _MatchAccumulator(*read_cached(name))
                for name in dict.fromkeys(pair.values())
            ],
            threshold,
        )


def _links(points: DataFrame, threshold: float, node_points: int) -> DataFrame:
    """Return all matches. Every point matches itself, which accounts for its exact duplicates."""
    members, pairs, partition_matches = _partition_points(
        points, threshold, node_points
    )
    trees = _write_cover_trees(
        members, folder := new_scratch_path(points.sparkSession, "trees")
    )
    file_pairs = (
        pairs.join(trees.toDF("a", "left"), "a")
        .join(trees.toDF("b", "right"), "b")
        .select("left", "right")
    )
    match_pairs = partial(_match_tree_pairs, folder=folder, threshold=threshold)
    tree_matches = files.repartition_file_pairs(
        checkpoint(file_pairs), "left", "right"
    ).mapInArrow(match_pairs, _MATCHES_SCHEMA)
    return checkpoint(reduce(DataFrame.union, partition_matches, tree_matches))


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, node_points: int = 8192
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row with its ``vec_id``, the number of other rows linked to it (``n_links``), the minimum
    ID in its connected component (``component_id``), and whether that ID is its own (``kept``). The threshold is inclusive.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different lengths are never linked. Duplicate rows are all returned and are linked to each other. A row
    with a null ID can still link other rows, but ``component_id`` is null if every ID in the component is null.
    Other columns are ignored, and empty input gives empty output. Each task compares two nodes of at most
    ``node_points`` vectors; this setting does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    is_valid = col("label").isNotNull() & is_finite_nonzero(col("embedding"))
    digest = when(
        is_valid, unhex(sha2(to_json(struct("label", "embedding")), 256))
    ).alias("digest")
    hashed = materialize_as_parquet(
        vectors.select(col("vec_id").cast("long"), "label", "embedding", digest),
        "vectors",
    )
    points = _deduplicate_points(hashed.filter("digest IS NOT NULL"))
    matches = _links(points, threshold, node_points)
    components = connected_components(matches.selectExpr("point AS a", "other AS b"))
    linked_points = checkpoint(
        points.select("point", "digest", "least_id")
        .join(
            matches.groupBy("point").agg((F.sum("links") - 1).alias("n_links")), "point"
        )
        .filter("n_links > 0")
        .join(
            components.selectExpr("vertex AS point", "label AS component"),
            "point",
            "left",
        )
        .withColumn("component", coalesce("component", "point"))
    )
    component_ids = checkpoint(
        linked_points.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    links_by_digest = lookup_join(linked_points, component_ids, ["component"]).select(
        "digest", "n_links", "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        hashed.select("vec_id", "digest"), links_by_digest, ["digest"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
