"""Approximate nearest neighbours of unit vectors using NN-Descent (Dong, Charikar and Li, WWW 2011).

Vectors are only compared within candidate groups of bounded size, identified by the ``circle`` column. The initial
groups are runs of vectors sorted by random-hyperplane LSH code. In later iterations, a group consists of one vector
with its current neighbours and reverse neighbours, since a neighbour's neighbour is likely to be a neighbour.
Comparisons per vector therefore grow only logarithmically with the number of vectors, and nothing is sampled,
collected or broadcast. Every similarity returned is the pair's exact dot product.
"""

import itertools
import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from quotemill.operators.ordering import with_rank
from quotemill.operators.skew import salted_join
from quotemill.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

_NUM_HYPERPLANES = 32
_ROWS_PER_TILE = 20_000


def _top_k_matches(
    matches: DataFrame, partition_key: str, tiebreaker: str, k: int
) -> DataFrame:
    by_similarity = Window.partitionBy(partition_key).orderBy(
        desc("similarity"), tiebreaker
    )
    return matches.withColumn("rank", row_number().over(by_similarity)).filter(
        col("rank") <= k
    )


def _compare_tile(tile: pa.Table, search_width: int) -> pa.Table:
    """Find each vector's top ``search_width`` matches per group that exceed its ``floor``, deduplicated by pair."""
    tile = tile.sort_by([("circle", "ascending"), ("id", "ascending")])
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    ids = tile["id"].combine_chunks().dictionary_encode()
    thresholds = tile["floor"].to_numpy()
    group_offsets = [
        0,
        *(np.flatnonzero(np.diff(tile["circle"].to_numpy())) + 1),
        len(tile),
    ]
    matches = []
    for start, stop in itertools.pairwise(group_offsets):
        # Round so that equal similarities tie regardless of floating-point summation order.
        scores = (vectors[start:stop] @ vectors[start:stop].T).round(10)
        np.fill_diagonal(scores, -np.inf)
        top_idx = np.argpartition(-scores, min(search_width, stop - start) - 1, axis=1)[
            :, :search_width
        ]
        rows, cols = np.nonzero(
            np.take_along_axis(scores, top_idx, 1) > thresholds[start:stop, None]
        )
        matches.append(
            (
                start + rows,
                start + top_idx[rows, cols],
                scores[rows, top_idx[rows, cols]],
            )
        )
    rows, neighbour_rows, scores = map(np.concatenate, zip(*matches))
    id_codes = ids.indices.to_numpy().astype(np.int64)
    _, unique_idx = np.unique(
        id_codes[rows] * len(ids.dictionary) + id_codes[neighbour_rows],
        return_index=True,
    )
    id_columns = (
        ids.dictionary.take(id_codes[side[unique_idx]])
        for side in (rows, neighbour_rows)
    )
    return pa.table(
        [*id_columns, scores[unique_idx]], ["id", "neighbour", "similarity"]
    )


def _find_matches(
    candidates: DataFrame, estimated_rows: int, search_width: int
) -> DataFrame:
    """Find matches within each candidate group, batching the groups into tiles based on ``estimated_rows``."""
    tile_id = pmod(xxhash64("circle"), lit(estimated_rows // _ROWS_PER_TILE + 1)).alias(
        "tile"
    )
    tiles = candidates.select(tile_id, "circle", "id", "vector", "floor").groupBy(
        "tile"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, search_width)

    return tiles.applyInArrow(compare, "id string, neighbour string, similarity double")


def _with_lsh_codes(
    batches: Iterator[pa.RecordBatch], tables: int
) -> Iterator[pa.RecordBatch]:
    """Yield each vector once per LSH ``table``, with a ``code`` holding one sign bit per hyperplane."""
    for batch in batches:
        matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        for table in range(tables):
            sign_bits = (
                matrix
                @ np.random.default_rng(table).normal(
                    size=(matrix.shape[1], _NUM_HYPERPLANES)
                )
                > 0
            )
            with_table = batch.append_column(
                "table", pa.array(np.full(len(batch), table))
            )
            yield with_table.append_column(
                "code", pa.array(sign_bits @ (1 << np.arange(_NUM_HYPERPLANES)))
            )


def _initial_candidates(vectors: DataFrame, tables: int, run_length: int) -> DataFrame:
    """Sort each LSH table by code and split it into evenly sized runs, regardless of how many codes collide."""
    schema = "id string, vector array<double>, table bigint, code bigint"
    hashed = checkpoint(
        vectors.mapInArrow(partial(_with_lsh_codes, tables=tables), schema)
    )
    run_index = expr(f"(rank - 1) * ceil(group_size / {run_length}) div group_size")
    group_id = run_index * tables + col("table")
    return with_rank(hashed, ["table"], ["code", "id"]).withColumns(
        {"circle": group_id, "floor": lit(-2.0)}
    )


def _refinement_candidates(
    vectors: DataFrame, graph: DataFrame, search_width: int
) -> DataFrame:
    """Build a candidate group around each vector with a ``fresh`` match; the others cannot yield new matches."""
    forward = graph.select(
        col("id").alias("hub"), col("neighbour").alias("id"), "fresh"
    )
    reverse = _top_k_matches(graph, "neighbour", "id", search_width).select(
        col("neighbour").alias("hub"), "id", "fresh"
    )
    groups = (
        forward.union(reverse)
        .groupBy("hub")
        .agg(collect_set("id").alias("ids"), F.max("fresh").alias("due"))
    )
    active_groups = groups.filter("due").withColumn(
        "circle", monotonically_increasing_id()
    )
    members = active_groups.select(
        "circle", explode(array_append("ids", col("hub"))).alias("id")
    )
    thresholds = graph.filter(col("rank") == search_width).select(
        "id", col("similarity").alias("floor")
    )
    return salted_join(
        checkpoint(members),
        vectors.join(thresholds, "id", "left").fillna({"floor": -2.0}),
        ["id"],
    )


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    search_width: int | None = None,
    tables: int = 4,
    run_length: int = 1024,
    settled: float = 0.02,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each row of ``id`` (string) and ``vector`` (unit length).

    The output columns are ``id``, ``neighbour``, ``similarity`` and ``rank``. If there are fewer than ``k`` other
    vectors, all are returned. Each vector is first compared within one run of up to ``run_length`` vectors in each
    of ``tables`` LSH tables. It keeps its top ``search_width`` matches during the search, by default about
    2 * log2(n) for n vectors. Increasing these parameters improves recall. ``settled`` is the convergence
    tolerance: the search stops once an iteration replaces at most that fraction of the result.
    """
    if run_length <= 2 * k:
        raise ValueError("A run must be longer than twice the count.")
    vectors = checkpoint(vectors.select("id", "vector"))
    num_vectors = vectors.count()
    search_width = max(k, search_width or 2 * num_vectors.bit_length())

    def build_graph(matches: DataFrame) -> DataFrame:
        deduplicated = matches.groupBy("id", "neighbour").agg(
            F.max("similarity").alias("similarity"), F.min("fresh")
        )
        return checkpoint(
            _top_k_matches(
                deduplicated.toDF(*matches.columns), "id", "neighbour", search_width
            )
        )

    def find_new_matches(candidates: DataFrame, rows_per_vector: int) -> DataFrame:
        return _find_matches(
            candidates, num_vectors * rows_per_vector, search_width
        ).withColumn("fresh", lit(True))

    graph = build_graph(
        find_new_matches(_initial_candidates(vectors, tables, run_length), tables)
    )
    # Skip refinement if all vectors fit in a single run, since every pair has already been compared.
    num_replaced = num_vectors * k if num_vectors > run_length else 0
    while num_replaced > settled * num_vectors * k:
        existing_matches = graph.drop("rank").withColumn("fresh", lit(False))
        graph = build_graph(
            existing_matches.union(
                find_new_matches(
                    _refinement_candidates(vectors, graph, search_width),
                    2 * search_width,
                )
            )
        )
        num_replaced = graph.filter(col("fresh") & (col("rank") <= k)).count()
        log.info("A pass replaced %d of %d neighbours.", num_replaced, num_vectors * k)
    return graph.filter(col("rank") <= k).drop("fresh")
