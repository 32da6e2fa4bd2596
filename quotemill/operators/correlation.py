"""Pairwise Pearson correlations between series in the same group, computed as matrix products.

Each group is split into blocks, and each block pair is compared once. Block pairs are packed into tiles of bounded
size, so one Python call handles hundreds of small groups, and a series is shuffled once per tile regardless of how
many of its groups the tile contains. Pairs are only materialised as rows after passing the caller's filters.

``members`` has distinct rows of ``group`` and ``item`` (string). ``series`` has one row per ``item`` with
``times``, an array of distinct integers, and ``values``, an array of doubles of the same length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quotemill.operators.skew import salted_join
from quotemill.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SIZE = 512
ROWS_PER_TILE = 2048


def _group_into_tiles(
    members: DataFrame, series: DataFrame, block_size: int
) -> GroupedData:
    """Assign tiles using the narrow ``members`` rows, then join the series last so they are shuffled only once."""
    block_counts = (
        members.groupBy("group")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    assignments = checkpoint(
        salted_join(members, block_counts, ["group"], "left")
        .withColumn("block", pmod(xxhash64("item"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .selectExpr(
            "item",
            "`group`",
            "least(block, partner) AS first",
            "greatest(block, partner) AS second",
            "block",
        )
    )
    tile_id = pmod(
        xxhash64("group", "first", "second"),
        lit(assignments.count() // ROWS_PER_TILE + 1),
    )
    assignment = struct("group", "first", "second", "block")
    tile_items = assignments.groupBy(tile_id.alias("tile"), "item").agg(
        collect_list(assignment).alias("seats")
    )
    return salted_join(checkpoint(tile_items), series, ["item"]).groupBy("tile")


def _tile_to_matrix(tile: pa.Table) -> np.ndarray:
    """Pivot a tile into a matrix with one row per series and one column per distinct time, with NaN where missing."""
    times, values = (tile[name].combine_chunks() for name in ("times", "values"))
    unique_times, col_idx = np.unique(times.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((len(tile), len(unique_times)), np.nan)
    matrix[pc.list_parent_indices(times).to_numpy(), col_idx] = (
        values.flatten().to_numpy()
    )
    return matrix


def _centred_correlation(left: np.ndarray, right: np.ndarray) -> float:
    both_present = ~(np.isnan(left) | np.isnan(right))
    x, y = left[both_present], right[both_present]
    return np.nan if np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]


def _correlate_pairs(
    matrix: np.ndarray, eligible: np.ndarray | bool, min_overlap: int
) -> tuple[np.ndarray, ...]:
    """Return both row indices, the overlap and the correlation (or NaN) for eligible pairs meeting ``min_overlap``."""
    present = (~np.isnan(matrix)).astype(float)
    values = np.nan_to_num(matrix)
    overlap = present @ present.T
    pair_mask = np.triu(overlap >= min_overlap, 1) & eligible
    left, right = np.nonzero(pair_mask)

    # Entry (i, j) sums series i over the times that it shares with series j.
    sums = values @ present.T
    squares = values**2 @ present.T
    with np.errstate(all="ignore"):
        scatter = squares - sums**2 / overlap
        correlation = (
            (values @ values.T - sums * sums.T / overlap) / np.sqrt(scatter * scatter.T)
        )[left, right]
    # The subtraction above suffers catastrophic cancellation for near-constant series, so recompute those pairs.
    is_unstable = (scatter <= 1e-6 * squares) & (squares > 0)
    for pair in np.flatnonzero((is_unstable | is_unstable.T)[left, right]):
        correlation[pair] = _centred_correlation(
            matrix[left[pair]], matrix[right[pair]]
        )
    return (
        left,
        right,
        overlap[left, right].astype(np.int64),
        np.clip(correlation, -1, 1),
    )


def _correlate_block_pairs(
    tile: pa.Table, min_overlap: int
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield each block pair's ascending row indices in the tile and the result of :func:`_correlate_pairs` on them."""
    matrix = _tile_to_matrix(tile)
    assignment_lists = tile["seats"].combine_chunks()
    assignments = assignment_lists.flatten()
    group = assignments.field("group").dictionary_encode().indices.to_numpy()
    first, second, block = (
        assignments.field(name).to_numpy() for name in ("first", "second", "block")
    )
    order = np.lexsort((second, first, group))
    rows = pc.list_parent_indices(assignment_lists).to_numpy()[order]
    keys = np.stack([group, first, second])[:, order]
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1), len(rows)]
    ):
        blocks = block[order[start:stop]]
        eligible = (
            True if keys[1, start] == keys[2, start] else blocks[:, None] != blocks
        )
        yield rows[start:stop], _correlate_pairs(
            matrix[rows[start:stop]], eligible, min_overlap
        )


def pair_correlations(
    members: DataFrame,
    series: DataFrame,
    min_overlap: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Correlate each pair of items within a group that has at least ``min_overlap`` times in common.

    ``item_a`` sorts before ``item_b``. ``correlation`` is null if either series is constant over the overlap.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("item")
        results = (
            (rows[left], rows[right], *rest)
            for rows, (left, right, *rest) in _correlate_block_pairs(tile, min_overlap)
        )
        left, right, overlap, correlation = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "item_a": tile["item"].take(left),
                "item_b": tile["item"].take(right),
                "overlap": overlap,
                "correlation": pa.array(correlation, from_pandas=True),
            }
        )

    schema = "item_a string, item_b string, overlap bigint, correlation double"
    return _group_into_tiles(members, series, block_size).applyInArrow(
        correlate_tile, schema
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    visited = ~adjacency.any(axis=1)
    for start in np.flatnonzero(~visited):
        frontier = [] if visited[start] else [start]
        while len(frontier):
            labels[frontier], visited[frontier] = start, True
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
    return labels


def correlation_edges(
    members: DataFrame,
    series: DataFrame,
    min_overlap: int,
    threshold: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs correlated at ``threshold`` or above.

    Each block pair emits fewer edges than it has items, regardless of how many of its pairs qualify.
    """

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("item")
        edges = []
        for rows, (left, right, _, correlation) in _correlate_block_pairs(
            tile, min_overlap
        ):
            adjacency = np.zeros((len(rows), len(rows)), dtype=bool)
            adjacency[left, right] = correlation >= threshold
            roots = _label_components(adjacency | adjacency.T)
            non_roots = np.flatnonzero(roots != np.arange(len(rows)))
            edges.append((rows[roots[non_roots]], rows[non_roots]))
        return pa.table(
            [tile["item"].take(np.concatenate(endpoints)) for endpoints in zip(*edges)],
            ["a", "b"],
        )

    return _group_into_tiles(members, series, block_size).applyInArrow(
        build_tile_edges, "a string, b string"
    )
