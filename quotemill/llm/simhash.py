"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and exact, tiled Hamming distance comparison.

Distinct fingerprints are packed into tiles that share a popcount. Pairs of tiles are compared with a vectorised XOR
and bit count in numpy. A pair is skipped if its popcounts differ by more than the radius, because it cannot contain
fingerprints within that Hamming distance.

This pruning alone is still quadratic in the corpus size. However, when the bits are split into blocks, fingerprints
within the radius match on all but at most ``radius`` blocks, so tiles are built within buckets (``cell``) keyed on
those blocks. Skewed buckets are split recursively on the remaining bits. Neither step drops a matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    element_at,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    xxhash64,
)

from quotemill.llm.batches import union_components
from quotemill.operators.components import connected_components
from quotemill.operators.skew import broadcast_if_small, lookup_join
from quotemill.workspace import checkpoint

SEED = 42
_SHINGLES_PER_STEP = 1 << 16
_TILES_PER_CELL = 8
# Split a bucket when it exceeds its target size by this factor.
_SKEW_FACTOR = 4


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the SimHash of a text: the bitwise majority of its shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size`` words
    forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_size, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        stop = min(start + _SHINGLES_PER_STEP, num_shingles)
        shingles = map(
            b" ".join,
            zip(*(words[start + offset : stop + offset] for offset in range(width))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", stop - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def fingerprint_column(text: Column, shingle_size: int) -> Column:
    """Apply :func:`fingerprint` to a column, returning a signed 64-bit integer. Null is treated as empty text."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(value.as_py() or b"", shingle_size) for value in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def _block_masks(radius: int, num_blocks: int, fixed_mask: int = 0) -> list[int]:
    """Return signed masks such that fingerprints within the radius that match on ``fixed_mask`` match on at least one."""
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    choices = combinations(
        (sum(free_bits[block::num_blocks]) for block in range(num_blocks)),
        num_blocks - radius,
    )
    return [(fixed_mask + sum(chosen) + 2**63) % 2**64 - 2**63 for chosen in choices]


def choose_block_count(num_buckets: int, radius: int) -> int:
    """Return the smallest block count whose matching blocks have enough bits to address ``num_buckets`` buckets."""
    return next(
        blocks
        for blocks in range(radius + 1, 65)
        if num_buckets <= 1 << 64 // blocks * (blocks - radius)
    )


def _build_tiles(
    distinct_df: DataFrame, radius: int, num_blocks: int | None, tile_size: int
) -> DataFrame:
    """Split each bucket (``cell``) into tiles, using the same number of ``parts`` for every popcount (``ones``)."""
    bucket_size = tile_size * _TILES_PER_CELL
    count = distinct_df.count()
    pending_df, masks, tile_dfs = (
        distinct_df.withColumn("mask", lit(0).cast("long")),
        {0},
        [],
    )
    num_blocks = num_blocks or choose_block_count(count // bucket_size + 1, radius)
    while masks:
        mask_map = create_map(
            *(
                lit(x)
                for mask in masks
                for x in (mask, _block_masks(radius, num_blocks, mask))
            )
        )
        child_mask = explode(
            element_at(mask_map.cast("map<bigint, array<bigint>>"), col("mask"))
        )
        bucket = pmod(
            xxhash64(col("bits").bitwiseAND(col("finer"))),
            lit(count // bucket_size + 1),
        )
        key_cols = {
            "ones": bit_count("bits"),
            "cell": xxhash64(lit(len(tile_dfs)), "mask", "finer", bucket),
        }
        keyed_df = pending_df.withColumn("finer", child_mask).withColumns(key_cols)
        stats = (
            keyed_df.groupBy("cell", "finer", "ones").count().groupBy("cell", "finer")
        )
        stats = stats.agg(
            F.sum("count").alias("rows"),
            ceil(F.max("count") / tile_size).alias("parts"),
        )
        should_split = (col("rows") > _SKEW_FACTOR * bucket_size) & (
            64 - bit_count("finer") > radius
        )
        large_df = checkpoint(
            stats.withColumn("crowded", should_split).filter("crowded OR parts > 1")
        )
        sized_df = lookup_join(
            keyed_df, large_df.select("cell", "parts", "crowded"), ["cell"], "left"
        ).fillna(1, ["parts"])
        part = pmod(xxhash64("bits"), "parts").alias("part")
        tile_groups = sized_df.filter("crowded IS NOT TRUE").groupBy(
            "cell", "ones", "parts", part
        )
        tile_dfs.append(tile_groups.agg(collect_list("bits").alias("tile")))
        # Safe to collect: the number of masks per level is bounded by the radius and block count, not by the data.
        skewed_counts = dict(
            large_df.filter("crowded").groupBy("finer").agg(F.sum("rows")).collect()
        )
        masks, count, num_blocks = (
            set(skewed_counts),
            max(skewed_counts.values(), default=0),
            radius + 1,
        )
        pending_df = (
            checkpoint(sized_df.filter("crowded").selectExpr("bits", "finer AS mask"))
            if masks
            else pending_df
        )
    return checkpoint(reduce(DataFrame.union, tile_dfs))


def _candidate_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return tile pairs that may contain a match. Both part ids are in the join key to spread a bucket across tasks."""
    all_parts = explode(sequence(lit(0), col("parts") - 1))
    left = tiles_df.select(
        "cell",
        "ones",
        col("part").alias("a"),
        all_parts.alias("b"),
        col("tile").alias("left"),
    )
    left = left.withColumn("more", explode(sequence(lit(0), lit(radius)))).filter(
        "more > 0 OR a <= b"
    )
    right = tiles_df.select(
        "cell",
        "ones",
        all_parts.alias("a"),
        col("part").alias("b"),
        col("tile").alias("right"),
    )
    return left.withColumn("ones", col("ones") + col("more")).join(
        right.hint("merge"), ["cell", "ones", "a", "b"]
    )


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each vertex to the smallest vertex in its component, preserving connectivity."""
    vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(vertices))
    union_components(roots, *np.split(endpoints, 2))
    is_non_root = roots != np.arange(len(vertices))
    return vertices[is_non_root], vertices[roots[is_non_root]]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left, right in zip(batch["left"], batch["right"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            left_idx, right_idx = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            is_distinct = left[left_idx] != right[right_idx]
            if is_distinct.any():
                edges.append(
                    _to_star_edges(
                        left[left_idx[is_distinct]], right[right_idx[is_distinct]]
                    )
                )
        if edges:
            yield pa.record_batch(
                list(_to_star_edges(*map(np.concatenate, zip(*edges)))), ["a", "b"]
            )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    radius: int,
    num_blocks: int | None = None,
    tile_size: int = 512,
) -> DataFrame:
    """Return edges (``a``, ``b``) over ``bits`` with the same connected components as all pairs within ``radius``.

    A higher ``num_blocks`` creates more hash tables with smaller buckets. The default keeps each bucket to a few
    tiles: at radius 3, that is four blocks for up to 268 million distinct fingerprints and five for up to 68 billion.
    Neither ``num_blocks`` nor ``tile_size`` affects the resulting components.
    """
    tiles_df = _build_tiles(
        checkpoint(fingerprints_df.select("bits").distinct()),
        radius,
        num_blocks,
        tile_size,
    )
    pairs_df = _candidate_tile_pairs(tiles_df, radius).select("left", "right")
    return pairs_df.mapInArrow(
        partial(_compare_tiles, radius=radius), "a bigint, b bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 3,
    radius: int = 3,
    num_blocks: int | None = None,
    tile_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Matching is transitive. Null, empty and blank texts all have fingerprint zero and are matched like any other
    text. Duplicate rows are preserved. A row with a null id can connect other rows but cannot supply the component
    id, so a component containing only such rows has a null id. Long texts are hashed in full, only ``doc_id`` and
    ``text`` are read, and empty input gives empty output.
    """
    hashed_df = checkpoint(
        documents.select(
            "doc_id", fingerprint_column(col("text"), shingle_size).alias("bits")
        )
    )
    labels_df = connected_components(
        find_near_duplicate_edges(hashed_df, radius, num_blocks, tile_size)
    )
    labelled_df = lookup_join(
        hashed_df, labels_df.withColumnRenamed("vertex", "bits"), ["bits"], "left"
    )
    labelled_df = labelled_df.withColumn("label", coalesce("label", "bits"))
    groups_df = (
        labelled_df.groupBy("label")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return lookup_join(
        labelled_df, checkpoint(groups_df.drop("rows")), ["label"], "left"
    ).select(
        "doc_id",
        lpad(lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        coalesce("least", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows that share an id are treated as one document and deduplicated by text. Rows with a null id cannot be
    identified individually, so only their exact duplicates are removed.
    """
    groups_df = near_duplicate_groups(documents, shingle_size, radius)
    keep_flags_df = groups_df.groupBy("doc_id").agg(
        coalesce(bool_or(col("doc_id") == col("component_id")), lit(True)).alias(
            "stays"
        ),
        F.count("*").alias("rows"),
    )
    flagged_ids_df = checkpoint(keep_flags_df.filter("NOT stays OR rows > 1"))

    def join_on_ids(ids_df: DataFrame, how: str) -> DataFrame:
        ids_df = broadcast_if_small(ids_df.select(col("doc_id").alias("id")))
        return documents.join(ids_df, documents["doc_id"].eqNullSafe(ids_df["id"]), how)

    duplicate_ids_df = flagged_ids_df.filter("stays")
    if duplicate_ids_df.isEmpty():
        return join_on_ids(flagged_ids_df, "left_anti")
    return join_on_ids(flagged_ids_df, "left_anti").union(
        join_on_ids(duplicate_ids_df, "left_semi").dropDuplicates(["doc_id", "text"])
    )
