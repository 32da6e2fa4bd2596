"""Maximum inner product search with multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Vectors are encoded as binary codes using rotations learnt by iterative quantisation (Gong and Lazebnik, CVPR 2011).
Each code is split into m substrings, with one hash table per substring. By the pigeonhole principle, probing every
table within t bits of the query's substring retrieves every code within m(t + 1) - 1 bits of the query's code.
Candidates within the Hamming radius are reranked by exact inner product.

Spark shuffles the vectors once, into shards that are stored as files. Each task loads one shard, searches it with
successive blocks of queries and emits only the top k per query. The radius adapts to each query: a vector that
outscores the shard's quota of the current top k lies within a known angle of the query, and the Hamming distance at
that angle is approximately binomial. The radius is the mean of that distribution plus a margin.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    pmod,
    row_number,
    size,
    xxhash64,
)

from quotemill.llm import files
from quotemill.llm.batches import ragged_range
from quotemill.llm.vectors import lists_to_matrix
from quotemill.operators.skew import lookup_join
from quotemill.workspace import checkpoint, new_scratch_path

# Sized so that a full shard has about four vectors per hash bucket.
SUBSTRING_BITS = 13
SUBSTRINGS = 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Always score this many of a shard's largest-norm vectors, so that a few outliers don't widen every search radius.
_NUM_LARGEST_NORMS = 128


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotations(
    sample: np.ndarray, iterations: int = 20, seed: int = 0
) -> np.ndarray:
    """Learn rotations that minimise the sample's quantisation error, as a (dimensions, ``CODE_BITS``) matrix."""
    rng = np.random.default_rng(seed)
    unit_vectors = _normalise_vectors(sample)
    dimensions, rotations = sample.shape[1], []
    for start in range(0, CODE_BITS, dimensions):
        rotation = np.linalg.qr(
            rng.normal(size=(dimensions, min(dimensions, CODE_BITS - start)))
        )[0]
        # Regularise towards the random initialisation, so rotations stay distinct where the sample is uninformative.
        regulariser = rotation * dimensions
        for _ in range(iterations):
            u, _, vt = np.linalg.svd(
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + regulariser,
                full_matrices=False,
            )
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Encode each vector as a binary code, split into ``SUBSTRINGS`` integer substrings."""
    bits = (_normalise_vectors(vectors) @ rotations > 0).reshape(
        len(vectors), SUBSTRINGS, SUBSTRING_BITS
    )
    return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype(np.uint16)


class SubstringTables:
    """One hash table per substring, bucketing a shard's rows by the value of that substring."""

    def __init__(self, codes: np.ndarray):
        self._bases = np.arange(SUBSTRINGS)[:, None] << SUBSTRING_BITS
        keys = (codes.T + self._bases).ravel()
        bucket_sizes = np.bincount(keys, minlength=SUBSTRINGS << SUBSTRING_BITS)
        # Probing reads these arrays in random order, so use compact dtypes for cache efficiency.
        self._rows = (np.argsort(keys, kind="stable") % len(codes)).astype(
            np.min_scalar_type(len(codes))
        )
        self._buckets = np.column_stack(
            [np.cumsum(bucket_sizes) - bucket_sizes, bucket_sizes]
        ).astype(np.int32)
        self._words = np.ascontiguousarray(
            np.ascontiguousarray(codes).view(np.uint64).T
        )
        flip_masks = np.arange(1 << SUBSTRING_BITS)
        self._flips = [
            flip_masks[np.bitwise_count(flip_masks) == num_bits]
            for num_bits in range(SUBSTRING_BITS + 1)
        ]

    def rings(
        self, code: np.ndarray, radius: Callable[[], float] = lambda: CODE_BITS
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Probe at increasing radii, yielding the fully covered radius, the new rows and their Hamming distances.

        Each table probed at the next level extends coverage by one bit, so the last probe stops exactly at ``radius``.
        """
        seen = np.zeros(self._words.shape[1], bool)
        covered_radius = -1
        keys = code[:, None] + self._bases
        query_words = np.ascontiguousarray(code).view(np.uint64)
        for flip_masks in self._flips:
            if (num_tables := min(SUBSTRINGS, int(radius()) - covered_radius)) <= 0:
                return
            buckets = (keys[:num_tables] ^ flip_masks).ravel()
            prev_seen = seen.copy()
            covered_radius = covered_radius + num_tables
            seen[
                self._rows.take(
                    ragged_range(*self._buckets.take(buckets, axis=0).T)
                ).astype(np.intp)
            ] = True
            rows = np.flatnonzero(seen ^ prev_seen)
            yield covered_radius, rows, sum(
                np.bitwise_count(shard_words.take(rows) ^ word)
                for shard_words, word in zip(self._words, query_words)
            )


def _hamming_radius(cosine: float, margin: float) -> float:
    """Estimate the Hamming radius for a minimum cosine similarity, allowing ``margin`` standard deviations."""
    if not cosine > 0:
        return CODE_BITS
    flip_prob = np.arccos(min(cosine, 1.0)) / np.pi
    return (
        CODE_BITS * flip_prob
        + margin * np.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
        + 1
    )


def _top_k_per_shard(k: int, num_shards: int, margin: float) -> int:
    """Return a shard's quota of the top k: the expected count plus ``margin`` standard deviations plus 1, at most k."""
    return min(
        k,
        1
        + math.ceil(
            k / num_shards + margin * math.sqrt(k / num_shards * (1 - 1 / num_shards))
        ),
    )


class _Shard:
    """Vectors of one dimension, sorted by descending norm, with their own rotations and hash tables."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotations: np.ndarray,
        codes: np.ndarray,
    ):
        self._ids = ids
        self._vectors = vectors
        self._rotations = rotations
        self._tables = SubstringTables(codes)
        self._length = np.linalg.norm(vectors[_NUM_LARGEST_NORMS:][:1])

    def _nearest(
        self,
        query_id: int,
        query: np.ndarray,
        code: np.ndarray,
        k: int,
        shard_k: int,
        margin: float,
    ) -> tuple:
        top_ids, scores, radius = self._ids[:0], np.zeros(0), CODE_BITS
        score_bound = np.linalg.norm(query) * self._length

        def update_top_k(rows: np.ndarray) -> None:
            nonlocal top_ids, scores, radius
            rows = rows[self._ids[rows] != query_id]
            inner_products = np.einsum(
                "ij,j->i", self._vectors.take(rows, axis=0), query
            )
            top_ids, scores = np.append(top_ids, self._ids[rows]), np.append(
                scores, inner_products
            )
            if len(top_ids) >= k:
                candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                top_indices = candidates[
                    np.lexsort((top_ids[candidates], -scores[candidates]))[:k]
                ]
                top_ids, scores = top_ids[top_indices], scores[top_indices]
                radius = _hamming_radius(
                    scores[shard_k - 1] / score_bound if score_bound else 0, margin
                )

        update_top_k(np.arange(min(_NUM_LARGEST_NORMS, len(self._ids))))
        if len(self._ids) > _NUM_LARGEST_NORMS:
            for _, rows, distances in self._tables.rings(code, lambda: radius):
                update_top_k(
                    rows[(distances <= int(radius)) & (rows >= _NUM_LARGEST_NORMS)]
                )
        return np.full(len(top_ids), query_id), top_ids, scores

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, shard_k: int, margin: float
    ) -> pa.RecordBatch:
        codes = encode(queries, self._rotations)
        results = (
            self._nearest(*query, k, shard_k, margin)
            for query in zip(ids, queries, codes)
        )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], index: str, asked: str, k: int, margin: float
) -> Iterator[pa.RecordBatch]:
    file_pairs = (pair for batch in batches for pair in batch.to_pylist())
    for (shard_file, num_shards), shard_pairs in groupby(
        file_pairs, lambda pair: (pair["file"], pair["parts"])
    ):
        shard = _Shard(*files.read_arrays(index, shard_file))
        for pair in shard_pairs:
            yield shard.search(
                *files.read_arrays(asked, pair["block"]),
                k,
                _top_k_per_shard(k, num_shards, margin),
                margin,
            )


def _build_shard_arrays(
    ids: np.ndarray, vectors: np.ndarray, sample_rows: int
) -> tuple[np.ndarray, ...]:
    rotations = learn_rotations(vectors[:: -(-len(vectors) // sample_rows)])
    norm_order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    return (
        ids[norm_order],
        vectors[norm_order],
        rotations,
        encode(vectors[norm_order], rotations),
    )


def _write_partitions(
    vectors: DataFrame,
    folder: str,
    partition_rows: int,
    build_arrays: Callable[..., tuple],
) -> None:
    """Hash-partition the valid vectors of each dimension into files of about ``partition_rows`` rows.

    ``build_arrays`` converts a partition's ids and vectors into the arrays to write.
    """

    def write_partition(table: pa.Table) -> pa.Table:
        # Null components are read as NaN.
        ids = table["vec_id"].to_numpy()
        matrix = lists_to_matrix(table["embedding"]).astype(float)
        valid_rows = np.flatnonzero(
            np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        )
        if len(np.unique(ids[valid_rows])) < len(valid_rows):
            valid_rows = valid_rows[np.lexsort(matrix[valid_rows].T[::-1])]
        unique_rows = valid_rows[np.unique(ids[valid_rows], return_index=True)[1]]
        file_names = (
            [
                files.write_arrays(
                    folder, *build_arrays(ids[unique_rows], matrix[unique_rows])
                )
            ]
            if len(unique_rows)
            else []
        )
        return table.select(["size", "parts"])[: len(file_names)].append_column(
            "file", pa.array(file_names, pa.string())
        )

    sized_df = vectors.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("size")
    )
    sized_df = sized_df.filter("vec_id IS NOT NULL AND size > 0")
    partition_counts_df = checkpoint(
        sized_df.groupBy("size").agg(ceil(count("*") / partition_rows).alias("parts"))
    )
    partitioned_df = lookup_join(sized_df, partition_counts_df, ["size"]).withColumn(
        "part", pmod(xxhash64("vec_id"), "parts")
    )
    # Deduplicate after the single shuffle, so that heavily duplicated rows are never all held in memory.
    grouped = (
        partitioned_df.repartition("size", "part").distinct().groupBy("size", "part")
    )
    files.commit_manifest(
        grouped.applyInArrow(write_partition, "size int, parts bigint, file string"),
        folder,
    )


@dataclass(frozen=True)
class MultiIndex:
    """A sharded index written to ``folder`` by :func:`build_index`. It can be reused across Spark sessions."""

    folder: str

    def search(
        self, queries: DataFrame, k: int, margin: float = 2.0, block_rows: int = 512
    ) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

        A query is compared only with vectors of the same dimension and never matches its own id. It gets fewer than
        ``k`` results only if there are no more vectors. Ties go to the smaller id. Queries are validated with the
        same rules as indexed vectors. A ``margin`` of 2 standard deviations misses about one in forty borderline
        neighbours.
        """
        spark = queries.sparkSession
        query_folder = new_scratch_path(queries.sparkSession, "queries")
        _write_partitions(queries, query_folder, block_rows, lambda *arrays: arrays)
        blocks_df = files.read_manifest(spark, query_folder).select(
            "size", col("file").alias("block")
        )
        # Only the file names are joined and shuffled, not the vectors.
        file_pairs_df = checkpoint(
            lookup_join(files.read_manifest(spark, self.folder), blocks_df, ["size"])
        )
        search_fn = partial(
            _search_shards, index=self.folder, asked=query_folder, k=k, margin=margin
        )
        candidates_df = files.repartition_file_pairs(
            file_pairs_df, "file", "block"
        ).mapInArrow(search_fn, _RESULT_SCHEMA)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def build_index(
    vectors: DataFrame,
    folder: str | None = None,
    shard_rows: int = 32_768,
    sample_rows: int = 4096,
) -> MultiIndex:
    """Build an index over ``vec_id`` and ``embedding`` in a new ``folder``, by default under the shared scratch folder.

    Vectors of each dimension are sharded separately, and each shard learns its rotations from at most
    ``sample_rows`` rows. Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a
    null or non-finite component. Vectors with the same id and dimension are deduplicated, keeping the
    lexicographically smallest. Other columns are not read.
    """
    folder = folder or new_scratch_path(vectors.sparkSession, "index")
    _write_partitions(
        vectors,
        folder,
        shard_rows,
        partial(_build_shard_arrays, sample_rows=sample_rows),
    )
    return MultiIndex(folder)
