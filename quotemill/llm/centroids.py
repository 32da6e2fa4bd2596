"""Exact k-means with ns-bounds (Newling and Fleuret, ICML 2016), using integer arithmetic.

Each vector caches its distance to every centroid and the round in which that distance was last computed. Centroids
from all rounds are retained, so a cached bound is relaxed by the norm of the centroid's net displacement since
then. That never exceeds the sum of its per-round moves, and is much smaller for a centroid that oscillates. Distances
are recomputed only when their bounds cannot prune a centroid, so the result is identical to Lloyd's algorithm.

Vectors and bounds are stored as a table of packed records in the shared directory, which each round reads and rewrites
once, without a shuffle. Each task appends its per-cluster partial sums to that table, and only those are aggregated.
The sums are integers and are committed with the task's records, so the result is independent of partitioning and
task retries.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    floor,
    lit,
    posexplode,
    raise_error,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.vectors import matrix_to_lists, lists_to_matrix, is_finite
from quotemill.workspace import create_local_dataframe, materialize_as_parquet

# Each row holds either a vector's packed record or one task's partial sums for a cluster.
_STATE_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "record": pa.binary(),
        "cluster": pa.int32(),
        "sums": pa.list_(pa.int64()),
    }
)
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_UNKNOWN_DISTANCE = np.iinfo(np.int64).max
# Exceeds the rounding error of the square root of any 64-bit integer.
_TOLERANCE = 1e-4


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = vectors - others
    return np.einsum("...i,...i->...", differences, differences)


def centroid_displacements(history: np.ndarray) -> np.ndarray:
    """Return the distance from each centroid's position in every round to its current position."""
    return np.sqrt(_squared_distances(history, history[-1])) + _TOLERANCE


def reassign(
    vectors: np.ndarray,
    clusters: np.ndarray,
    bounds: np.ndarray,
    evaluated_round: np.ndarray,
    history: np.ndarray,
) -> np.ndarray:
    """Assign each vector to the nearest of the latest centroids in ``history``, breaking ties by lowest index.

    For each vector and centroid, ``bounds`` holds the floor of their distance as of ``evaluated_round``. Both arrays
    are updated in place wherever a distance is recomputed. Zero bounds in the first round prune nothing.
    """
    centroids = history[-1]
    assigned_idx = (np.arange(len(vectors)), clusters)
    drift = centroid_displacements(history)[evaluated_round, np.arange(len(centroids))]
    lower = bounds - drift
    upper = bounds[assigned_idx] + 1 + drift[assigned_idx]
    lower[assigned_idx] = np.inf
    sq_distances = np.full(bounds.shape, _UNKNOWN_DISTANCE)
    unpruned = np.flatnonzero(lower.min(axis=1) <= upper)
    sq_distances[unpruned, clusters[unpruned]] = exact_sq = _squared_distances(
        vectors[unpruned], centroids[clusters[unpruned]]
    )
    upper[unpruned] = np.sqrt(exact_sq)
    for cluster_id, centroid in enumerate(centroids):
        rows = np.flatnonzero(lower[:, cluster_id] <= upper)
        sq_distances[rows, cluster_id] = _squared_distances(vectors[rows], centroid)
    computed = sq_distances != _UNKNOWN_DISTANCE
    bounds[computed], evaluated_round[computed] = (
        np.sqrt(sq_distances[computed]),
        len(history) - 1,
    )
    return np.where(
        computed[assigned_idx], sq_distances.argmin(axis=1), clusters
    ).astype(np.int32)


def _record_dtype(history: np.ndarray, rounds: int) -> np.dtype:
    """Return the structured dtype of one vector's state. The square root of a 64-bit integer fits in 32 bits."""
    _, clusters, dimensions = history.shape
    bound_fields = [
        ("bounds", "<u4", (clusters,)),
        ("evaluated", np.min_scalar_type(rounds), (clusters,)),
    ]
    return np.dtype(
        [("vector", "<i4", (dimensions,)), ("cluster", "<i4"), *bound_fields]
    )


def _unpack_records(batch: pa.RecordBatch, record_dtype: np.dtype) -> np.ndarray:
    """Deserialise the batch's records, or initialise them with zero bounds if the batch has none yet."""
    if "record" in batch.column_names:
        packed = batch["record"].cast(pa.binary(record_dtype.itemsize))
        return np.frombuffer(
            packed.buffers()[1],
            record_dtype,
            len(packed),
            packed.offset * record_dtype.itemsize,
        ).copy()
    records = np.zeros(len(batch), record_dtype)
    records["vector"] = lists_to_matrix(batch["vector"])
    return records


def _reassign_batches(
    batches: Iterator[pa.RecordBatch], history: np.ndarray, rounds: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in filter(len, batches):
        records = _unpack_records(batch, _record_dtype(history, rounds))
        records["cluster"] = reassign(
            *(records[name] for name in records.dtype.names), history
        )
        yield batch["vec_id"], records


def _run_assignment_round(
    batches: Iterator[pa.RecordBatch], history: np.ndarray, rounds: int
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's updated ``record``, then the task's per-cluster ``sums`` with the vector count appended."""
    sums = np.zeros((history.shape[1], history.shape[2] + 1), np.int64)
    for ids, records in _reassign_batches(batches, history, rounds):
        order = np.argsort(records["cluster"])
        clusters, starts, counts = np.unique(
            records["cluster"][order], return_index=True, return_counts=True
        )
        sums[clusters] += np.column_stack(
            [np.add.reduceat(records["vector"][order], starts, dtype=np.int64), counts]
        )
        packed = pa.Array.from_buffers(
            pa.binary(records.itemsize),
            len(ids),
            [None, pa.py_buffer(records.tobytes())],
        )
        yield pa.record_batch(
            [ids, packed, *[pa.nulls(len(ids))] * 2], _STATE_SCHEMA.names
        ).cast(_STATE_SCHEMA)
    non_empty = np.flatnonzero(sums[:, -1])
    yield pa.record_batch(
        [*[pa.nulls(len(non_empty))] * 2, non_empty, matrix_to_lists(sums[non_empty])],
        _STATE_SCHEMA.names,
    ).cast(_STATE_SCHEMA)


def _emit_final_assignments(
    batches: Iterator[pa.RecordBatch], history: np.ndarray, rounds: int
) -> Iterator[pa.RecordBatch]:
    for ids, records in _reassign_batches(batches, history, rounds):
        clusters = records["cluster"].copy()
        distances = _squared_distances(records["vector"], history[-1][clusters])
        yield pa.record_batch(
            {"vec_id": ids, "cluster": clusters, "distance": distances}
        )


def _quantise_vectors(vectors: DataFrame, dimensions: int, scale: float) -> DataFrame:
    limit = math.isqrt(_UNKNOWN_DISTANCE // dimensions) // 2 - 1
    overflow_error = raise_error(
        lit(f"Components beyond {limit / scale:g} need a smaller scale.")
    )
    embedding = col("embedding").cast("array<double>")
    quantised = transform(
        embedding,
        lambda x: when(F.abs(x * scale) <= limit, floor(x * scale)).otherwise(
            overflow_error
        ),
    )
    valid_df = vectors.where((size(embedding) == dimensions) & is_finite(embedding))
    return valid_df.select(
        col("vec_id").cast("long"), quantised.cast("array<int>").alias("vector")
    )


def _compute_centroids(partial_sums: DataFrame, centroids: np.ndarray) -> np.ndarray:
    exploded_df = partial_sums.select(
        "cluster", posexplode("sums").alias("place", "value")
    )
    cluster_ids, positions, totals = map(
        np.array,
        exploded_df.groupBy("cluster", "place").agg(F.sum("value")).toArrow().columns,
    )
    # Default to the current centroid with a count of 1, so an empty cluster keeps its centroid.
    sums = np.column_stack([centroids, np.ones(len(centroids), np.int64)])
    sums[cluster_ids, positions] = totals
    return sums[:, :-1] // sums[:, -1:]


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids`` and the ``assignments`` of each vector's ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    assignments: DataFrame

    def described(self) -> DataFrame:
        """Return the assignments with per-cluster inertia, total inertia and the SHA-256 of the assigned centroid."""
        inertias = dict(
            self.assignments.groupBy("cluster").agg(F.sum("distance")).collect()
        )
        total_inertia = sum(inertias.values())
        cluster_stats = [
            {
                "cluster": cluster,
                "cluster_inertia": inertia,
                "inertia": total_inertia,
                "centroid_sha256": hashlib.sha256(
                    ",".join(map(str, self.centroids[cluster])).encode()
                ).hexdigest(),
            }
            for cluster, inertia in inertias.items()
        ]
        schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        stats_df = create_local_dataframe(
            self.assignments.sparkSession, cluster_stats, schema
        )
        joined_df = self.assignments.join(broadcast(stats_df), "cluster")
        return joined_df.select(*self.assignments.columns, *stats_df.columns[1:])


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    dimensions: int,
    scale: float = 256,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on the ``embedding`` column, quantising each component to the integer ``floor(scale * x)``.

    The initial centroids are the vectors with the lowest SHA-256 of ``seed:vec_id``, in that order. Each of the
    ``rounds`` assigns all vectors and updates every centroid to the floor of its cluster's mean; an empty cluster
    keeps its centroid. A final assignment pass follows. Ties go to the lowest centroid index.

    Vectors are dropped if they are null, their length is not ``dimensions``, or a component is null or non-finite.
    Duplicate rows are all counted and returned, and rows with a null id are picked last during initialisation. With
    fewer vectors than ``clusters``, each becomes an initial centroid; with none, the result is empty. Other columns
    are not read. A component large enough for a squared distance to overflow 64 bits raises an error.
    """
    points_df = _quantise_vectors(vectors, dimensions, scale)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_centroids = [
        row["vector"]
        for row in points_df.orderBy(sample_key.asc_nulls_last(), "vector").head(
            clusters
        )
    ]
    history = [
        np.array(initial_centroids, np.int64).reshape(
            len(initial_centroids), dimensions
        )
    ]
    if not initial_centroids:
        return ClusteringResult(
            history[0],
            create_local_dataframe(vectors.sparkSession, [], _ASSIGNMENT_SCHEMA),
        )
    state_df = points_df
    for _ in range(rounds):
        assign = partial(
            _run_assignment_round, history=np.stack(history), rounds=rounds
        )
        round_df = materialize_as_parquet(
            state_df.mapInArrow(assign, from_arrow_schema(_STATE_SCHEMA)), "bounds"
        )
        state_df = round_df.where("record IS NOT NULL").select("vec_id", "record")
        history.append(
            _compute_centroids(round_df.where("cluster IS NOT NULL"), history[-1])
        )
        if np.array_equal(history[-1], history[-2]):
            break
    assignments_df = state_df.mapInArrow(
        partial(_emit_final_assignments, history=np.stack(history), rounds=rounds),
        _ASSIGNMENT_SCHEMA,
    )
    return ClusteringResult(
        history[-1], materialize_as_parquet(assignments_df, "clusters")
    )
