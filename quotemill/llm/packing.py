"""Sequence packing into fixed-length windows with the minimum bin slack heuristic (Gupta and Ho, 1999).

A document is split only where it fills a whole window. The remainders are packed by length alone, so the plan is
computed from a histogram of at most ``capacity`` rows regardless of corpus size. Each pattern starts with the
longest remaining piece. A bitset subset-sum solver then picks the multiset of lengths that comes closest to filling
the window, and the pattern is repeated while enough pieces of those lengths remain.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    struct,
    unhex,
    when,
)

from quotemill.llm.batches import to_binary_array, ragged_range, slice_texts
from quotemill.llm.tokens import SLICE_BYTES, Encoder, broadcast_encoder
from quotemill.operators.ordering import with_rank
from quotemill.operators.skew import broadcast_if_small
from quotemill.workspace import create_local_dataframe, materialize_as_parquet

_RANK_RANGES_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, per_window bigint, first_window bigint, base bigint"


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], get_encoder: Callable[[], Encoder], capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = get_encoder()
    for batch in batches:
        for chunk in (
            batch.slice(*span) for span in slice_texts(batch["text"], SLICE_BYTES)
        ):
            token_ids, doc_offsets = encoder.encode(chunk["text"])
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = ragged_range(np.zeros_like(piece_counts), piece_counts) * capacity
            piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the token ids into full windows and a remainder.

    Returns one row per piece with ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens`` and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``. Rows
    are split independently, including those with a duplicate or null id. See :class:`Encoder` for ``special_as_text``.
    """
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path, end_id, special_as_text
    )
    split_fn = partial(_tokenize_and_split, get_encoder=get_encoder, capacity=capacity)
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_fn,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter:
    """Return how many pieces of each length to take to get closest to ``target`` without exceeding it.

    Bit s of ``reachable`` is set if some subset sums to s. Lengths are processed in ``length_counts`` order, in
    groups of 1, 2, 4 and so on (binary splitting). The bitset before each group is saved for backtracking.
    """
    target_mask = (2 << target) - 1
    reachable = 1
    groups = []
    for length, count in length_counts.items():
        remaining = min(count, target // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            groups.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & target_mask
            remaining = remaining - group_size
            group_size = group_size * 2
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for length, group_size, prev_reachable in reversed(groups):
        if not prev_reachable >> total & 1:
            selected_counts[length] += group_size
            total -= length * group_size
    return selected_counts


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (length pattern, window count) pairs that together pack every piece in ``histogram``."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have between 1 and {capacity} ids.")
    # Try long pieces first, saving the short ones for gaps that only they can fill.
    remaining = dict(sorted(histogram.items(), reverse=True))
    plan = []
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        num_windows = min(
            remaining[length] // count for length, count in pattern.items()
        )
        plan.append((pattern, num_windows))
        for length, count in pattern.items():
            remaining[length] -= count * num_windows
            if not remaining[length]:
                del remaining[length]
    return plan


def _iter_rank_ranges(plan: list[tuple[Counter, int]]) -> Iterator[dict]:
    """Yield one row per pattern and length, mapping a range of piece ranks to windows and offsets."""
    assigned_counts, first_window = Counter(), 0
    for pattern, num_windows in plan:
        base_offset = 0
        for length, count in pattern.items():
            rank_range = {
                "first_rank": assigned_counts[length] + 1,
                "last_rank": assigned_counts[length] + count * num_windows,
            }
            yield {
                "length": length,
                **rank_range,
                "per_window": count,
                "first_window": first_window,
                "base": base_offset,
            }
            assigned_counts[length] += count * num_windows
            base_offset += length * count
        first_window += num_windows


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Pieces of equal length are placed in ``doc_id``, ``start`` order. All other columns are preserved, but only the
    narrow key columns are sorted. Empty input returns no rows.
    """
    # Make the name longer than every input column name so that it cannot collide.
    row_id_col = "row".rjust(max(map(len, pieces.columns)) + 1, "_")
    pieces = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        "pieces",
    )
    histogram = dict(pieces.groupBy("length").count().head(capacity + 1))
    # The plan's size depends only on the capacity: each pattern exhausts a length or halves its remaining count.
    rank_ranges_df = create_local_dataframe(
        pieces.sparkSession,
        list(_iter_rank_ranges(plan_windows(histogram, capacity))),
        _RANK_RANGES_SCHEMA,
    )
    ranked_df = with_rank(
        pieces.select("length", "doc_id", "start", row_id_col),
        ["length"],
        ["doc_id", "start", row_id_col],
    )
    placements_df = (
        ranked_df.join(broadcast(rank_ranges_df), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            row_id_col,
            "first_window + (rank - first_rank) div per_window AS sequence_id",
            "base + (rank - first_rank) % per_window * length AS offset",
        )
    )
    return pieces.join(broadcast_if_small(placements_df), row_id_col).drop(row_id_col)


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id`` with ``doc_ids``, ``offsets``, ``length`` and ``ids``.

    The ids are padded to ``capacity`` unless the length is a power of two, which batches well without padding.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    pad_length = (
        when(bit_count("length") == 1, 0)
        .otherwise(capacity - col("length"))
        .cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "length",
        concat(
            token_ids,
            unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length)),
        ).alias("ids"),
    )
