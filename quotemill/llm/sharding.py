"""Size-balanced sharding that never splits a group, solved as a minimax contiguous partition.

Spark orders the groups and computes cumulative byte offsets; a shard can end only at a group boundary. A binary
search finds the smallest capacity at which greedy packing fits within the requested number of shards.

The driver holds a bounded summary of the boundaries rather than all of them. Within an unresolved range, the search
assumes it can cut at any offset, which can only underestimate the required capacity. Spark then refines just the
ranges that were cut, and the search repeats. Once every cut is on a real boundary, the capacity is both feasible
and a lower bound, and therefore optimal. No Python code runs on the executors.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit

from quotemill.operators.ordering import with_running_total
from quotemill.workspace import checkpoint

_OUTPUT_COLUMNS = ("shard", "slot")
_INTERNAL_COLUMNS = ("_size", "_group", "_ordinary", "rows_before", "weight_before")


class _BoundaryRange(NamedTuple):
    """A range of consecutive group boundaries, summarised by its first offset, last offset and count."""

    first: int
    last: int
    ends: int


class _BoundarySummary:
    """Summary of the valid cut offsets. Tracks the ranges in which a lookup had to be approximated."""

    def __init__(self, ranges: list[_BoundaryRange]):
        self.stretches = sorted(ranges)
        self.total = self.stretches[-1].last
        self.guessed: set[_BoundaryRange] = set()

    def _inside(self, span: _BoundaryRange, offset: int, fallback: int) -> int:
        if offset in (span.first, span.last):
            return offset
        if span.ends <= 2:
            return fallback
        self.guessed.add(span)
        return offset

    def at_or_before(self, offset: int) -> int:
        span = self.stretches[
            bisect_right(self.stretches, offset, key=lambda s: s.first) - 1
        ]
        return (
            span.last if offset >= span.last else self._inside(span, offset, span.first)
        )

    def at_or_after(self, offset: int) -> int:
        span = self.stretches[bisect_left(self.stretches, offset, key=lambda s: s.last)]
        return (
            span.first
            if offset <= span.first
            else self._inside(span, offset, span.last)
        )

    def fits(self, capacity: int, num_shards: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = self.at_or_before(offset + capacity)
        return offset == self.total

    def cuts(self, num_shards: int, last_ends: list[int]) -> list[int]:
        """Return the cut offsets, splitting the remaining bytes evenly subject to the minimum feasible capacity.

        ``last_ends`` holds the largest end offsets in descending order and is used to reserve a group for each
        later shard.
        """
        capacity = bisect_left(
            range(self.total), True, key=lambda size: self.fits(size, num_shards)
        )
        self.guessed.clear()
        earliest = [self.total]
        for _ in range(num_shards - 1):
            earliest.append(self.at_or_after(earliest[-1] - capacity))
        cuts = [0]
        for remaining in range(num_shards, 1, -1):
            even_cut = cuts[-1] + (self.total - cuts[-1]) // remaining
            next_end = self.at_or_after(min(cuts[-1] + 1, self.total))
            latest = max([next_end, *last_ends[remaining - 1 : remaining]])
            target = min(
                max(even_cut, earliest[remaining - 1], next_end),
                latest,
                self.at_or_before(cuts[-1] + capacity),
            )
            cuts.append(
                min(
                    self.at_or_before(target),
                    self.at_or_after(target),
                    key=lambda end: abs(end - target),
                )
            )
        return cuts[1:]


def _refine_ranges(
    ends_df: DataFrame, ranges: set[_BoundaryRange], fan_out: int
) -> list[_BoundaryRange]:
    """Split each range into at most ``fan_out`` subranges."""
    cases = (
        f"WHEN `end` BETWEEN {first} AND {last} THEN `end` - (`end` - {first}) % {(last - first) // fan_out + 1}"
        for first, last, _ in sorted(ranges)
    )
    bucket = expr(f"CASE {' '.join(cases)} END")
    buckets_df = ends_df.groupBy(bucket.alias("part")).agg(
        F.min("end"), F.max("end"), F.count("*")
    )
    return [
        _BoundaryRange(*row[1:])
        for row in buckets_df.collect()
        if row["part"] is not None
    ]


def find_minimax_cuts(
    ends_df: DataFrame, num_shards: int, fan_out: int = 2048
) -> list[int]:
    """Choose ``num_shards - 1`` cuts from the distinct, positive ``end`` offsets to minimise the largest shard."""
    first, last, count = ends_df.agg(F.min("end"), F.max("end"), F.count("*")).first()
    summary = _BoundarySummary(
        [
            _BoundaryRange(0, 0, 1),
            *([_BoundaryRange(first, last, count)] if count else []),
        ]
    )
    last_ends = [row["end"] for row in ends_df.orderBy(desc("end")).head(num_shards)]
    while True:
        cuts = summary.cuts(num_shards, last_ends)
        if not summary.guessed:
            return cuts
        unchanged_ranges = [
            span for span in summary.stretches if span not in summary.guessed
        ]
        summary = _BoundarySummary(
            unchanged_ranges + _refine_ranges(ends_df, summary.guessed, fan_out)
        )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    order_by: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a gapless, 0-based index within the shard), minimising the largest shard.

    Rows with the same ``group`` go to the same shard, and null is treated as a regular group. Groups are sorted by
    that value, except that those larger than the average shard come first, so they do not leave shards empty.
    Rows within a group are sorted by ``order_by``; duplicate rows get distinct slots. A size that is null or below 1
    counts as 1. If there are fewer groups than shards, the trailing shards are empty. Empty input gives empty output.
    Input columns are preserved unless their names collide with this operator's output or internal columns.
    """
    input_cols = [
        name
        for name in df.columns
        if name not in (*_OUTPUT_COLUMNS, *_INTERNAL_COLUMNS)
    ]
    row_size = greatest(size.cast("long"), lit(1))
    df = checkpoint(
        df.select(*input_cols, row_size.alias("_size"), group.alias("_group"))
    )
    total_size = df.agg(F.sum("_size")).first()[0] or 0
    group_sizes_df = df.groupBy("_group").agg(F.sum("_size").alias("bytes"))
    is_normal_size = lit(True)
    for (oversized_group,) in (
        group_sizes_df.filter(col("bytes") > total_size // num_shards)
        .select("_group")
        .collect()
    ):
        is_normal_size &= ~col("_group").eqNullSafe(lit(oversized_group))
    df = df.withColumn("_ordinary", is_normal_size)
    offsets_df = checkpoint(
        with_running_total(df, ["_ordinary", "_group", order_by], "_size")
    )
    ends_df = offsets_df.groupBy("_group").agg(
        F.max(col("weight_before") + col("_size")).alias("end")
    )
    cuts = lit(find_minimax_cuts(checkpoint(ends_df.select("end")), num_shards)).cast(
        "array<bigint>"
    )
    sharded_df = offsets_df.withColumn(
        "shard", F.size(F.filter(cuts, lambda cut: cut <= col("weight_before")))
    )
    shard_starts = dict(sharded_df.groupBy("shard").agg(F.min("rows_before")).collect())
    first_row = lit([shard_starts.get(shard, 0) for shard in range(num_shards)]).cast(
        "array<bigint>"
    )[col("shard")]
    return sharded_df.select(
        *input_cols, "shard", (col("rows_before") - first_row).alias("slot")
    )
