"""Idempotent strategies for merging rows into a stored table.

Each is append-only and reads just the key columns of the partitions that the new rows belong to. Rows with equal
``keys`` must therefore belong to the same partition.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quotemill.operators.selection import max_row_per_key
from quotemill.operators.skew import broadcast_if_small
from quotemill.sources.table import ParquetTable
from quotemill.workspace import checkpoint


@dataclass(frozen=True)
class VersionedTable:
    """Merge-on-read view of each key's greatest row by ``order``. Old versions stay in ``stored`` until compaction."""

    stored: ParquetTable
    keys: Sequence[str]
    order: Sequence[str]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Return the current row for each key."""
        return max_row_per_key(self.stored.read(partitions), self.keys, self.order)

    def winners(self, df: DataFrame) -> DataFrame:
        """Return rows that are new or supersede the stored version. ``df`` must be materialized and unique by key."""
        if not self.stored.create().partitions():
            return df
        stored_df = self.stored.read(self.stored.partitions_of(df))
        keys = list(self.keys)
        version = struct(*self.order)
        matched_df = stored_df.join(
            broadcast_if_small(df.select(*keys)), keys, "left_semi"
        )
        stored_versions = matched_df.groupBy(*keys).agg(F.max(version).alias("_held"))
        newer_df = df.join(stored_versions, keys, "left").filter(
            col("_held").isNull() | (version > col("_held"))
        )
        return checkpoint(newer_df.select(*df.columns))

    def compact(self) -> None:
        """Remove superseded rows by rewriting the partitions that contain them."""
        duplicate_keys = (
            self.stored.create().read().groupBy(*self.keys).count().filter("count > 1")
        )
        if partitions_to_compact := self.stored.partitions_of(duplicate_keys):
            self.stored.rewrite(
                partitions_to_compact,
                lambda df: max_row_per_key(df, self.keys, self.order),
            )


def append_if_absent(table: ParquetTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose key is not already in the table. ``df`` must be unique by key and is evaluated twice."""
    if affected_partitions := table.partitions_of(df):
        table.append(
            df.join(table.read(affected_partitions), list(keys), "left_anti"),
            affected_partitions,
        )
