"""Stateful streaming jobs that keep one small value per key in Spark's state store.

The stream is aggregated in update mode. Map-side partial aggregation means a hot symbol shuffles no more data than
any other, and only the keys in the batch are looked up in the state store. Changed keys are appended to the job's
table. No batch reads that table or an earlier payload.

When an append would leave the table with more than twice as many rows as keys, the table is first compacted by
rewriting it from the state. This costs no more than the appends since the previous compaction.

The state store also retains each batch's writes for ``spark.sql.streaming.minBatchesToRetain`` batches. This lets a
job return its result as of an earlier batch, and the changes since, without maintaining its own changelog.
"""

import json
from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lag, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from quotemill.operators.selection import max_row_per_key
from quotemill.operators.skew import broadcast_if_small
from quotemill.sources.files import HadoopFileSystem
from quotemill.sources.table import WHOLE_TABLE, ParquetTable, symbol_bucket
from quotemill.streaming.job import StreamJob
from quotemill.workspace import checkpoint


class KeyedStateJob(StreamJob):
    """A job whose result has one row per value of ``keys``: the stored row with the highest ``version``."""

    progress_name = "state"
    # Names of the aggregates returned by :meth:`updates`, in order.
    state_names: Sequence[str]
    # Internal table columns that are excluded from the result.
    bookkeeping: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        columns: str,
        keys: Sequence[str],
        version: Sequence[str],
        buckets: int,
    ):
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.version = list(version)
        self.table = ParquetTable(
            spark, f"{folder}/{name}", columns, [symbol_bucket(buckets)], keys
        )
        self._files = HadoopFileSystem(spark, folder)
        self._tally = f"{folder}/tally.json"

    @abstractmethod
    def updates(self, payloads: DataFrame) -> DataFrame:
        """Aggregate the stream by ``keys`` using min, max and count, whose results the state store holds directly."""

    @abstractmethod
    def as_rows(self, state_df: DataFrame) -> DataFrame:
        """Add the table's columns to full or partial state and filter out keys that do not belong in the table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return super().start(self.updates(stream), interval)

    def apply(self, batch_df: DataFrame) -> None:
        """Append one micro-batch of :meth:`updates`. A replay adds identical rows, which are deduplicated on read."""
        changed_df = checkpoint(
            self.as_rows(batch_df.toDF(*self.keys, *self.state_names)).select(
                *self.table.columns
            )
        )
        if not (changed_count := changed_df.count()):
            return
        row_count, key_count = self._tallied()
        if row_count + changed_count > 2 * max(key_count, changed_count):
            self.compact()
            row_count, key_count = self._tallied()
        self.table.append(changed_df)
        self._files.write_text(
            self._tally,
            json.dumps([row_count + changed_count, max(key_count, changed_count)]),
        )

    def read(self) -> DataFrame:
        return max_row_per_key(self.table.read(), self.keys, self.version).drop(
            *self.bookkeeping
        )

    def batches(self) -> list[int]:
        """Return the ids of the committed batches whose state Spark still retains, in ascending order."""
        committed_ids = sorted(
            map(int, filter(str.isdigit, self._files.names(f"{self.progress}/commits")))
        )
        # The commit log can list more batches than Spark guarantees to retain state for.
        return committed_ids[
            -int(self.spark.conf.get("spark.sql.streaming.minBatchesToRetain")) :
        ]

    def read_after(self, batch_id: int) -> DataFrame:
        """Return the result as of one of the retained :meth:`batches`, such as the one a report was based on."""
        if batch_id not in (batch_ids := self.batches()):
            retained_text = (
                f"only batches {batch_ids[0]} to {batch_ids[-1]} are"
                if batch_ids
                else "no batch is"
            )
            raise ValueError(
                f"Batch {batch_id} cannot be read: {retained_text} remembered."
            )
        return self._state(batchId=batch_id).select(*self._result_columns())

    def changes(self, after: int | None = None) -> DataFrame:
        """Return a change feed with one row per ``batch`` later than ``after`` and key whose values it changed.

        Each row has the new values and the ``previous_`` values, which are null when ``is_new`` is true. A newer
        payload with identical values is not a change. Without ``after``, the earliest retained batch reports every
        key as new. Only committed batches are read, so this is safe to call while the job is running.
        """
        columns = self._result_columns()
        batch_ids = self.batches()
        value_columns = [
            name for name in columns if name not in (*self.keys, *self.version)
        ]
        baseline_id = after if after is not None else min(batch_ids, default=None)
        empty_df = self.table.read([]).withColumn("batch_id", lit(None).cast("long"))
        baseline_df = empty_df if baseline_id is None else self.read_after(baseline_id)
        updates_df = empty_df
        if batch_ids and baseline_id < batch_ids[-1]:
            updates_df = self._state(
                readChangeFeed=True,
                changeStartBatchId=baseline_id + 1,
                changeEndBatchId=batch_ids[-1],
            )
        updates_df = checkpoint(
            updates_df.select(col("batch_id").alias("batch"), *columns)
        )
        if after is not None:
            baseline_df = baseline_df.join(
                broadcast_if_small(updates_df.select(*self.keys)),
                self.keys,
                "left_semi",
            )
        versions_df = updates_df.union(baseline_df.select(lit(baseline_id), *columns))
        # A key has at most one version per retained batch.
        previous_values = lag(struct(*value_columns)).over(
            Window.partitionBy(*self.keys).orderBy("batch")
        )
        changed_df = versions_df.withColumn("before", previous_values).filter(
            ~col("before").eqNullSafe(struct(*value_columns))
        )
        previous_columns = (
            col("before")[name].alias(f"previous_{name}") for name in value_columns
        )
        change_feed_df = changed_df.select(
            "batch", *columns, isnull("before").alias("is_new"), *previous_columns
        )
        return (
            change_feed_df
            if after is None
            else change_feed_df.filter(col("batch") > after)
        )

    def compact(self) -> None:
        """Rewrite the table from the state of the last committed batch."""
        if self.batches():
            key_count = self.table.replace([WHOLE_TABLE], self._state())
            self._files.write_text(self._tally, json.dumps([key_count, key_count]))

    def _result_columns(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.bookkeeping]

    def _state(self, **options: int) -> DataFrame:
        """Read the state store with the given reader options and apply :meth:`as_rows`."""
        state_df = (
            self.spark.read.format("statestore").options(**options).load(self.progress)
        )
        # State fields are named after their aggregate functions, so rename them first to disambiguate two maxima.
        data_types = (field.dataType for field in state_df.schema["value"].dataType)
        value_schema = StructType(
            [
                StructField(*field)
                for field in zip(self.state_names, data_types, strict=True)
            ]
        )
        renamed_df = state_df.withColumn("value", state_df["value"].cast(value_schema))
        return self.as_rows(
            renamed_df.select("*", "key.*", "value.*").drop("key", "value")
        )

    def _tallied(self) -> tuple[int, int]:
        """Return the table's row count and a lower bound on its key count. Losing them only delays compaction."""
        counts_json = (
            self._files.read_text(self._tally)
            if self._files.exists(self._tally)
            else ""
        )
        return tuple(json.loads(counts_json or "[0, 0]"))
