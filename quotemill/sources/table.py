"""A partitioned Parquet table that supports appending to, replacing, rewriting and dropping partitions.

The table is a plain directory that any Parquet reader can load. Existing rows are modified only through
Spark's partition overwrite, and only in a directory that :meth:`ParquetTable.create` has marked as this
table. Concurrent writers are not supported.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod
from pyspark.sql.types import StructType

from quotemill.operators.sizing import bounded_tasks
from quotemill.sources.files import HadoopFileSystem, isolated_write_options

# A partition is identified by its key values as strings, outermost first; None represents null.
Partition = tuple[str | None, ...]
WHOLE_TABLE: Partition = ()

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Each task writes one file per partition it has rows for. Above this many partitions, rebalance by the
# partition keys first: the shuffle is cheaper than the small files it avoids.
_MAX_PARTITIONS_PER_TASK = 16


@dataclass(frozen=True)
class PartitionKey:
    """One level of partitioning: a table column or, if ``derive`` is set, a value computed from each row.

    ``fan_out`` is the key's maximum cardinality.
    """

    name: str
    data_type: str = "date"
    derive: Callable[[], Column] | None = None
    fan_out: float = math.inf

    def value(self) -> Column:
        return self.derive() if self.derive else col(self.name)


def symbol_bucket(num_buckets: int) -> PartitionKey:
    """Return a key that buckets rows by symbol hash, so updating a few symbols rewrites only a few partitions."""
    return PartitionKey(
        f"bucket_of_{num_buckets}",
        "int",
        lambda: pmod(F.hash("symbol"), lit(num_buckets)),
        num_buckets,
    )


def _as_partition(name: Any) -> Partition:
    values = name if isinstance(name, tuple) else (name,)
    return tuple(None if value is None else str(value) for value in values)


class ParquetTable:
    """A partitioned Parquet table stored at ``path`` with the DDL schema ``columns``.

    Methods that take ``partitions`` accept full tuples of key values or prefixes of them. A scalar, such
    as a date, selects every partition whose first key has that value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_by: Sequence[PartitionKey],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = StructType.fromDDL(columns).names
        self._keys = list(partition_by)
        self._key_names = [key.name for key in self._keys]
        self._sort_by = list(sort_by)
        self._stored_schema = ", ".join(
            [
                columns,
                *(f"{key.name} {key.data_type}" for key in self._keys if key.derive),
            ]
        )
        self._files = HadoopFileSystem(spark, self.path)
        self._staging = f"{self.path}/_staged"

    def create(self) -> "ParquetTable":
        """Create the table if it does not exist, and recover any interrupted rewrite.

        Called before every write. Raises ``ValueError`` if the directory is non-empty and is not a table
        with the same schema and partitioning.
        """
        metadata_path = f"{self.path}/_table.json"
        expected_metadata = json.dumps(
            {"columns": self._stored_schema, "partition_by": self._key_names}
        )
        stored_metadata = (
            self._files.read_text(metadata_path)
            if self._files.exists(metadata_path)
            else ""
        )
        if not stored_metadata:
            if set(self._files.names(self.path)) - {"_table.json"}:
                raise ValueError(f"{self.path} is neither empty nor a table.")
            self._files.write_text(metadata_path, expected_metadata)
        elif stored_metadata != expected_metadata:
            raise ValueError(
                f"{self.path} holds the table {stored_metadata}, not {expected_metadata}."
            )
        self._finish_staged()
        return self

    def partitions(self, within: Iterable[Any] = (WHOLE_TABLE,)) -> list[Partition]:
        """List existing partitions from directory names alone, optionally limited to the prefixes in ``within``."""
        prefixes = dict.fromkeys(map(_as_partition, within))
        return [
            partition for prefix in prefixes for partition in self._stored_below(prefix)
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions of ``df``. The result size is bounded by calendar days times buckets."""
        return [
            tuple(row[0])
            for row in df.select(self._partition_of_row()).distinct().collect()
        ]

    def fingerprint(self, partition: Partition) -> str:
        """Return a hash of an existing partition's file names, which changes on every write to the partition."""
        return hashlib.sha256(
            "/".join(self._files.names(self._folder(partition))).encode()
        ).hexdigest()

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        paths = (
            [self.path]
            if partitions is None
            else map(self._folder, self.partitions(partitions))
        )
        return self._scan(*paths).select(*self.columns)

    def append(self, df: DataFrame, partitions: Iterable[Any] = (WHOLE_TABLE,)) -> int:
        """Append ``df`` and return its row count. Passing its ``partitions`` avoids a shuffle if there are few."""
        self.create()
        return self._write(df, "append", partitions)

    def replace(self, partitions: Iterable[Any], df: DataFrame) -> int:
        """Overwrite ``partitions`` with ``df`` and return its row count. Every row must belong to one of them.

        Existing rows stay readable until the new ones are written. Retrying repairs an interrupted call.
        Use :meth:`rewrite` instead if ``df`` is derived from these same partitions.
        """
        self.create()
        partitions = [_as_partition(name) for name in partitions]
        sample_files = {
            existing: self._files.data_file(self._folder(existing))
            for existing in self.partitions(partitions)
        }
        row_count = self._write(df, "overwrite", partitions)
        # Dynamic overwrite skips partitions with no new rows, so drop those that still contain an old file.
        self.drop(
            existing
            for existing, file in sample_files.items()
            if file and self._files.exists(file)
        )
        return row_count

    def rewrite(
        self, partitions: Iterable[Any], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` in place by applying ``transform``, which must not leave any of them empty.

        The result is staged inside the table directory before any existing row is modified. If the job is
        interrupted during the overwrite, the next write to the table completes it from the staged data.
        """
        self.create()
        partitions = list(partitions)
        existing_partitions = self.partitions(partitions)
        transformed_df = transform(self.read(existing_partitions))
        if not existing_partitions:
            self._write(transformed_df, "overwrite", partitions)
            return
        staging_path = f"{self._staging}/{uuid.uuid4().hex}"
        transformed_df.select(*self.columns).write.parquet(staging_path)
        self._files.write_text(f"{staging_path}.ready", "")
        self._publish(staging_path, partitions)
        self._files.remove_own(f"{staging_path}.ready")
        self._files.remove_own(staging_path)

    def drop(self, partitions: Iterable[Any]) -> None:
        """Delete all rows in ``partitions``, skipping partitions that do not exist."""
        partitions = list(partitions)
        if not partitions:
            return
        self.create()
        existing_partitions = self.partitions(partitions)
        target_df = self._scan(self.path)
        empty_df = self._scan().drop(*self._key_names)
        for partition in existing_partitions:
            values = ("NULL" if value is None else f"'{value}'" for value in partition)
            spec = ", ".join(
                f"{name} = {value}" for name, value in zip(self._key_names, values)
            )
            statement = f"INSERT OVERWRITE {{target}} PARTITION ({spec}) SELECT * FROM {{no_rows}}"
            self.spark.sql(statement, target=target_df, no_rows=empty_df)

    def _partition_of_row(self) -> Column:
        return array(*(key.value().cast("string") for key in self._keys))

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema)
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def _folder(self, partition: Partition) -> str:
        segments = (
            f"{name}={value or NULL_PARTITION_NAME}"
            for name, value in zip(self._key_names, partition)
        )
        return "/".join([self.path, *segments])

    def _stored_below(self, prefix: Partition) -> list[Partition]:
        if len(prefix) == len(self._keys):
            return [prefix] if self._files.exists(self._folder(prefix)) else []
        dir_prefix = f"{self._key_names[len(prefix)]}="
        names = self._files.names(self._folder(prefix))
        values = [
            name.removeprefix(dir_prefix)
            for name in names
            if name.startswith(dir_prefix)
        ]
        children = [
            (*prefix, None if value == NULL_PARTITION_NAME else value)
            for value in values
        ]
        if len(prefix) + 1 == len(self._keys):
            return children
        return [
            partition for child in children for partition in self._stored_below(child)
        ]

    def _write(self, df: DataFrame, mode: str, partitions: Iterable[Any]) -> int:
        df = df.select(
            *self.columns,
            *(key.value().alias(key.name) for key in self._keys if key.derive),
        )
        unspecified_keys = (
            self._keys[len(_as_partition(name)) :] for name in partitions
        )
        if (
            sum(math.prod(key.fan_out for key in keys) for keys in unspecified_keys)
            > _MAX_PARTITIONS_PER_TASK
        ):
            # Unlike a repartition on the same columns, a rebalance splits skewed partitions across tasks.
            df = df.hint("rebalance", *self._key_names)
        # Count rows as part of the write. Spark includes each task's count once, even if the task is retried.
        observation = Observation()
        (
            df.observe(observation, count("*").alias("rows"))
            .sortWithinPartitions(*self._key_names, *self._sort_by)
            .write.mode(mode)
            .options(
                partitionOverwriteMode="dynamic" if mode == "overwrite" else "static",
                **isolated_write_options(),
            )
            .partitionBy(*self._key_names)
            .parquet(self.path)
        )
        return observation.get["rows"]

    def _publish(self, staging_path: str, partitions: Iterable[Any]) -> None:
        with bounded_tasks(
            self.spark.read.schema(self._stored_schema).parquet(staging_path),
            self._sort_by,
        ) as staged_df:
            self._write(staged_df, "overwrite", partitions)

    def _finish_staged(self) -> None:
        names = self._files.names(self._staging)
        for staging_id in (
            name.removesuffix(".ready") for name in names if name.endswith(".ready")
        ):
            if f"{staging_id}.done" not in names:
                self._publish(f"{self._staging}/{staging_id}", [WHOLE_TABLE])
                self._files.write_text(f"{self._staging}/{staging_id}.done", "")
