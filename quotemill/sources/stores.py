"""History and quarantine tables shared by several jobs."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from quotemill import schemas
from quotemill.functions.text import read_date
from quotemill.sources.table import ParquetTable, Partition, PartitionKey, symbol_bucket
from quotemill.sources.warehouse import Warehouse, from_text_layout, to_text_layout

BY_PROCESS_DATE = PartitionKey("process_date")
BY_SNAPSHOT = PartitionKey("snapshot", derive=lambda: read_date("process_date"))
SERIES_ORDER = ["symbol", "date_from"]

# Sized for local runs. On a cluster, choose a count that gives buckets of a few gigabytes.
DEFAULT_BUCKETS = 4


class TextHistory(Protocol):
    """History interface used by the daily run, backed by a directory, a catalog table or a SQL warehouse."""

    def replace(self, process_dates: Sequence[date], df: DataFrame, /) -> int:
        """Overwrite the snapshots for ``process_dates`` with ``df`` and return the number of rows written."""

    def read(self, process_dates: Iterable[date] | None = None, /) -> DataFrame: ...


class StoredHistory(TextHistory, Protocol):
    """History interface used by maintenance jobs, for data that Spark stores in a directory or catalog table."""

    path: str

    def create(self) -> "StoredHistory": ...

    def partitions(self) -> list[Partition]: ...

    def fingerprint(self, partition: Partition, /) -> str: ...

    def append(
        self, df: DataFrame, process_dates: Iterable[date | None], /
    ) -> object: ...

    def rewrite(
        self,
        process_dates: Iterable[date | None],
        transform: Callable[[DataFrame], DataFrame],
        /,
    ) -> None: ...

    def drop(self, process_dates: Iterable[date], /) -> None: ...


def history_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the history table of raw string values, partitioned by parsed process date.

    The partition key is a derived date rather than the raw string: Spark would merge empty strings with null,
    and every malformed value would get its own partition. Rows with an unparseable date share one partition.
    """
    return ParquetTable(
        spark, path, schemas.TEXT_SNAPSHOTS, [BY_SNAPSHOT], SERIES_ORDER
    )


def snapshot_keys(buckets: int | None) -> list[PartitionKey]:
    """Return the partition keys: process date, then a symbol hash bucket if ``buckets`` is set."""
    return [BY_PROCESS_DATE, symbol_bucket(buckets)] if buckets else [BY_PROCESS_DATE]


def snapshot_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> ParquetTable:
    """Return the typed history table, which includes the monthly change."""
    return ParquetTable(
        spark, path, schemas.TYPED_SNAPSHOTS, snapshot_keys(buckets), SERIES_ORDER
    )


def rejected_payload_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for payloads that produced no bars, stored in full with a rejection reason."""
    return ParquetTable(
        spark, path, f"{schemas.PAYLOADS}, reason string", [BY_PROCESS_DATE]
    )


def rejected_bar_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for bars that failed to load, stored as raw strings with a rejection reason."""
    schema = f"process_date date, symbol string, {schemas.TEXT_BAR}, reason string"
    return ParquetTable(spark, path, schema, [BY_PROCESS_DATE])


def to_rejected_bar_rows(rejected_df: DataFrame) -> DataFrame:
    """Convert rows rejected by a warehouse load to the :func:`rejected_bar_table` schema."""
    return rejected_df.withColumns(
        {"process_date": read_date("process_date"), "reason": lit("too_long")}
    )


class WarehouseHistory:
    """Text history stored in a SQL warehouse. Rows that exceed its column lengths are written to ``quarantine``."""

    def __init__(self, warehouse: Warehouse, quarantine: str):
        self.warehouse = warehouse
        self.quarantine = rejected_bar_table(warehouse.spark, quarantine)

    def replace(self, process_dates: Sequence[date], df: DataFrame) -> int:
        """Overwrite the given dates' snapshots, creating the table if needed. Return the number of rows loaded."""
        input_metrics = Observation()
        observed_df = to_text_layout(df).observe(
            input_metrics, count("*").alias("rows")
        )
        rejected_df = self.warehouse.load(observed_df, replacing=process_dates)
        return input_metrics.get["rows"] - self.quarantine.replace(
            process_dates, to_rejected_bar_rows(rejected_df)
        )

    def read(self, process_dates: Iterable[date] | None = None) -> DataFrame:
        return from_text_layout(self.warehouse.read(process_dates))

    def read_latest(self) -> DataFrame:
        """Read only the rows for each symbol's latest date."""
        return from_text_layout(self.warehouse.read_latest())
