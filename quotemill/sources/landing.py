"""The landing zone: payloads stored as JSON Lines, partitioned by process date."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    input_file_name,
    struct,
    to_json,
)

from quotemill.schemas import PAYLOAD_COLUMNS
from quotemill.sources.files import HadoopFileSystem, isolated_write_options
from quotemill.sources.table import ParquetTable, PartitionKey
from quotemill.workspace import checkpoint

log = logging.getLogger(__name__)

# process_date is a partition column. Spark moves it to the end, but only once a partition exists, so it is
# declared last to keep the schema stable for a stream that starts on an empty landing zone.
_LANDING_SCHEMA = (
    "payload_id bigint, symbol string, fetched_at timestamp_ntz, body string, error string, "
    "unreadable_line string, process_date date"
)
_READ_OPTIONS = {"columnNameOfCorruptRecord": "unreadable_line"}
# A line truncated in transit does not identify a request, so it is not a valid payload.
_IS_PAYLOAD = (
    "payload_id IS NOT NULL AND symbol IS NOT NULL AND unreadable_line IS NULL"
)

# Spark's default format truncates timestamps to milliseconds, which could change which request is the latest.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def land(payloads: DataFrame, folder: str) -> None:
    """Append payloads to the landing zone. Existing files are never modified."""
    writer = payloads.select(*PAYLOAD_COLUMNS).write.options(
        timestampNTZFormat=_TIMESTAMP_FORMAT, **isolated_write_options()
    )
    writer.partitionBy("process_date").json(folder, mode="append")


def _select_payloads(lines: DataFrame) -> DataFrame:
    return lines.filter(_IS_PAYLOAD).select(*PAYLOAD_COLUMNS)


def _read_lines(
    spark: SparkSession, folder: str, process_dates: Sequence[date] | None
) -> DataFrame:
    paths = (
        [folder]
        if process_dates is None
        else [f"{folder}/process_date={day}" for day in process_dates]
    )
    existing_paths = list(filter(HadoopFileSystem(spark, folder).exists, paths))
    reader = spark.read.schema(_LANDING_SCHEMA).options(**_READ_OPTIONS)
    return (
        reader.option("basePath", folder).json(existing_paths)
        if existing_paths
        else reader.json([])
    )


def read_landed(
    spark: SparkSession, folder: str, process_date: date | None = None
) -> DataFrame:
    """Read landed payloads, optionally for one process date. The result is empty if nothing has landed yet.

    Corrupt lines are skipped; use :func:`quarantine_corrupt_lines` to capture them.
    """
    return _select_payloads(
        _read_lines(spark, folder, None if process_date is None else [process_date])
    )


def stream_landed(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream landed payloads in micro-batches of up to roughly ``batch_bytes`` of input files.

    Each batch's progress reports the corrupt line count as ``cut_lines`` in the observed metric ``landing``.
    """
    reader = spark.readStream.schema(_LANDING_SCHEMA).options(
        basePath=folder, **_READ_OPTIONS
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return _select_payloads(
        reader.json(folder).observe(
            "landing", count_if(~expr(_IS_PAYLOAD)).alias("cut_lines")
        )
    )


def corrupt_line_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the quarantine table for corrupt lines. Its underscore prefix hides it from landing zone readers."""
    schema = "process_date date, file string, line string"
    return ParquetTable(
        spark, f"{folder}/_cut_lines", schema, [PartitionKey("process_date")]
    )


def quarantine_corrupt_lines(
    spark: SparkSession, folder: str, process_dates: Sequence[date] | None = None
) -> int:
    """Copy lines that are not valid payloads to the :func:`corrupt_line_table` and return their count.

    ``process_dates`` defaults to all dates. Rerunning overwrites the lines previously quarantined for them.
    """
    line = coalesce("unreadable_line", to_json(struct(*PAYLOAD_COLUMNS)))
    lines = _read_lines(spark, folder, process_dates).filter(f"NOT ({_IS_PAYLOAD})")
    corrupt_lines = checkpoint(
        lines.select(
            "process_date", input_file_name().alias("file"), line.alias("line")
        )
    )
    if count := corrupt_lines.count():
        table = corrupt_line_table(spark, folder)
        table.replace(table.partitions_of(corrupt_lines), corrupt_lines)
        log.warning(
            "%d landed lines are no payload; they are kept in %s.", count, table.path
        )
    return count
