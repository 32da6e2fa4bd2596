"""Read a directory of raw API responses, where each file is one unmodified body named after its request.

A file name is the ``payload_id``, optionally followed by a dot and any suffix, e.g. ``4711.json``. Subdirectories
can have any layout. Names that start with a dot or an underscore are skipped, so a file can be uploaded under
such a name and then renamed.
"""

import math
import os
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_replace,
    try_validate_utf8,
    when,
)

from quotemill.sources.files import HadoopFileSystem
from quotemill.workspace import (
    create_local_dataframe,
    register_pickle_by_value,
    materialize_as_parquet,
)

register_pickle_by_value(__name__)

# Well above the size of a century of monthly bars.
MAX_ANSWER_BYTES = 64 << 20

# By default, Spark launches a task for every 32 small files, which costs more than reading them.
_FILES_PER_TASK = 2000
_BATCH_ROWS = 10_000
_BATCH_BYTES = 4 << 20

_PAYLOAD_ID_PATTERN = r"/(-?[0-9]+)(?:\.[^/]*)?\z"
# Characters that Spark percent-encodes in a file URI.
_URI_ESCAPE_PATTERN = re.compile(r"[^-\w!.~'()*,;:$&+=/@ -퟿-\U0010ffff]|\s")


def _num_tasks(spark: SparkSession, num_files: int) -> int:
    return max(
        math.ceil(num_files / _FILES_PER_TASK),
        min(num_files, spark.sparkContext.defaultParallelism),
        1,
    )


def _decode_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    """Decode paths, which are passed as bytes because a file name may not be valid UTF-8."""
    return (
        os.fsdecode(path) for batch in batches for path in batch["path"].to_pylist()
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("content") or b"")
        if len(batch) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for folder in _decode_paths(batches)
        for entry in os.scandir(folder)
        if not _is_hidden(entry.name)
    )
    readable = (entry for entry in entries if entry.is_file() or entry.is_dir())
    rows = (
        {"path": os.fsencode(entry), "is_folder": entry.is_dir()} for entry in readable
    )
    return _to_record_batches(
        rows, pa.schema({"path": pa.binary(), "is_folder": pa.bool_()})
    )


def _read_file(path: str, max_bytes: int) -> dict:
    size, content = os.path.getsize(path), None
    if size <= max_bytes:
        with open(path, "rb", buffering=0) as file:
            content = file.read()
    escaped_path = _URI_ESCAPE_PATTERN.sub(
        lambda match: quote(os.fsencode(match[0])), path
    )
    return {"file": f"file:{escaped_path}", "file_bytes": size, "content": content}


def _read_mounted_files(spark: SparkSession, root: str, max_bytes: int) -> DataFrame:
    """Read all files under a directory mounted on every executor, using a distributed breadth-first listing."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "file_bytes": pa.int64(), "content": pa.binary()}
        )
        return _to_record_batches(
            (_read_file(path, max_bytes) for path in _decode_paths(batches)), schema
        )

    folders = create_local_dataframe(
        spark, [{"path": os.fsencode(root)}], "path binary"
    )
    files = folders.limit(0)
    folder_count = 1
    file_count = 0
    while folder_count:
        repartitioned = folders.repartition(_num_tasks(spark, folder_count))
        entries = materialize_as_parquet(
            repartitioned.mapInArrow(_list_folders, "path binary, is_folder boolean"),
            "listing",
        )
        folder_count, entry_count = entries.agg(
            count_if("is_folder"), count("*")
        ).first()
        file_count += entry_count - folder_count
        files = files.union(entries.filter("NOT is_folder").select("path"))
        folders = entries.filter("is_folder").select("path")
    repartitioned = files.repartition(_num_tasks(spark, file_count), "path")
    return repartitioned.mapInArrow(
        read_files, "file string, file_bytes bigint, content binary"
    )


def _normalize_file_uri(path: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for local paths."""
    return regexp_replace(path, r"\A(\w+):///", "$1:/").alias("file")


def _read_files_with_spark(
    spark: SparkSession, folders: list[str], max_bytes: int
) -> DataFrame:
    """Like :func:`_read_mounted_files`, but for any file system Spark supports. The driver holds the listing."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders)
    )
    paths = files.inputFiles()
    num_tasks = _num_tasks(spark, len(paths))
    metadata_cols = _normalize_file_uri("_metadata.file_path"), col(
        "_metadata.file_size"
    ).alias("file_bytes")
    within_limit = (
        files.filter(col("length") <= max_bytes)
        .select(*metadata_cols, "content")
        .coalesce(num_tasks)
    )
    too_large = (
        files.filter(col("length") > max_bytes)
        .select(*metadata_cols, lit(None))
        .coalesce(num_tasks)
    )
    # The scan skips empty files, so recover them from the file index Spark built to plan it.
    listing = create_local_dataframe(
        spark, [{"file": path} for path in paths], "file string"
    )
    empty_files = listing.select(_normalize_file_uri("file")).join(
        files.select(metadata_cols[0]).coalesce(num_tasks), "file", "left_anti"
    )
    return within_limit.union(too_large).union(
        empty_files.select("file", lit(0), lit(b""))
    )


def read_answer_files(
    spark: SparkSession, folder: str, max_bytes: int = MAX_ANSWER_BYTES
) -> DataFrame:
    """Return one row per ``file``, with its ``file_bytes``, ``body`` and the ``payload_id`` parsed from its name.

    If the body is null, ``fault`` gives the reason: ``too_large`` or ``not_utf8``. The ID is null if the name
    does not contain one. A missing directory yields an empty DataFrame.
    """
    fs = HadoopFileSystem(spark, folder)
    scheme, _, path = fs.qualified(folder).partition(":")
    if scheme == "file" and os.path.isdir(path):
        files = _read_mounted_files(spark, path, max_bytes)
    else:
        files = _read_files_with_spark(
            spark, [folder] if fs.exists(folder) else [], max_bytes
        )
    text = col("content").cast("string")
    return files.select(
        "file",
        "file_bytes",
        try_validate_utf8(text).alias("body"),
        when(text.isNull(), "too_large")
        .when(~is_valid_utf8(text), "not_utf8")
        .alias("fault"),
        regexp_extract("file", _PAYLOAD_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("payload_id"),
    )
