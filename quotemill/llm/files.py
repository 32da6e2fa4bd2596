"""Manifest-based I/O for binary files written directly by Spark tasks.

Each task attempt writes uniquely named files and returns their names. Spark commits the names from successful
attempts as the folder's manifest, and readers open only the files it lists. Orphaned files from a lost executor
are therefore never read, and nothing has to be renamed or deleted. A folder is a path or URI that ``pyarrow.fs``
can access from every executor.
"""

import io
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return (
        fs.FileSystem.from_uri(folder)
        if "://" in folder
        else (fs.LocalFileSystem(), folder)
    )


def create_file(folder: str, file_index: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file for this task and return its name and output stream. Names sort by partition, then ``file_index``."""
    filesystem, path = _resolve_filesystem(folder)
    name = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in ``folder`` for random-access reading."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def commit_manifest(manifest: DataFrame, folder: str) -> None:
    """Commit the files listed in ``manifest``. Fails if the folder already has a manifest."""
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per committed ``file``."""
    return spark.read.parquet(f"{folder}/manifest")


def repartition_manifest(manifest: DataFrame, files_per_task: int = 2) -> DataFrame:
    """Repartition the manifest by row count, since its size in bytes does not reflect the work per file."""
    return manifest.repartition(max(1, -(-manifest.count() // files_per_task)))


def write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays to a new ``.npz`` file for this task and return its name."""
    np.savez(buffer := io.BytesIO(), *arrays)
    name, stream = create_file(folder, 0, ".npz")
    with stream:
        stream.write(buffer.getbuffer())
    return name


def read_arrays(folder: str, name: str) -> list[np.ndarray]:
    with open_file(folder, name) as source:
        return list(np.load(io.BytesIO(source.read())).values())


def repartition_file_pairs(
    pairs: DataFrame, first_col: str, second_col: str, pairs_per_task: int = 64
) -> DataFrame:
    """Range-partition already materialised file name pairs so that each task sees them grouped by ``first_col``."""
    num_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        pairs.count() // pairs_per_task,
    )
    return pairs.repartitionByRange(
        num_partitions, first_col, second_col
    ).sortWithinPartitions(first_col)
