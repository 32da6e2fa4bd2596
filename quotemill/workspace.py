"""Helpers for sharing data and code with executors: storage that survives executor loss, and task serialization."""

import re
import sys
import tempfile
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder. A cluster session is refused,
    because its executors could not see a folder on this machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that downstream reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: list[dict], columns: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that tasks can read without starting Python workers."""
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
