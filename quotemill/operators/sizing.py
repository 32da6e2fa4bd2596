"""Task sizing by row count, for stages that sort each task's entire input.

Spark splits a scan by size on disk. Quote text expands roughly 15x during a sort, so a partition that is small
on disk can exhaust executor memory.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

TASK_ROWS_SETTING = "spark.quotemill.rowsPerSortingTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"


def _total_and_max_partition_weight(
    rows: DataFrame, weight: str | None
) -> tuple[int, int]:
    """Return the total weight and the maximum partition weight, using row counts if ``weight`` is not given."""
    size_expr = F.sum(weight) if weight else count("*")
    partition_sizes_df = rows.groupBy(spark_partition_id()).agg(size_expr.alias("size"))
    total_weight, max_weight = partition_sizes_df.agg(
        F.sum("size"), F.max("size")
    ).first()
    return total_weight or 0, max_weight or 0


@contextmanager
def _override_scan_partitions(spark: SparkSession, tasks: int) -> Iterator[None]:
    original_value = spark.conf.get(_SCAN_TASKS_SETTING, None)
    spark.conf.set(
        _SCAN_TASKS_SETTING,
        max(tasks, int(original_value or spark.sparkContext.defaultParallelism)),
    )
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_SCAN_TASKS_SETTING)
        else:
            spark.conf.set(_SCAN_TASKS_SETTING, original_value)


@contextmanager
def bounded_tasks(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> Iterator[DataFrame]:
    """Yield ``rows`` partitioned so that larger inputs increase the task count rather than the task size.

    This only applies to actions run inside the ``with`` block. File scans get smaller splits through a session
    config that is restored on exit. The data is shuffled only if a partition still exceeds twice the target size,
    e.g. because of a huge row group; it is then repartitioned by ``keys`` and source partition ID. ``weight`` names
    a column holding the number of rows that each input row will expand to.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    total_weight, max_weight = _total_and_max_partition_weight(rows, weight)
    if max_weight <= rows_per_task:
        yield rows
        return
    tasks = math.ceil(total_weight / rows_per_task)
    with _override_scan_partitions(spark, tasks):
        if _total_and_max_partition_weight(rows, weight)[1] > 2 * rows_per_task:
            rows = rows.withColumn("_origin", spark_partition_id()).repartition(
                tasks, *keys, "_origin"
            )
        yield rows.drop("_origin")
