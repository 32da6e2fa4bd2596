"""Test that the task count of per-partition sorts scales with the row count, using synthetic price histories."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quotemill.operators.sizing import TASK_ROWS_SETTING, bounded_tasks
from quotemill.plans.history.rows import COLUMNS, SERIES
from quotemill.sources.inputs import read_input
from tests.support import get_physical_plan, collect_sorted_rows, settings

ROWS_PER_TASK = 500
DAYS = ["2024-03-01", "2024-03-04", "2024-03-05", "2024-03-06"]
SYMBOLS = [f"S{i:02}" for i in range(50)]
ROWS = [
    (date_from, "1", "900", "0.5", "8", "7", day, symbol)
    for day in DAYS
    for symbol in reversed(SYMBOLS)
    for date_from in [day, *(f"{year}-01-31" for year in range(2000, 2019))]
]


def create_large_history(spark, folder, row_group=100):
    """Write and load 8 * ROWS_PER_TASK rows in one file that Spark would normally read in a single task."""
    table = pa.table(dict(zip(COLUMNS, zip(*ROWS))))
    pq.write_table(
        table,
        folder / "price_history.parquet",
        row_group,
        use_dictionary=False,
        compression="none",
    )
    return read_input(spark, str(folder), "price_history")


def small_task_settings(spark):
    return settings(
        spark,
        {
            TASK_ROWS_SETTING: ROWS_PER_TASK,
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "1",
        },
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(("row_group", "shuffled"), [(100, False), (len(ROWS), True)])
def test_shuffles_only_when_scan_is_not_splittable(
    spark, tmp_path, row_group, shuffled
):
    history_df = create_large_history(spark, tmp_path, row_group)
    with small_task_settings(spark), bounded_tasks(
        history_df, SERIES
    ) as partitioned_df:
        assert max_partition_rows(partitioned_df) <= 2 * ROWS_PER_TASK
        assert ("Exchange" in get_physical_plan(partitioned_df)) == shuffled
        assert collect_sorted_rows(partitioned_df) == sorted(ROWS)


def test_session_config_is_restored_after_failure(spark, tmp_path):
    with settings(spark, {TASK_ROWS_SETTING: ROWS_PER_TASK}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError), bounded_tasks(
            create_large_history(spark, tmp_path), SERIES
        ):
            raise OSError("The disk is full.")
        assert spark.conf.getAll == original_conf
