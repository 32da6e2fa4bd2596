"""``lag`` and ``row_number`` for groups that are too large for one task.

A window function sorts each group in a single task. These operators range-partition the data instead, compute
within each sorted partition, and combine the results through a summary with one row per group and partition.
All sorts are ascending with nulls first, and null keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from quotemill.operators.skew import broadcast_if_small, find_hot_keys
from quotemill.workspace import checkpoint, create_local_dataframe

ROWS_PER_RUN = 2048


def in_runs(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort each partition and add a ``_run`` ID for each sorted run of at most ``ROWS_PER_RUN`` rows.

    Run IDs split up exact duplicates. The sort includes every column, so a retried task produces the same runs.
    """
    sorted_df = df.sortWithinPartitions(
        *order_by, *(name for name in df.columns if name not in order_by)
    )
    return sorted_df.withColumn(
        "_run", floor(monotonically_increasing_id() / ROWS_PER_RUN)
    )


def sort_into_ranges(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally by range-partitioning on ``columns`` and sorting within each partition.

    Rows with equal sort keys are also split, by their source partition ID. If ``num_partitions`` is omitted,
    adaptive query execution (AQE) chooses the partition count.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, *columns, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*columns)
    )


def _with_range_offsets(sorted_df: DataFrame) -> DataFrame:
    """Add the partition ID as ``_range`` and an ``_offset`` that increments within each partition.

    Spark resamples range boundaries on each evaluation; checkpointing gives all consumers the same boundaries.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_offset": monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _join_range_summary(
    ranged_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    join_key = struct(*keys, "_range")
    lookup_df = broadcast_if_small(
        summary_df.select(join_key.alias("_piece"), *columns)
    )
    return ranged_df.join(lookup_df, join_key == col("_piece"))


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add ``rank``, the 1-based row number within the group (unique even for ties), and ``group_size``."""
    ranged_df = _with_range_offsets(sort_into_ranges(df, [*keys, *order_by]))
    window = Window.partitionBy(*keys)
    rows_before = F.sum("_rows").over(window.orderBy("_range")) - col("_rows")
    summary_df = (
        ranged_df.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_offset").alias("_first"))
        .withColumns(
            {
                "_shift": rows_before - col("_first") + 1,
                "group_size": F.sum("_rows").over(window),
            }
        )
    )
    return _join_range_summary(
        ranged_df, summary_df, keys, "_shift", "group_size"
    ).select(*df.columns, (col("_offset") + col("_shift")).alias("rank"), "group_size")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``rows_before`` and ``weight_before``: the count and total weight of all preceding rows in the table."""
    ranged_df = _with_range_offsets(sort_into_ranges(df, order_by))
    summary_df = ranged_df.groupBy("_range").agg(
        count("*"), F.sum(weight_col), F.min("_offset")
    )
    range_offsets, total_rows, total_weight = [], 0, 0
    for range_id, rows_in_range, weight_in_range, first_offset in sorted(
        summary_df.collect()
    ):
        range_offsets.append(
            {
                "_range": range_id,
                "_shift": total_rows - first_offset,
                "_carried": total_weight,
            }
        )
        total_rows = total_rows + rows_in_range
        total_weight = total_weight + weight_in_range
    lookup_df = create_local_dataframe(
        df.sparkSession, range_offsets, "_range int, _shift bigint, _carried bigint"
    )
    local_sum = F.sum(weight_col).over(Window.partitionBy("_range").orderBy("_offset"))
    return ranged_df.join(broadcast(lookup_df), "_range").select(
        *df.columns,
        (col("_offset") + col("_shift")).alias("rows_before"),
        (col("_carried") + local_sum - col(weight_col)).alias("weight_before"),
    )


def with_lag_across_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lag_col: str,
    num_partitions: int,
) -> DataFrame:
    """Compute :func:`with_lag` for the rows of hot keys, spread over ``num_partitions`` range partitions.

    The partition count is fixed because AQE coalesces by size in bytes: large numbers of duplicates compress
    to almost nothing and would be merged back into a single task.
    """
    ranged_df = _with_range_offsets(
        sort_into_ranges(
            df.repartition(num_partitions), [*keys, *order_by], num_partitions
        )
    )
    summary_df = (
        ranged_df.groupBy(*keys, "_range")
        .agg(
            F.min("_offset").alias("_first"),
            max_by(value_col, "_offset").alias("_last_value"),
        )
        .withColumn(
            "_carried",
            F.lag("_last_value").over(Window.partitionBy(*keys).orderBy("_range")),
        )
    )
    local_lag = F.lag(value_col).over(Window.partitionBy("_range").orderBy("_offset"))
    lagged_df = ranged_df.repartitionById(num_partitions, "_range").withColumn(
        "_inside", local_lag
    )
    lag = when(col("_offset") == col("_first"), col("_carried")).otherwise(
        col("_inside")
    )
    return _join_range_summary(
        lagged_df, summary_df, keys, "_first", "_carried"
    ).select(*df.columns, lag.alias(lag_col))


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lag_col: str,
) -> DataFrame:
    """Add ``lag_col`` with the previous row's ``value_col`` within each group, or null for the first row.

    Non-skewed keys need one shuffle and a window. Only hot keys incur the cost of range partitioning.
    """
    lag = F.lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(lag_col, lag)
    regular_df, hot_df = hot_keys.split(df)
    lagged_hot_df = with_lag_across_ranges(
        hot_df, keys, order_by, value_col, lag_col, hot_keys.pieces
    )
    return regular_df.withColumn(lag_col, lag).unionByName(lagged_hot_df)
