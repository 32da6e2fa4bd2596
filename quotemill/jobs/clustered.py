"""A clustered copy of the history, optimized for single-symbol lookups.

Rows are partitioned by a hash bucket of the symbol, and the files in each bucket are range-partitioned and
sorted by symbol and date. A large symbol can span consecutive files, so a hot key is not written by a
single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, split_part

from quotemill.operators.ordering import in_runs, sort_into_ranges
from quotemill.operators.sizing import bounded_tasks
from quotemill.plans.history.rows import COLUMNS
from quotemill.schemas import PRICE_HISTORY
from quotemill.sources.files import HadoopFileSystem
from quotemill.sources.stores import DEFAULT_BUCKETS

_BUCKET_COUNT_FILE = "_buckets"


def _bucket_id(symbol: Column, buckets: int) -> Column:
    return pmod(F.hash(symbol), lit(buckets))


def _read_clustered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{PRICE_HISTORY}, bucket int").parquet(path)


def write_clustered(
    history: DataFrame,
    path: str,
    buckets: int = DEFAULT_BUCKETS,
    num_tasks: int | None = None,
) -> None:
    """Write all rows unchanged to the new directory ``path``. Dates are sorted as strings, nulls first.

    ``num_tasks`` defaults to the number of shuffle partitions. Tasks stay balanced even if most rows are identical.
    """
    num_tasks = num_tasks or int(
        history.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_columns = ["bucket", "symbol", "date_from"]
    with bounded_tasks(history, COLUMNS) as partitioned_df:
        salted_df = in_runs(
            partitioned_df.select(
                *COLUMNS, _bucket_id(col("symbol"), buckets).alias("bucket")
            ),
            sort_columns,
        )
        sort_into_ranges(salted_df, [*sort_columns, "_run"], num_tasks).drop(
            "_run"
        ).write.partitionBy("bucket").parquet(path)
    HadoopFileSystem(history.sparkSession, path).write_text(
        f"{path}/{_BUCKET_COUNT_FILE}", str(buckets)
    )


def read_symbol(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Read one symbol's rows, using partition pruning on its bucket and predicate pushdown to skip row groups."""
    buckets = int(
        HadoopFileSystem(spark, path).read_text(f"{path}/{_BUCKET_COUNT_FILE}")
    )
    bucket_filter = col("bucket") == _bucket_id(lit(symbol), buckets)
    return (
        _read_clustered(spark, path)
        .filter(bucket_filter & (col("symbol") == symbol))
        .drop("bucket")
    )


def read_row_positions(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``row_count`` per symbol and date string, and the first row's position within the symbol.

    Positions are derived from file names and row indexes, so they reflect the physical storage order.
    """
    per_file_counts = (
        _read_clustered(spark, path)
        .groupBy("symbol", "date_from", col("_metadata.file_name").alias("file"))
        .agg(count("*").alias("rows"), F.min("_metadata.row_index").alias("first_row"))
    )
    task_number = split_part("file", lit("-"), lit(2)).cast("int")
    storage_order_window = Window.partitionBy("symbol").orderBy(
        task_number, "file", "first_row"
    )
    return (
        per_file_counts.withColumn(
            "position", F.sum("rows").over(storage_order_window) - col("rows") + 1
        )
        .groupBy("symbol", "date_from")
        .agg(
            F.sum("rows").alias("row_count"), F.min("position").alias("first_position")
        )
    )
