"""Hot key detection and skew-resistant joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.workspace import checkpoint

# A key with at most this many rows is never treated as hot: splitting it would cost more than it saves.
HOT_KEY_SETTING = "spark.quotemill.minHotKeyRows"
DEFAULT_MIN_HOT_KEY_ROWS = 10_000

BROADCAST_SETTING = "spark.quotemill.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have more rows than the average shuffle partition.

    There cannot be more hot keys than shuffle partitions, which bounds the broadcast size of ``table``. Its
    columns are ``_key``, a struct that allows null-safe matching, and ``_pieces``, the number of splits for the
    key at half an average partition each. ``pieces`` is the total number of splits across all hot keys.
    """

    keys: Sequence[str]
    table: DataFrame
    pieces: int

    def joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self.table), struct(*self.keys) == col("_key"), how)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-skewed keys and rows with hot keys."""
        return self.joined(df, "left_anti"), self.joined(df, "left_semi")


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the configured row count that a key must exceed to be considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_MIN_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys in ``df``, or None if there are none. Requires one scan of the key columns."""
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = get_min_hot_key_rows(spark)
    counts_df = df.groupBy(*keys).count().select(struct(*keys).alias("_key"), "count")
    # Union the total in as a null-key row so that it shares a shuffle with the per-key counts.
    total_df = counts_df.agg(lit(None), coalesce(F.sum("count"), lit(0)))
    top_counts = (
        counts_df.where(col("count") > min_rows)
        .union(total_df)
        .orderBy(desc("count"))
        .head(num_partitions + 1)
    )
    avg_partition_rows = top_counts[0]["count"] / num_partitions
    hot_records = [
        {"_key": key.asDict(), "_pieces": math.ceil(2 * count / avg_partition_rows)}
        for key, count in top_counts
        if key is not None and count > avg_partition_rows
    ]
    if not hot_records:
        return None
    schema = counts_df.withColumnRenamed("count", "_pieces").schema
    hot_keys_df = spark.createDataFrame(
        pa.Table.from_pylist(hot_records, to_arrow_schema(schema)), schema
    )
    return HotKeys(keys, hot_keys_df, sum(record["_pieces"] for record in hot_records))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key, salting the keys that are hot in ``df``.

    ``how`` must be an inner, left, semi or anti join. Adaptive query execution cannot split a skewed join when
    one side comes directly from an aggregation on the join key, as most lookup tables do.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = coalesce("_pieces", lit(1))
    # Hashing the partition ID spreads out exact duplicates. Unlike a random salt, it is stable across task retries.
    hashed_df = df.withColumn("_hash", xxhash64(*df.columns, spark_partition_id()))
    salted_df = hot_keys.joined(hashed_df, "left").select(
        *df.columns, pmod("_hash", num_salts).alias("_salt")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    replicated_df = hot_keys.joined(lookup_df, "left").select(
        *lookup_df.columns, all_salts
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the configured maximum row count for broadcasting a narrow DataFrame."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is within the broadcast row limit."""
    return df.count() <= get_max_broadcast_rows(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it is within the broadcast row limit."""
    df = checkpoint(df)
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized ``lookup_df``, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)
