"""Approximate distinct counts for the history, stored as HyperLogLog sketches to avoid rescanning old snapshots."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from quotemill.functions.text import read_date
from quotemill.schemas import BAR_COLUMNS
from quotemill.sources.stores import BY_PROCESS_DATE, StoredHistory
from quotemill.sources.table import ParquetTable

# 2**14 registers give a standard error of 0.8 percent in about 8 KB per sketch.
HLL_LG_CONFIG_K = 14


def sketch_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = "process_date date, row_count bigint, symbol_sketch binary, bar_sketch binary, files string"
    return ParquetTable(spark, path, schema, [BY_PROCESS_DATE])


def update_sketches(
    table: ParquetTable,
    history: DataFrame,
    reloaded: Iterable[date] = (),
    fingerprints: Mapping[str, str] | None = None,
) -> None:
    """Compute sketches for snapshots that have none, and recompute them for the ``reloaded`` dates.

    ``fingerprints`` maps each date to a fingerprint of its source files, which is stored with the sketch.
    """
    reloaded = [day.isoformat() for day in reloaded]
    fingerprint_map = create_map(
        *(lit(value) for entry in (fingerprints or {}).items() for value in entry)
    )
    up_to_date_dates = [
        day for (day,) in table.create().partitions() if day not in reloaded
    ]
    # xxhash64 skips nulls, so without the null flags, rows with the same value in different columns could collide.
    bar_hash = xxhash64(
        "symbol", *BAR_COLUMNS, *(col(name).isNull() for name in BAR_COLUMNS)
    )
    sketches_df = (
        history.filter(
            col("symbol").isNotNull() & ~col("process_date").isin(up_to_date_dates)
        )
        .groupBy(read_date("process_date").alias("process_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("symbol"), HLL_LG_CONFIG_K).alias("symbol_sketch"),
            hll_sketch_agg(bar_hash, HLL_LG_CONFIG_K).alias("bar_sketch"),
        )
        .filter("process_date IS NOT NULL")
        .withColumn(
            "files",
            fingerprint_map.cast("map<string, string>")[
                col("process_date").cast("string")
            ],
        )
    )
    table.drop(reloaded)
    table.append(sketches_df)


def refresh_stored_sketches(table: ParquetTable, history: StoredHistory) -> None:
    """Refresh the sketches of new or modified snapshots, reading only their partitions.

    Sketches of expired snapshots are retained, since their bars still contribute to the cumulative count.
    """
    current_fingerprints = {
        day: history.fingerprint((day,)) for (day,) in history.partitions() if day
    }
    stored_df = table.create().read().select("process_date", "files")
    stored_fingerprints = {
        str(day): fingerprint for day, fingerprint in stored_df.collect()
    }
    stale_dates = [
        date.fromisoformat(day)
        for day in current_fingerprints
        if stored_fingerprints.get(day) != current_fingerprints[day]
    ]
    update_sketches(table, history.read(stale_dates), stale_dates, current_fingerprints)


def estimate_distinct_counts(table: ParquetTable) -> DataFrame:
    """Return each process date's row count and estimates of distinct symbols, bars and cumulative bars."""
    # The table has one row per day, so this unpartitioned window stays small.
    cumulative_sketch = hll_union_agg("bar_sketch").over(Window.orderBy("process_date"))
    return table.read().select(
        "process_date",
        "row_count",
        hll_sketch_estimate("symbol_sketch").alias("symbol_count"),
        hll_sketch_estimate("bar_sketch").alias("bar_count"),
        hll_sketch_estimate(cumulative_sketch).alias("bars_so_far"),
    )
