"""Maintain a table with one current bar per symbol and month by upserting the latest quotes.

A merge appends only new or changed bars, each as the next version of its (symbol, month) key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quotemill.plans.bars.months import month_bars
from quotemill.plans.payloads import bars, verdicts
from quotemill.schemas import BAR_COLUMNS, TYPED_BAR
from quotemill.sources.merging import VersionedTable
from quotemill.sources.stores import DEFAULT_BUCKETS
from quotemill.sources.table import WHOLE_TABLE, ParquetTable, symbol_bucket
from quotemill.workspace import checkpoint

_KEY_COLUMNS = ["symbol", "month"]


def current_bar_table(
    spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> VersionedTable:
    schema = f"symbol string, month date, {TYPED_BAR}, version int"
    return VersionedTable(
        ParquetTable(spark, path, schema, [symbol_bucket(num_buckets)], _KEY_COLUMNS),
        _KEY_COLUMNS,
        ["version"],
    )


def initialise_current_bars(table: VersionedTable, monthly_bars: DataFrame) -> None:
    """Overwrite the table with ``monthly_bars``, deduplicated to one bar per symbol and month."""
    table.stored.replace(
        [WHOLE_TABLE], month_bars(monthly_bars).withColumn("version", lit(0))
    )


def merge_quotes(table: VersionedTable, payloads: DataFrame) -> DataFrame:
    """Upsert the bars from each symbol's latest usable payload, and return all bars with this merge's ``action``.

    The action is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a month absent from the payloads. A new
    bar fully replaces the stored one, including nulls, so merging the same payloads again modifies no files.
    """
    source_df = checkpoint(
        bars.latest_monthly_bars(
            verdicts.latest_usable_payloads(payloads, ["symbol"]), ["symbol"]
        )
    )
    target_df = table.read(table.stored.create().partitions_of(source_df))
    stored_bar = col("stored")
    action = (
        when(stored_bar.isNull(), "inserted")
        .when(stored_bar == struct(*BAR_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    diff_df = checkpoint(
        source_df.join(
            target_df.select(
                *_KEY_COLUMNS, struct(*BAR_COLUMNS).alias("stored"), "version"
            ),
            _KEY_COLUMNS,
            "left",
        )
        .withColumns(
            {"action": action, "version": coalesce(col("version") + 1, lit(0))}
        )
        .drop("stored")
    )
    changed_df = diff_df.filter("action <> 'unchanged'")
    if affected_partitions := table.stored.partitions_of(changed_df):
        table.stored.append(changed_df, affected_partitions)
    merged_df = (
        table.read()
        .drop("version")
        .join(diff_df.select(*_KEY_COLUMNS, "action"), _KEY_COLUMNS, "left")
    )
    return merged_df.fillna({"action": "kept"})
