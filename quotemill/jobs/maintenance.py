"""Maintenance jobs for the stored history: import, retention, compaction and migration."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, xxhash64

from quotemill import schemas
from quotemill.functions.text import read_date
from quotemill.operators.sizing import bounded_tasks
from quotemill.plans.bars.checks import validate_bars
from quotemill.plans.bars.variation import with_variation
from quotemill.plans.history import evolution
from quotemill.plans.history.rows import (
    COLUMNS,
    SERIES,
    parse_with_rejections,
    with_text_variation,
)
from quotemill.sources.stores import StoredHistory
from quotemill.sources.table import ParquetTable
from quotemill.sources.warehouse import Warehouse, to_text_layout
from quotemill.workspace import materialize_as_parquet

log = logging.getLogger(__name__)


def _list_process_dates(history: DataFrame) -> list[date | None]:
    """List a text history's process dates, with None for unparseable values. Scans only that column."""
    raw_dates_df = history.select("process_date").distinct()
    return [
        row[0]
        for row in raw_dates_df.select(read_date("process_date")).distinct().collect()
    ]


def import_history(price_history: DataFrame, history: StoredHistory) -> None:
    """Append a warehouse export to the text history as is, with nulls for the missing monthly variation."""
    dates = _list_process_dates(price_history)
    with bounded_tasks(price_history, SERIES) as partitioned_df:
        history.append(
            partitioned_df.withColumn("monthly_variation", lit(None).cast("double")),
            dates,
        )


def import_into_warehouse(price_history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append an export to a warehouse, adding the monthly variation. Return the rows rejected as too long."""
    return warehouse.load(to_text_layout(with_text_variation(price_history)))


def find_expired_dates(
    stored_dates: Iterable[date], keep_latest: int = 3
) -> list[date]:
    """Return the dates that are neither among the ``keep_latest`` most recent nor the latest in their month."""
    newest_first = sorted(set(stored_dates), reverse=True)
    latest_by_month = {(day.year, day.month): day for day in reversed(newest_first)}
    return sorted(set(newest_first[keep_latest:]) - set(latest_by_month.values()))


def expire_snapshots(history: StoredHistory, keep_latest: int = 3) -> list[date]:
    """Drop the snapshots selected by :func:`find_expired_dates` and return their dates.

    Rows without a parseable process date are retained. Retention depends only on the list of dates, and no
    retained date depends on an expired one, so an interrupted run is safe to retry.
    """
    history.create()
    expired_dates = find_expired_dates(
        (date.fromisoformat(day) for day, *_ in history.partitions() if day),
        keep_latest,
    )
    history.drop(expired_dates)
    log.info("Deleted %d expired snapshots.", len(expired_dates))
    return expired_dates


def compact(
    history: StoredHistory, process_dates: Iterable[date] | None = None
) -> list[date | None]:
    """Deduplicate the text history's snapshots that contain exact duplicates, and return their dates.

    Duplicates are detected by row hash, which shuffles 8 bytes instead of the full row; a collision only causes
    an unnecessary rewrite. The rewrite compares all eight string columns and is safe to interrupt at any point.
    """
    history.create()
    history_df = history.read(process_dates)
    duplicate_flags_df = history_df.groupBy(read_date("process_date")).agg(
        (count("*") > count_distinct(xxhash64(*COLUMNS))).alias("has_repeats")
    )
    dates_with_duplicates = [
        row[0] for row in duplicate_flags_df.filter("has_repeats").collect()
    ]
    if dates_with_duplicates:
        max_variation = F.max("monthly_variation").alias("monthly_variation")
        history.rewrite(
            dates_with_duplicates, lambda df: df.groupBy(*COLUMNS).agg(max_variation)
        )
    log.info("Compacted %d snapshots.", len(dates_with_duplicates))
    return dates_with_duplicates


def migrate_to_typed(
    history: DataFrame, table: ParquetTable, quarantine_path: str
) -> None:
    """Append text history rows to a typed table, computing the monthly variation within each snapshot.

    Rows without a symbol or a parseable date are written unchanged, with a rejection reason, to the new directory
    ``quarantine_path``. ``history`` is read and parsed once, so every row is accounted for even if the source is
    a warehouse that is still receiving loads.
    """
    parsed_df = materialize_as_parquet(parse_with_rejections(history), "migration")
    parsed_df.filter("unplaced IS NOT NULL").select("unplaced.*").write.parquet(
        quarantine_path
    )
    valid_df = parsed_df.filter("unplaced.reason IS NULL").drop("unplaced")
    table.append(with_variation(valid_df, SERIES), table.partitions_of(valid_df))


def write_versions(history: DataFrame, path: str) -> DataFrame:
    """Write the history's bar versions to the new directory ``path`` and read them back."""
    evolution.versions(history).write.parquet(path)
    schema = f"symbol string, month date, valid_from date, valid_to date, {schemas.TYPED_BAR}"
    return history.sparkSession.read.schema(schema).parquet(path)


def split_valid_and_invalid_bars(
    bars: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and invalid bars to two new directories. Return the invalid bars with their rejection reason."""
    valid_df, invalid_df = validate_bars(bars)
    valid_df.write.parquet(clean_path)
    invalid_df.write.parquet(quarantine_path)
    return bars.sparkSession.read.schema(invalid_df.schema).parquet(quarantine_path)
