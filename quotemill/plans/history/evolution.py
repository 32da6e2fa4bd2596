"""Change tracking across history snapshots: diffs, SCD Type 2 versions and point-in-time queries.

Each function first deduplicates to at most one row per symbol, snapshot and month before shuffling.
The row count per symbol is then bounded by the date range, however many duplicates refreshes have added.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from quotemill.functions.changes import month_start, percent_change
from quotemill.functions.text import cast_text_columns
from quotemill.operators.selection import max_row_per_key, prune_to_top_values
from quotemill.operators.sizing import bounded_tasks
from quotemill.plans.history.rows import COLUMNS, SERIES, dated_rows, parse_valid_rows
from quotemill.schemas import BAR_COLUMNS, BAR_ORDER
from quotemill.workspace import checkpoint


def _valid_rows_with_month(history: DataFrame) -> DataFrame:
    return parse_valid_rows(history).withColumn("month", month_start("date_from"))


def _bars_with_adjacent_snapshots(history: DataFrame) -> DataFrame:
    """Return one ``bar`` per symbol, snapshot and month, along with the bars from the adjacent snapshots.

    ``previous_date`` and ``next_date`` are the dates of the symbol's adjacent snapshots. ``previous_bar`` and
    ``next_bar`` are the same month's bars in those snapshots, or null if the month is missing there.
    """
    epoch_day = unix_date("process_date")
    earlier_window = (
        Window.partitionBy("symbol")
        .orderBy(epoch_day)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    later_window = (
        Window.partitionBy("symbol")
        .orderBy(epoch_day.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    month_window = Window.partitionBy("symbol", "month").orderBy("process_date")

    def adjacent_bar(shift: Callable[[str], Column], date_col: str) -> Column:
        return when(
            shift("process_date").over(month_window) == col(date_col),
            shift("bar").over(month_window),
        )

    return (
        max_row_per_key(_valid_rows_with_month(history), [*SERIES, "month"], BAR_ORDER)
        .select(*SERIES, "month", struct(*BAR_COLUMNS).alias("bar"))
        .withColumn("previous_date", F.max("process_date").over(earlier_window))
        .withColumn("next_date", F.min("process_date").over(later_window))
        .withColumns(
            {
                "previous_bar": adjacent_bar(lag, "previous_date"),
                "next_bar": adjacent_bar(lead, "next_date"),
            }
        )
    )


def differences(history: DataFrame) -> DataFrame:
    """Return the months that each snapshot ``added``, ``removed``, ``redated`` or ``restated`` per symbol.

    Each snapshot is compared with the most recent earlier snapshot that contains the symbol.
    """
    # Each bar emits up to two events: a change from the previous snapshot and a removal in the next one.
    events = expr("""
        stack(2,
            process_date, previous_date,
            CASE
                WHEN previous_date IS NULL THEN NULL
                WHEN previous_bar IS NULL THEN 'added'
                WHEN previous_bar.date_from <> bar.date_from THEN 'redated'
                WHEN previous_bar <> bar THEN 'restated'
            END,
            previous_bar.close, bar.close,

            next_date, process_date,
            CASE WHEN next_date IS NOT NULL AND next_bar IS NULL THEN 'removed' END,
            bar.close, double(NULL))
        """)
    event_columns = ["previous_process_date", "kind", "old_close", "new_close"]
    return (
        _bars_with_adjacent_snapshots(history)
        .select("symbol", "month", events.alias("process_date", *event_columns))
        .filter("kind IS NOT NULL")
        .select(*SERIES, "month", *event_columns)
    )


def count_snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the old, new, removed and added rows per symbol between two versions of a snapshot.

    Rows are compared on all eight string columns, and duplicates count. Rows without a symbol are grouped under null.
    """
    tagged = old.select(*COLUMNS, lit(False).alias("is_new")).union(
        new.select(*COLUMNS, lit(True))
    )
    counts = tagged.groupBy(*COLUMNS).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    delta = col("new") - col("old")
    return counts.groupBy("symbol").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(greatest(-delta, lit(0))).alias("removed_rows"),
        F.sum(greatest(delta, lit(0))).alias("added_rows"),
    )


def versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions: one row per symbol, month and run of consecutive snapshots with an unchanged bar.

    ``valid_to`` is exclusive: the date of the symbol's first snapshot after the run, or null for the current version.
    """
    is_start = ~col("bar").eqNullSafe(col("previous_bar"))
    is_end = ~col("bar").eqNullSafe(col("next_bar"))
    # Only the first and last row of each run are kept, so a multi-snapshot run ends on the next row.
    run_end_date = lead("next_date").over(
        Window.partitionBy("symbol", "month").orderBy("process_date")
    )
    return (
        _bars_with_adjacent_snapshots(history)
        .filter(is_start | is_end)
        .withColumn("valid_to", when(is_end, col("next_date")).otherwise(run_end_date))
        .filter(is_start)
        .select(
            "symbol",
            "month",
            col("process_date").alias("valid_from"),
            "valid_to",
            "bar.*",
        )
    )


def versions_as_of(bar_versions: DataFrame, day: date) -> DataFrame:
    """Filter :func:`versions` to those valid on ``day``, which yields the same bars as :func:`as_of`."""
    return bar_versions.filter(
        (col("valid_from") <= day) & coalesce(col("valid_to") > day, lit(True))
    )


def latest_snapshots(history: DataFrame, order: Sequence[str] = BAR_ORDER) -> DataFrame:
    """Return each symbol's latest snapshot, keeping the ``order`` columns of each month's greatest row by ``order``."""
    rows = _valid_rows_with_month(history).select(
        "symbol", "month", "process_date", *order
    )
    return (
        max_row_per_key(rows, ["symbol", "month"], ["process_date", *order])
        .withColumn("_latest", F.max("process_date").over(Window.partitionBy("symbol")))
        .filter("process_date = _latest")
        .drop("_latest")
    )


def as_of(history: DataFrame, day: date) -> DataFrame:
    """Return each symbol's bars from its latest snapshot on or before ``day``."""
    # Valid date strings sort chronologically, and filtering on the raw string allows Parquet predicate pushdown.
    history_to_date = history.filter(col("process_date") <= day.isoformat())
    return latest_snapshots(history_to_date).select(
        "symbol", "month", "process_date", *BAR_COLUMNS
    )


def daily_closes(history: DataFrame) -> DataFrame:
    """Derive daily closes and their ``change`` from the month-to-date bar in each snapshot.

    If several snapshots cover the same trading day, use the latest. Within a snapshot, use the highest-volume row.
    """
    with bounded_tasks(history, SERIES) as partitioned:
        rows = dated_rows(partitioned).select(*SERIES, "date_from", "volume", "close")
        last_rows = checkpoint(
            cast_text_columns(prune_to_top_values(rows, SERIES, "date_from", 1))
        )
    flagged = last_rows.withColumn("priced", coalesce(col("close") > 0, lit(False)))
    snapshot_closes = max_row_per_key(
        flagged, SERIES, ["date_from", "priced", "volume", "close"]
    ).filter("priced")
    daily_rows = max_row_per_key(
        snapshot_closes.repartition("symbol"), ["symbol", "date_from"], ["process_date"]
    )
    window = Window.partitionBy("symbol").orderBy("date_from")
    return daily_rows.select(
        "symbol",
        col("date_from").alias("trading_day"),
        "process_date",
        "close",
        lag("date_from").over(window).alias("previous_day"),
        percent_change("close", lag("close").over(window)).alias("change"),
    )
