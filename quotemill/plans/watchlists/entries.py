"""Join watchlist entries to their symbols' payloads and prices.

The join key is skewed because one symbol appears on most watchlists, so each join first aggregates the other side
to one row per symbol and then uses :func:`salted_join`. Symbols are matched exactly as entered, without normalization.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lag,
    lead,
    lit,
    product,
    sort_array,
    struct,
    when,
)

from quotemill.functions.changes import percent_change
from quotemill.functions.wording import REPORT_SUBJECT, report_line
from quotemill.operators.selection import max_row_per_key
from quotemill.operators.skew import salted_join
from quotemill.plans.bars.months import (
    drop_null_keys,
    monthly_changes,
    monthly_closes,
    series_window,
)
from quotemill.plans.payloads.verdicts import (
    RECENCY_ORDER,
    usable_payloads,
    with_validation_results,
)


def distinct_entries(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols on each watchlist."""
    return (
        watchlists.filter("symbol IS NOT NULL").select("list_id", "symbol").distinct()
    )


def entries_with_added_date(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols on each watchlist with their earliest ``added_on`` date, or null if unknown."""
    return (
        watchlists.filter("symbol IS NOT NULL")
        .groupBy("list_id", "symbol")
        .agg(F.min("added_on").alias("added_on"))
    )


def watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols across all watchlists."""
    return watchlists.filter("symbol IS NOT NULL").select("symbol").distinct()


def count_lists_per_symbol(watchlists: DataFrame) -> DataFrame:
    """Count the watchlists that contain each symbol, as ``list_count``."""
    return (
        distinct_entries(watchlists)
        .groupBy("symbol")
        .agg(count("*").alias("list_count"))
    )


def latest_watched_payloads(watchlists: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each watched symbol with its latest usable payload in ``payloads``, or a ``reason`` if it has none.

    The reason comes from the symbol's latest attempt, or is ``no_payload`` if the symbol was never requested.
    """
    validated = with_validation_results(payloads).withColumn(
        "usable", col("reason").isNull()
    )
    best_payloads = max_row_per_key(validated, ["symbol"], ["usable", *RECENCY_ORDER])
    reason = when(col("usable").isNull(), "no_payload").otherwise(col("reason"))
    return (
        watched_symbols(watchlists)
        .join(best_payloads, "symbol", "left")
        .withColumn("reason", reason)
        .drop("usable")
    )


def run_status(watchlists: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return a status per watchlist and process date: ``failure`` if any symbol lacks a usable payload, else ``success``."""
    # These sets stay small because they hold at most one element per day.
    run_dates = payloads.agg(collect_set("process_date")).scalar()
    usable_dates = (
        usable_payloads(payloads)
        .groupBy("symbol")
        .agg(collect_set("process_date").alias("answered"))
    )
    entries = watchlists.select("list_id", "symbol").distinct()
    has_usable_payload = coalesce(
        array_contains("answered", col("process_date")), lit(False)
    )
    missing_symbol = when(~has_usable_payload, col("symbol"))
    return (
        salted_join(entries, usable_dates, ["symbol"], "left")
        .withColumn("run_dates", run_dates)
        .withColumn("process_date", explode("run_dates"))
        .groupBy("list_id", "process_date")
        .agg(
            count("symbol").alias("symbol_count"),
            count(missing_symbol).alias("missing_count"),
            F.min(missing_symbol).alias("first_missing"),
        )
        .withColumn(
            "status", when(col("missing_count") > 0, "failure").otherwise("success")
        )
    )


def performance_since_added(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each watchlist entry's close as of the date it was added, its latest close, and the percent change."""
    # Keeping one close per day bounds the array size, and the as-of lookup on the array avoids a range join.
    close_series = (
        drop_null_keys(bars)
        .filter("close > 0")
        .groupBy("symbol", "date_from")
        .agg(F.max("close").alias("close"))
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("date_from", "close")), asc=False).alias(
                "newest_first"
            )
        )
    )
    entry_bar = get(
        F.filter("newest_first", lambda bar: bar["date_from"] <= col("added_on")), 0
    )
    return (
        salted_join(
            entries_with_added_date(watchlists), close_series, ["symbol"], "left"
        )
        .withColumns({"entry": entry_bar, "last": get("newest_first", 0)})
        .selectExpr(
            "list_id",
            "symbol",
            "added_on",
            "entry.date_from AS entry_date",
            "entry.close AS entry_close",
            "last.date_from AS last_date",
            "last.close AS last_close",
        )
        .withColumn("change", percent_change("last_close", "entry_close"))
    )


def list_returns(
    watchlists: DataFrame, bars: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compute the mean change per watchlist and month, compounded into an index ``level`` starting from ``base``.

    A symbol is included from the first full month after it was added, and excluded if that date is unknown.
    """
    changes = monthly_changes(bars).select("symbol", "month", "change")
    cumulative_growth = product(1 + col("mean_change") / 100).over(
        Window.partitionBy("list_id").orderBy("month")
    )
    return (
        salted_join(entries_with_added_date(watchlists), changes, ["symbol"])
        .filter("added_on < month")
        .groupBy("list_id", "month")
        .agg(count("*").alias("symbol_count"), avg("change").alias("mean_change"))
        .withColumn("level", cumulative_growth * base)
    )


def build_digests(
    subscribers: DataFrame, watchlists: DataFrame, bars: DataFrame
) -> DataFrame:
    """Build one message per subscriber, with sorted lines for the watchlist's symbols that have a monthly close.

    Each line is formatted once per symbol. The change is relative to the previous monthly close, however old.
    """
    symbol_window = series_window()
    lines = (
        monthly_closes(bars)
        .select(
            "symbol",
            col("date_from").alias("last_date_from"),
            col("close").alias("last_close"),
            percent_change("close", lag("close").over(symbol_window)).alias(
                "last_monthly_variation"
            ),
            lead("month").over(symbol_window).alias("next_month"),
        )
        .filter("next_month IS NULL")
        .select("symbol", report_line().alias("line"))
    )
    bodies = (
        salted_join(distinct_entries(watchlists), lines, ["symbol"])
        .groupBy("list_id")
        .agg(
            array_join(sort_array(collect_list("line")), "\n").alias("body"),
            count("*").alias("line_count"),
        )
    )
    return (
        subscribers.join(bodies, "list_id", "left")
        .fillna({"body": "", "line_count": 0})
        .select(
            "list_id",
            "recipient",
            lit(REPORT_SUBJECT).alias("subject"),
            "body",
            "line_count",
        )
    )
