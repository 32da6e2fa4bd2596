"""Flatten decoded payloads into bars.

A response contains a symbol's full history, so its bars are sorted and compared within the payload row.
Building a snapshot with its monthly changes therefore does not shuffle any bars.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from quotemill.functions import answers
from quotemill.functions.changes import month_start, percent_change
from quotemill.functions.text import read_date, read_price, cast_text_columns
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.operators.selection import max_row_per_key
from quotemill.plans.payloads.verdicts import (
    RECENCY_ORDER,
    SNAPSHOT_KEY,
    decode,
    decode_usable,
    usable_payloads,
)
from quotemill.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS


def text_bars(decoded: DataFrame, *carried: str) -> DataFrame:
    """Explode payloads into one row per bar with raw string values, passing through the ``carried`` columns."""
    exploded = decoded.select(*carried, explode("series").alias("date_from", "bar"))
    return exploded.select(
        *carried, "date_from", *answers.extract_bar_values(col("bar"))
    )


def dated_bars(decoded: DataFrame, *carried: str) -> DataFrame:
    """Return the :func:`text_bars` rows with a valid date. The date is parsed; the values remain strings."""
    bars = with_column_no_pushdown(
        text_bars(decoded, *carried), "date_from", read_date("date_from")
    )
    return bars.filter("date_from IS NOT NULL")


def _with_ordered_bars(decoded: DataFrame, by_text: bool = False) -> DataFrame:
    return with_column_no_pushdown(
        decoded, "bars", answers.to_sorted_bars(col("series"), by_text)
    )


def _explode_with_previous_close(
    decoded: DataFrame, by_text: bool, carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per raw bar, with its ``placed`` flag and the parsed close of the ``previous`` flagged bar."""
    bars = col("bars")
    passthrough_columns = [*SNAPSHOT_KEY, *carried]
    bars_with_previous = transform(
        bars,
        lambda bar, index: struct(
            bar.alias("bar"), answers.get_previous_close(bars, index)
        ),
    )
    exploded = _with_ordered_bars(decoded, by_text).select(
        *passthrough_columns, inline(bars_with_previous).alias("bar", "previous")
    )
    return exploded.select(
        *passthrough_columns, "bar.*", read_price("previous").alias("previous")
    )


def text_snapshots(decoded: DataFrame, by_text: bool) -> DataFrame:
    """Build text history rows: every bar, parseable or not, with its process date and ``monthly_variation``.

    The change is relative to the previous bar in the payload. With ``by_text``, bars are ordered by their raw
    date string; otherwise bars with an invalid date are skipped in the comparison and get a null change.
    """
    process_date_text = col("process_date").cast("string")
    variation = percent_change(read_price("close"), "previous").alias(
        "monthly_variation"
    )
    return _explode_with_previous_close(decoded, by_text).select(
        *BAR_COLUMNS, variation, process_date_text, "symbol"
    )


def typed_snapshots(decoded: DataFrame, *carried: str) -> DataFrame:
    """Build typed history rows: the bars with a valid date, each with its ``monthly_variation``."""
    typed_bars = cast_text_columns(
        _explode_with_previous_close(decoded, by_text=False, carried=carried).filter(
            "placed"
        )
    )
    return typed_bars.select(
        *SNAPSHOT_KEY,
        *BAR_COLUMNS,
        percent_change("close", "previous").alias("monthly_variation"),
        *carried,
    )


def undated_bars(decoded: DataFrame, *carried: str) -> DataFrame:
    """Return the bars that :func:`typed_snapshots` drops, as raw strings with a rejection ``reason``."""
    undated = text_bars(decoded, *SNAPSHOT_KEY, *carried).filter(
        read_date("date_from").isNull()
    )
    return undated.withColumn("reason", lit("unreadable_date_from"))


def latest_monthly_bars(decoded: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Return the latest typed bar per symbol and ``month``, taken from the latest payload covering that month.

    ``carried`` must include the symbol and, if a symbol can have several payloads, the recency columns.
    """
    bars_with_month = dated_bars(decoded, *carried).withColumn(
        "month", month_start("date_from")
    )
    recency_columns = [name for name in RECENCY_ORDER if name in carried]
    return cast_text_columns(
        max_row_per_key(
            bars_with_month, ["symbol", "month"], [*recency_columns, "date_from"]
        )
    )


def latest_quotes(decoded: DataFrame, *carried: str) -> DataFrame:
    """Return each payload's latest dated bar (``last_date_from``, ``last_close``) and the ``previous_close``."""

    def collect_two_valid_dates(acc: Column, date_text: Column) -> Column:
        return when(
            (size(acc) < 2) & read_date(date_text).isNotNull(),
            array_append(acc, date_text),
        ).otherwise(acc)

    def get_close(date_text: Column) -> Column:
        return answers.extract_bar_values(try_element_at("series", date_text))[
            BAR_VALUE_COLUMNS.index("close")
        ]

    # Valid date strings sort chronologically, so only the last few dates and two bars need to be parsed.
    last_two_dates = aggregate(
        sort_array(map_keys("series"), asc=False),
        array().cast("array<string>"),
        collect_two_valid_dates,
    )
    with_dates = with_column_no_pushdown(decoded, "_dates", last_two_dates)
    with_closes = with_column_no_pushdown(
        with_dates, "_closes", transform("_dates", get_close)
    )
    return with_closes.select(
        *carried,
        get("_dates", 0).cast("date").alias("last_date_from"),
        read_price(get("_closes", 0)).alias("last_close"),
        read_price(get("_closes", 1)).alias("previous_close"),
    )


def extract_all_bars(payloads: DataFrame) -> DataFrame:
    """Return all typed bars of the usable payloads with their raw ``date_text``, deduplicating by ``payload_id``."""
    deduplicated = decode(usable_payloads(payloads).dropDuplicates(["payload_id"]))
    bars = text_bars(deduplicated, "payload_id", "symbol", "process_date")
    return cast_text_columns(
        bars.select(
            "payload_id",
            col("date_from").alias("date_text"),
            "symbol",
            "process_date",
            *BAR_COLUMNS,
        )
    )


def summarize_payloads(payloads: DataFrame) -> DataFrame:
    """Return each usable payload's bar count, counts of bars with invalid dates or values, and date range."""
    return (
        extract_all_bars(payloads)
        .groupBy("payload_id", "symbol", "process_date")
        .agg(
            count("*").alias("bar_count"),
            count_if(col("date_from").isNull()).alias("undated_bars"),
            count_if(
                expr(" OR ".join(f"{name} IS NULL" for name in BAR_VALUE_COLUMNS))
            ).alias("incomplete_bars"),
            F.min("date_from").alias("first_date"),
            F.max("date_from").alias("last_date"),
        )
    )


def union_all_feeds(
    bars: DataFrame, history: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Union the three feeds under one typed schema, tagging each row with its ``feed``. Duplicates are kept."""
    feeds = {
        "bars": bars.withColumn("process_date", lit(None).cast("date")),
        "history": history,
        "payloads": text_bars(decode_usable(payloads), *SNAPSHOT_KEY),
    }
    tagged_feeds = (
        cast_text_columns(feed).select(
            lit(name).alias("feed"), "symbol", "process_date", *BAR_COLUMNS
        )
        for name, feed in feeds.items()
    )
    return functools.reduce(DataFrame.unionByName, tagged_feeds)
