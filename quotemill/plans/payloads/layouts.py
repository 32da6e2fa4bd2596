"""Detect schema drift in the service's bars. Values are mapped by position, so reordered fields corrupt prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    get,
    inline,
    lit,
    map_filter,
    map_keys,
    map_values,
    size,
    struct,
    transform,
)

from quotemill.functions.answers import extract_bar_values
from quotemill.functions.text import read_price, cast_text_columns
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.plans.payloads.verdicts import decode_usable
from quotemill.schemas import BAR_VALUE_COLUMNS

# Match a field's full name or its initial, case-insensitively and with an optional numeric prefix.
FIELD_NAME_PATTERNS = {
    name: rf"(?i)\A(?:[0-9]+\. *)?(?:{name}|{name[0]})\z" for name in BAR_VALUE_COLUMNS
}


def layout_of(bar: Column) -> Column:
    """Return a bar's field names in source order, joined by ``|``."""
    return coalesce(array_join(map_keys(bar), "|"), lit(""))


def layout_counts(payloads: DataFrame) -> DataFrame:
    """Count bars, payloads and symbols per process date and layout, and add the date each layout was first seen.

    Layouts are counted within each payload row, so redelivered payloads are deduplicated on a few narrow rows
    and response bodies are never shuffled.
    """
    layouts = col("layouts")
    counts_by_layout = transform(
        array_distinct(layouts),
        lambda layout: struct(
            layout, size(layouts) - size(array_remove(layouts, layout))
        ),
    )
    per_payload = (
        with_column_no_pushdown(
            decode_usable(payloads),
            "layouts",
            transform(map_values("series"), layout_of),
        )
        .select(
            "payload_id",
            "process_date",
            "symbol",
            inline(counts_by_layout).alias("layout", "bars"),
        )
        .distinct()
    )
    return (
        per_payload.groupBy("process_date", "layout")
        .agg(
            F.sum("bars").alias("bar_count"),
            count("*").alias("payload_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
        .withColumn(
            "first_seen", F.min("process_date").over(Window.partitionBy("layout"))
        )
    )


def _has_misplaced_field(names: Column) -> Column:
    """Check whether any recognized field name appears at an unexpected position."""

    def is_misplaced(name: Column, position: Column) -> Column:
        misplaced = lit(False)
        for expected_position, pattern in enumerate(FIELD_NAME_PATTERNS.values()):
            misplaced |= (position != expected_position) & name.rlike(pattern)
        return misplaced

    return array_contains(transform(names, is_misplaced), True)


def find_misbound_bars(payloads: DataFrame) -> DataFrame:
    """Return the bars that positional mapping loads incorrectly, with their values resolved by field name.

    ``loaded_close`` is the value that the load jobs read as the close. Each payload's few distinct layouts
    are checked first, so only affected payloads are exploded.
    """
    bar = col("bar")

    def get_value_by_name(pattern: str) -> Column:
        return get(map_values(map_filter(bar, lambda name, _: name.rlike(pattern))), 0)

    layouts = array_distinct(
        transform(map_values("series"), lambda fields: map_keys(fields))
    )
    affected_payloads = (
        decode_usable(payloads)
        .filter(exists(layouts, _has_misplaced_field))
        .dropDuplicates(["payload_id"])
    )
    return cast_text_columns(
        affected_payloads.select(
            "payload_id",
            "symbol",
            "process_date",
            explode("series").alias("date_text", "bar"),
        )
        .filter(_has_misplaced_field(map_keys(bar)))
        .select(
            "payload_id",
            "date_text",
            "symbol",
            "process_date",
            layout_of(bar).alias("layout"),
            read_price(extract_bar_values(bar)[BAR_VALUE_COLUMNS.index("close")]).alias(
                "loaded_close"
            ),
            *(
                get_value_by_name(pattern).alias(name)
                for name, pattern in FIELD_NAME_PATTERNS.items()
            ),
        )
    )
