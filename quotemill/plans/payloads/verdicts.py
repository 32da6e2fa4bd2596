"""Validate payloads and select the latest one when a symbol has several.

A payload is usable if its request succeeded and its entire body is a single JSON object with a non-empty
monthly series. Its dates and values do not need to be parseable.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, forall, lit, map_keys, size, when

from quotemill.functions import answers
from quotemill.functions.text import read_date
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.operators.selection import max_row_per_key
from quotemill.operators.skew import salted_join

SNAPSHOT_KEY = ["process_date", "symbol"]

# Sort key that orders a symbol's payloads from oldest to newest.
RECENCY_ORDER = ["process_date", "fetched_at", "payload_id"]


def _with_series(payloads: DataFrame, bar_type: str) -> DataFrame:
    parsed = with_column_no_pushdown(
        payloads, "_answer", answers.parse_response(col("body"), bar_type)
    )
    return parsed.withColumn("series", answers.extract_series(col("_answer"))).drop(
        "_answer"
    )


def _parse_usable(payloads: DataFrame, bar_type: str) -> DataFrame:
    successful = payloads.filter("error IS NULL AND body IS NOT NULL")
    return _with_series(successful, bar_type).filter(size("series") > 0)


def filter_process_dates(
    payloads: DataFrame, process_dates: Iterable[date] | None
) -> DataFrame:
    """Filter payloads to the given process dates, or return all of them if ``process_dates`` is None."""
    if process_dates is None:
        return payloads
    return payloads.filter(
        col("process_date").isin([lit(str(day)).cast("date") for day in process_dates])
    )


def _parse_and_validate(
    payloads: DataFrame, bar_type: str = answers.BAR_WITHOUT_VALUES
) -> DataFrame:
    reason = answers.rejection_reason(col("error"), col("body"), col("series"))
    return with_column_no_pushdown(_with_series(payloads, bar_type), "reason", reason)


def with_rejection_reason(payloads: DataFrame) -> DataFrame:
    """Add ``reason``: request_failed, malformed_json, missing_series, empty_series, or null if usable."""
    return _parse_and_validate(payloads).drop("series")


def with_validation_results(payloads: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` and the flags ``all_dated`` (all dates valid) and ``dates_repeat`` (duplicate dates)."""
    dates = map_keys("series")
    date_checks = {
        "all_dated": forall(dates, lambda date_text: read_date(date_text).isNotNull()),
        "dates_repeat": size(array_distinct(dates)) < size(dates),
    }
    return _parse_and_validate(payloads).withColumns(date_checks).drop("series")


def decode_with_rejection_reason(payloads: DataFrame) -> DataFrame:
    """Like :func:`with_rejection_reason`, but also add the ``series`` of usable payloads from the same parse."""
    return _parse_and_validate(payloads, answers.BAR_WITH_VALUES)


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Return the usable payloads unchanged, without decoding their values."""
    return _parse_usable(payloads, answers.BAR_WITHOUT_VALUES).drop("series")


def decode_usable(payloads: DataFrame) -> DataFrame:
    """Return the usable payloads with their ``series`` in a single parse, for jobs that read all of them."""
    return _parse_usable(payloads, answers.BAR_WITH_VALUES)


def decode(valid_payloads: DataFrame) -> DataFrame:
    """Add the ``series`` to payloads that are known to be usable."""
    return with_column_no_pushdown(
        valid_payloads, "series", answers.parse_valid_series(col("body"))
    )


def newest(payloads: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Return the latest payload per key. Only the latest row per key in each input partition is shuffled."""
    return max_row_per_key(
        payloads, keys, [name for name in RECENCY_ORDER if name not in keys]
    )


def latest_usable_payloads(
    payloads: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Return the latest usable payload per key, with its ``series``."""
    return decode(newest(usable_payloads(payloads), keys))


def count_landed_rows(payloads: DataFrame) -> DataFrame:
    """Count the bars in each snapshot's latest usable payload as ``landed_rows``, without shuffling response bodies."""
    usable = _parse_usable(payloads, answers.BAR_WITHOUT_VALUES)
    bar_counts = usable.select(
        "symbol", *RECENCY_ORDER, size("series").cast("bigint").alias("landed_rows")
    )
    return newest(bar_counts).select(*SNAPSHOT_KEY, "landed_rows")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Return a load's input in one pass: deduplicated rejected payloads and each snapshot's latest usable one.

    ``reason`` is null for the usable ones. The result includes the columns from :func:`with_validation_results`.
    """
    rejected_id = when(col("reason").isNotNull(), col("payload_id"))
    validated = with_validation_results(payloads).withColumn(
        "_rejected_id", rejected_id
    )
    return newest(validated, [*SNAPSHOT_KEY, "_rejected_id"]).drop("_rejected_id")


def with_recovered_flag(rejected: DataFrame, usable: DataFrame) -> DataFrame:
    """Add ``recovered``: whether a usable payload exists for the same symbol and process date."""
    usable_keys = (
        usable.select(*SNAPSHOT_KEY).distinct().withColumn("recovered", lit(True))
    )
    joined = salted_join(rejected, usable_keys, SNAPSHOT_KEY, "left")
    return joined.select(
        *rejected.columns, col("recovered").isNotNull().alias("recovered")
    )
