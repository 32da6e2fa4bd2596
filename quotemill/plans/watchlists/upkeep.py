"""Find watched symbols that the daily run cannot serve and suggest a fix for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    regexp_replace,
    stack,
    struct,
    trim,
    upper,
    when,
)

from quotemill.functions.answers import RATE_LIMIT_PATTERN
from quotemill.functions.text import read_date
from quotemill.operators.skew import salted_join
from quotemill.plans.bars.variation import last_dates
from quotemill.plans.payloads.verdicts import RECENCY_ORDER, with_rejection_reason
from quotemill.plans.watchlists.entries import count_lists_per_symbol


def find_stale_symbols(
    watchlists: DataFrame, history: DataFrame, symbols: DataFrame, days: int = 7
) -> DataFrame:
    """Return watched symbols with no stored bar, or none within ``days`` of the latest market date."""
    latest_dates = last_dates(
        history.filter("symbol IS NOT NULL").withColumn(
            "date_from", read_date("date_from")
        )
    )
    market_date = latest_dates.agg(F.max("last_date")).scalar()
    listing_status = symbols.select(
        "symbol",
        when(col("delisted_on").isNull(), "listed")
        .otherwise("delisted")
        .alias("status"),
    )
    return (
        count_lists_per_symbol(watchlists)
        .join(latest_dates, "symbol", "left")
        .filter(col("last_date").isNull() | (datediff(market_date, "last_date") > days))
        .join(listing_status, "symbol", "left")
        .select(
            "symbol",
            "last_date",
            "list_count",
            coalesce("status", lit("unregistered")).alias("status"),
        )
    )


def build_retry_plan(watchlists: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return watched symbols with no usable payload on the last process date, with an ``action`` for each.

    ``reason`` is the rejection reason of that day's latest attempt, ``quota`` for a rate-limit response, or
    ``no_payload``. The action is ``check_symbol`` if the service reports no series and has never returned one,
    since retrying would only waste quota; otherwise it is ``retry``.
    """
    last_date = payloads.agg(F.max("process_date")).scalar()
    is_rate_limited = (col("reason") == "missing_series") & col("body").rlike(
        RATE_LIMIT_PATTERN
    )
    latest_attempts = (
        with_rejection_reason(payloads)
        .select(
            "symbol",
            *RECENCY_ORDER,
            when(is_rate_limited, "quota").otherwise(col("reason")).alias("reason")
        )
        .groupBy("symbol")
        .agg(
            F.max(struct(*RECENCY_ORDER, "reason")).alias("newest"),
            F.max(when(col("reason").isNull(), col("process_date"))).alias(
                "last_answered"
            ),
        )
    )
    requested_on_last_date = col("newest.process_date") == col("process_date")
    reason = when(requested_on_last_date, col("newest.reason")).otherwise("no_payload")
    is_unknown_symbol = col("last_answered").isNull() & col("reason").isin(
        "missing_series", "empty_series"
    )
    return (
        count_lists_per_symbol(watchlists)
        .join(latest_attempts, "symbol", "left")
        .withColumn("process_date", last_date)
        .filter(
            "process_date IS NOT NULL AND last_answered IS DISTINCT FROM process_date"
        )
        .select(
            "symbol",
            "process_date",
            "list_count",
            "last_answered",
            reason.alias("reason"),
        )
        .withColumn(
            "action", when(is_unknown_symbol, "check_symbol").otherwise("retry")
        )
    )


def suggest_symbol_fixes(watchlists: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return watched symbols that match ``symbols`` only after normalization, with the match as ``suggestion``.

    ``mistake`` is ``spelling`` if trimming and uppercasing are enough, or ``suffix`` if the last dot and
    everything after it must also be removed.
    """
    normalized = upper(trim("symbol"))
    variants = stack(
        lit(2),
        lit("spelling"),
        normalized,
        lit("suffix"),
        regexp_replace(normalized, r"\.[^.]*\z", ""),
    )
    known_symbols = symbols.select("symbol")
    candidates = (
        count_lists_per_symbol(watchlists)
        .join(known_symbols, "symbol", "left_anti")
        .select("symbol", "list_count", variants.alias("mistake", "suggestion"))
    )
    matches = salted_join(
        candidates, known_symbols.toDF("suggestion"), ["suggestion"], "left_semi"
    )
    # "spelling" sorts before "suffix", so min() picks the smaller correction.
    best_matches = matches.groupBy("symbol", "list_count").agg(
        F.min(struct("mistake", "suggestion")).alias("best")
    )
    return best_matches.select(
        "symbol", "best.suggestion", "best.mistake", "list_count"
    )
