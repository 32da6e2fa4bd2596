"""Validate a day's responses against the stored history before publishing their bars.

A degraded service can return a truncated or restated history that passes every other validation rule.
Such responses are quarantined for review, and the symbol's stored rows are left unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from quotemill.functions.text import read_date
from quotemill.jobs.catalog_history import CatalogHistory
from quotemill.operators.skew import broadcast_if_small
from quotemill.plans.history.evolution import latest_snapshots
from quotemill.plans.payloads import bars, verdicts
from quotemill.schemas import PAYLOADS
from quotemill.sources.stores import BY_PROCESS_DATE, StoredHistory
from quotemill.sources.table import ParquetTable
from quotemill.workspace import checkpoint

_COUNT_COLUMNS = ["baseline_months", "lost", "rewritten"]


def quarantined_payload_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table, which stores each failed payload in full with its comparison counts."""
    return ParquetTable(
        spark,
        path,
        ", ".join([PAYLOADS, *(f"{name} bigint" for name in _COUNT_COLUMNS)]),
        [BY_PROCESS_DATE],
    )


def baselines(history: StoredHistory, symbols: DataFrame, before: date) -> DataFrame:
    """Return the rows of each symbol's latest snapshot that precedes ``before`` and contains a dated bar.

    The search scans only key columns, newest first in growing batches of dates, and stops once every symbol has a
    baseline. Rows from other snapshots are never shuffled. A catalog history uses its summary instead.
    """
    if isinstance(history, CatalogHistory):
        return history.baselines(symbols, before)
    prior_dates = sorted(
        (day for (day,) in history.partitions() if day and day < before.isoformat()),
        reverse=True,
    )
    baseline_df, offset = history.read([]), 0
    while (
        offset < len(prior_dates)
        and not (symbols := broadcast_if_small(symbols)).isEmpty()
    ):
        days = prior_dates[offset : 4 * offset + 2]
        offset += len(days)
        dated_df = (
            history.read(days)
            .join(symbols, "symbol", "left_semi")
            .filter(read_date("date_from").isNotNull())
        )
        latest_df = broadcast_if_small(
            dated_df.groupBy("symbol").agg(F.max("process_date").alias("process_date"))
        )
        baseline_dates = [
            day for (day,) in latest_df.select("process_date").distinct().collect()
        ]
        baseline_df = baseline_df.unionByName(
            history.read(baseline_dates).join(
                latest_df, ["symbol", "process_date"], "left_semi"
            )
        )
        symbols = symbols.join(latest_df, "symbol", "left_anti")
    return baseline_df


def compare_with_baseline(candidates_df: DataFrame, prior_df: DataFrame) -> DataFrame:
    """Count the months in each symbol's latest prior snapshot, and how many its candidate omits or restates.

    The baseline's last month was still in progress, so a different close for it is not a restatement.
    """
    baseline_df = latest_snapshots(prior_df, ["date_from", "close"]).select(
        "symbol", "month", "close"
    )
    is_last_month = col("month") == F.max("month").over(Window.partitionBy("symbol"))
    candidate_bars_df = bars.latest_monthly_bars(
        verdicts.decode(candidates_df), ["symbol"]
    )
    candidate_bars_df = candidate_bars_df.select(
        "symbol", "month", struct("close").alias("offer")
    )
    candidate_bar = col("offer")
    close_changed = ~candidate_bar["close"].eqNullSafe(col("close"))
    return (
        baseline_df.withColumn("running", is_last_month)
        .join(candidate_bars_df, ["symbol", "month"], "left")
        .groupBy("symbol")
        .agg(
            count("*").alias("baseline_months"),
            count_if(candidate_bar.isNull()).alias("lost"),
            count_if(candidate_bar.isNotNull() & close_changed & ~col("running")).alias(
                "rewritten"
            ),
        )
    )


def validate_and_publish(
    payloads: DataFrame,
    history: StoredHistory,
    quarantine_path: str,
    process_date: date,
    max_percent: int = 10,
) -> DataFrame:
    """Publish each symbol's latest usable response for the date, unless it deviates too far from its baseline.

    A response that omits or restates more than ``max_percent`` of the baseline months goes to ``quarantine_path``.
    For all other responses, the dated bars replace the symbol's rows for the date; no other rows change. Validation
    compares only against earlier dates, so the job is idempotent, even after an interruption. Returns one row per
    response with its counts, its ``verdict`` and the symbol's ``stored_rows`` for the date.
    """
    candidates_df = checkpoint(
        verdicts.newest(
            verdicts.usable_payloads(
                verdicts.filter_process_dates(payloads, [process_date])
            )
        )
    )
    baseline_df = baselines(
        history.create(), candidates_df.select("symbol"), process_date
    )
    exceeds_threshold = 100 * (col("lost") + col("rewritten")) > max_percent * col(
        "baseline_months"
    )
    validated_df = checkpoint(
        candidates_df.join(
            compare_with_baseline(candidates_df, baseline_df), "symbol", "left"
        )
        .fillna(0, _COUNT_COLUMNS)
        .withColumn("verdict", when(exceeds_threshold, "held").otherwise("published"))
    )
    quarantined_payload_table(payloads.sparkSession, quarantine_path).replace(
        [process_date], validated_df.filter("verdict = 'held'")
    )

    passed_df = validated_df.filter("verdict = 'published'")
    new_bars_df = bars.text_snapshots(verdicts.decode(passed_df), by_text=False).filter(
        read_date("date_from").isNotNull()
    )
    symbols = broadcast_if_small(passed_df.select("symbol"))

    def replace_symbol_rows(existing_df: DataFrame) -> DataFrame:
        return new_bars_df.unionByName(existing_df.join(symbols, "symbol", "left_anti"))

    if replace_symbol_rows(history.read([process_date])).isEmpty():
        history.drop([process_date])
    else:
        history.rewrite([process_date], replace_symbol_rows)
    row_counts_df = (
        history.read([process_date])
        .groupBy("symbol")
        .agg(count("*").alias("stored_rows"))
    )
    report_df = validated_df.select(
        "symbol", "payload_id", *_COUNT_COLUMNS, "verdict"
    ).join(row_counts_df, "symbol", "left")
    return checkpoint(report_df.fillna(0, ["stored_rows"]))
