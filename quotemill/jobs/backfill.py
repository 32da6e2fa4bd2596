"""Backfill multiple process dates and write a point-in-time report for each."""

import functools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotemill.functions.wording import REPORT_SUBJECT
from quotemill.jobs.catalog_history import CatalogHistory
from quotemill.jobs.load import dates_of
from quotemill.plans.payloads import bars, verdicts
from quotemill.sources.outbox import write_message_once
from quotemill.workspace import checkpoint, create_local_dataframe

_REPORTS_SCHEMA = (
    "report_date date, symbol string, process_date date, last_date_from date, last_close double, "
    "last_monthly_variation double"
)


def backfill_reports(
    payloads: DataFrame,
    history: CatalogHistory,
    outbox: str,
    process_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Overwrite the given dates' snapshots with their landed payloads, and write a report as of each date.

    ``process_dates`` defaults to all dates in ``payloads``. Each report ignores later snapshots, so all dates can
    be loaded in one pass. Returns the rows of every report with their ``report_date``. The job is idempotent:
    rerunning it, even after an interruption, produces the same table and messages.
    """
    backfill_dates = sorted(set(dates_of(payloads, process_dates)))
    parsed_payloads = verdicts.latest_usable_payloads(
        verdicts.filter_process_dates(payloads, process_dates)
    )
    history.replace(backfill_dates, bars.text_snapshots(parsed_payloads, by_text=False))
    reports = [create_local_dataframe(payloads.sparkSession, [], _REPORTS_SCHEMA)]
    for report_date in backfill_dates:
        report = checkpoint(history.latest_report(as_of=report_date))
        write_message_once(report, REPORT_SUBJECT, outbox, f"report-{report_date}")
        reports.append(report.withColumn("report_date", lit(report_date)).drop("line"))
    return functools.reduce(DataFrame.unionByName, reports)
