"""Daily job: load one day's quotes for all watchlist symbols, then report on the full history."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit

from quotemill.jobs.load import BarCounts, count_bars
from quotemill.jobs.reports import report_on
from quotemill.plans.payloads import bars, verdicts
from quotemill.plans.watchlists.entries import latest_watched_payloads
from quotemill.sources.landing import read_landed, quarantine_corrupt_lines
from quotemill.sources.outbox import write_message
from quotemill.sources.stores import TextHistory
from quotemill.workspace import checkpoint

log = logging.getLogger(__name__)


class MissingQuotesError(RuntimeError):
    """Raised in strict mode when watchlist symbols have no usable payload. ``missing`` lists them with reasons."""

    def __init__(self, process_date: date, missing_df: DataFrame):
        examples = ", ".join(
            f"{symbol!r} ({reason})"
            for symbol, reason in missing_df.orderBy("symbol").head(5)
        )
        super().__init__(
            f"{missing_df.count()} watched symbols have no quotes for {process_date}, such as {examples}."
        )
        self.missing = missing_df


@dataclass(frozen=True)
class DailyRunResult:
    """Result of a daily run. ``message`` and ``notice`` are directory paths in the outbox."""

    process_date: date
    missing: DataFrame
    counts: BarCounts
    report: DataFrame
    message: str
    notice: str


def _format_missing_lines(missing_df: DataFrame) -> DataFrame:
    return missing_df.select(concat_ws(": ", "symbol", "reason").alias("line"))


def run_daily(
    watchlists: DataFrame,
    payloads: DataFrame,
    history: TextHistory,
    outbox: str,
    process_date: date | None = None,
    strict: bool = False,
) -> DailyRunResult:
    """Overwrite the text history's snapshot for ``process_date`` (default: today) and write the report.

    The outbox receives the market report and an operator notice listing each watchlist symbol without a
    usable payload, with the reason. With ``strict``, any such symbol raises :class:`MissingQuotesError`
    before the history is modified. On any error, a failure notice is written instead. The load is
    idempotent: rerunning a date, even after an interruption, produces the same table.
    """
    process_date = process_date or date.today()
    with _notify_on_failure(watchlists.sparkSession, outbox, process_date):
        return _load_and_report(
            watchlists, payloads, history, outbox, process_date, strict
        )


def run_from_landing(
    watchlists: DataFrame,
    landing_path: str,
    history: TextHistory,
    outbox: str,
    process_date: date | None = None,
    strict: bool = False,
    fetch_fn: Callable[[str, date], object] | None = None,
) -> DailyRunResult:
    """Fetch quotes into the landing zone, then load and report as in :func:`run_daily`, writing a single notice.

    ``fetch_fn`` is called with the landing path and process date, and typically wraps
    :func:`quotemill.jobs.fetch.fetch_quotes` with the caller's requests, service and access key. If omitted, only
    previously landed payloads are loaded. Corrupt lines are quarantined and counted in the notice.
    """
    spark = watchlists.sparkSession
    process_date = process_date or date.today()
    with _notify_on_failure(spark, outbox, process_date):
        if fetch_fn:
            fetch_fn(landing_path, process_date)
        corrupt_line_count = quarantine_corrupt_lines(
            spark, landing_path, [process_date]
        )
        payloads = read_landed(spark, landing_path, process_date)
        return _load_and_report(
            watchlists,
            payloads,
            history,
            outbox,
            process_date,
            strict,
            corrupt_line_count,
        )


def _load_and_report(
    watchlists: DataFrame,
    payloads: DataFrame,
    history: TextHistory,
    outbox: str,
    process_date: date,
    strict: bool,
    corrupt_line_count: int = 0,
) -> DailyRunResult:
    responses = checkpoint(
        latest_watched_payloads(
            watchlists, verdicts.filter_process_dates(payloads, [process_date])
        )
    )
    missing_df = responses.filter("reason IS NOT NULL").select("symbol", "reason")
    is_usable = col("reason").isNull()
    missing_count, has_duplicate_dates = responses.agg(
        count_if(~is_usable), count_if(is_usable & col("dates_repeat"))
    ).first()
    if missing_count and strict:
        raise MissingQuotesError(process_date, missing_df)
    log.info(
        "%d watched symbols have no usable payload for %s.", missing_count, process_date
    )

    parsed_payloads = verdicts.decode(responses.filter("reason IS NULL"))
    rows_written = history.replace(
        [process_date], bars.text_snapshots(parsed_payloads, by_text=False)
    )
    # Bars are counted during the write. Duplicate bars can only come from a response with duplicate dates.
    counts = (
        count_bars(history.read([process_date]))
        if has_duplicate_dates
        else count_bars(None, rows_written)
    )
    report, report_path = report_on(history, outbox)
    summary = (
        f"Daily run of {process_date} completed: {counts.total_rows} bars, {counts.distinct_rows} distinct, "
        f"{missing_count} symbols missing{f', {corrupt_line_count} landed lines cut' if corrupt_line_count else ''}"
    )
    notice_path = write_message(_format_missing_lines(missing_df), summary, outbox)
    return DailyRunResult(
        process_date, missing_df, counts, report, report_path, notice_path
    )


def write_failure_notice(
    spark: SparkSession, outbox: str, process_date: date, error: Exception
) -> str:
    """Write a failure notice for operators and return its directory path.

    For unexpected errors, only the exception type is included, because the message could leak connection settings.
    """
    if isinstance(error, MissingQuotesError):
        lines = _format_missing_lines(error.missing)
    else:
        lines = spark.range(1).select(lit(type(error).__name__).alias("line"))
    return write_message(lines, f"Daily run of {process_date} failed", outbox)


@contextmanager
def _notify_on_failure(
    spark: SparkSession, outbox: str, process_date: date
) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        error.add_note(
            f"Notice: {write_failure_notice(spark, outbox, process_date, error)}"
        )
        raise
