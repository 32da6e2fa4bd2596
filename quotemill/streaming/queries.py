"""Run streaming jobs over all available payloads in a data folder and return their results.

Each job stores its tables and checkpoint under ``output``, which defaults to a new path in the shared folder.
Rerunning with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.inputs import read_input, stream_input
from quotemill.streaming.alerts import MoveAlerts
from quotemill.streaming.boards import CurrentBars, LatestQuotes
from quotemill.streaming.health import FetchHealth
from quotemill.streaming.job import StreamJob
from quotemill.streaming.restatements import RestatedCloses
from quotemill.workspace import new_scratch_path


def _run_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    job.run(stream_input(job.spark, data_dir, "payloads"))
    return job.read()


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each symbol's latest close and monthly change as payloads arrive."""
    return _run_and_read(
        LatestQuotes(spark, output or new_scratch_path(spark, "latest-quotes")),
        data_dir,
    )


def stream_current_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest bar per symbol and month as payloads arrive; older payloads never overwrite newer ones."""
    return _run_and_read(
        CurrentBars(spark, output or new_scratch_path(spark, "current-bars")), data_dir
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of requests, failures and responses without bars as payloads arrive."""
    return _run_and_read(
        FetchHealth(spark, output or new_scratch_path(spark, "fetch-health")), data_dir
    )


def stream_move_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert each watchlist once when one of its symbols moves by ten percent or more in the current month."""
    watchlists, subscribers = (
        read_input(spark, data_dir, name) for name in ("watchlists", "subscribers")
    )
    return _run_and_read(
        MoveAlerts(
            spark, output or new_scratch_path(spark, "alerts"), watchlists, subscribers
        ),
        data_dir,
    )


def stream_restated_closes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track completed months whose close the quote service has restated, as payloads arrive."""
    return _run_and_read(
        RestatedCloses(spark, output or new_scratch_path(spark, "restated")), data_dir
    )
