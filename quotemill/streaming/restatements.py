"""Detect completed months whose close the quote service restated after it was reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, map_keys, struct, transform

from quotemill.functions.changes import month_start
from quotemill.functions.text import read_date, read_price
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.plans.payloads import bars, verdicts
from quotemill.sources.stores import DEFAULT_BUCKETS
from quotemill.streaming.stateful import KeyedStateJob

_STATE_SCHEMA = (
    "symbol string, date_from date, first_close double, last_close double, min_close double, max_close double, "
    "sightings bigint"
)


def completed_month_closes(payloads: DataFrame) -> DataFrame:
    """Return the parseable closes of all usable payloads, excluding each payload's last month, which is incomplete."""
    current_month = month_start(array_max(transform(map_keys("series"), read_date)))
    decoded_df = with_column_no_pushdown(
        verdicts.decode_usable(payloads), "running_month", current_month
    )
    bars_df = bars.dated_bars(
        decoded_df, "symbol", "fetched_at", "payload_id", "running_month"
    )
    completed_df = with_column_no_pushdown(
        bars_df.filter("date_from < running_month"), "close", read_price("close")
    )
    return completed_df.filter("close IS NOT NULL").select(
        "symbol", "date_from", "fetched_at", "payload_id", "close"
    )


class RestatedCloses(KeyedStateJob):
    """Track completed bars observed with different closes, reporting the first, last, minimum and maximum close.

    First and last are ordered by request time, not arrival time, and are equal if a correction was reverted. The
    state holds these four closes per symbol and date, regardless of how many payloads contained the bar.
    """

    state_names = ("first", "last", "min_close", "max_close", "sightings")
    bookkeeping = ("sightings",)

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(
            spark,
            folder,
            "restated",
            _STATE_SCHEMA,
            ["symbol", "date_from"],
            ["sightings"],
            buckets,
        )

    def updates(self, payloads: DataFrame) -> DataFrame:
        observation = struct("fetched_at", "payload_id", "close")
        min_max_aggs = (
            F.min(observation),
            F.max(observation),
            F.min("close"),
            F.max("close"),
        )
        return (
            completed_month_closes(payloads)
            .groupBy(*self.keys)
            .agg(*min_max_aggs, count("*"))
        )

    def as_rows(self, state_df: DataFrame) -> DataFrame:
        close_columns = {
            "first_close": col("first.close"),
            "last_close": col("last.close"),
        }
        return state_df.filter("min_close < max_close").withColumns(close_columns)
