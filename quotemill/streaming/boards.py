"""Streaming jobs that maintain tables of the latest known state of each symbol.

The state store keeps each key's row with its source payload's metadata, so late-arriving older data cannot replace it.
Each micro-batch appends only new or updated rows, and superseded rows are filtered out when the table is read.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, unix_millis

from quotemill.functions.changes import month_start, percent_change
from quotemill.functions.text import cast_text_columns
from quotemill.plans.payloads import bars, verdicts
from quotemill.plans.payloads.verdicts import RECENCY_ORDER
from quotemill.schemas import TYPED_BAR
from quotemill.sources.stores import DEFAULT_BUCKETS
from quotemill.streaming.stateful import KeyedStateJob

_PAYLOAD_METADATA_SCHEMA = "process_date date, fetched_at timestamp_ntz"


class _LatestStateJob(KeyedStateJob):
    state_names = ("best",)
    bookkeeping = ("process_date", "fetched_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        columns: str,
        keys: list[str],
        buckets: int,
    ):
        super().__init__(
            spark,
            folder,
            name,
            f"{columns}, {_PAYLOAD_METADATA_SCHEMA}",
            keys,
            RECENCY_ORDER,
            buckets,
        )

    @abstractmethod
    def offers(self, decoded: DataFrame) -> DataFrame:
        """Return candidate rows from usable payloads. If a payload has several for a key, the greatest is kept."""

    def updates(self, payloads: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in self.table.columns
            if name not in (*self.keys, *RECENCY_ORDER)
        ]
        # current_timestamp() is fixed within a micro-batch, even on replay. Ties keep the earliest candidate, so a
        # row was updated in this batch if and only if it carries this batch's timestamp.
        tiebreaker = -unix_millis(current_timestamp())
        candidates = self.offers(verdicts.decode_usable(payloads)).withColumn(
            "seniority", tiebreaker
        )
        state = candidates.groupBy(*self.keys).agg(
            F.max(struct(*RECENCY_ORDER, *value_cols, "seniority")).alias("best")
        )
        return state.filter(col("best.seniority") == tiebreaker)

    def as_rows(self, state: DataFrame) -> DataFrame:
        return state.select("*", "best.*")


class LatestQuotes(_LatestStateJob):
    """Maintain each symbol's latest close and monthly change, taken from its most recent usable payload."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        quote_schema = (
            "last_date_from date, last_close double, last_monthly_variation double"
        )
        super().__init__(
            spark,
            folder,
            "board",
            f"symbol string, payload_id bigint, {quote_schema}",
            ["symbol"],
            buckets,
        )

    def offers(self, decoded: DataFrame) -> DataFrame:
        quotes = bars.latest_quotes(decoded, "symbol", *RECENCY_ORDER)
        return quotes.withColumn(
            "last_monthly_variation", percent_change("last_close", "previous_close")
        )


class CurrentBars(_LatestStateJob):
    """Maintain one bar per symbol and month: the latest from the most recent usable payload covering that month."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        schema = f"symbol string, month date, {TYPED_BAR}, payload_id bigint"
        super().__init__(spark, folder, "bars", schema, ["symbol", "month"], buckets)

    def offers(self, decoded: DataFrame) -> DataFrame:
        return cast_text_columns(
            bars.dated_bars(decoded, "symbol", *RECENCY_ORDER)
        ).withColumn("month", month_start("date_from"))
