"""Generate watchlist alerts for large price moves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from quotemill.functions.changes import month_start, percent_change
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.operators.skew import salted_join
from quotemill.plans.payloads import bars, verdicts
from quotemill.plans.watchlists.entries import distinct_entries
from quotemill.sources.merging import append_if_absent
from quotemill.sources.table import ParquetTable, PartitionKey
from quotemill.streaming.job import StreamJob
from quotemill.workspace import checkpoint

_ALERT_KEY = ["list_id", "symbol", "month", "direction"]


def find_large_moves(payloads: DataFrame, threshold: float) -> DataFrame:
    """Return each symbol, month and direction where a payload's latest bar moved at least ``threshold`` percent."""
    quotes = bars.latest_quotes(verdicts.decode_usable(payloads), "symbol")
    pct_change = when(
        expr("last_close > 0 AND previous_close > 0"),
        percent_change("last_close", "previous_close"),
    )
    return (
        with_column_no_pushdown(quotes, "move", pct_change)
        .filter(F.abs("move") >= threshold)
        .select(
            "symbol",
            month_start("last_date_from").alias("month"),
            when(col("move") > 0, "up").otherwise("down").alias("direction"),
        )
        .distinct()
    )


class MoveAlerts(StreamJob):
    """Maintain an outbox with one alert per watchlist, symbol, month and direction. Nothing is sent or retracted.

    New alerts are deduplicated against the outbox itself, so no other state is needed. Symbols added to a
    watchlist while the job is running take effect after the next restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watchlists: DataFrame,
        subscribers: DataFrame,
        threshold: float = 10.0,
    ):
        super().__init__(spark, folder)
        self.watchlists = watchlists
        self.subscribers = subscribers
        self.threshold = threshold
        schema = "list_id bigint, symbol string, month date, direction string, recipient string"
        self.table = ParquetTable(
            spark, f"{folder}/outbox", schema, [PartitionKey("month")]
        )

    def apply(self, payloads: DataFrame) -> None:
        moves = find_large_moves(payloads, self.threshold)
        alerts = checkpoint(
            salted_join(distinct_entries(self.watchlists), moves, ["symbol"])
        )
        append_if_absent(
            self.table,
            salted_join(alerts, self.subscribers, ["list_id"], "left"),
            _ALERT_KEY,
        )
