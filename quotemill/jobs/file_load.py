"""Load a directory of raw response files and record the outcome of every request in a ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_keys, size, when

from quotemill import schemas
from quotemill.functions.text import read_date
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.operators.selection import max_row_per_key
from quotemill.operators.sizing import bounded_tasks
from quotemill.operators.skew import broadcast_if_small
from quotemill.plans.payloads import bars, verdicts
from quotemill.plans.payloads.verdicts import SNAPSHOT_KEY
from quotemill.sources.answer_files import MAX_ANSWER_BYTES, read_answer_files
from quotemill.sources.stores import BY_PROCESS_DATE, SERIES_ORDER
from quotemill.sources.table import ParquetTable
from quotemill.workspace import checkpoint, materialize_as_parquet

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "payload_id bigint, symbol string, process_date date, file_bytes bigint, outcome string, stored_bars bigint, "
    "quarantined_bars bigint, last_close double, file string"
)
_REJECTED_FILES_SCHEMA = "payload_id bigint, symbol string, process_date date, file string, file_bytes bigint, body string, reason string"
_REJECTED_BARS_SCHEMA = (
    f"process_date date, symbol string, {schemas.TEXT_BAR}, reason string, file string"
)


def _validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file with its rejection ``reason`` or, if it is usable, its bar counts and latest quote."""
    parsed_df = verdicts.decode_with_rejection_reason(
        files_df.withColumn("error", col("fault"))
    )
    dated_count = size(
        F.filter(map_keys("series"), lambda date_str: read_date(date_str).isNotNull())
    )
    counted_df = with_column_no_pushdown(parsed_df, "dated", dated_count).withColumns(
        {
            "undated": size("series") - col("dated"),
            "reason": coalesce("fault", "reason"),
        }
    )
    return bars.latest_quotes(
        counted_df,
        "payload_id",
        "file",
        "file_bytes",
        "body",
        "reason",
        "dated",
        "undated",
    )


def _build_ledger(requests: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build one ledger row per request. If a request has several files, prefer usable ones, then the largest."""
    metadata_df = files_df.drop("body").withColumn("usable", col("reason").isNull())
    joined_df = checkpoint(
        requests.select("payload_id", *SNAPSHOT_KEY, "fetched_at", "error")
        .dropDuplicates(["payload_id"])
        .join(
            max_row_per_key(
                metadata_df, ["payload_id"], ["usable", "file_bytes", "file"]
            ),
            "payload_id",
            "left",
        )
        .withColumn(
            "reason",
            when(col("error").isNotNull(), "request_failed").otherwise(col("reason")),
        )
    )
    latest_df = verdicts.newest(
        joined_df.filter("usable AND error IS NULL")
    ).selectExpr("payload_id", "true AS loaded")
    is_loaded = col("loaded")
    outcome = (
        when(col("file").isNull(), "no_file")
        .when(col("reason").isNotNull(), "rejected")
        .when(is_loaded, "loaded")
        .otherwise("superseded")
    )
    return joined_df.join(latest_df, "payload_id", "left").withColumns(
        {
            "outcome": outcome,
            "stored_bars": when(is_loaded, col("dated")).otherwise(0).cast("bigint"),
            "quarantined_bars": when(is_loaded, col("undated"))
            .otherwise(0)
            .cast("bigint"),
            "last_close": when(is_loaded, col("last_close")),
        }
    )


def _join_file_bodies(
    entries_df: DataFrame, files_df: DataFrame, *columns: str
) -> DataFrame:
    return files_df.select("file", "body").join(
        broadcast_if_small(entries_df.select("file", *columns)), "file"
    )


class ResponseFileLoader:
    """Load raw response files into tables under ``folder``. Every row records its source ``file``.

    A request's ``outcome`` in the ``ledger`` is no_file, rejected, loaded, or superseded (by a newer response for
    the same symbol and date). Files with no matching request go to ``rejected_files`` with a null process date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, columns: str, *sort_by: str) -> ParquetTable:
            return ParquetTable(
                spark, f"{folder}/{name}", columns, [BY_PROCESS_DATE], sort_by
            )

        self.bars = make_table(
            "bars", f"{schemas.TYPED_SNAPSHOTS}, file string", *SERIES_ORDER
        )
        self.ledger = make_table("ledger", _LEDGER_SCHEMA, "symbol")
        self.rejected_files = make_table("rejected_files", _REJECTED_FILES_SCHEMA)
        self.rejected_bars = make_table("rejected_bars", _REJECTED_BARS_SCHEMA)

    def run(
        self, requests: DataFrame, response_dir: str, max_bytes: int = MAX_ANSWER_BYTES
    ) -> int:
        """Overwrite the request log's date partitions from ``response_dir`` and return the number of bars stored.

        Symbol and date always come from the request, not the response body. Each file is read once, and
        deduplication does not shuffle the bodies. The ledger is written last, and the load is idempotent.
        """
        files_df = materialize_as_parquet(
            _validate_files(
                read_answer_files(requests.sparkSession, response_dir, max_bytes)
            ),
            "answers",
        )
        ledger_df = checkpoint(_build_ledger(requests, files_df))
        dates = self.ledger.partitions_of(ledger_df)
        unrequested_df = files_df.join(ledger_df, "payload_id", "left_anti").select(
            "payload_id", "file", "file_bytes"
        )
        rejected_df = ledger_df.filter("outcome = 'rejected'").unionByName(
            unrequested_df.withColumn("reason", lit("not_requested")),
            allowMissingColumns=True,
        )
        metadata_columns = "payload_id", *SNAPSHOT_KEY, "file_bytes", "reason"
        self.rejected_files.replace(
            [*dates, None], _join_file_bodies(rejected_df, files_df, *metadata_columns)
        )
        undated_df = _join_file_bodies(
            ledger_df.filter("quarantined_bars > 0"),
            files_df.filter("undated > 0"),
            *SNAPSHOT_KEY,
        )
        self.rejected_bars.replace(
            dates, bars.undated_bars(verdicts.decode(undated_df), "file")
        )
        with bounded_tasks(files_df, ["file"], weight="dated") as partitioned_df:
            loaded_df = _join_file_bodies(
                ledger_df.filter("outcome = 'loaded'"), partitioned_df, *SNAPSHOT_KEY
            )
            stored_count = self.bars.replace(
                dates, bars.typed_snapshots(verdicts.decode(loaded_df), "file")
            )
        self.ledger.replace(dates, ledger_df)
        log.info("%d bars stored from the files in %s.", stored_count, response_dir)
        return stored_count
