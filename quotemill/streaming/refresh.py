"""Incremental refresh of the typed snapshot history."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.operators.skew import broadcast_if_small, lookup_join
from quotemill.plans.payloads import bars, verdicts
from quotemill.plans.payloads.verdicts import SNAPSHOT_KEY
from quotemill.schemas import TYPED_SNAPSHOTS
from quotemill.sources import stores
from quotemill.sources.merging import VersionedTable, append_if_absent
from quotemill.sources.table import WHOLE_TABLE, ParquetTable
from quotemill.streaming.job import StreamJob
from quotemill.workspace import checkpoint

_LOAD_KEY = [*SNAPSHOT_KEY, "load_id"]


class SnapshotRefresh(StreamJob):
    """Maintain the bars of the latest usable payload for each process date and symbol.

    A narrow ledger table records that payload and the load that wrote its bars. Payloads no newer than their ledger
    entry are dropped before any write. Bars from the rest are appended under a new load id and become visible once it
    is committed to the ledger. A batch therefore writes only its own bars, and an interrupted batch is safe to retry.
    With ``buckets``, compaction rewrites individual buckets instead of whole date partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder)
        partition_keys = stores.snapshot_keys(buckets)
        snapshot_schema = f"{TYPED_SNAPSHOTS}, load_id string"
        self.table = ParquetTable(
            spark,
            f"{folder}/snapshots",
            snapshot_schema,
            partition_keys,
            stores.SERIES_ORDER,
        )
        ledger_schema = "process_date date, symbol string, fetched_at timestamp_ntz, payload_id bigint, load_id string"
        ledger_table = ParquetTable(
            spark, f"{folder}/loads", ledger_schema, partition_keys, ["symbol"]
        )
        self.ledger = VersionedTable(
            ledger_table, SNAPSHOT_KEY, ["fetched_at", "payload_id"]
        )
        self.quarantine = stores.rejected_payload_table(spark, f"{folder}/quarantine")

    def apply(self, payloads: DataFrame) -> None:
        classified_df = checkpoint(verdicts.classify_payloads(payloads))
        append_if_absent(
            self.quarantine, classified_df.filter("reason IS NOT NULL"), ["payload_id"]
        )
        latest_df = self.ledger.winners(
            classified_df.filter("reason IS NULL").select(
                *self.ledger.keys, *self.ledger.order
            )
        )
        if affected_partitions := self.table.partitions_of(latest_df):
            load_id = lit(uuid.uuid4().hex)
            decoded_df = verdicts.decode(
                lookup_join(
                    classified_df,
                    latest_df.select("payload_id"),
                    ["payload_id"],
                    "left_semi",
                )
            )
            self.table.append(
                bars.typed_snapshots(decoded_df).withColumn("load_id", load_id),
                affected_partitions,
            )
            self.ledger.stored.append(
                latest_df.withColumn("load_id", load_id), affected_partitions
            )

    def _current_loads(self) -> DataFrame:
        return broadcast_if_small(self.ledger.read([WHOLE_TABLE]).select(*_LOAD_KEY))

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .join(self._current_loads(), _LOAD_KEY, "left_semi")
            .drop("load_id")
        )

    def compact(self) -> None:
        current_loads_df = self._current_loads()
        stored_loads_df = checkpoint(
            self.table.create().read().select(*_LOAD_KEY).distinct()
        )
        stale_partitions = set(
            self.table.partitions_of(
                stored_loads_df.join(current_loads_df, _LOAD_KEY, "left_anti")
            )
        )
        live_partitions = set(
            self.table.partitions_of(
                stored_loads_df.join(current_loads_df, _LOAD_KEY, "left_semi")
            )
        )
        if stale_partitions & live_partitions:
            self.table.rewrite(
                stale_partitions & live_partitions,
                lambda df: df.join(current_loads_df, _LOAD_KEY, "left_semi"),
            )
        self.table.drop(stale_partitions - live_partitions)
        self.ledger.compact()
