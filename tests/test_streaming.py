"""Arrival order, batch borders, second deliveries and restarts do not change a streaming job's table."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from quotemill.jobs.sql import SNAPSHOT_LOAD
from quotemill.sources.inputs import read_input
from quotemill.sources.landing import land, stream_landed
from quotemill.sources.table import ParquetTable
from quotemill.streaming import sql
from quotemill.streaming.alerts import MoveAlerts
from quotemill.streaming.boards import CurrentBars, LatestQuotes
from quotemill.streaming.health import FetchHealth
from quotemill.streaming.refresh import SnapshotRefresh
from quotemill.streaming.restatements import RestatedCloses
from tests.support import (
    make_api_response,
    assert_matches_sql,
    list_data_files,
    day,
    payload,
    payloads,
    collect_sorted_rows,
    settings,
)

REFERENCE_SQL_BY_JOB = {
    SnapshotRefresh: SNAPSHOT_LOAD,
    LatestQuotes: sql.STREAM_LATEST_QUOTES,
    CurrentBars: sql.STREAM_CURRENT_BARS,
    RestatedCloses: sql.STREAM_RESTATED_CLOSES,
    FetchHealth: sql.STREAM_FETCH_HEALTH,
    MoveAlerts: sql.STREAM_MOVE_ALERTS,
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Every batch saves each shuffle partition's state, which takes far longer than these few rows do."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("kind", REFERENCE_SQL_BY_JOB, ids=lambda kind: kind.__name__)
def test_overlapping_deliveries_and_a_stop_before_the_commit(
    spark, awkward_dir, tmp_path, kind
):
    def new_job():
        lists = [
            read_input(spark, awkward_dir, name)
            for name in ("watchlists", "subscribers")
        ]
        return kind(
            spark, str(tmp_path / "job"), *(lists if kind is MoveAlerts else [])
        )

    def apply_and_stop(batch):
        new_job().apply(batch)
        raise InterruptedError

    landing = str(tmp_path / "landing")
    everything = read_input(spark, awkward_dir, "payloads")
    part = pmod(F.hash("payload_id"), lit(3))
    land(everything.filter(part <= 1), landing)
    stopping = new_job()
    stopping.apply = apply_and_stop
    with pytest.raises(StreamingQueryException):
        stopping.run(stream_landed(spark, landing))

    land(everything.filter(part >= 1), landing)
    job = new_job()
    job.run(stream_landed(spark, landing))
    assert_matches_sql(job.read(), REFERENCE_SQL_BY_JOB[kind], awkward_dir)
    job.compact()
    assert_matches_sql(
        job.table.read().select(job.read().columns),
        REFERENCE_SQL_BY_JOB[kind],
        awkward_dir,
    )

    files = list_data_files(job.folder)
    job.run(stream_landed(spark, landing))
    assert list_data_files(job.folder) == files


TWO_MONTH_RESPONSE = make_api_response({"2024-01-31": "8", "2024-02-29": "10"})


def land_payloads_and_restart(job, *rows):
    """Land payloads beside the job's folder, and start the job anew on them."""
    land(payloads(job.spark, *rows), f"{job.folder}-landing")
    job.run(stream_landed(job.spark, f"{job.folder}-landing"))


@pytest.mark.parametrize(
    ("kind", "rows"), [(SnapshotRefresh, 2), (LatestQuotes, 1), (CurrentBars, 2)]
)
def test_a_batch_writes_only_its_own_winners(spark, tmp_path, kind, rows):
    job = kind(spark, str(tmp_path / "job"))
    first = [
        payload(number, "2024-03-01", f"S{number}", TWO_MONTH_RESPONSE, minute=5)
        for number in range(50)
    ]
    land_payloads_and_restart(job, *first)
    files = list_data_files(job.folder)

    land_payloads_and_restart(
        job, first[0], payload(90, "2024-03-01", "S1", TWO_MONTH_RESPONSE, minute=1)
    )
    assert list_data_files(job.folder) == files

    land_payloads_and_restart(
        job, first[0], payload(91, "2024-03-01", "S2", TWO_MONTH_RESPONSE, minute=9)
    )
    assert files < list_data_files(job.folder)
    assert (job.table.read().count(), job.read().count()) == (51 * rows, 50 * rows)


def test_twenty_deliveries_neither_bloat_the_board_nor_make_a_batch_read_more(
    spark, tmp_path, monkeypatch
):
    job = CurrentBars(spark, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    landing.mkdir()
    monkeypatch.setattr(
        ParquetTable, "read", lambda *_: pytest.fail("A batch read the board.")
    )
    query = job.start(stream_landed(spark, str(landing)), interval="20 milliseconds")

    def batch(minute, symbols):
        """The rows that the batch read, and the keys that it touched and that are remembered."""
        rows = (
            payload(100 * minute + n, "2024-03-01", f"S{n}", TWO_MONTH_RESPONSE, minute)
            for n in range(symbols)
        )
        land(payloads(spark, *rows).coalesce(1), str(landing))
        query.processAllAvailable()
        assert spark.read.parquet(job.table.path).count() <= 2 * 60
        progress = [
            progress for progress in query.recentProgress if progress.numInputRows
        ][-1]
        return (
            progress.numInputRows,
            progress.stateOperators[0].numRowsUpdated,
            progress.stateOperators[0].numRowsTotal,
        )

    try:
        batch(0, 30)
        early = batch(1, 2)
        for minute in range(2, 21):
            batch(minute, 30)
        assert batch(21, 2) == early == (2, 4, 60)
    finally:
        query.stop()
    monkeypatch.undo()
    assert collect_sorted_rows(
        job.read().groupBy(expr("payload_id div 100")).count()
    ) == [(20, 56), (21, 4)]


def test_a_stop_between_compacting_and_appending_loses_nothing(
    spark, tmp_path, monkeypatch
):
    def stop(*_):
        raise InterruptedError

    job = LatestQuotes(spark, str(tmp_path / "job"))
    for minute, symbols in enumerate(["AB", "BC"]):
        land_payloads_and_restart(
            job,
            *(
                payload(
                    ord(name) + 100 * minute,
                    "2024-03-01",
                    name,
                    TWO_MONTH_RESPONSE,
                    minute,
                )
                for name in symbols
            ),
        )
    monkeypatch.setattr(job.table, "append", stop)
    with pytest.raises(StreamingQueryException):
        land_payloads_and_restart(
            job, payload(7, "2024-03-01", "C", TWO_MONTH_RESPONSE, 7)
        )
    assert job.table.read().count() == 3
    monkeypatch.undo()
    land_payloads_and_restart(job)
    assert collect_sorted_rows(job.read(), "symbol", "payload_id") == [
        ("A", 65),
        ("B", 166),
        ("C", 7),
    ]


def test_restatements_go_by_request_time_and_spare_the_running_month(spark, tmp_path):
    def asked(minute, november, december, january):
        closes = {
            "2023-11-30": november,
            "2023-12-29": december,
            "2024-01-31": january,
            "2024-02-15": str(minute),
        }
        return payload(
            minute,
            "2024-03-01",
            "AAA",
            make_api_response(closes | {"2024-02-29": "1"}),
            minute,
        )

    job = RestatedCloses(spark, str(tmp_path / "job"))
    land_payloads_and_restart(job, asked(2, "0", "7", "9"))
    assert job.read().isEmpty()
    land_payloads_and_restart(
        job, asked(3, "-0.0", "N/A", "8.00"), asked(2, "0", "7", "9")
    )
    land_payloads_and_restart(job, asked(1, "0e1", "-7", "8"))
    assert collect_sorted_rows(job.read()) == [
        ("AAA", day("2023-12-29"), -7.0, 7.0, -7.0, 7.0),
        ("AAA", day("2024-01-31"), 8.0, 8.0, 8.0, 9.0),
    ]
    noticed = job.changes().selectExpr(
        "batch", "month(date_from)", "is_new", "first_close"
    )
    assert collect_sorted_rows(noticed) == [
        (1, 1, True, 9.0),
        (2, 1, False, 8.0),
        (2, 12, True, -7.0),
    ]


@pytest.mark.parametrize(
    "provider", ["RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider"]
)
def test_earlier_boards_and_their_changes_come_from_the_state_alone(
    spark, tmp_path, provider
):
    def quoted(minute, symbol, close):
        return payload(
            minute,
            "2024-03-01",
            symbol,
            make_api_response({"2024-02-29": close}),
            minute,
        )

    job = LatestQuotes(spark, str(tmp_path / "job"))
    assert job.changes().isEmpty()
    provider = f"org.apache.spark.sql.execution.streaming.state.{provider}"
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": provider}):
        land_payloads_and_restart(job, quoted(2, "A", "10"), quoted(3, "B", "20"))
        # A late old answer, a newer one with the same values, and a new symbol without a readable close.
        land_payloads_and_restart(
            job, quoted(1, "A", "9"), quoted(4, "B", "20.0"), quoted(5, "C", "N/A")
        )
        land_payloads_and_restart(job, quoted(6, "A", "11"), quoted(7, "C", "30"))
    job.compact()
    assert job.batches() == [0, 1, 2]
    assert collect_sorted_rows(job.read_after(1), "symbol", "payload_id") == [
        ("A", 2),
        ("B", 4),
        ("C", 5),
    ]
    assert collect_sorted_rows(job.read_after(2)) == collect_sorted_rows(job.read())
    shown = "batch", "symbol", "is_new", "previous_last_close", "last_close"
    latest = [(2, "A", False, 10.0, 11.0), (2, "C", False, None, 30.0)]
    earlier = [
        (0, "A", True, None, 10.0),
        (0, "B", True, None, 20.0),
        (1, "C", True, None, None),
    ]
    assert set(collect_sorted_rows(job.changes(), *shown)) == {*earlier, *latest}
    assert collect_sorted_rows(job.changes(after=1), *shown) == latest
    assert job.changes(after=2).isEmpty()
    with pytest.raises(ValueError, match="only batches 0 to 2"):
        job.changes(after=3)
    with settings(spark, {"spark.sql.streaming.minBatchesToRetain": "2"}):
        assert collect_sorted_rows(
            job.changes().filter("is_new"), "batch", "symbol"
        ) == [(1, "A"), (1, "B"), (1, "C")]
        with pytest.raises(ValueError, match="only batches 1 to 2"):
            job.changes(after=0)


def test_a_newer_payload_replaces_all_bars_even_without_any_of_its_own(spark, tmp_path):
    job = SnapshotRefresh(spark, str(tmp_path), buckets=8)
    rejected = payload(4, "2024-03-02", "BBB", "{}", minute=9)
    older = payload(2, "2024-03-02", "AAA", TWO_MONTH_RESPONSE)
    others = payload(1, "2024-03-01", "AAA", TWO_MONTH_RESPONSE), payload(
        3, "2024-03-02", "BBB", TWO_MONTH_RESPONSE
    )
    job.apply(payloads(spark, older, rejected, *others))
    before = list_data_files(job.table.path)
    job.apply(
        payloads(
            spark,
            payload(5, "2024-03-02", "AAA", make_api_response({"soon": "1"}), minute=5),
            rejected,
        )
    )
    job.apply(payloads(spark, older))
    assert collect_sorted_rows(
        job.read().selectExpr("day(process_date)", "symbol").distinct()
    ) == [(1, "AAA"), (2, "BBB")]
    assert collect_sorted_rows(job.quarantine.read(), "payload_id", "reason") == [
        (4, "missing_series")
    ]

    job.compact()
    assert (
        job.table.read().count() == 4
        and len(before) == 3
        and len(before & list_data_files(job.table.path)) == 2
    )


def test_bars_of_a_load_that_stopped_before_the_ledger_never_count(
    spark, tmp_path, monkeypatch
):
    def stop(*_):
        raise InterruptedError

    job = SnapshotRefresh(spark, str(tmp_path))
    batch = payloads(spark, payload(1, "2024-03-01", "AAA", TWO_MONTH_RESPONSE))
    monkeypatch.setattr(job.ledger.stored, "append", stop)
    with pytest.raises(InterruptedError):
        job.apply(batch)
    assert job.read().isEmpty()
    monkeypatch.undo()
    job.apply(batch)
    assert collect_sorted_rows(job.read(), "close") == [(8.0,), (10.0,)]


def test_a_refresh_that_has_seen_no_payload_is_empty(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = SnapshotRefresh(spark, str(tmp_path / "job"))
    job.run(stream_landed(spark, str(tmp_path / "landing")))
    assert job.read().isEmpty()
    job.compact()
    assert job.read().isEmpty()


def test_a_running_job_picks_up_the_first_files_of_an_empty_landing_zone(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = LatestQuotes(spark, str(tmp_path / "job"))
    query = job.start(
        stream_landed(spark, str(landing), batch_bytes=1), interval="100 milliseconds"
    )
    try:
        land(
            payloads(
                spark,
                payload(1, "2024-03-02", "AAA", make_api_response({"2024-01-31": "8"})),
            ),
            str(landing),
        )
        land(
            payloads(
                spark,
                payload(2, "2024-03-01", "AAA", make_api_response({"2024-01-31": "9"})),
            ),
            str(landing),
        )
        # The line is cut on purpose.
        (tmp_path / "cut").write_text('{"payload_id": 9, "sym')
        (tmp_path / "cut").rename(landing / "process_date=2024-03-01" / "cut.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), "payload_id", "last_close") == [(1, 8.0)]
    metrics = [progress.observedMetrics for progress in query.recentProgress]
    assert (
        sum(observed["landing"]["cut_lines"] for observed in metrics if observed) == 1
    )
