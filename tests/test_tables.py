"""Tests for Parquet tables, the landing zone, the outbox and the shared folder."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from quotemill import workspace
from quotemill.sources.landing import (
    corrupt_line_table,
    land,
    read_landed,
    quarantine_corrupt_lines,
)
from quotemill.sources.merging import VersionedTable, append_if_absent
from quotemill.sources.table import ParquetTable, PartitionKey, symbol_bucket
from tests.support import (
    list_data_files,
    day,
    create_df,
    payload,
    payloads,
    collect_sorted_rows,
)

TABLE_SCHEMA = "process_date date, symbol string, value int"
FIRST = day("2024-03-01")
SECOND = day("2024-03-02")


@pytest.fixture(params=[False, True], ids=["by date", "by date and bucket"])
def table(request, spark, tmp_path):
    partition_keys = [
        PartitionKey("process_date"),
        *([symbol_bucket(2)] if request.param else []),
    ]
    return ParquetTable(spark, str(tmp_path / "table"), TABLE_SCHEMA, partition_keys)


def rows(spark, process_date, symbols, value=0):
    return create_df(
        spark, [(process_date, symbol, value) for symbol in symbols], TABLE_SCHEMA
    )


def count_rows_by_date(table):
    return dict(table.read().groupBy("process_date").count().collect())


def test_snapshot_lifecycle(spark, table):
    assert count_rows_by_date(table.create()) == {}
    table.append(
        rows(spark, FIRST, "AB")
        .union(rows(spark, SECOND, "ABCD"))
        .union(rows(spark, None, "A"))
    )
    table.create().append(rows(spark, SECOND, "ABCD"))
    assert count_rows_by_date(table) == {FIRST: 2, SECOND: 8, None: 1}

    original_files = list_data_files(f"{table.path}/process_date={FIRST}")
    for _ in range(2):
        table.replace([SECOND], rows(spark, SECOND, "A"))
    assert count_rows_by_date(table) == {FIRST: 2, SECOND: 1, None: 1}
    table.replace([SECOND], rows(spark, SECOND, ""))
    table.drop([day("1999-01-01"), None])
    assert count_rows_by_date(table) == {FIRST: 2}
    assert list_data_files(f"{table.path}/process_date={FIRST}") == original_files
    table.drop([FIRST])
    assert count_rows_by_date(table) == {}


def test_read_by_date_prunes_partitions(spark, table):
    table.append(rows(spark, FIRST, "AB").union(rows(spark, SECOND, "CD")))
    assert all(
        f"process_date={FIRST}" in path for path in table.read([FIRST]).inputFiles()
    )
    assert collect_sorted_rows(table.read([FIRST]), "symbol") == [("A",), ("B",)]
    assert table.read([day("1999-01-01")]).collect() == []


def test_write_rejects_folder_with_unrelated_files_or_different_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="neither empty nor a table"):
        ParquetTable(spark, str(tmp_path), TABLE_SCHEMA, [symbol_bucket(2)]).replace(
            [0], rows(spark, FIRST, "A")
        )
    ParquetTable(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, [symbol_bucket(2)]
    ).create()
    with pytest.raises(ValueError, match="holds the table"):
        ParquetTable(
            spark, str(tmp_path / "table"), TABLE_SCHEMA, [symbol_bucket(3)]
        ).append(rows(spark, FIRST, "A"))


def test_rewrite_interrupted_during_partition_swap_recovers_without_data_loss(
    spark, table, monkeypatch
):
    table.append(rows(spark, FIRST, "AABB").union(rows(spark, SECOND, "CC")))

    def fail_after_partition_drop(stage, partitions):
        monkeypatch.undo()
        monkeypatch.setattr(table, "_finish_staged", lambda: None)
        table.drop([FIRST])
        raise InterruptedError

    monkeypatch.setattr(table, "_publish", fail_after_partition_drop)
    with pytest.raises(InterruptedError):
        table.rewrite([FIRST], DataFrame.distinct)
    monkeypatch.undo()
    assert count_rows_by_date(table) == {SECOND: 2}

    table.append(rows(spark, FIRST, "Z"))
    table.create()
    assert collect_sorted_rows(table.read([FIRST]), "symbol") == [
        ("A",),
        ("B",),
        ("Z",),
    ]


def test_upsert_and_append_if_absent_are_idempotent(spark, table):
    key_columns = ["process_date", "symbol"]
    versioned_table = VersionedTable(table, key_columns, ["value"])
    for symbols, value in [("AB", 5), ("BC", 3), ("A", 7), ("AB", 5)]:
        table.append(versioned_table.winners(rows(spark, FIRST, symbols, value)))
    for symbols in ["CD", "DE"]:
        append_if_absent(table, rows(spark, FIRST, symbols), key_columns)
    expected = [("A", 7), ("B", 5), ("C", 3), ("D", 0), ("E", 0)]
    assert (
        collect_sorted_rows(versioned_table.read(), "symbol", "value") == expected
        and table.read().count() == 6
    )
    versioned_table.compact()
    assert collect_sorted_rows(table.read(), "symbol", "value") == expected


def test_landing_round_trip_preserves_payloads(spark, tmp_path):
    # Synthetic bodies, including characters that must be escaped in JSON Lines.
    bodies = [None, "", ' \r\n"\\\t\x00 😀 ', "null"]
    requested_at = datetime(2024, 3, 1, 0, 0, 0, 123456)
    input_df = payloads(
        spark,
        *(
            (payload_id, FIRST, " a", requested_at, body, "")
            for payload_id, body in enumerate(bodies)
        ),
    )
    assert read_landed(spark, str(tmp_path / "landing")).collect() == []
    land(input_df, str(tmp_path / "landing"))
    (tmp_path / "landing" / f"process_date={FIRST}" / "cut.json").write_text(
        '{"payload_id": 9, "symbol": "A", "bo'
    )
    assert collect_sorted_rows(
        read_landed(spark, str(tmp_path / "landing"), FIRST)
    ) == collect_sorted_rows(input_df)
    assert read_landed(spark, str(tmp_path / "landing"), SECOND).collect() == []


def test_corrupt_lines_are_counted_and_quarantined_once(spark, tmp_path):
    land(payloads(spark, payload(1, "2024-03-01", "A", "{}")), str(tmp_path))
    # Synthetic corrupt records: one truncated line and one with no symbol.
    truncated_line = '{"payload_id": 9, "symbol": "A", "bo'
    (tmp_path / "process_date=2024-03-01" / "cut.json").write_text(
        f'{truncated_line}\n{{"payload_id": 8}}'
    )
    assert [
        quarantine_corrupt_lines(spark, str(tmp_path), dates)
        for dates in (None, [FIRST], [SECOND])
    ] == [2, 2, 0]
    quarantined = collect_sorted_rows(
        corrupt_line_table(spark, str(tmp_path)).read(), "line", "file"
    )
    assert (
        quarantined[0][0] == truncated_line
        and len(quarantined) == 2
        and all(file.endswith("cut.json") for _, file in quarantined)
    )
    assert read_landed(spark, str(tmp_path)).count() == 1


def make_stub_session(master, checkpoint_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        workspace.get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert "quotemill-" in workspace.get_shared_folder(
        make_stub_session("local[2]", None)
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(make_stub_session(master, None))


def simulate_interrupted_write(folder, part_file):
    """Create the temporary output Hadoop's committer leaves when a job is killed after one task has committed."""
    orphaned_dir = (
        folder
        / "_temporary"
        / "0"
        / "task_202403010000_0001_m_000000"
        / part_file.parent.name
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / f"part-99999{part_file.suffix}").write_bytes(part_file.read_bytes())


def test_append_does_not_commit_orphaned_task_files(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, [PartitionKey("process_date")]
    )
    table.append(rows(spark, FIRST, "A"))
    simulate_interrupted_write(
        tmp_path / "table", next((tmp_path / "table").rglob("part-*"))
    )
    table.append(rows(spark, FIRST, "B"))
    assert collect_sorted_rows(table.read(), "symbol") == [("A",), ("B",)]


def test_landing_does_not_commit_orphaned_task_files(spark, tmp_path):
    land(
        payloads(spark, payload(1, "2024-03-01", "A", "{}")).coalesce(1), str(tmp_path)
    )
    simulate_interrupted_write(tmp_path, next(tmp_path.rglob("part-*")))
    land(payloads(spark, payload(2, "2024-03-01", "B", "{}")), str(tmp_path))
    assert collect_sorted_rows(read_landed(spark, str(tmp_path)), "symbol") == [
        ("A",),
        ("B",),
    ]
