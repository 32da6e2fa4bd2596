"""Tests for loading raw API response files. All responses, valid and corrupt, are synthetic."""

from pathlib import Path

import pytest
from quotemill.jobs.file_load import ResponseFileLoader
from quotemill.operators.sizing import TASK_ROWS_SETTING
from quotemill.sources import answer_files
from quotemill.sources.answer_files import read_answer_files
from quotemill.sources.landing import land
from quotemill.sources.table import ParquetTable
from tests.support import (
    make_api_response,
    payload,
    payloads,
    collect_sorted_rows,
    settings,
)


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def test_load_tolerates_bad_files_and_is_idempotent(spark, tmp_path, monkeypatch):
    body = make_api_response(
        {"2024-01-31": "8", "2024-02-29": "10", "mañana": "1"}
    ).replace(", ", ",\r\n")
    contents = {
        "1.json": body,
        "again/1.json": body,
        "1.cut.json": body[:50],
        "-2": body,
        "3.json": "",
        "9.json": body,
    }
    contents |= {
        "4.json": b"\xff\xfe",
        "5.json": " " * 2000,
        "7.json.gz": "no archive",
        "notes": "?",
        "_6.json": body,
    }
    responses_dir = write_files(tmp_path / "raw answers", contents)
    symbols = {1: "AAA", -2: "AAA", 3: "AAA", 4: "BBB", 5: "BBB", 6: "BBB", 7: "BBB"}
    requests_df = payloads(
        spark,
        *(
            payload(payload_id, "2024-03-01", symbol, None)
            for payload_id, symbol in [*symbols.items()] * 2
        ),
    )
    job = ResponseFileLoader(spark, f"{tmp_path}/job")
    with monkeypatch.context() as patch:
        patch.setattr(
            ParquetTable, "read", lambda *_: pytest.fail("The bars were read back.")
        )
        assert [
            job.run(requests_df, responses_dir, max_bytes=1000) for _ in range(2)
        ] == [2, 2]

    assert sorted(
        collect_sorted_rows(job.ledger.read().drop("symbol", "process_date", "file"))
    ) == [
        (-2, len(body), "superseded", 0, 0, None),
        (1, len(body), "loaded", 2, 1, 10.0),
        (3, 0, "rejected", 0, 0, None),
        (4, 2, "rejected", 0, 0, None),
        (5, 2000, "rejected", 0, 0, None),
        (6, None, "no_file", 0, 0, None),
        (7, 10, "rejected", 0, 0, None),
    ]
    assert sorted(
        (Path(row.file).name, row.reason) for row in job.rejected_files.read().collect()
    ) == [
        ("3.json", "malformed_json"),
        ("4.json", "not_utf8"),
        ("5.json", "too_large"),
        ("7.json.gz", "malformed_json"),
        ("9.json", "not_requested"),
        ("notes", "not_requested"),
    ]
    stored_bars = collect_sorted_rows(job.bars.read(), "file", "monthly_variation")
    assert [(Path(file).name, variation) for file, variation in stored_bars] == [
        ("1.json", 25.0),
        ("1.json", None),
    ]


def test_mounted_directory_is_listed_in_parallel_with_many_files_per_task(
    spark, tmp_path, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    responses_dir = write_files(
        tmp_path,
        {f"{n % 3}/{n % 2}/{n}.json": "x" * (n % 5) for n in range(100 * parallelism)},
    )
    monkeypatch.setattr(
        type(spark.read),
        "load",
        lambda *_: pytest.fail("The folder was listed in one process."),
    )
    files_df = read_answer_files(spark, responses_dir)
    assert files_df.rdd.getNumPartitions() == parallelism
    assert collect_sorted_rows(files_df, "payload_id", "body") == [
        (n, "x" * (n % 5)) for n in range(100 * parallelism)
    ]


def test_mounted_and_hadoop_reads_return_same_rows(spark, tmp_path):
    contents = {
        "1.json": "a\r\nb",
        "a b%20#?+,;=@/2.json": "",
        "_day=1/3": b"\xff",
        "4.json": "x" * 11,
        "notes": "?",
    }
    hidden_files = {
        "_5.json": "",
        ".6.json": "",
        "_drafts/7.json": "",
        "8.json._COPYING_": "",
    }
    responses_dir = write_files(tmp_path, contents | hidden_files)
    mounted_df = read_answer_files(spark, responses_dir, max_bytes=10)
    assert set(
        collect_sorted_rows(mounted_df, "payload_id", "file_bytes", "body", "fault")
    ) == {
        (1, 4, "a\r\nb", None),
        (2, 0, "", None),
        (3, 1, None, "not_utf8"),
        (4, 11, None, "too_large"),
        (None, 1, "?", None),
    }
    assert collect_sorted_rows(
        answer_files._read_files_with_spark(spark, [responses_dir], 10), "file"
    ) == collect_sorted_rows(mounted_df, "file")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./answers", tmp_path.as_uri()
    )
    remote_df = read_answer_files(spark, "viewfs://remote/answers", max_bytes=10)
    assert collect_sorted_rows(remote_df.drop("file")) == collect_sorted_rows(
        mounted_df.drop("file")
    )
    assert (
        collect_sorted_rows(read_answer_files(spark, f"{responses_dir}/absent")) == []
    )


def test_write_tasks_are_sized_by_bar_count_not_file_count(spark, tmp_path):
    body = make_api_response({f"{year}-01-31": "8" for year in range(1975, 2025)})
    num_files = 40 * spark.sparkContext.defaultParallelism
    responses_dir = write_files(
        tmp_path / "answers", {f"{n}.json": body for n in range(num_files)}
    )
    requests_df = payloads(
        spark, *(payload(n, "2024-03-01", f"S{n}", None) for n in range(num_files))
    )
    job = ResponseFileLoader(spark, f"{tmp_path}/job")
    with settings(spark, {TASK_ROWS_SETTING: "500"}):
        assert job.run(requests_df, responses_dir) == 50 * num_files
    assert (
        max(
            collect_sorted_rows(
                spark.read.parquet(job.bars.path)
                .groupBy("_metadata.file_name")
                .count(),
                "count",
            )
        )[0]
        <= 1600
    )
