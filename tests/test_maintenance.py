"""Tests for history table maintenance: snapshot expiry, compaction, migration, clustering and cardinality sketches."""

import pytest
from pyspark.sql.functions import expr, substring

from quotemill.jobs import clustered, maintenance, queries, sketches
from quotemill.plans.history import evolution
from quotemill.sources import stores
from quotemill.sources.inputs import read_input
from tests.support import list_data_files, database, day, collect_sorted_rows
from tests.test_sizing import (
    DAYS,
    ROWS,
    ROWS_PER_TASK,
    max_partition_rows,
    create_large_history,
    small_task_settings,
)


@pytest.fixture
def export(spark, awkward_dir):
    return read_input(spark, awkward_dir, "price_history")


@pytest.fixture
def history(spark, export, tmp_path):
    table = stores.history_table(spark, str(tmp_path / "history"))
    maintenance.import_history(export, table)
    return table


def test_expiry_retains_latest_and_month_end_snapshots():
    snapshot_dates = [
        "2023-01-05",
        "2024-01-30",
        "2024-01-31",
        "2024-02-26",
        "2024-02-27",
        "2024-03-01",
        "2024-03-02",
    ]
    assert maintenance.find_expired_dates(map(day, snapshot_dates)) == [
        day("2024-01-30"),
        day("2024-02-26"),
    ]
    assert maintenance.find_expired_dates(map(day, snapshot_dates), keep_latest=4) == [
        day("2024-01-30")
    ]


def test_expiry_resumes_interrupted_run_and_preserves_other_partitions(export, history):
    expired_dates = ("2024-01-30", "2024-02-26")
    retained_files = {
        path
        for path in list_data_files(history.path)
        if not path.parts[0].endswith(expired_dates)
    }
    history.drop(expired_dates[:1])
    assert maintenance.expire_snapshots(history) == [day(expired_dates[1])]
    assert maintenance.expire_snapshots(history) == []
    assert list_data_files(history.path) == retained_files
    retained_df = export.filter(f"coalesce(process_date NOT IN {expired_dates}, true)")
    assert collect_sorted_rows(
        history.read().drop("monthly_variation")
    ) == collect_sorted_rows(retained_df)


def test_compaction_deduplicates_rows_and_is_idempotent(export, history):
    assert None in maintenance.compact(history)
    assert collect_sorted_rows(
        history.read().drop("monthly_variation")
    ) == collect_sorted_rows(export.distinct())
    compacted_files = list_data_files(history.path)
    assert maintenance.compact(history) == []
    assert list_data_files(history.path) == compacted_files


def test_every_row_is_migrated_or_quarantined(spark, awkward_dir, export, tmp_path):
    migrated_df = queries.migrate_history_to_typed(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert migrated_df.count() + quarantined_df.count() == export.count()
    assert quarantined_df.drop("reason").exceptAll(export).isEmpty()
    reasons = {reason for (reason,) in collect_sorted_rows(quarantined_df, "reason")}
    assert reasons == {
        "missing_symbol",
        "unreadable_date_from",
        "unreadable_process_date",
    }


def test_migration_scans_source_once_even_with_hot_key(
    spark, export, tmp_path, as_on_a_cluster
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    table = stores.snapshot_table(spark, str(tmp_path / "table"))
    maintenance.migrate_to_typed(
        export.mapInArrow(count_rows, export.schema),
        table,
        str(tmp_path / "quarantine"),
    )
    assert rows_read.value == export.count()


def test_union_of_valid_and_quarantined_bars_equals_input(spark, awkward_dir, tmp_path):
    quarantined_df = queries.bar_validation(spark, awkward_dir, str(tmp_path)).drop(
        "reason"
    )
    valid_df = spark.read.parquet(str(tmp_path / "clean"))
    assert collect_sorted_rows(valid_df.union(quarantined_df)) == collect_sorted_rows(
        read_input(spark, awkward_dir, "monthly_bars")
    )


@pytest.mark.parametrize("known_on", ["2024-01-30", "2024-02-27", "2030-01-01"])
def test_version_table_supports_point_in_time_queries(export, tmp_path, known_on):
    versions_df = maintenance.write_versions(export, str(tmp_path / "versions"))
    expected_df = evolution.as_of(export, day(known_on)).drop("process_date")
    assert collect_sorted_rows(
        evolution.versions_as_of(versions_df, day(known_on)), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_clustered_symbol_read_prunes_to_one_bucket(
    spark, export, tmp_path, as_on_a_cluster
):
    path = str(tmp_path / "clustered")
    clustered.write_clustered(export, path, buckets=3)
    hot_symbol_df = clustered.read_symbol(spark, path, "HOT")
    assert collect_sorted_rows(hot_symbol_df) == collect_sorted_rows(
        export.filter("symbol = 'HOT'")
    )
    assert collect_sorted_rows(
        spark.read.parquet(path).drop("bucket")
    ) == collect_sorted_rows(export)
    scan_metadata = (
        hot_symbol_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metadata()
    )
    assert "bucket" in scan_metadata.apply("PartitionFilters")
    assert "EqualTo(symbol,HOT)" in scan_metadata.apply("PushedFilters")


def test_duplicate_rows_are_spread_across_write_tasks(spark, export, tmp_path):
    skewed_columns = [
        expr(f"if(id % 3 = 0, 'same', string(id)) AS {name}") for name in export.columns
    ]
    clustered.write_clustered(
        spark.range(0, 120_000, numPartitions=1).select(skewed_columns),
        str(tmp_path / "table"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "table"))
    task_row_counts = [
        row["count"]
        for row in stored_df.groupBy(substring("_metadata.file_name", 1, 10))
        .count()
        .collect()
    ]
    assert sum(task_row_counts) == 120_000 and max(task_row_counts) < 2 * 120_000 / 8


EXACT_DISTINCT_COUNTS_SQL = """
WITH dated AS (
    SELECT process_date::DATE AS day, symbol, (symbol, date_from, open, high, low, close, volume) AS bar
    FROM price_history
    WHERE symbol IS NOT NULL AND process_date LIKE '____-__-__' AND try_cast(process_date AS DATE) IS NOT NULL
)
SELECT day, count(*), count(DISTINCT symbol), count(DISTINCT bar),
    (SELECT count(DISTINCT bar) FROM dated earlier WHERE earlier.day <= dated.day)
FROM dated GROUP BY day ORDER BY day
"""


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_distinct_count_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = database(data_dir).sql(EXACT_DISTINCT_COUNTS_SQL).fetchall()
    estimated = collect_sorted_rows(queries.history_distinct_estimates(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    ]


def test_incremental_sketch_updates_match_full_build(spark, export, tmp_path):
    full_table, incremental_table = (
        sketches.sketch_table(spark, str(tmp_path / name))
        for name in ("whole", "stepwise")
    )
    sketches.update_sketches(full_table, export)
    sketches.update_sketches(
        incremental_table,
        export.filter("process_date <= '2024-03-01' AND symbol <> 'OLD'"),
    )
    sketches.update_sketches(
        incremental_table, export.filter("process_date > '2024-02-01'")
    )
    sketches.update_sketches(incremental_table, export, reloaded=[day("2024-01-30")])
    assert collect_sorted_rows(
        sketches.estimate_distinct_counts(incremental_table)
    ) == collect_sorted_rows(sketches.estimate_distinct_counts(full_table))


def test_refresh_recomputes_sketches_only_for_changed_snapshots(
    spark, export, history, tmp_path
):
    table = sketches.sketch_table(spark, str(tmp_path / "sketches"))
    sketches.refresh_stored_sketches(table, history)
    counts_before = dict(collect_sorted_rows(table.read(), "process_date", "row_count"))
    files_before = list_data_files(table.path)
    maintenance.import_history(export.filter("process_date = '2024-03-01'"), history)
    sketches.refresh_stored_sketches(table, history)
    changed_date = day("2024-03-01")
    assert dict(
        collect_sorted_rows(table.read(), "process_date", "row_count")
    ) == counts_before | {changed_date: 2 * counts_before[changed_date]}
    assert {path.parts[0] for path in files_before - list_data_files(table.path)} == {
        "process_date=2024-03-01"
    }


def test_large_row_group_is_imported_expired_and_rewritten_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    history = stores.history_table(spark, f"{tmp_path}/history")
    max_partition_sizes = []
    original_write = history._write

    def spy_write(df, *args):
        max_partition_sizes.append(max_partition_rows(df))
        return original_write(df, *args)

    monkeypatch.setattr(history, "_write", spy_write)
    with small_task_settings(spark):
        maintenance.import_history(
            create_large_history(spark, tmp_path, row_group=len(ROWS)), history
        )
        assert maintenance.expire_snapshots(history) == [day(DAYS[0])]
        history.rewrite(DAYS[1:], lambda df: df.coalesce(1))
    assert (
        len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 2 * ROWS_PER_TASK
    )
    assert collect_sorted_rows(history.read().drop("monthly_variation")) == sorted(
        row for row in ROWS if row[-2] != DAYS[0]
    )
