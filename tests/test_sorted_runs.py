"""Test that the number of rows each task sorts stays bounded when building sorted runs from a large scan."""

import pytest

from quotemill.jobs import clustered
from quotemill.operators import selection
from quotemill.operators.ordering import in_runs
from quotemill.plans.history.evolution import daily_closes
from quotemill.plans.history.rows import latest_report
from tests.support import day, collect_sorted_rows
from tests.test_sizing import (
    DAYS,
    ROWS,
    ROWS_PER_TASK,
    SYMBOLS,
    max_partition_rows,
    create_large_history,
    small_task_settings,
)


@pytest.fixture
def sorted_at_once(spark, monkeypatch):
    """Record the row count of the largest input partition for each call to `in_runs`."""
    max_partition_sizes = []

    def in_runs_spy(rows, order):
        max_partition_sizes.append(max_partition_rows(rows))
        return in_runs(rows, order)

    monkeypatch.setattr(selection, "in_runs", in_runs_spy)
    monkeypatch.setattr(clustered, "in_runs", in_runs_spy)
    with small_task_settings(spark):
        yield max_partition_sizes


@pytest.mark.parametrize("row_group", [100, len(ROWS)])
def test_daily_closes_sorts_bounded_partitions(
    spark, tmp_path, sorted_at_once, row_group
):
    closes_df = daily_closes(create_large_history(spark, tmp_path, row_group))
    expected = [(symbol, day(date_str), 8.0) for symbol in SYMBOLS for date_str in DAYS]
    assert collect_sorted_rows(closes_df, "symbol", "trading_day", "close") == expected
    assert max(sorted_at_once) <= 2 * ROWS_PER_TASK


def test_latest_report_sorts_bounded_partitions(spark, tmp_path, sorted_at_once):
    report_df = latest_report(create_large_history(spark, tmp_path))
    expected = [(symbol, day(DAYS[-1]), 0.0) for symbol in SYMBOLS]
    assert (
        collect_sorted_rows(
            report_df, "symbol", "last_date_from", "last_monthly_variation"
        )
        == expected
    )
    assert max(sorted_at_once) <= 2 * ROWS_PER_TASK


def test_write_clustered_sorts_bounded_partitions(spark, tmp_path, sorted_at_once):
    clustered.write_clustered(create_large_history(spark, tmp_path), f"{tmp_path}/copy")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/copy").drop("bucket")
    ) == sorted(ROWS)
    assert max(sorted_at_once) <= 2 * ROWS_PER_TASK
