"""Tests for the daily run and load jobs: written output, preservation of existing data, and idempotency."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.jobs import current_bars, daily, maintenance, publish
from quotemill.sources import stores
from tests.support import (
    make_api_response,
    list_data_files,
    day,
    create_df,
    payload,
    payloads,
    collect_sorted_rows,
)

TODAY, YESTERDAY = "2024-03-02", "2024-03-01"


def make_history_row(symbol, process_date, close, date_from="2024-01-31"):
    return date_from, "1", "900", "0.5", close, "7", process_date, symbol


@pytest.fixture
def history(spark, tmp_path):
    table = stores.history_table(spark, str(tmp_path / "history"))
    rows = [
        make_history_row("AAA", YESTERDAY, "90"),
        make_history_row("OLD", TODAY, "5"),
        *[make_history_row("AAA", "", "1")] * 2,
    ]
    maintenance.import_history(
        create_df(
            spark, [*rows, make_history_row(None, None, "2")], schemas.PRICE_HISTORY
        ),
        table,
    )
    return table


@pytest.fixture
def landed(spark):
    latest_payload = payload(
        2,
        TODAY,
        "AAA",
        make_api_response({"2024-02-29": "125", "2024-01-31": "100", "2024-02": "1"}),
        minute=5,
    )
    return payloads(
        spark,
        payload(1, TODAY, "AAA", make_api_response({"2024-01-31": "99"})),
        latest_payload,
        latest_payload,
        payload(3, TODAY, "AAA", None, minute=9, error="timeout"),
        payload(4, TODAY, "BBB", "<html>"),
        payload(5, TODAY, "UNWATCHED", make_api_response({"2024-01-31": "3"})),
        payload(6, YESTERDAY, "AAA", make_api_response({"2024-01-31": "91"})),
        payload(7, YESTERDAY, "CCC", make_api_response({"2024-01-31": "7"})),
    )


@pytest.fixture
def watchlists(spark):
    return create_df(
        spark,
        [(1, symbol, None) for symbol in ("AAA", "AAA", "BBB", "CCC", None)],
        schemas.WATCHLISTS,
    )


def read_partition_rows(history, process_date):
    return collect_sorted_rows(
        history.read([process_date]), "symbol", "date_from", "monthly_variation"
    )


def test_first_run_creates_table_and_defaults_to_today(spark, watchlists, tmp_path):
    history = stores.history_table(spark, str(tmp_path / "history"))
    payloads_df = payloads(
        spark,
        payload(1, str(date.today()), "AAA", make_api_response({"2024-01-31": "8"})),
    )
    result = daily.run_daily(watchlists, payloads_df, history, str(tmp_path / "outbox"))
    assert collect_sorted_rows(history.read(), "process_date", "close") == [
        (str(result.process_date), "8")
    ]


def test_quarantines_responses_that_drop_or_restate_historical_bars(spark, tmp_path):
    closes = {f"2023-{month:02}-28": "10" for month in range(1, 11)}
    incoming_closes = {
        "SAME": closes | {"2023-01-28": "10.0", "2023-10-28": "99", "soon": "1"},
        "ONE": closes | {"2023-02-28": None},
        "TWO": dict(list(closes.items())[1:]) | {"2023-02-28": "11"},
        "NEW": {"2024-01-31": "5"},
    }
    existing_rows = [
        make_history_row(symbol, YESTERDAY, "10", date_from)
        for symbol in ("SAME", "ONE", "TWO")
        for date_from in closes
    ]
    existing_rows += [
        make_history_row(symbol, TODAY, "7") for symbol in ("ONE", "TWO", None)
    ]
    existing_rows += [make_history_row("SAME", "2024-02-01", "1", "2020-01-31")]
    history = stores.history_table(spark, str(tmp_path / "history"))
    quarantine_path = str(tmp_path / "held")
    maintenance.import_history(
        create_df(spark, existing_rows, schemas.PRICE_HISTORY), history
    )
    payloads_df = payloads(
        spark,
        *(
            payload(n, TODAY, symbol, make_api_response(incoming_closes[symbol]))
            for n, symbol in enumerate(incoming_closes)
        ),
    )
    for _ in range(2):
        assert collect_sorted_rows(
            publish.validate_and_publish(
                payloads_df, history, quarantine_path, day(TODAY)
            )
        ) == [
            ("NEW", 3, 0, 0, 0, "published", 1),
            ("ONE", 1, 10, 0, 1, "published", 10),
            ("SAME", 0, 10, 0, 0, "published", 10),
            ("TWO", 2, 10, 1, 1, "held", 1),
        ]
        assert (history.read([TODAY]).count(), history.read().count()) == (23, 54)
        assert collect_sorted_rows(
            publish.quarantined_payload_table(spark, quarantine_path).read(),
            "symbol",
            "lost",
        ) == [("TWO", 1)]


def test_merge_quotes_is_idempotent(spark, landed, tmp_path):
    table = current_bars.current_bar_table(spark, str(tmp_path / "current"))
    initial_bars = [
        (symbol, day("2024-02-09"), 1.0, 2.0, 1.0, 2.0, 5) for symbol in ("AAA", "KEPT")
    ]
    current_bars.initialise_current_bars(
        table, create_df(spark, initial_bars, schemas.MONTHLY_BARS)
    )
    first_merge_df = current_bars.merge_quotes(table, landed.filter("symbol = 'AAA'"))
    assert collect_sorted_rows(first_merge_df, "action", "close") == [
        ("inserted", 100.0),
        ("kept", 2.0),
        ("updated", 125.0),
    ]

    merged_rows = collect_sorted_rows(first_merge_df.drop("action"))
    files_before = list_data_files(tmp_path)
    second_merge_df = current_bars.merge_quotes(table, landed.filter("symbol = 'AAA'"))
    assert (
        collect_sorted_rows(second_merge_df.drop("action")) == merged_rows
        and list_data_files(tmp_path) == files_before
    )
    assert collect_sorted_rows(second_merge_df, "action") == [
        ("kept",),
        ("unchanged",),
        ("unchanged",),
    ]

    new_symbol_merge_df = current_bars.merge_quotes(
        table, landed.filter("symbol = 'CCC'")
    )
    assert collect_sorted_rows(new_symbol_merge_df.groupBy("action").count()) == [
        ("inserted", 1),
        ("kept", 3),
    ]
    table.compact()
    assert collect_sorted_rows(table.stored.read(), "close") == [
        (2.0,),
        (7.0,),
        (100.0,),
        (125.0,),
    ]


def test_baselines_read_only_required_snapshots(spark, tmp_path, monkeypatch):
    last_days = {"DAILY": 28, "PAUSED": 22, "UNASKED": 3}
    keys = [
        ("2024-01-31", day_of_month, symbol)
        for symbol, last_day in last_days.items()
        for day_of_month in range(1, last_day + 1)
    ]
    rows = [
        (date_from, *"11111", f"2024-02-{day_of_month:02d}", symbol)
        for date_from, day_of_month, symbol in [*keys, ("?", 27, "PAUSED")]
    ]
    history = stores.history_table(spark, str(tmp_path))
    maintenance.import_history(create_df(spark, rows, schemas.PRICE_HISTORY), history)
    scanned_dates, original_read = set(), history.read
    monkeypatch.setattr(
        history,
        "read",
        lambda dates: scanned_dates.update(dates) or original_read(dates),
    )
    baselines_df = publish.baselines(
        history,
        create_df(spark, [("DAILY",), ("PAUSED",)], "symbol string"),
        day("2024-02-28"),
    )
    assert collect_sorted_rows(baselines_df, "symbol", "process_date") == [
        ("DAILY", "2024-02-27"),
        ("PAUSED", "2024-02-22"),
    ]
    assert len(baselines_df.inputFiles()) == 2 and min(scanned_dates) == "2024-02-18"
