"""Test queries against hand-calculated results on small synthetic datasets with ties, gaps and nulls."""

import json
import math
from datetime import date

import pytest

from quotemill.catalog import get_all_queries
from tests.awkward_data import write_data_dir
from tests.support import (
    make_api_response,
    assert_same_rows,
    day,
    payload,
    collect_sorted_rows,
)

JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))
FIRST = "2024-03-01"
SECOND = "2024-03-02"
THIRD = "2024-03-03"
VALID_RESPONSE = make_api_response({"2024-01-31": "8"})


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        assert_same_rows(
            collect_sorted_rows(
                get_all_queries()[query_name](spark, write_data_dir(tmp_path, tables))
            ),
            expected,
        )

    return assert_query_result


def bar(symbol, bar_date, close, open_price=None, volume=1):
    return (
        symbol,
        bar_date and day(bar_date),
        open_price or close,
        close,
        close,
        close,
        volume,
    )


def series(symbol, closes, year=2024):
    """Build monthly bars dated the 28th, starting in January and skipping months whose close is None."""
    dated_closes = (
        (f"{year + month_offset // 12}-{month_offset % 12 + 1:02}-28", close)
        for month_offset, close in enumerate(closes)
    )
    return [
        bar(symbol, bar_date, float(close))
        for bar_date, close in dated_closes
        if close is not None
    ]


def stored(symbol, process_date, bar_date, close, volume="7"):
    return bar_date, "1", "9", "1", close, volume, process_date, symbol


# Closes of 100, 80, missing, 100 and 120, plus a duplicate, a conflicting lower close, a mid-month row and invalid rows.
DIRTY_BARS = [
    *series("A", [100, 80, None, 100, 120]),
    bar("A", "2024-01-28", 100.0),
    bar("A", "2024-02-28", 70.0),
    bar("A", "2024-04-10", 500.0),
    bar("A", "2024-05-30", 0.0),
    bar("A", None, 1.0),
    bar(None, "2024-03-28", 1.0),
]
MARKET_BARS = [
    *series("A", [100, 110, 99]),
    *series("B", [50, 55, 55]),
    *series("C", [10, 6]),
    *series("D", [4, None, 8]),
]


def test_conflicting_bars(check):
    expected = [
        ("A", FEB, 2, 2, 1, 70.0, 80.0),
        ("A", APR, 2, 2, 2, 100.0, 500.0),
        ("A", MAY, 2, 2, 2, 0.0, 120.0),
    ]
    null_bars = [
        bar("N", "2024-01-28", None),
        bar("N", "2024-01-28", None),
        bar("N", "2024-01-28", None, volume=2),
    ]
    check(
        "conflicting_bars",
        [*expected, ("N", JAN, 3, 2, 1, None, None)],
        monthly_bars=DIRTY_BARS + null_bars,
    )


def test_missing_months(check):
    sparse_bars = [bar("B", "2023-11-30", None), bar("B", "2024-03-01", 1.0)]
    check(
        "missing_months",
        [("A", MAR, MAR, 1), ("B", date(2023, 12, 1), FEB, 3)],
        monthly_bars=DIRTY_BARS + sparse_bars,
    )


def test_price_jumps(check):
    bars = series("A", [150, 100, 200, None, 10, 7]) + [bar("A", "2024-02-29", 0.0)]
    check(
        "price_jumps",
        [("A", FEB, 150.0, 100.0, 1.5), ("A", MAR, 100.0, 200.0, 0.5)],
        monthly_bars=bars,
    )


def test_filled_monthly_series(check):
    expected = [
        ("A", JAN, 100.0, False, None),
        ("A", FEB, 80.0, False, -20.0),
        ("A", MAR, 80.0, True, 0.0),
        ("A", APR, 100.0, False, 25.0),
        ("A", MAY, 120.0, False, 20.0),
    ]
    check("filled_monthly_series", expected, monthly_bars=DIRTY_BARS)


def test_trailing_changes(check):
    historical_bars = [
        bar("B", "2019-01-31", 5.0),
        bar("B", "2023-01-31", 8.0),
        bar("B", "2023-11-30", 1.0),
        *series("B", [10]),
    ]
    expected = [
        ("A", MAY, 120.0, 20.0, 50.0, None, None),
        ("B", JAN, 10.0, None, None, 25.0, 100.0),
    ]
    check("trailing_changes", expected, monthly_bars=DIRTY_BARS + historical_bars)


def test_rolling_statistics(check):
    expected = [
        ("A", JAN, 1, 100.0, 100.0, 100.0, None),
        ("A", FEB, 2, 90.0, 100.0, 80.0, None),
        ("A", APR, 3, 280 / 3, 100.0, 80.0, None),
        ("A", MAY, 4, 100.0, 120.0, 80.0, math.sqrt(800)),
        ("A", date(2025, 4, 1), 2, 90.0, 120.0, 60.0, None),
    ]
    check(
        "rolling_statistics",
        expected,
        monthly_bars=[*DIRTY_BARS, bar("A", "2025-04-30", 60.0)],
    )


def test_max_drawdown(check):
    bars = DIRTY_BARS + series("TIED", [8, 8, 4, 4, 7]) + series("UP", [1, 1, 2])
    expected = [
        ("A", -20.0, JAN, FEB, APR),
        ("TIED", -50.0, JAN, MAR, None),
        ("UP", 0.0, None, None, None),
    ]
    check("max_drawdown", expected, monthly_bars=bars)


def test_exponential_average(check):
    bars = (
        series("A", [100, 113, None, 89])
        + series("B", [None, 7])
        + [bar("A", "2024-02-28", 1.0)]
    )
    expected = [
        ("A", JAN, 100.0, 100.0),
        ("A", FEB, 113.0, 102.0),
        ("A", APR, 89.0, 100.0),
        ("B", FEB, 7.0, 7.0),
    ]
    check("exponential_average", expected, monthly_bars=bars)


def test_period_bars(check):
    bars = [
        ("A", day("2024-01-31"), None, 5.0, 2.0, 3.0, 10),
        ("A", day("2024-02-29"), 3.0, 9.0, -1.0, 4.0, None),
        ("A", day("2024-02-10"), 7.0, 99.0, 7.0, 7.0, 7),
        ("A", day("2024-03-28"), 4.0, None, None, None, 5),
        ("A", day("2024-10-31"), 4.0, 6.0, 4.0, 6.0, 2**63 - 1),
    ]
    expected = [
        ("A", "quarter", JAN, 3, day("2024-03-28"), 3.0, 9.0, -1.0, 4.0, 15, None),
        (
            "A",
            "quarter",
            date(2024, 10, 1),
            1,
            day("2024-10-31"),
            4.0,
            6.0,
            4.0,
            6.0,
            2**63 - 1,
            50.0,
        ),
        ("A", "year", JAN, 4, day("2024-10-31"), 3.0, 9.0, -1.0, 6.0, None, None),
    ]
    check("period_bars", expected, monthly_bars=bars)


def test_top_movers(check):
    tied_bars = [
        row for i in range(11) for row in series(f"T{i:02}", [None, None, 4, 5])
    ]
    expected = [
        (FEB, "gainer", 1, "A", 110.0, 10.0),
        (FEB, "gainer", 2, "B", 55.0, 10.0),
        (FEB, "loser", 1, "C", 6.0, -40.0),
        (MAR, "loser", 1, "A", 99.0, -10.0),
        *((APR, "gainer", i + 1, f"T{i:02}", 5.0, 25.0) for i in range(10)),
    ]
    check("top_movers", expected, monthly_bars=MARKET_BARS + tied_bars)


def test_sector_performance(check):
    expected = [
        (FEB, "sector", "Energy", 1, 1, 0, 10.0, 10.0),
        (FEB, "sector", "unknown", 2, 1, 1, -15.0, -15.0),
        (FEB, "market", None, 3, 2, 1, -20 / 3, 10.0),
        (MAR, "sector", "Energy", 1, 0, 1, -10.0, -10.0),
        (MAR, "sector", "unknown", 1, 0, 0, 0.0, 0.0),
        (MAR, "market", None, 2, 0, 1, -5.0, -5.0),
    ]
    symbol_rows = [("A", None, None, "Energy", None), ("B", None, None, None, None)]
    check("sector_performance", expected, monthly_bars=MARKET_BARS, symbols=symbol_rows)


def test_momentum_backtest(check):
    next_year_closes = {"A": [12], "B": [12], "C": [5]}
    bars = [
        row
        for symbol, closes in next_year_closes.items()
        for row in series(symbol, [10, *[None] * 11, *closes], 2023)
    ]
    bars += [bar("B", "2024-02-28", 15.0), bar("NEW", "2024-01-28", 1.0)]
    check(
        "momentum_backtest",
        [(JAN, 1, 1, 0, None), (JAN, 2, 1, 0, None), (JAN, 4, 1, 1, 25.0)],
        monthly_bars=bars,
    )


def test_market_index(check):
    bars = series("A", [100, 150, None, 10, 5]) + series("B", [10, 9])
    check(
        "market_index",
        [(FEB, 2, 20.0, 120.0), (MAY, 1, -50.0, 60.0)],
        monthly_bars=bars,
    )


def test_market_beta(check):
    # A alternately doubles and halves while FLAT is constant, so the market return is half of A's return.
    bars = (
        series("A", [1, 2] * 12 + [1], 2020)
        + series("FLAT", [3] * 25, 2020)
        + series("SHORT", [1, 2])
    )
    check(
        "market_beta",
        [("A", 24, 2.0, 0.0, 1.0), ("FLAT", 24, 0.0, 0.0, None)],
        monthly_bars=bars,
    )


def test_snapshot_diff(check):
    before = {
        "2023-12-29": "1",
        "2024-01-31": "2",
        "2024-02-29": "3",
        "2024-03-01": "4",
    }
    after = {
        "2024-01-31": "2.0",
        "2024-02-29": "N/A",
        "2024-03-04": "4",
        "2024-04-30": "5",
    }
    snapshots = {FIRST: before, THIRD: after}
    history = [
        stored("A", process_date, bar_date, close)
        for process_date in snapshots
        for bar_date, close in snapshots[process_date].items()
    ] * 2
    expected = [
        ("A", day(THIRD), date(2023, 12, 1), day(FIRST), "removed", 1.0, None),
        ("A", day(THIRD), FEB, day(FIRST), "restated", 3.0, None),
        ("A", day(THIRD), MAR, day(FIRST), "redated", 4.0, 4.0),
        ("A", day(THIRD), APR, day(FIRST), "added", None, 5.0),
    ]
    check(
        "snapshot_diff",
        expected,
        price_history=[*history, stored("B", SECOND, "2024-01-31", "1")],
    )


def test_daily_closes_from_snapshots(check):
    history = [
        stored("A", FIRST, "2024-01-31", "1"),
        stored("A", FIRST, "2024-02-29", "9"),
        stored("A", SECOND, "2024-02-29", "8", volume="9"),
        stored("A", SECOND, "2024-02-29", "50", volume=None),
        stored("A", THIRD, "2024-02-29", "7"),
        stored("A", THIRD, "2024-03-01", "0"),
        stored("A", "2024-03-05", "2024-03-04", "10"),
    ]
    expected = [
        ("A", day("2024-02-29"), day(SECOND), 8.0, None, None),
        ("A", day("2024-03-04"), day("2024-03-05"), 10.0, day("2024-02-29"), 25.0),
    ]
    check("daily_closes_from_snapshots", expected, price_history=history)


def test_run_status_per_list(check):
    watchlist_rows = [
        (1, "A", None),
        (1, "A", JAN),
        (2, "A", None),
        (2, "a", None),
        (2, "B", None),
        (3, None, None),
    ]
    payload_rows = [
        payload(1, FIRST, "A", VALID_RESPONSE),
        payload(2, FIRST, "A", None, 9, "timeout"),
        payload(3, SECOND, "B", VALID_RESPONSE),
    ]
    expected = [
        (1, day(FIRST), 1, 0, None, "success"),
        (1, day(SECOND), 1, 1, "A", "failure"),
        (2, day(FIRST), 3, 2, "B", "failure"),
        (2, day(SECOND), 3, 2, "A", "failure"),
        (3, day(FIRST), 0, 0, None, "success"),
        (3, day(SECOND), 0, 0, None, "success"),
    ]
    check(
        "run_status_per_list",
        expected,
        watchlists=watchlist_rows,
        payloads=payload_rows,
    )


def test_stale_watched_symbols(check):
    last_bar_dates = {
        "NEW": "2024-03-08",
        "WEEK": "2024-03-01",
        "OLD": "2024-02-29",
        "GONE": "soon",
        None: "2030-01-01",
    }
    watchlist_rows = [
        (1, symbol, None) for symbol in ("WEEK", "OLD", "OLD", "GONE", "new", None)
    ] + [(2, "OLD", None)]
    check(
        "stale_watched_symbols",
        [
            ("OLD", day("2024-02-29"), 2, "listed"),
            ("GONE", None, 1, "delisted"),
            ("new", None, 1, "unregistered"),
        ],
        price_history=[
            stored(symbol, None, bar_date, "1")
            for symbol, bar_date in last_bar_dates.items()
        ],
        watchlists=watchlist_rows,
        symbols=[("OLD", None, None, None, None), ("GONE", None, None, None, JAN)],
    )


def test_watchlist_performance(check):
    added_date = day("2024-02-28")
    last_bar_date = day("2024-05-28")
    watchlist_rows = [
        (1, "A", added_date),
        (1, "A", APR),
        (1, "A", None),
        (2, "A", JAN),
        (3, "A", None),
        (3, "a", JAN),
    ]
    expected = [
        (1, "A", added_date, added_date, 80.0, last_bar_date, 120.0, 50.0),
        (2, "A", JAN, None, None, last_bar_date, 120.0, None),
        (3, "A", None, None, None, last_bar_date, 120.0, None),
        (3, "a", JAN, None, None, None, None, None),
    ]
    check(
        "watchlist_performance",
        expected,
        watchlists=[*watchlist_rows, (4, None, JAN)],
        monthly_bars=DIRTY_BARS,
    )


def make_response_body(bars):
    return json.dumps({"Monthly Time Series": bars})


def test_payload_layout_drift(check):
    mixed_payload = payload(
        2,
        SECOND,
        "A",
        make_response_body(
            {"x": {"o": "1", "c": "2"}, "y": {"c": "2", "o": "1"}, "z": {}}
        ),
    )
    uniform_body = make_response_body(
        {"x": {"o": "1", "c": "2"}, "y": {"o": None, "c": "2"}}
    )
    payload_rows = [
        payload(1, FIRST, "A", uniform_body),
        mixed_payload,
        mixed_payload,
        payload(3, SECOND, "A", uniform_body),
        payload(4, THIRD, "A", "["),
    ]
    expected = [
        (day(FIRST), "o|c", 2, 1, 1, day(FIRST)),
        (day(SECOND), "o|c", 3, 2, 1, day(FIRST)),
        (day(SECOND), "c|o", 1, 1, 1, day(SECOND)),
        (day(SECOND), "", 1, 1, 1, day(SECOND)),
    ]
    check("payload_layout_drift", expected, payloads=payload_rows)


def test_payload_inventory(check):
    dirty_payload = payload(
        1,
        FIRST,
        "A",
        make_api_response({"2024-02-29": "N/A", "soon": "1", "2023-12-29": "2"}),
    )
    payload_rows = [
        dirty_payload,
        dirty_payload,
        payload(2, FIRST, "B", make_api_response({"later": None})),
        payload(3, FIRST, "C", "{}"),
    ]
    expected = [
        (1, "A", day(FIRST), 3, 1, 1, day("2023-12-29"), day("2024-02-29")),
        (2, "B", day(FIRST), 1, 1, 1, None, None),
    ]
    check("payload_inventory", expected, payloads=payload_rows)


def test_misbound_bars(check):
    valid_bar = {"open": "1", "high": "4", "low": "0.5", "close": "2", "volume": "7"}
    reordered_bar = {
        "close": "2",
        "high": "4",
        "low": "0.5",
        "open": "1",
        "volume": "N/A",
    }
    duplicated_payload = payload(
        1,
        FIRST,
        "A",
        make_response_body({"2024-01-31": valid_bar, "2024-02-29": reordered_bar}),
    )
    expected = [
        (
            1,
            "2024-02-29",
            "A",
            day(FIRST),
            "close|high|low|open|volume",
            1.0,
            1.0,
            4.0,
            0.5,
            2.0,
            None,
        )
    ]
    check(
        "misbound_bars",
        expected,
        payloads=[
            duplicated_payload,
            duplicated_payload,
            payload(2, FIRST, "B", VALID_RESPONSE),
        ],
    )


def test_fetch_retry_plan(check):
    payload_rows = [
        payload(1, SECOND, "FINE", VALID_RESPONSE),
        payload(2, SECOND, "FINE", None, 9, "timeout"),
        payload(3, FIRST, "BUSY", VALID_RESPONSE),
        payload(4, SECOND, "BUSY", "<html>"),
        payload(5, SECOND, "BUSY", '{"Note": "rate limit reached"}', 9),
        payload(6, SECOND, "TYPO", '{"Error": "no such symbol"}'),
    ]
    watchlist_rows = [
        (1, symbol, None) for symbol in ("FINE", "BUSY", "TYPO", "NEVER", None)
    ] + [(2, "TYPO", None)] * 2
    expected = [
        ("BUSY", day(SECOND), 1, day(FIRST), "quota", "retry"),
        ("TYPO", day(SECOND), 2, None, "missing_series", "check_symbol"),
        ("NEVER", day(SECOND), 1, None, "no_payload", "retry"),
    ]
    check(
        "fetch_retry_plan", expected, watchlists=watchlist_rows, payloads=payload_rows
    )


def test_watchlist_symbol_fixes(check):
    watchlist_rows = [
        (1, symbol, None) for symbol in ("AB", " ab", "AB.US", "ab.c", "ZZ", None)
    ] + [(2, " ab", None)]
    expected = [
        (" ab", "AB", "spelling", 2),
        ("AB.US", "AB", "suffix", 1),
        ("ab.c", "AB.C", "spelling", 1),
    ]
    symbol_rows = [(symbol, None, None, None, None) for symbol in ("AB", "AB.C")]
    check(
        "watchlist_symbol_fixes",
        expected,
        watchlists=watchlist_rows,
        symbols=symbol_rows,
    )


def test_watchlist_returns(check):
    watchlist_rows = [
        (1, "A", day("2024-01-31")),
        (1, "A", MAR),
        (1, "B", FEB),
        (1, "C", None),
        (1, "D", JAN),
        (2, "C", MAR),
    ]
    expected = [(1, FEB, 1, 10.0, 110.0), (1, MAR, 2, -5.0, 104.5)]
    check(
        "watchlist_returns",
        expected,
        watchlists=watchlist_rows,
        monthly_bars=MARKET_BARS,
    )
