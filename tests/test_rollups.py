"""Test the aggregation of individual trades into monthly bars."""

import math

from quotemill.plans.bars.rollups import bars_from_trades
from tests.support import day, create_df, collect_sorted_rows

TRADES_SCHEMA = "symbol string, day date, trade_id int, price double, quantity double"


def bars(spark, *trades):
    rows = [
        (symbol, trade_date and day(trade_date), *rest)
        for symbol, trade_date, *rest in trades
    ]
    return collect_sorted_rows(
        bars_from_trades(create_df(spark, rows, TRADES_SCHEMA), ["trade_id"])
    )


def test_open_and_close_use_trades_ordered_by_day_sequence_and_price(spark):
    assert bars(
        spark,
        ("A", "2024-01-31", 1, 8.0, 2.9),
        ("A", "2024-01-05", 2, 20.0, math.nan),
        ("A", "2024-01-05", None, 9.0, None),
        ("A", "2024-01-31", 1, 7.0, 1.0),
        ("A", "2024-04-02", 1, 10.0, 5.0),
        ("A", "2024-04-02", 1, 10.0, 5.0),
    ) == [
        ("A", day("2024-04-02"), 10.0, 10.0, 10.0, 10.0, 10, 25.0),
        ("A", day("2024-01-31"), 9.0, 20.0, 7.0, 8.0, 3, None),
    ]


def test_invalid_trades_are_dropped_and_overflowing_volume_is_null(spark):
    assert bars(
        spark,
        (None, "2024-01-31", 1, 8.0, 1.0),
        ("A", None, 1, 8.0, 1.0),
        ("A", "2024-01-31", 1, math.inf, 1.0),
        ("B", "2024-01-31", 1, 8.0, 1e19),
    ) == [("B", day("2024-01-31"), 8.0, 8.0, 8.0, 8.0, None, None)]
