"""Small edge-case input tables with many ties, nulls, duplicates, hot keys and unparseable strings.

All data is synthetic, including the corrupted responses and email addresses.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

HOT = "HOT"
SYMBOLS = [
    HOT,
    "AAA",
    "aaa",
    "AAA ",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "",
    "Ñ",
    "ｚ",
    "😀",
    "O'X",
    "A=B/C",
    "FLAT",
]
PRICES = [None, 0.0, -4.0, 0.125, 2.675, 8.0, 8.0, 10.0, 11.0, 16.0, 1234.5]
VOLUMES = [None, -1, 0, 5, 5, 2**62, 2**63 - 1]
INVALID_PRICES = [None, "", "N/A", "NaN", "1d", "1,5", ".5", "5.", "1e999", "8\n"]
PRICE_TEXTS = [*INVALID_PRICES, "0", "-0.0", "-3", "8", "8.00", " +1.1E1 "]
VOLUME_TEXTS = [
    None,
    "",
    "1.5",
    "7",
    " +7 ",
    "-1",
    "9223372036854775807",
    "9223372036854775808",
]
INVALID_DATES = [
    "",
    "2023-02-29",
    "2024-1-31",
    "31/01/2024",
    "2024-01-31 16:00:00",
    " 2024-01-31",
    "0000-01-01",
    "zzz",
]
BAR_DATES = [
    "2023-10-31",
    "2023-12-15",
    "2023-12-29",
    "2024-01-31",
    "2024-02-09",
    "2024-02-27",
    "2024-03-01",
]
STORED_DATES = [
    "2023-12-30",
    "2024-01-30",
    "2024-01-31",
    "2024-02-26",
    "2024-02-28",
    "2024-03-01",
    "2024-03-03",
]
LANDING_DATES = [
    date(2024, 2, 20),
    date(2024, 2, 28),
    date(2024, 3, 3),
    date(2024, 3, 6),
]
INVALID_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "{}",
    '{"message": "request quota used up"}',
    '{"Monthly Time Series": {}}',
    '{"Monthly Time Series": 5}',
    '{"Monthly Time Series": {"2024-01-31": {"o": "1"}}',
    '{"Monthly Time Series": {"2024-01-31": {"o": "1"}}} trailing',
    '{"message": "line\\none \\u00f1 \\"quoted\\""}\r\n',
]

_OHLCV_FIELDS = [(name, pa.float64()) for name in ("open", "high", "low", "close")] + [
    ("volume", pa.int64())
]
_TEXT_COLUMNS = (
    "date_from",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "process_date",
    "symbol",
)
SCHEMAS = {
    "monthly_bars": [
        ("symbol", pa.string()),
        ("date_from", pa.date32()),
        *_OHLCV_FIELDS,
    ],
    "price_history": [(name, pa.string()) for name in _TEXT_COLUMNS],
    "payloads": [
        ("payload_id", pa.int64()),
        ("process_date", pa.date32()),
        ("symbol", pa.string()),
        ("fetched_at", pa.timestamp("us")),
        ("body", pa.string()),
        ("error", pa.string()),
    ],
    "symbols": [
        (name, pa.string()) for name in ("symbol", "company", "exchange", "sector")
    ]
    + [("delisted_on", pa.date32())],
    "watchlists": [
        ("list_id", pa.int64()),
        ("symbol", pa.string()),
        ("added_on", pa.date32()),
    ],
    "subscribers": [("list_id", pa.int64()), ("recipient", pa.string())],
}


def _date_from_month_offset(month_offset, day):
    return date(2020 + month_offset // 12, month_offset % 12 + 1, day)


def _random_symbol(rng):
    return rng.choice([HOT] * 8 + [None] * 4 + SYMBOLS)


def _shuffle_with_duplicates(rng, rows):
    """Return the rows shuffled, with a sample duplicated and the first row repeated many times."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_monthly_bars(rng):
    factors = [[rng.gauss(0, 0.1) for _ in range(50)] for _ in range(3)]
    rows = [(HOT, _date_from_month_offset(49, 28), 8.0, 16.0, 8.0, 10.0, 5)]
    for index, symbol in enumerate(SYMBOLS):
        close = 50.0
        for month in range(rng.choice([0, 0, 0, 10, 47]), rng.choice([50, 50, 49])):
            if symbol != "FLAT":
                close = round(
                    close * (1 + factors[index % 3][month] + rng.gauss(0, 0.03)), 2
                )
            if rng.random() < 0.97:
                open_price = close * rng.choice([1, 1, 2, 0.5])
                rows.append(
                    (
                        symbol,
                        _date_from_month_offset(month, 28),
                        open_price,
                        close * 2,
                        close / 2,
                        close,
                        9,
                    )
                )
    for _ in range(600):
        symbol = rng.choice([HOT] * 6 + [None, None, "AAA", "ONLY-ODD"])
        date_from = rng.choice(
            [
                None,
                *(
                    _date_from_month_offset(month, day)
                    for month in (1, 2, 30, 48, 49)
                    for day in (5, 28)
                ),
            ]
        )
        rows.append((symbol, date_from, *rng.choices(PRICES, k=4), rng.choice(VOLUMES)))
    return _shuffle_with_duplicates(rng, rows)


def _random_ohlcv_strings(rng):
    if rng.random() < 0.6:
        return ["8", "9", "7", rng.choice(["8", "8", "8.0", "8.8", "7.2", "10"]), "7"]
    return [*rng.choices(PRICE_TEXTS, k=4), rng.choice(VOLUME_TEXTS)]


def _generate_price_history(rng):
    rows = [
        ("2024-03-01", "8", "9", "7", "8", "7", "2024-03-01", HOT),
        ("2023-10-31", *"11111", "2024-01-30", "OLD"),
    ]
    for _ in range(900):
        date_from = rng.choice(BAR_DATES * 10 + INVALID_DATES + [None])
        process_date = rng.choice(
            STORED_DATES * 5 + [None, "", "01/03/2024", "2024-02-30"]
        )
        rows.append(
            (date_from, *_random_ohlcv_strings(rng), process_date, _random_symbol(rng))
        )
    return _shuffle_with_duplicates(rng, rows)


def _generate_response_body(rng):
    if rng.random() < 0.3:
        return rng.choice(INVALID_BODIES)
    series = {}
    for date_from in rng.sample(
        BAR_DATES * 3 + INVALID_DATES, rng.choice([1, 1, 3, 8])
    ):
        field_names = rng.choice(
            [
                "ohlcv",
                "ohlcv",
                "ochlv",
                "ohlc",
                "ohlcva",
                "",
                ["Z z", "4. Close", "X", "w|", "v"],
            ]
        )
        values = _random_ohlcv_strings(rng) + ["extra"]
        if rng.random() < 0.1:
            values[rng.randrange(5)] = rng.choice(
                ["8." + "0" * 28, "8." + "0" * 29, "😀" * 30]
            )
        series[date_from] = dict(zip(field_names, values))
    body_fields = [
        ("about", {"Monthly Time Series": "decoy"}),
        ("Monthly Time Series", series),
    ]
    return json.dumps(
        dict(rng.sample(body_fields, 2)),
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
    )


def _generate_payloads(rng):
    rows = []
    for payload_id in rng.sample(range(-50, 400), 220):
        fetched_at = datetime(2024, 3, 6, 23) + timedelta(
            hours=rng.randrange(3), microseconds=rng.randrange(3)
        )
        symbol = _random_symbol(rng) or rng.choice(["ONLY-LANDED", "L" * 31])
        error = rng.choice([None] * 12 + ["timeout", ""])
        rows.append(
            (
                payload_id,
                rng.choice(LANDING_DATES),
                symbol,
                fetched_at,
                _generate_response_body(rng),
                error,
            )
        )
    rows.append(
        (
            400,
            LANDING_DATES[-1],
            "UNKNOWN",
            datetime(2024, 3, 6),
            '{"message": "no such symbol"}',
            None,
        )
    )
    return _shuffle_with_duplicates(rng, rows)


def _generate_watchlists(rng):
    added_dates = [
        None,
        date(2019, 1, 1),
        _date_from_month_offset(2, 5),
        _date_from_month_offset(30, 27),
        _date_from_month_offset(49, 28),
        date(2030, 1, 1),
    ]
    rows = [(1, HOT, None), (2, None, None), (3, "OLD", None), (3, "UNKNOWN", None)]
    rows += [(5, " bbb", None), (5, "ccc.OLD ", None)]
    rows += [(list_id, HOT, rng.choice(added_dates)) for list_id in range(10, 50)]
    rows += [(4, symbol, None) for symbol in SYMBOLS[:9]]
    rows += [
        (rng.randrange(10, 50), _random_symbol(rng), rng.choice(added_dates))
        for _ in range(90)
    ]
    return _shuffle_with_duplicates(rng, rows)


def generate_tables(seed):
    rng = random.Random(seed)
    return {
        "monthly_bars": _generate_monthly_bars(rng),
        "price_history": _generate_price_history(rng),
        "payloads": _generate_payloads(rng),
        "watchlists": _generate_watchlists(rng),
        "symbols": [
            (
                symbol,
                "Made-up Co",
                "XX",
                rng.choice(["mining", "Mining ", "unknown", None]),
                delisted_on,
            )
            for symbol, delisted_on in [
                ("OLD", date(2023, 11, 1)),
                *((symbol, None) for symbol in SYMBOLS[:-3]),
            ]
        ],
        "subscribers": [
            (list_id, rng.choice([None, f"list{list_id}@example.com"]))
            for list_id in range(2, 45)
        ],
    }


def write_data_dir(folder, rows_by_table):
    """Write a data folder with three Parquet files per table; tables missing from ``rows_by_table`` are empty."""
    for name, fields in SCHEMAS.items():
        schema, rows = pa.schema(fields), rows_by_table.get(name, [])
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows[part::3]], schema
            )
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)
