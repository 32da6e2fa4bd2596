"""Pieces of DuckDB SQL that the subjects' statements share.

The statements say what a query returns in the plainest way, with no regard for scale. They run over views
named after the input tables, and the tests compare each query with its statement.
"""

from quotemill.functions.wording import REPORT_LINE


def date_of(text: str) -> str:
    form = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {form} THEN try_cast({text} AS DATE) END"


def price_of(text: str) -> str:
    form = f"regexp_full_match({text}, ' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {form} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def volume_of(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS BIGINT) END"


def change(value: str, previous: str) -> str:
    return f"({value} - {previous}) / nullif({previous}, 0) * 100"


def month_of(day: str) -> str:
    return f"date_trunc('month', {day})::DATE"


def line(day: str, close: str, variation: str) -> str:
    numbers = ", ".join(
        f"coalesce(printf('%.2f', {number}), 'n/a')" for number in (close, variation)
    )
    return f"printf('{REPORT_LINE}', symbol, {day}::VARCHAR, {numbers})"


BAR = "date_from, open, high, low, close, volume"
TYPED_VALUES = ", ".join(
    [
        *(f"{price_of(name)} AS {name}" for name in ("open", "high", "low", "close")),
        f"{volume_of('volume')} AS volume",
    ]
)
TYPED_BAR = f"{date_of('date_from')} AS date_from, {TYPED_VALUES}"

_BAR_SORT_COLUMNS = ("date_from", "close", "open", "high", "low", "volume")
BAR_ORDER_ASC = ", ".join(f"{name} NULLS FIRST" for name in _BAR_SORT_COLUMNS)
BAR_ORDER_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in _BAR_SORT_COLUMNS)
PAYLOAD_ORDER_DESC = "process_date DESC, fetched_at DESC, payload_id DESC"

MONTH_BARS_CTE = f"""month_bars AS (
    SELECT symbol, {month_of('date_from')} AS month, {BAR}
    FROM monthly_bars WHERE symbol IS NOT NULL AND date_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY {BAR_ORDER_DESC}) = 1
)"""

CLOSES_CTE = f"""closes AS (
    SELECT symbol, {month_of('date_from')} AS month, date_from, close
    FROM monthly_bars WHERE symbol IS NOT NULL AND date_from IS NOT NULL AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY date_from DESC, close DESC) = 1
)"""

CHANGES_CTE = f"""{CLOSES_CTE}, changes AS (
    SELECT later.symbol, later.month, later.close, {change('later.close', 'earlier.close')} AS change
    FROM closes later
    JOIN closes earlier ON earlier.symbol = later.symbol AND earlier.month = later.month - INTERVAL 1 MONTH
)"""


def placed(history: str = "price_history") -> str:
    """The typed rows of a text history that have a symbol and both dates, as ``placed``."""
    return f"""placed AS (
    SELECT * FROM (SELECT {date_of('process_date')} AS process_date, symbol, {TYPED_BAR} FROM {history})
    WHERE symbol IS NOT NULL AND date_from IS NOT NULL AND process_date IS NOT NULL
)"""


SNAPSHOT_BARS_CTE = f"""{placed()}, snapshot_bars AS (
    SELECT *, {month_of('date_from')} AS month FROM placed
    QUALIFY row_number() OVER (PARTITION BY symbol, process_date, month ORDER BY {BAR_ORDER_DESC}) = 1
)"""

# Every payloads row with its reason, as ``judged``, and the usable ones, as ``usable``.
VALIDATED_PAYLOADS_CTE = """documents_read AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document FROM payloads
), judged AS (
    SELECT * EXCLUDE (document), json_extract(document, '$."Monthly Time Series"') AS series,
        CASE
            WHEN error IS NOT NULL OR body IS NULL THEN 'request_failed'
            WHEN json_type(document) <> 'OBJECT' THEN 'malformed_json'
            WHEN json_type(series) IS DISTINCT FROM 'OBJECT' THEN 'missing_series'
            WHEN len(json_keys(series)) = 0 THEN 'empty_series'
        END AS reason
    FROM documents_read
), usable AS (
    SELECT payload_id, process_date, symbol, fetched_at, series FROM judged WHERE reason IS NULL
)"""


def newest(keys: str) -> str:
    """The newest usable payload per key, as a subquery."""
    return f"(SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {PAYLOAD_ORDER_DESC}) = 1)"


def payload_bars_cte(payloads: str) -> str:
    """The bars of some usable payloads, as ``text_bars`` and, typed and with a date, as ``dated_bars``."""
    return f"""text_bars AS (
    SELECT payload_id, process_date, symbol, fetched_at, date_from, json_keys(bar) AS names,
        json_extract_string(bar, '$.*') AS texts,
        texts[1] AS open, texts[2] AS high, texts[3] AS low, texts[4] AS close, texts[5] AS volume
    FROM (
        SELECT payload_id, process_date, symbol, fetched_at,
            unnest(json_keys(series)) AS date_from, unnest(json_extract(series, '$.*')) AS bar
        FROM {payloads}
    )
), dated_bars AS (
    SELECT * FROM (SELECT payload_id, process_date, symbol, fetched_at, {TYPED_BAR} FROM text_bars)
    WHERE date_from IS NOT NULL
)"""


def latest_report(history: str) -> str:
    """The last common table expressions and the final SELECT of the report on a text history."""
    return f"""{placed(history)}, varied AS (
    SELECT *, {change('close', 'lag(close) OVER snapshot')} AS variation FROM placed
    WINDOW snapshot AS (PARTITION BY symbol, process_date ORDER BY date_from, close NULLS FIRST)
)
SELECT symbol, process_date, date_from AS last_date_from, close AS last_close,
    variation AS last_monthly_variation, {line('date_from', 'close', 'variation')} AS line
FROM varied JOIN (SELECT symbol, max(date_from) AS date_from FROM placed GROUP BY symbol) USING (symbol, date_from)"""
