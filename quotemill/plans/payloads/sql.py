"""DuckDB reference SQL for the payload queries."""

from quotemill.plans.sql import (
    BAR,
    VALIDATED_PAYLOADS_CTE,
    TYPED_BAR,
    payload_bars_cte,
    date_of,
    newest,
    price_of,
    volume_of,
)

UNION_FEEDS = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte('usable')}
SELECT 'bars' AS feed, symbol, NULL::DATE AS process_date, {BAR} FROM monthly_bars
UNION ALL SELECT 'history', symbol, {date_of('process_date')}, {TYPED_BAR} FROM price_history
UNION ALL SELECT 'payloads', symbol, process_date, {TYPED_BAR} FROM text_bars
"""

PAYLOAD_LAYOUT_DRIFT = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte(newest('payload_id'))}
SELECT process_date, coalesce(array_to_string(names, '|'), '') AS layout, count(*) AS bar_count,
    count(DISTINCT payload_id) AS payload_count, count(DISTINCT symbol) AS symbol_count,
    min(process_date) OVER (PARTITION BY layout) AS first_seen
FROM text_bars GROUP BY process_date, layout
"""

PAYLOAD_INVENTORY = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte(newest('payload_id'))}
SELECT payload_id, symbol, process_date, count(*) AS bar_count, count(*) - count(date_from) AS undated_bars,
    count(*) - count(open + high + low + close + volume) AS incomplete_bars,
    min(date_from) AS first_date, max(date_from) AS last_date
FROM (SELECT payload_id, symbol, process_date, {TYPED_BAR} FROM text_bars) GROUP BY ALL
"""

_VALUE_BY_NAME = "texts[list_position(places, {})]".format
MISBOUND_BARS = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte(newest('payload_id'))}, recognised AS (
    SELECT *, [
        (list_position(
            ['open', 'o', 'high', 'h', 'low', 'l', 'close', 'c', 'volume', 'v'],
            lower(regexp_replace(name, '^[0-9]+[.] *', ''))) + 1) // 2
        FOR name IN names] AS places
    FROM text_bars
)
SELECT payload_id, date_from AS date_text, symbol, process_date, array_to_string(names, '|') AS layout,
    {price_of('close')} AS loaded_close, {price_of(_VALUE_BY_NAME(1))} AS open, {price_of(_VALUE_BY_NAME(2))} AS high,
    {price_of(_VALUE_BY_NAME(3))} AS low, {price_of(_VALUE_BY_NAME(4))} AS close, {volume_of(_VALUE_BY_NAME(5))} AS volume
FROM recognised WHERE len(list_filter(places, lambda place, position: place <> position)) > 0
"""
