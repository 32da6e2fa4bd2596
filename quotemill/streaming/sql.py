"""DuckDB SQL equivalents of the streaming queries' final results."""

from quotemill.plans.sql import (
    BAR,
    VALIDATED_PAYLOADS_CTE,
    PAYLOAD_ORDER_DESC,
    payload_bars_cte,
    change,
    month_of,
    newest,
)

_LAST_BARS_CTE = """last_bars AS (
    SELECT *, lag(close) OVER (PARTITION BY payload_id ORDER BY date_from) AS previous FROM dated_bars
    QUALIFY date_from = max(date_from) OVER (PARTITION BY payload_id)
)"""

STREAM_LATEST_QUOTES = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte(newest('symbol'))}, {_LAST_BARS_CTE}
SELECT chosen.symbol, payload_id, date_from AS last_date_from, close AS last_close,
    {change('close', 'previous')} AS last_monthly_variation
FROM {newest('symbol')} chosen LEFT JOIN last_bars USING (payload_id)
"""

STREAM_CURRENT_BARS = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte('usable')}
SELECT symbol, {month_of('date_from')} AS month, {BAR}, payload_id FROM dated_bars
QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY {PAYLOAD_ORDER_DESC}, date_from DESC) = 1
"""

STREAM_FETCH_HEALTH = f"""
WITH {VALIDATED_PAYLOADS_CTE}
SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INTEGER AS fetch_hour, count(*) AS requests,
    count(*) FILTER (reason IS NULL) AS usable, count(*) FILTER (reason = 'request_failed') AS failed,
    count(*) FILTER (reason <> 'request_failed') AS bad_answers
FROM (SELECT DISTINCT payload_id, fetched_at, reason FROM judged) GROUP BY ALL
"""

STREAM_MOVE_ALERTS = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte(newest('payload_id'))}, {_LAST_BARS_CTE}, moves AS (
    SELECT symbol, {month_of('date_from')} AS month, {change('close', 'previous')} AS move
    FROM last_bars WHERE close > 0 AND previous > 0
)
SELECT DISTINCT list_id, symbol, month, CASE WHEN move > 0 THEN 'up' ELSE 'down' END AS direction, recipient
FROM moves JOIN watchlists USING (symbol) LEFT JOIN subscribers USING (list_id)
WHERE move >= 10 OR move <= -10
"""

STREAM_RESTATED_CLOSES = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte('usable')}, sightings AS (
    SELECT * FROM dated_bars
    QUALIFY close IS NOT NULL AND date_from < {month_of('max(date_from) OVER (PARTITION BY payload_id)')}
)
SELECT symbol, date_from, first(close ORDER BY fetched_at, payload_id) AS first_close,
    last(close ORDER BY fetched_at, payload_id) AS last_close, min(close) AS min_close, max(close) AS max_close
FROM sightings GROUP BY ALL HAVING min_close < max_close
"""
