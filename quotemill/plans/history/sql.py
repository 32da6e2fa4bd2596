"""DuckDB reference SQL for the snapshot history queries."""

from quotemill.plans.sql import (
    BAR,
    VALIDATED_PAYLOADS_CTE,
    MONTH_BARS_CTE,
    SNAPSHOT_BARS_CTE,
    change,
    date_of,
    month_of,
    placed,
    price_of,
    volume_of,
)

DUPLICATE_AUDIT = f"""
SELECT process_date, count(*) AS total_rows, count(DISTINCT (symbol, {BAR})) AS distinct_rows,
    total_rows <> distinct_rows AS has_duplicates
FROM price_history GROUP BY process_date
"""

SNAPSHOT_CALENDAR = f"""
WITH {VALIDATED_PAYLOADS_CTE}, stored AS (
    SELECT {date_of('process_date')} AS day, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
    FROM price_history GROUP BY day
), landed AS (
    SELECT process_date AS day, count(DISTINCT symbol) FILTER (reason IS NULL) AS answered FROM judged GROUP BY day
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT day FROM stored UNION ALL SELECT day FROM landed)
)
SELECT day AS process_date, coalesce(row_count, 0) AS stored_rows, coalesce(symbol_count, 0) AS stored_symbols,
    coalesce(answered, 0) AS landed_symbols,
    CASE WHEN row_count > 0 THEN 'stored' WHEN answered > 0 THEN 'landed' ELSE 'missed' END AS status
FROM calendar LEFT JOIN stored USING (day) LEFT JOIN landed USING (day)
"""

INCOMPLETE_SNAPSHOTS = f"""
WITH {placed()}, loads AS (
    SELECT process_date, symbol, count(DISTINCT {month_of('date_from')}) AS months FROM placed GROUP BY ALL
), steps AS (
    SELECT process_date, lag(process_date) OVER (ORDER BY process_date) AS previous_process_date
    FROM (SELECT DISTINCT process_date FROM placed)
)
SELECT steps.process_date, older.symbol, previous_process_date, older.months AS previous_months,
    coalesce(newer.months, 0) AS months
FROM steps JOIN loads older ON older.process_date = previous_process_date
LEFT JOIN loads newer ON newer.process_date = steps.process_date AND newer.symbol = older.symbol
WHERE coalesce(newer.months, 0) < older.months
"""

_COLUMN_PARSERS = {
    "date_from": date_of,
    **dict.fromkeys(("open", "high", "low", "close"), price_of),
    "volume": volume_of,
    "process_date": date_of,
    "symbol": str,
}
HISTORY_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS nulls,
    count({name}) - count({parser(name)}) AS unreadable, count(DISTINCT {name}) AS distinct_values,
    max(length({name}))::INTEGER AS max_length
FROM price_history""" for name, parser in _COLUMN_PARSERS.items())

RECONCILE_BARS_WITH_HISTORY = f"""
WITH {MONTH_BARS_CTE}, {SNAPSHOT_BARS_CTE}, stored AS (
    SELECT * FROM snapshot_bars QUALIFY process_date = max(process_date) OVER (PARTITION BY symbol)
), outcomes AS (
    SELECT symbol, CASE
        WHEN stored.date_from IS NULL THEN 'bars'
        WHEN month_bars.date_from IS NULL THEN 'history'
        WHEN abs(stored.close - month_bars.close) < 0.00005::DOUBLE THEN 'agree'
        WHEN stored.close IS NULL AND month_bars.close IS NULL THEN 'agree'
        ELSE 'differ' END AS outcome
    FROM month_bars FULL JOIN stored USING (symbol, month)
)
SELECT symbol, count(*) FILTER (outcome = 'agree') AS agreeing, count(*) FILTER (outcome = 'differ') AS differing,
    count(*) FILTER (outcome = 'bars') AS only_in_bars, count(*) FILTER (outcome = 'history') AS only_in_history
FROM outcomes GROUP BY symbol
"""

SNAPSHOT_DIFF = f"""
WITH {SNAPSHOT_BARS_CTE}, steps AS (
    SELECT symbol, process_date AS day, lag(process_date) OVER (PARTITION BY symbol ORDER BY process_date) AS day_before
    FROM (SELECT DISTINCT symbol, process_date FROM placed) QUALIFY day_before IS NOT NULL
), newer AS (
    SELECT * FROM steps JOIN snapshot_bars USING (symbol) WHERE process_date = day
), older AS (
    SELECT * FROM steps JOIN snapshot_bars USING (symbol) WHERE process_date = day_before
)
SELECT symbol, day AS process_date, month, day_before AS previous_process_date,
    CASE
        WHEN older.date_from IS NULL THEN 'added'
        WHEN newer.date_from IS NULL THEN 'removed'
        WHEN newer.date_from <> older.date_from THEN 'redated'
        WHEN (newer.open, newer.high, newer.low, newer.close, newer.volume)
            IS DISTINCT FROM (older.open, older.high, older.low, older.close, older.volume) THEN 'restated'
    END AS kind,
    older.close AS old_close, newer.close AS new_close
FROM newer FULL JOIN older USING (symbol, day, day_before, month)
WHERE kind IS NOT NULL
"""

HISTORY_AS_OF = f"""
WITH {SNAPSHOT_BARS_CTE}
SELECT symbol, month, process_date, {BAR} FROM snapshot_bars WHERE process_date <= DATE '2024-02-28'
QUALIFY process_date = max(process_date) OVER (PARTITION BY symbol)
"""

DAILY_CLOSES_FROM_SNAPSHOTS = f"""
WITH {placed()}, last_rows AS (
    SELECT * FROM placed QUALIFY date_from = max(date_from) OVER (PARTITION BY symbol, process_date)
), days AS (
    SELECT symbol, date_from AS trading_day, process_date, close FROM last_rows WHERE close > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date_from ORDER BY process_date DESC, volume DESC NULLS LAST, close DESC) = 1
)
SELECT *, lag(trading_day) OVER series AS previous_day, {change('close', 'lag(close) OVER series')} AS change
FROM days WINDOW series AS (PARTITION BY symbol ORDER BY trading_day)
"""
