"""DuckDB reference SQL for the watchlist queries."""

from quotemill.functions.answers import RATE_LIMIT_PATTERN
from quotemill.plans.sql import (
    CHANGES_CTE,
    VALIDATED_PAYLOADS_CTE,
    PAYLOAD_ORDER_DESC,
    change,
    date_of,
)

RUN_STATUS_PER_LIST = f"""
WITH {VALIDATED_PAYLOADS_CTE}, asked AS (
    SELECT list_id, symbol, unnest((SELECT list(DISTINCT process_date) FROM payloads)) AS process_date
    FROM (SELECT DISTINCT list_id, symbol FROM watchlists)
), outcomes AS (
    SELECT *, CASE WHEN answered IS NULL THEN symbol END AS missing
    FROM asked
    LEFT JOIN (SELECT DISTINCT symbol, process_date, true AS answered FROM usable) USING (symbol, process_date)
)
SELECT list_id, process_date, count(symbol) AS symbol_count, count(missing) AS missing_count,
    min(missing) AS first_missing, CASE WHEN missing_count > 0 THEN 'failure' ELSE 'success' END AS status
FROM outcomes GROUP BY list_id, process_date
"""

_WATCHED_CTE = """watched AS (
    SELECT symbol, count(DISTINCT list_id) AS list_count FROM watchlists WHERE symbol IS NOT NULL GROUP BY symbol
)"""

STALE_WATCHED_SYMBOLS = f"""
WITH latest AS (
    SELECT symbol, max({date_of('date_from')}) AS last_date FROM price_history WHERE symbol IS NOT NULL GROUP BY symbol
), {_WATCHED_CTE}
SELECT watched.symbol, last_date, list_count,
    CASE WHEN symbols.symbol IS NULL THEN 'unregistered' WHEN delisted_on IS NULL THEN 'listed' ELSE 'delisted' END
        AS status
FROM watched LEFT JOIN latest USING (symbol) LEFT JOIN symbols ON symbols.symbol = watched.symbol
WHERE last_date IS NULL OR last_date < (SELECT max(last_date) FROM latest) - 7
"""

WATCHLIST_PERFORMANCE = f"""
WITH entries AS (
    SELECT list_id, symbol, min(added_on) AS added_on FROM watchlists WHERE symbol IS NOT NULL GROUP BY ALL
), days AS (
    SELECT symbol, date_from, max(close) AS close
    FROM monthly_bars WHERE date_from IS NOT NULL AND close > 0 GROUP BY ALL
), ends AS (
    SELECT list_id, symbol, added_on,
        max(date_from) FILTER (date_from <= added_on) AS entry_date,
        arg_max(close, date_from) FILTER (date_from <= added_on) AS entry_close,
        max(date_from) AS last_date, arg_max(close, date_from) AS last_close
    FROM entries LEFT JOIN days USING (symbol) GROUP BY ALL
)
SELECT *, {change('last_close', 'entry_close')} AS change FROM ends
"""

_CORRELATIONS_CTE = f"""{CHANGES_CTE}, pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(DISTINCT list_id) AS list_count
    FROM watchlists a JOIN watchlists b USING (list_id) WHERE a.symbol < b.symbol GROUP BY ALL
), correlations AS (
    SELECT symbol_a, symbol_b, list_count, count(*) AS months,
        CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
    FROM pairs JOIN changes a ON a.symbol = symbol_a JOIN changes b ON b.symbol = symbol_b AND b.month = a.month
    GROUP BY symbol_a, symbol_b, list_count HAVING count(*) >= 24
)"""

WATCHLIST_CORRELATIONS = f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations"

CO_MOVEMENT_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS_CTE}, links AS (
    SELECT unnest([symbol_a, symbol_b]) AS source, unnest([symbol_b, symbol_a]) AS target
    FROM correlations WHERE correlation >= 0.6
), reach AS (
    SELECT symbol, symbol AS reached FROM watchlists WHERE symbol IS NOT NULL
    UNION SELECT symbol, target FROM reach JOIN links ON source = reached
)
SELECT symbol, min(reached) AS group_symbol, count(DISTINCT reached) AS group_size FROM reach GROUP BY symbol
"""

WATCHLIST_RETURNS = f"""
WITH {CHANGES_CTE}, months AS (
    SELECT list_id, month, count(*) AS symbol_count, avg(change) AS mean_change FROM changes
    JOIN (SELECT list_id, symbol, min(added_on) AS added_on FROM watchlists GROUP BY ALL) USING (symbol)
    WHERE added_on < month GROUP BY ALL
)
SELECT *, 100 * product(1 + mean_change / 100) OVER (PARTITION BY list_id ORDER BY month) AS level FROM months
"""

FETCH_RETRY_PLAN = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {_WATCHED_CTE}, attempts AS (
    SELECT symbol, CASE WHEN reason = 'missing_series' AND regexp_matches(body, '{RATE_LIMIT_PATTERN}') THEN 'quota'
        ELSE reason END AS cause
    FROM judged WHERE process_date = (SELECT max(process_date) FROM payloads)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {PAYLOAD_ORDER_DESC}) = 1
)
SELECT symbol, (SELECT max(process_date) FROM payloads) AS process_date, list_count, last_answered,
    coalesce(cause, 'no_payload') AS reason,
    CASE WHEN last_answered IS NULL AND cause IN ('missing_series', 'empty_series') THEN 'check_symbol' ELSE 'retry' END
        AS action
FROM watched LEFT JOIN attempts USING (symbol)
LEFT JOIN (SELECT symbol, max(process_date) AS last_answered FROM usable GROUP BY symbol) USING (symbol)
WHERE coalesce(last_answered, DATE '0001-01-01') < (SELECT max(process_date) FROM payloads)
"""

WATCHLIST_SYMBOL_FIXES = f"""
WITH {_WATCHED_CTE}
SELECT watched.symbol, coalesce(tidied.symbol, shortened.symbol) AS suggestion,
    CASE WHEN tidied.symbol IS NULL THEN 'suffix' ELSE 'spelling' END AS mistake, list_count
FROM watched
LEFT JOIN symbols tidied ON tidied.symbol = upper(trim(watched.symbol, ' '))
LEFT JOIN symbols shortened ON shortened.symbol = regexp_replace(upper(trim(watched.symbol, ' ')), '[.][^.]*$', '')
WHERE suggestion IS NOT NULL AND watched.symbol NOT IN (SELECT symbol FROM symbols)
"""
