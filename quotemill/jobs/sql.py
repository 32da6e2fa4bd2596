"""Reference DuckDB SQL that defines the expected results of the job queries."""

from quotemill.functions.wording import REPORT_SUBJECT
from quotemill.plans.sql import (
    BAR,
    CLOSES_CTE,
    VALIDATED_PAYLOADS_CTE,
    BAR_ORDER_ASC,
    MONTH_BARS_CTE,
    SNAPSHOT_BARS_CTE,
    payload_bars_cte,
    change,
    latest_report,
    line,
    month_of,
    newest,
    placed,
)

SNAPSHOT_LOAD = f"""
WITH {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte(newest('process_date, symbol'))}
SELECT process_date, symbol, {BAR}, {change('close', 'lag(close) OVER snapshot')} AS monthly_variation
FROM dated_bars WINDOW snapshot AS (PARTITION BY process_date, symbol ORDER BY date_from)
"""

REJECTED_PAYLOADS = f"""
WITH {VALIDATED_PAYLOADS_CTE}
SELECT DISTINCT payload_id, symbol, process_date, reason,
    EXISTS (FROM usable WHERE usable.symbol = judged.symbol AND usable.process_date = judged.process_date) AS recovered
FROM judged WHERE reason IS NOT NULL
"""

LATEST_VALUES_REPORT = f"WITH {latest_report('price_history')}"

SUBSCRIBER_DIGESTS = f"""
WITH {CLOSES_CTE}, latest AS (
    SELECT *, {change('close', 'lag(close) OVER series')} AS variation FROM closes
    WINDOW series AS (PARTITION BY symbol ORDER BY month) QUALIFY month = max(month) OVER (PARTITION BY symbol)
), lines AS (
    SELECT DISTINCT list_id, {line('date_from', 'close', 'variation')} AS line
    FROM watchlists JOIN latest USING (symbol)
)
SELECT list_id, recipient, '{REPORT_SUBJECT}' AS subject,
    coalesce(string_agg(line, chr(10) ORDER BY line), '') AS body, count(line) AS line_count
FROM subscribers LEFT JOIN lines USING (list_id) GROUP BY list_id, recipient
"""

BAR_VALIDATION = """
SELECT *, CASE
    WHEN symbol IS NULL OR date_from IS NULL THEN 'missing_key'
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
    WHEN high < low OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
    WHEN volume < 0 THEN 'bad_volume'
END AS reason
FROM monthly_bars WHERE reason IS NOT NULL
"""

BAR_VERSIONS = f"""
WITH {SNAPSHOT_BARS_CTE}, steps AS (
    SELECT *, row_number() OVER series AS step, lead(process_date) OVER series AS next_date
    FROM (SELECT DISTINCT symbol, process_date FROM placed) WINDOW series AS (PARTITION BY symbol ORDER BY process_date)
), runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY symbol, {BAR} ORDER BY step) AS run
    FROM snapshot_bars JOIN steps USING (symbol, process_date)
)
SELECT symbol, month, min(process_date) AS valid_from, last(next_date ORDER BY step) AS valid_to, {BAR}
FROM runs GROUP BY symbol, month, run, {BAR}
"""

MIGRATE_HISTORY_TO_TYPED = f"""
WITH {placed()}
SELECT *, {change('close', 'lag(close) OVER snapshot')} AS monthly_variation
FROM placed WINDOW snapshot AS (PARTITION BY symbol, process_date ORDER BY {BAR_ORDER_ASC})
"""

CLUSTERED_HISTORY_WRITE = """
SELECT symbol, date_from, count(*) AS row_count, min(place) AS first_position
FROM (SELECT *, rank() OVER (PARTITION BY symbol ORDER BY date_from NULLS FIRST) AS place FROM price_history)
GROUP BY symbol, date_from
"""

MERGE_CURRENT_BARS = f"""
WITH {MONTH_BARS_CTE}, {VALIDATED_PAYLOADS_CTE}, {payload_bars_cte(newest('symbol'))}, arrived AS (
    SELECT symbol, {month_of('date_from')} AS month, {BAR} FROM dated_bars
    QUALIFY date_from = max(date_from) OVER (PARTITION BY symbol, month)
)
SELECT arrived.*, CASE
    WHEN month_bars.symbol IS NULL THEN 'inserted'
    WHEN arrived IS DISTINCT FROM month_bars THEN 'updated'
    ELSE 'unchanged' END AS action
FROM arrived LEFT JOIN month_bars ON month_bars.symbol = arrived.symbol AND month_bars.month = arrived.month
UNION ALL SELECT *, 'kept' FROM month_bars ANTI JOIN arrived USING (symbol, month)
"""
