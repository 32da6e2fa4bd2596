"""DuckDB reference SQL that defines the expected results of the monthly bar queries."""

from quotemill.plans.sql import (
    BAR,
    CHANGES_CTE,
    CLOSES_CTE,
    BAR_ORDER_ASC,
    MONTH_BARS_CTE,
    change,
    month_of,
)

MONTHLY_VARIATION = f"""
SELECT *, {change('close', 'previous_close')} AS monthly_variation
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY {BAR_ORDER_ASC}) AS previous_close FROM monthly_bars)
"""

LATEST_PER_SYMBOL = f"""
SELECT symbol, date_from AS last_date_from, close AS last_close,
    {change('close', 'lag(close) OVER series')} AS last_monthly_variation
FROM monthly_bars WHERE symbol IS NOT NULL AND date_from IS NOT NULL
WINDOW series AS (PARTITION BY symbol ORDER BY date_from, close NULLS FIRST)
QUALIFY date_from = max(date_from) OVER (PARTITION BY symbol)
"""

DISTINCT_BARS = (
    f"SELECT symbol, {BAR}, count(*) AS copies FROM monthly_bars GROUP BY ALL"
)

CONFLICTING_BARS = f"""
SELECT symbol, {month_of('date_from')} AS month, count(*) AS row_count, count(DISTINCT ({BAR})) AS versions,
    count(DISTINCT date_from) AS dates, min(close) AS min_close, max(close) AS max_close
FROM monthly_bars WHERE symbol IS NOT NULL AND date_from IS NOT NULL
GROUP BY ALL HAVING versions > 1
"""

MISSING_MONTHS = f"""
WITH held AS (
    SELECT DISTINCT symbol, {month_of('date_from')} AS month
    FROM monthly_bars WHERE symbol IS NOT NULL AND date_from IS NOT NULL
), steps AS (SELECT *, lag(month) OVER (PARTITION BY symbol ORDER BY month) AS earlier FROM held)
SELECT symbol, (earlier + INTERVAL 1 MONTH)::DATE AS first_missing, (month - INTERVAL 1 MONTH)::DATE AS last_missing,
    (date_diff('month', earlier, month) - 1)::INTEGER AS months
FROM steps WHERE date_diff('month', earlier, month) > 1
"""

PRICE_JUMPS = f"""
WITH kept AS (
    SELECT symbol, {month_of('date_from')} AS month, open, close
    FROM monthly_bars WHERE symbol IS NOT NULL AND date_from IS NOT NULL AND open > 0 AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY date_from DESC, close DESC, open DESC) = 1
)
SELECT later.symbol, later.month, earlier.close AS previous_close, later.open, earlier.close / later.open AS ratio
FROM kept later JOIN kept earlier ON earlier.symbol = later.symbol AND earlier.month = later.month - INTERVAL 1 MONTH
WHERE ratio >= 1.5 OR ratio <= 0.5
"""

FILLED_MONTHLY_SERIES = f"""
WITH {CLOSES_CTE}, grid AS (
    SELECT symbol, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM closes GROUP BY symbol
), carried AS (
    SELECT grid.symbol, grid.month, closes.close, closes.month <> grid.month AS filled
    FROM grid ASOF JOIN closes ON closes.symbol = grid.symbol AND grid.month >= closes.month
)
SELECT *, {change('close', 'lag(close) OVER series')} AS change
FROM carried WINDOW series AS (PARTITION BY symbol ORDER BY month)
"""

_EARLIER_CLOSE_SUBQUERY = "(SELECT close FROM closes WHERE closes.symbol = latest.symbol AND closes.month = latest.month - INTERVAL {} MONTH)"
TRAILING_CHANGES = f"""
WITH {CLOSES_CTE}, latest AS (
    SELECT symbol, max(month) AS month, arg_max(close, month) AS close FROM closes GROUP BY symbol
)
SELECT *, {', '.join(f"{change('latest.close', _EARLIER_CLOSE_SUBQUERY.format(n))} AS change_{n}m" for n in (1, 3, 12, 60))}
FROM latest
"""

ROLLING_STATISTICS = f"""
WITH {CHANGES_CTE}
SELECT anchor.symbol, anchor.month, count(*) AS months, avg(span.close) AS mean_close,
    max(span.close) AS high_close, min(span.close) AS low_close, stddev_samp(changes.change) AS volatility
FROM closes anchor
JOIN closes span ON span.symbol = anchor.symbol AND date_diff('month', span.month, anchor.month) BETWEEN 0 AND 11
LEFT JOIN changes ON changes.symbol = span.symbol AND changes.month = span.month
GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
WITH {CLOSES_CTE}, peaks AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY month) AS peak FROM closes
), troughs AS (
    SELECT symbol, month, peak, {change('close', 'peak')} AS depth FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth, month) = 1
)
SELECT symbol, any_value(depth) AS max_drawdown,
    min(closes.month) FILTER (depth < 0 AND close = peak) AS peak_month,
    min(troughs.month) FILTER (depth < 0) AS trough_month,
    min(closes.month) FILTER (depth < 0 AND closes.month > troughs.month AND close >= peak) AS recovery_month
FROM troughs JOIN closes USING (symbol) GROUP BY symbol
"""

EXPONENTIAL_AVERAGE = f"""
WITH {CLOSES_CTE}
SELECT symbol, month, close, list_reduce(so_far, lambda average, newer: average + (newer - average) * 2 / 13) AS average
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY month) AS so_far FROM closes)
"""

PERIOD_BARS = f"""
WITH {MONTH_BARS_CTE}, periods AS (
    SELECT *, 'quarter' AS period, date_trunc('quarter', month)::DATE AS period_start FROM month_bars
    UNION ALL SELECT *, 'year', date_trunc('year', month)::DATE FROM month_bars
), rolled AS (
    SELECT symbol, period, period_start, count(*) AS months, max(date_from) AS date_from,
        first(open ORDER BY month) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY month) FILTER (close IS NOT NULL) AS close, try_cast(sum(volume) AS BIGINT) AS volume
    FROM periods GROUP BY ALL
)
SELECT *, {change('close', 'lag(close) OVER series')} AS change
FROM rolled WINDOW series AS (PARTITION BY symbol, period ORDER BY period_start)
"""
