"""DuckDB reference SQL for the market-wide queries."""

from quotemill.plans.sql import CHANGES_CTE, CLOSES_CTE, change

TOP_MOVERS = f"""
WITH {CHANGES_CTE}
SELECT month, CASE WHEN change > 0 THEN 'gainer' ELSE 'loser' END AS side,
    row_number() OVER (PARTITION BY month, side ORDER BY abs(change) DESC, symbol)::INTEGER AS rank,
    symbol, close, change
FROM changes WHERE change <> 0 QUALIFY rank <= 10
"""

SECTOR_PERFORMANCE = f"""
WITH {CHANGES_CTE}, levels AS (
    SELECT month, 'sector' AS level, coalesce(sector, 'unknown') AS sector, change
    FROM changes LEFT JOIN symbols USING (symbol)
    UNION ALL SELECT month, 'market', NULL, change FROM changes
)
SELECT month, level, sector, count(*) AS symbol_count, count(*) FILTER (change > 0) AS advancers,
    count(*) FILTER (change < 0) AS decliners, avg(change) AS mean_change, median(change) AS median_change
FROM levels GROUP BY ALL
"""

MOMENTUM_BACKTEST = f"""
WITH {CLOSES_CTE}, members AS (
    SELECT present.symbol, present.month, {change('present.close', 'earlier.close')} AS signal,
        {change('later.close', 'present.close')} AS next_change
    FROM closes present
    JOIN closes earlier ON earlier.symbol = present.symbol AND earlier.month = present.month - INTERVAL 12 MONTH
    LEFT JOIN closes later ON later.symbol = present.symbol AND later.month = present.month + INTERVAL 1 MONTH
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY signal, symbol) AS place,
        count(*) OVER (PARTITION BY month) AS n
    FROM members
)
SELECT month, (5 * (place - 1) // n + 1)::INTEGER AS quintile, count(*) AS symbol_count,
    count(next_change) AS followed, avg(next_change) AS mean_next_change
FROM ranked GROUP BY ALL
"""

_MARKET_CTE = f"""{CHANGES_CTE}, market AS (
    SELECT month, count(*) AS symbol_count, avg(change) AS mean_change FROM changes GROUP BY month
)"""

MARKET_INDEX = f"""
WITH {_MARKET_CTE}
SELECT *, 100 * product(1 + mean_change / 100) OVER (ORDER BY month) AS level FROM market
"""

MARKET_BETA = f"""
WITH {_MARKET_CTE}
SELECT symbol, count(*) AS months,
    CASE WHEN min(mean_change) < max(mean_change) THEN regr_slope(change, mean_change) END AS beta,
    CASE WHEN min(mean_change) < max(mean_change) THEN regr_intercept(change, mean_change) END AS alpha,
    CASE WHEN min(mean_change) < max(mean_change) AND min(change) < max(change)
        THEN corr(change, mean_change) END AS correlation
FROM changes JOIN market USING (month) GROUP BY symbol HAVING months >= 24
"""
