"""Reference SQL for late deliveries."""

from tidemark.plans import regimes_sql

LATE_DELIVERIES = f"""
WITH deliveries AS (
  SELECT * FROM ({regimes_sql.CLEAN_BARS}) WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_date, ticker, loaded_at
                             ORDER BY close DESC, volume DESC, open DESC, high DESC, low DESC) = 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY loaded_at) AS n FROM deliveries)
SELECT a.trade_date, a.ticker, a.loaded_at, a.close, a.volume,
       CASE WHEN b.n IS NULL THEN 'new'
            WHEN a.open = b.open AND a.high = b.high AND a.low = b.low AND a.close = b.close AND a.volume = b.volume
            THEN 'repeated' ELSE 'revised' END AS kind
FROM numbered a LEFT JOIN numbered b ON a.trade_date = b.trade_date AND a.ticker = b.ticker AND b.n = a.n - 1
WHERE a.trade_date < CAST(a.loaded_at AS DATE) - INTERVAL 30 DAY
"""
