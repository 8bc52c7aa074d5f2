"""Reference SQL for reports on the incrementally kept mart."""

from tidemark.plans import incremental_sql

REFRESH_PERFORMANCE = f"""
SELECT regime, ticker, avg(close::double) AS avg_price, stddev_samp(close::double) AS price_volatility,
       count(*) AS trading_days
FROM ({incremental_sql.REGIME_MART_INCREMENTAL}) GROUP BY regime, ticker
"""
