"""Reference SQL (DuckDB dialect) for the report jobs; see :mod:`tidemark.plans.regimes_sql`."""

from tidemark.plans.regimes_sql import LATEST, MART, PERIODS
from tidemark.plans.rsi_sql import SIGNALS

PERFORMANCE_BY_REGIME = "WITH " + MART + """
SELECT regime, ticker, avg(CAST(close AS DOUBLE)) AS avg_price,
       stddev_samp(CAST(close AS DOUBLE)) AS price_volatility, count(*) AS trading_days
FROM mart GROUP BY regime, ticker"""

RECENT_STRESS_PERIODS = "WITH " + PERIODS + """
SELECT regime_period_id, regime, start_date, end_date, days_in_regime FROM periods
WHERE regime IN ('elevated', 'crisis') ORDER BY start_date DESC LIMIT 10"""

REGIME_DURATION_STATS = "WITH " + PERIODS + """
SELECT regime, count(*) AS periods, CAST(sum(days_in_regime) AS BIGINT) AS total_days,
       min(days_in_regime) AS min_days, max(days_in_regime) AS max_days,
       sum(days_in_regime) / count(*) AS avg_days
FROM periods GROUP BY regime"""

REGIME_TRANSITION_MATRIX = "WITH " + PERIODS + """
SELECT a.regime AS from_regime, b.regime AS to_regime, count(*) AS transitions
FROM periods a JOIN periods b ON b.regime_period_id = a.regime_period_id + 1
GROUP BY a.regime, b.regime"""

PERIOD_RETURNS = "WITH " + LATEST + "," + PERIODS + """
SELECT p.regime_period_id, p.regime, b.ticker, count(*) AS bars,
       arg_min(b.close, b.trade_date) AS first_close, arg_max(b.close, b.trade_date) AS last_close,
       CAST(arg_max(b.close, b.trade_date) AS DOUBLE) / CAST(arg_min(b.close, b.trade_date) AS DOUBLE) - 1
           AS period_return
FROM latest b JOIN periods p ON b.trade_date BETWEEN p.start_date AND p.end_date
GROUP BY p.regime_period_id, p.regime, b.ticker"""

MART_PROFILE = "WITH " + MART + """
SELECT count(*) AS total_rows, min(trade_date) AS earliest_date, max(trade_date) AS latest_date,
       count(DISTINCT ticker) AS unique_tickers FROM mart"""

TICKER_PROFILE = """
SELECT ticker, count(*) AS deliveries, count(DISTINCT trade_date) AS trading_days,
       min(trade_date) AS first_date, max(trade_date) AS last_date, max(loaded_at) AS last_loaded_at
FROM stock_bars GROUP BY ticker"""

PREVIEW_BARS = """
SELECT trade_date, ticker, open, high, low, close, volume, loaded_at FROM stock_bars
ORDER BY trade_date NULLS FIRST, ticker NULLS FIRST, loaded_at NULLS FIRST, open NULLS FIRST,
         high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST
LIMIT 20"""

BARS_WITHOUT_INDEX_DAY = "WITH " + MART + """
SELECT m.trade_date, count(*) AS bars, max(m.regime) AS regime FROM mart m
WHERE m.trade_date NOT IN (SELECT trade_date FROM daily)
GROUP BY m.trade_date"""

SIGNAL_BASE = SIGNALS + "," + MART.replace(LATEST + ",", "", 1)
