"""Reference SQL (DuckDB dialect) for the audit jobs; see :mod:`tidemark.plans.regimes_sql`."""

from tidemark.plans.regimes_sql import CLEANED, CONFORMED, LATEST, MART
from tidemark.plans.rsi_sql import CHANGES, RSI

BAR_RULE_VIOLATIONS = "WITH " + CONFORMED + """
SELECT rule, violations FROM (SELECT
  count_if(NOT (low <= close AND close <= high)) AS close_in_range,
  count_if(NOT (low <= open AND open <= high)) AS open_in_range,
  count_if(open < 0) AS open_nonneg, count_if(high < 0) AS high_nonneg,
  count_if(low < 0) AS low_nonneg, count_if(close < 0) AS close_nonneg,
  count_if(volume < 0) AS volume_nonneg,
  count_if(trade_date > DATE '2026-06-30') AS date_not_future,
  count_if(loaded_at > TIMESTAMP '2026-06-30 00:00:00') AS load_not_future,
  count_if(ticker IS NULL) AS ticker_not_null, count_if(close IS NULL) AS close_not_null
FROM conformed) UNPIVOT (violations FOR rule IN (close_in_range, open_in_range, open_nonneg,
  high_nonneg, low_nonneg, close_nonneg, volume_nonneg, date_not_future, load_not_future,
  ticker_not_null, close_not_null))"""

PRICE_CHANGE_IDENTITY_VIOLATIONS = "WITH " + CHANGES + """
SELECT ticker, rn, 'abs_identity' AS rule FROM price_changes
  WHERE NOT (abs(abs(delta) - (gain + loss)) <= 1e-9)
UNION ALL SELECT ticker, rn, 'gain_sign' FROM price_changes
  WHERE NOT ((delta > 0 AND gain = delta) OR (delta <= 0 AND gain = 0))
UNION ALL SELECT ticker, rn, 'loss_sign' FROM price_changes
  WHERE NOT ((delta < 0 AND loss = -delta) OR (delta >= 0 AND loss = 0))
UNION ALL SELECT ticker, rn, 'period_check_range' FROM price_changes
  WHERE NOT (period_check BETWEEN 1 AND 14)"""

RSI_RANGE_VIOLATIONS = "WITH RECURSIVE " + RSI + """
SELECT trade_date, ticker, 'sma_rs' AS rule FROM rsi WHERE sma_rs < 0
UNION ALL SELECT trade_date, ticker, 'wilder_rs' FROM rsi WHERE wilder_rs < 0
UNION ALL SELECT trade_date, ticker, 'sma_rsi' FROM rsi WHERE NOT (sma_rsi BETWEEN 0 AND 100)
UNION ALL SELECT trade_date, ticker, 'wilder_rsi' FROM rsi WHERE NOT (wilder_rsi BETWEEN 0 AND 100)"""

NULL_REGIME_BARS = "WITH " + MART + " SELECT trade_date, ticker FROM mart WHERE regime IS NULL"

ORPHAN_MART_DATES = "WITH " + MART + """
SELECT DISTINCT trade_date FROM mart
WHERE trade_date IS NOT NULL AND trade_date NOT IN (SELECT trade_date FROM cleaned)"""

DUPLICATE_BAR_KEYS = "WITH " + CLEANED + """
SELECT trade_date, ticker, count(*) AS dupes FROM cleaned GROUP BY trade_date, ticker
HAVING count(*) > 1"""

INDEX_DUPLICATE_DAYS = """
SELECT trade_date, count(*) AS deliveries, count(DISTINCT close) AS distinct_closes,
       bool_or(close IS NULL) AS has_null
FROM index_closes GROUP BY trade_date HAVING count(*) > 1"""

THRESHOLD_ORDER_VIOLATIONS = """
SELECT version_id, complacent_max, normal_max, elevated_max FROM regime_thresholds
WHERE NOT (complacent_max < normal_max AND normal_max < elevated_max)"""

SOURCE_FRESHNESS = """
SELECT source, max_loaded_at, age_hours,
       CASE WHEN age_hours > 24 THEN 'error' WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT source, max_loaded_at,
             epoch_us(TIMESTAMP '2026-01-10 12:00:00') / 3.6e9 - epoch_us(max_loaded_at) / 3.6e9
               AS age_hours
      FROM (SELECT 'stocks' AS source, max(loaded_at) AS max_loaded_at FROM stock_bars
            UNION ALL SELECT 'index', max(loaded_at) FROM index_closes))"""

ENFORCE_GOLD_CONTRACTS = "WITH RECURSIVE " + RSI + "," + MART.replace(LATEST + ",", "", 1) + """
SELECT 'rsi_fact' AS table_name, 'trade_date' AS column_name, count_if(trade_date IS NULL) AS null_rows FROM rsi
UNION ALL SELECT 'rsi_fact', 'ticker', count_if(ticker IS NULL) FROM rsi
UNION ALL SELECT 'regime_mart', 'trade_date', count_if(trade_date IS NULL) FROM mart
UNION ALL SELECT 'regime_mart', 'ticker', count_if(ticker IS NULL) FROM mart
UNION ALL SELECT 'regime_mart', 'open', count_if(open IS NULL) FROM mart
UNION ALL SELECT 'regime_mart', 'high', count_if(high IS NULL) FROM mart
UNION ALL SELECT 'regime_mart', 'low', count_if(low IS NULL) FROM mart
UNION ALL SELECT 'regime_mart', 'volume', count_if(volume IS NULL) FROM mart
UNION ALL SELECT 'regime_mart', 'regime', count_if(regime IS NULL) FROM mart"""
