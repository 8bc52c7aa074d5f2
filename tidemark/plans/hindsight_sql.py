"""Reference SQL for what was known when."""

from tidemark.plans import incremental_sql, regimes_sql

KNOWN_REGIMES = f"""
WITH bars AS (
  SELECT trade_date, ticker, min(loaded_at) AS arrived_at FROM ({regimes_sql.CLEAN_BARS})
  WHERE ticker IS NOT NULL GROUP BY ALL),
history AS ({incremental_sql.REGIME_SNAPSHOT}),
pairs AS (SELECT DISTINCT trade_date, arrived_at FROM bars),
known AS (
  SELECT p.trade_date, p.arrived_at, max(h.trade_date) AS known_day, arg_max(h.regime, h.trade_date) AS known_regime
  FROM pairs p JOIN history h ON h.trade_date <= p.trade_date AND h.valid_from <= p.arrived_at
   AND (h.valid_to IS NULL OR h.valid_to > p.arrived_at)
  GROUP BY ALL)
SELECT b.trade_date, b.ticker, b.arrived_at, k.known_day, k.known_regime, m.regime AS final_regime
FROM bars b LEFT JOIN known k USING (trade_date, arrived_at)
JOIN ({regimes_sql.REGIME_MART_FULL}) m ON m.trade_date = b.trade_date AND m.ticker = b.ticker
"""

MART_HISTORY = f"""
WITH bars AS ({incremental_sql.STOCK_BAR_SNAPSHOT}), days AS ({incremental_sql.REGIME_SNAPSHOT}),
starts AS (
  SELECT trade_date, ticker, valid_from FROM bars
  UNION
  SELECT b.trade_date, b.ticker, d.valid_from
  FROM (SELECT trade_date, ticker, min(valid_from) AS since FROM bars GROUP BY ALL) b
  JOIN days d ON d.trade_date = b.trade_date AND d.valid_from > b.since),
pieces AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY trade_date, ticker ORDER BY valid_from) AS valid_to FROM starts)
SELECT p.trade_date, p.ticker, p.valid_from, p.valid_to, b.close, d.regime
FROM pieces p
JOIN bars b ON b.trade_date = p.trade_date AND b.ticker = p.ticker
 AND b.valid_from <= p.valid_from AND (b.valid_to IS NULL OR b.valid_to > p.valid_from)
LEFT JOIN days d ON d.trade_date = p.trade_date
 AND d.valid_from <= p.valid_from AND (d.valid_to IS NULL OR d.valid_to > p.valid_from)
"""
