"""Reference SQL for the studies of bars by market regime."""

from tidemark.plans import regimes_sql, rsi_sql

STRESS_DRAWDOWNS = f"""
WITH latest AS ({regimes_sql.LATEST_BARS}), periods AS ({regimes_sql.REGIME_PERIODS}),
inside AS (
  SELECT regime_period_id, regime, ticker, trade_date, close::double AS close
  FROM latest JOIN periods ON trade_date BETWEEN start_date AND end_date
  WHERE regime IN ('elevated', 'crisis')),
falls AS (
  SELECT b.regime_period_id, b.ticker, b.trade_date, b.close / a.close - 1 AS fall
  FROM inside a JOIN inside b ON a.regime_period_id = b.regime_period_id AND a.ticker = b.ticker
   AND a.trade_date < b.trade_date AND b.close < a.close),
deepest AS (
  SELECT regime_period_id, ticker, fall, trade_date FROM falls
  QUALIFY row_number() OVER (PARTITION BY regime_period_id, ticker ORDER BY fall, trade_date) = 1)
SELECT i.regime_period_id, i.regime, i.ticker, count(*) AS bars,
       coalesce(any_value(d.fall), 0) AS max_drawdown, any_value(d.trade_date) AS trough_date
FROM inside i LEFT JOIN deepest d USING (regime_period_id, ticker)
GROUP BY ALL
"""

CALIBRATED_SIGNALS = f"""
WITH readings AS (
  SELECT trade_date, ticker, regime, sma_rsi
  FROM ({regimes_sql.REGIME_MART_FULL}) m JOIN ({rsi_sql.RSI_FACT_FULL}) r USING (trade_date, ticker)),
known AS (SELECT coalesce(regime, '-') AS regime, sma_rsi AS v FROM readings WHERE sma_rsi IS NOT NULL),
shares AS (SELECT count(*) AS n, count(*) FILTER (v < 30) AS b, count(*) FILTER (v > 70) AS a FROM known),
ranked AS (
  SELECT regime, v, rank() OVER (PARTITION BY regime ORDER BY v) - 1 AS below,
         rank() OVER (PARTITION BY regime ORDER BY v DESC) - 1 AS above, count(*) OVER (PARTITION BY regime) AS size
  FROM known),
bounds AS (
  SELECT regime, max(v) FILTER (below * n <= size * b) AS low_bound, min(v) FILTER (above * n <= size * a) AS high_bound
  FROM ranked, shares GROUP BY regime)
SELECT trade_date, ticker, r.regime, sma_rsi, low_bound, high_bound,
       CASE WHEN sma_rsi > high_bound THEN 'Overbought' WHEN sma_rsi < low_bound THEN 'Oversold' ELSE 'Neutral' END AS signal
FROM readings r LEFT JOIN bounds b ON b.regime = coalesce(r.regime, '-')
"""
