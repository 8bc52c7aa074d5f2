"""Reference SQL (DuckDB dialect) for the RSI jobs.

Wilder smoothing is written as the recursive query it is defined by: the
seed at row 14 is the simple average, and each later row is
``cents((13 * previous + x) / 14)``.  See :mod:`tidemark.plans.regimes_sql`.
"""

from tidemark.plans.regimes_sql import LATEST, MART

CHANGES = LATEST + """,
changes AS (
  SELECT trade_date, ticker, close,
         CAST(close - lag(close) OVER w AS DECIMAL(18,2)) AS delta,
         CAST(row_number() OVER w AS INTEGER) AS rn, loaded_at
  FROM latest WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
price_changes AS (
  SELECT trade_date, ticker, close, delta,
         CAST(CASE WHEN delta > 0 THEN delta ELSE 0 END AS DECIMAL(18,2)) AS gain,
         CAST(CASE WHEN delta < 0 THEN -delta ELSE 0 END AS DECIMAL(18,2)) AS loss,
         rn, CAST(least(rn, 14) AS INTEGER) AS period_check, loaded_at
  FROM changes)"""

SMA = CHANGES + """,
sma AS (
  SELECT trade_date, ticker, close, delta, gain, loss,
         CAST(round(CAST(sum(gain * 100) OVER f AS DOUBLE) / (100.0 * count(*) OVER f) * 100) / 100
              AS DECIMAL(18,2)) AS sma_gain,
         CAST(round(CAST(sum(loss * 100) OVER f AS DOUBLE) / (100.0 * count(*) OVER f) * 100) / 100
              AS DECIMAL(18,2)) AS sma_loss,
         rn, loaded_at, period_check
  FROM price_changes
  WINDOW f AS (PARTITION BY ticker ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))"""

WILDER = SMA + """,
wilder AS (
  SELECT ticker, rn, trade_date, gain, loss, sma_gain AS wilder_gain, sma_loss AS wilder_loss
  FROM sma WHERE rn = 14
  UNION ALL
  SELECT s.ticker, s.rn, s.trade_date, s.gain, s.loss,
         CAST(round(CAST(13 * w.wilder_gain + s.gain AS DOUBLE) / 14 * 100) / 100 AS DECIMAL(18,2)),
         CAST(round(CAST(13 * w.wilder_loss + s.loss AS DOUBLE) / 14 * 100) / 100 AS DECIMAL(18,2))
  FROM wilder w JOIN sma s ON s.ticker = w.ticker AND s.rn = w.rn + 1)"""

RSI = WILDER + """,
rsi AS (
  SELECT s.trade_date, s.ticker,
    CASE WHEN s.period_check >= 14 AND s.sma_loss <> 0 THEN CAST(round(
         CAST(s.sma_gain AS DOUBLE) / CAST(s.sma_loss AS DOUBLE) * 100) / 100 AS DECIMAL(18,2)) END AS sma_rs,
    CASE WHEN s.period_check >= 14 AND s.sma_loss <> 0 THEN CAST(round(
         (100 - 100 / (1 + CAST(s.sma_gain AS DOUBLE) / CAST(s.sma_loss AS DOUBLE))) * 100) / 100
         AS DECIMAL(18,2)) END AS sma_rsi,
    CASE WHEN s.period_check < 14 THEN NULL
         WHEN w.wilder_loss = 0 AND w.wilder_gain > 0 THEN 100
         WHEN w.wilder_loss > 0 AND w.wilder_gain = 0 THEN 0
         WHEN w.wilder_loss = 0 THEN NULL
         ELSE CAST(round(CAST(w.wilder_gain AS DOUBLE) / CAST(w.wilder_loss AS DOUBLE) * 100) / 100
                   AS DECIMAL(18,2)) END AS wilder_rs,
    CASE WHEN s.period_check < 14 THEN NULL
         WHEN w.wilder_loss = 0 AND w.wilder_gain > 0 THEN 100
         WHEN w.wilder_loss > 0 AND w.wilder_gain = 0 THEN 0
         WHEN w.wilder_loss = 0 THEN NULL
         ELSE CAST(round((100 - 100 / (1 + CAST(w.wilder_gain AS DOUBLE)
                   / CAST(w.wilder_loss AS DOUBLE))) * 100) / 100 AS DECIMAL(18,2)) END AS wilder_rsi
  FROM sma s LEFT JOIN wilder w ON s.ticker = w.ticker AND s.trade_date = w.trade_date)"""

SIGNALS = RSI + """,
signals AS (
  SELECT trade_date, ticker, sma_rsi, wilder_rsi,
         CASE WHEN sma_rsi > 70 THEN 'Overbought' WHEN sma_rsi < 30 THEN 'Oversold'
              ELSE 'Neutral' END AS signal
  FROM rsi)"""

PRICE_CHANGES = "WITH " + CHANGES + " SELECT * FROM price_changes"
SMA_GAIN_LOSS = "WITH " + SMA + " SELECT * FROM sma"
WILDER_GAIN_LOSS = "WITH RECURSIVE " + WILDER + " SELECT * FROM wilder"
RSI_FACT_FULL = "WITH RECURSIVE " + RSI + " SELECT * FROM rsi"
RSI_SIGNALS = "WITH RECURSIVE " + SIGNALS + " SELECT * FROM signals"
CURRENT_SIGNALS = "WITH RECURSIVE " + SIGNALS + """
SELECT ticker, trade_date, sma_rsi, wilder_rsi, signal FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS pick FROM signals)
WHERE pick = 1"""
WILDER_SEED_MISMATCHES = "WITH RECURSIVE " + WILDER + """
SELECT s.ticker, s.trade_date FROM sma s JOIN wilder w
  ON s.ticker = w.ticker AND s.trade_date = w.trade_date
WHERE s.rn = 14 AND w.rn = 14 AND (abs(w.wilder_gain - s.sma_gain) > 1e-9
                                   OR abs(w.wilder_loss - s.sma_loss) > 1e-9)"""
STRESS_SIGNALS = "WITH RECURSIVE " + SIGNALS + "," + MART.replace(LATEST + ",", "", 1) + """
SELECT m.trade_date, m.ticker, m.close, m.regime, s.sma_rsi, s.wilder_rsi, s.signal
FROM mart m JOIN signals s ON m.trade_date = s.trade_date AND m.ticker = s.ticker
WHERE m.regime IN ('elevated', 'crisis')"""
SIGNAL_COUNTS_BY_REGIME = "WITH RECURSIVE " + SIGNALS + "," + MART.replace(LATEST + ",", "", 1) + """
SELECT m.regime, s.signal, count(*) AS bars
FROM mart m JOIN signals s ON m.trade_date = s.trade_date AND m.ticker = s.ticker
GROUP BY m.regime, s.signal"""
