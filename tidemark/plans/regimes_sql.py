"""Reference SQL (DuckDB dialect) for the cleaning and regime jobs.

Each constant is a complete query over the raw tables ``stock_bars``,
``index_closes`` and ``regime_thresholds``, registered as views.  The test
suite runs them in DuckDB and compares their rows with the Spark jobs;
they state what the jobs return without sharing any of their code.
"""

# cents(x): x * 100 in double, rounded half away from zero, over 100.
CONFORMED = """
conformed AS (
  SELECT trade_date, ticker,
         CAST(round(CAST(open AS DOUBLE) * 100) / 100 AS DECIMAL(18,2)) AS open,
         CAST(round(CAST(high AS DOUBLE) * 100) / 100 AS DECIMAL(18,2)) AS high,
         CAST(round(CAST(low AS DOUBLE) * 100) / 100 AS DECIMAL(18,2)) AS low,
         CAST(round(CAST(close AS DOUBLE) * 100) / 100 AS DECIMAL(18,2)) AS close,
         CAST(round(CAST(volume AS DOUBLE) * 100) / 100 AS DECIMAL(18,2)) AS volume,
         loaded_at
  FROM stock_bars)"""

CLEAN_PREDICATE = """close IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND volume >= 0 AND low <= close AND close <= high AND low <= open AND open <= high
    AND trade_date <= DATE '2026-06-30' AND loaded_at <= TIMESTAMP '2026-06-30 00:00:00'"""

CLEANED = CONFORMED + """,
cleaned AS (SELECT * FROM conformed WHERE """ + CLEAN_PREDICATE + ")"

LATEST = CLEANED + """,
latest AS (
  SELECT trade_date, ticker, open, high, low, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, ticker
        ORDER BY loaded_at DESC, close DESC, volume DESC, open DESC, high DESC, low DESC) AS pick
    FROM cleaned WHERE ticker IS NOT NULL) WHERE pick = 1)"""

VERSIONED = """
index_pick AS (
  SELECT trade_date, close, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date
        ORDER BY loaded_at DESC, (close IS NOT NULL) DESC, close DESC NULLS LAST) AS pick
    FROM index_closes) WHERE pick = 1 AND close IS NOT NULL),
versioned AS (
  SELECT trade_date, close, loaded_at, version_id, version_name, complacent_max, normal_max,
         elevated_max, effective_date, 1 AS version_rank FROM (
    SELECT i.trade_date,
           CAST(round(CAST(i.close AS DOUBLE) * 100) / 100 AS DECIMAL(18,2)) AS close,
           i.loaded_at, CAST(t.version_id AS INTEGER) AS version_id, t.version_name,
           t.complacent_max, t.normal_max, t.elevated_max, t.effective_date,
           row_number() OVER (PARTITION BY i.trade_date
               ORDER BY t.effective_date DESC, t.version_id DESC) AS pick
    FROM index_pick i JOIN regime_thresholds t ON t.effective_date <= i.trade_date)
  WHERE pick = 1)"""

DAILY = VERSIONED + """,
daily AS (
  SELECT trade_date, close,
         CASE WHEN close <= complacent_max THEN 'complacent'
              WHEN close <= normal_max THEN 'normal'
              WHEN close <= elevated_max THEN 'elevated'
              ELSE 'crisis' END AS regime,
         loaded_at
  FROM versioned)"""

PERIODS = DAILY + """,
flagged AS (
  SELECT *, CASE WHEN lag(regime) OVER (ORDER BY trade_date) IS NULL
                   OR lag(regime) OVER (ORDER BY trade_date) <> regime THEN 1 ELSE 0 END AS starts
  FROM daily),
numbered AS (
  SELECT *, sum(starts) OVER (ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS run_no FROM flagged),
periods AS (
  SELECT regime, CAST(run_no AS INTEGER) AS regime_period_id,
         CAST(count(*) AS INTEGER) AS days_in_regime,
         min(trade_date) AS start_date, max(trade_date) AS end_date
  FROM numbered GROUP BY run_no, regime)"""

MART = LATEST + "," + PERIODS + """,
mart AS (
  SELECT b.trade_date, b.ticker, b.open, b.high, b.low, b.close,
         CAST(round(b.volume) AS DECIMAL(18,0)) AS volume, p.regime, p.regime_period_id
  FROM latest b LEFT JOIN periods p ON b.trade_date BETWEEN p.start_date AND p.end_date)"""

CONFORM_BARS = "WITH " + CONFORMED + " SELECT * FROM conformed"
CLEAN_BARS = "WITH " + CLEANED + " SELECT * FROM cleaned"
REJECTED_BARS = "WITH " + CONFORMED + """
SELECT *, CASE
    WHEN close IS NULL THEN 'null_close'
    WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'nonpositive_price'
    WHEN NOT coalesce(volume >= 0, false) THEN 'bad_volume'
    WHEN NOT coalesce(low <= close AND close <= high, false) THEN 'close_out_of_range'
    WHEN NOT coalesce(low <= open AND open <= high, false) THEN 'open_out_of_range'
    WHEN NOT coalesce(trade_date <= DATE '2026-06-30', false) THEN 'future_trade_date'
    WHEN NOT coalesce(loaded_at <= TIMESTAMP '2026-06-30 00:00:00', false) THEN 'future_load'
  END AS reason
FROM conformed WHERE NOT coalesce(""" + CLEAN_PREDICATE + ", false)"
LATEST_BARS = "WITH " + LATEST + " SELECT * FROM latest"
INDEX_WITH_THRESHOLD_VERSIONS = "WITH " + VERSIONED + " SELECT * FROM versioned"
DAILY_REGIMES = "WITH " + DAILY + " SELECT * FROM daily"
REGIME_PERIODS = "WITH " + PERIODS + " SELECT * FROM periods"
REGIME_MART_FULL = "WITH " + MART + """
SELECT trade_date, ticker, open, high, low, close, volume, regime FROM mart"""
REGIME_MART_WITH_PERIOD_IDS = "WITH " + MART + " SELECT * FROM mart"
