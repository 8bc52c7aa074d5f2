"""Reference SQL (DuckDB dialect) for the incremental and history jobs.

Run 1 of an incremental job sees the bars loaded before the cut-off; the
same fragments as the full jobs are reused over that subset.  See
:mod:`tidemark.plans.regimes_sql`.
"""

from tidemark.plans import regimes_sql, rsi_sql

_BEFORE = "(SELECT * FROM stock_bars WHERE loaded_at < TIMESTAMP '2025-10-01 00:00:00')"


def _over_loads_before_cutoff(fragment: str, suffix: str) -> str:
    """A fragment rewritten to read only run 1's bars, its CTE names suffixed."""
    names = ["conformed", "cleaned", "latest", "index_pick", "versioned", "daily", "flagged",
             "numbered", "periods", "mart", "changes", "price_changes", "sma", "wilder", "rsi"]
    out = fragment.replace("FROM stock_bars", "FROM " + _BEFORE)
    for n in sorted(names, key=len, reverse=True):
        out = out.replace(f"{n} AS (", f"{n}{suffix} AS (")
        for ctx in (" FROM ", " JOIN ", "FROM "):
            out = out.replace(f"{ctx}{n} ", f"{ctx}{n}{suffix} ").replace(f"{ctx}{n})", f"{ctx}{n}{suffix})")
            out = out.replace(f"{ctx}{n}\n", f"{ctx}{n}{suffix}\n")
    return out


MART_RUN1 = _over_loads_before_cutoff(regimes_sql.MART, "_1")
INCREMENTAL_MART = regimes_sql.MART + "," + MART_RUN1 + """,
high_water AS (SELECT max(trade_date) AS m FROM mart_1),
batch AS (SELECT trade_date, ticker, open, high, low, close, volume, regime FROM mart
          WHERE trade_date > coalesce((SELECT m FROM high_water), DATE '0001-01-01')),
merged AS (
  SELECT trade_date, ticker, open, high, low, close, volume, regime FROM mart_1 o
  WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.trade_date = o.trade_date AND b.ticker = o.ticker)
  UNION ALL SELECT * FROM batch)"""

REGIME_MART_INCREMENTAL = "WITH " + INCREMENTAL_MART + " SELECT * FROM merged"

ROW_COUNT_CHANGE = "WITH " + INCREMENTAL_MART + """
SELECT (SELECT count(*) FROM mart_1) AS rows_before, (SELECT count(*) FROM merged) AS rows_after,
       (SELECT count(*) FROM merged) - (SELECT count(*) FROM mart_1) AS rows_added,
       (SELECT max(trade_date) FROM mart_1) AS latest_before,
       (SELECT max(trade_date) FROM merged) AS latest_after"""

INCREMENT_PROFILE = "WITH " + INCREMENTAL_MART + """
SELECT min(trade_date) AS min_date, max(trade_date) AS max_date,
       count(DISTINCT trade_date) AS trading_days
FROM merged WHERE trade_date > DATE '2025-09-30'"""

MART_INCREMENTAL_DRIFT = "WITH " + INCREMENTAL_MART + """
SELECT coalesce(i.trade_date, f.trade_date) AS trade_date, coalesce(i.ticker, f.ticker) AS ticker,
       CASE WHEN i.ticker IS NULL THEN 'only_full' WHEN f.ticker IS NULL THEN 'only_incremental'
            ELSE 'changed' END AS kind
FROM merged i FULL OUTER JOIN mart f ON i.trade_date = f.trade_date AND i.ticker = f.ticker
WHERE i.ticker IS NULL OR f.ticker IS NULL
   OR i.open IS DISTINCT FROM f.open OR i.high IS DISTINCT FROM f.high
   OR i.low IS DISTINCT FROM f.low OR i.close IS DISTINCT FROM f.close
   OR i.volume IS DISTINCT FROM f.volume OR i.regime IS DISTINCT FROM f.regime"""

RSI_RUN1 = _over_loads_before_cutoff(rsi_sql.RSI, "_1")
RSI_FACT_INCREMENTAL = "WITH RECURSIVE " + rsi_sql.RSI + "," + RSI_RUN1 + """,
bound AS (SELECT coalesce(max(trade_date) - INTERVAL 30 DAY, DATE '1900-01-01') AS b FROM rsi_1),
batch AS (SELECT * FROM rsi WHERE trade_date >= (SELECT b FROM bound))
SELECT * FROM rsi_1 o
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.trade_date = o.trade_date AND b.ticker = o.ticker)
UNION ALL SELECT * FROM batch"""

# One version per load of a day whose best row (a value beats NULL, then the
# higher close) has a close, for days on or after the first threshold version.
REGIME_LOADS = """
loads AS (
  SELECT trade_date, loaded_at, close FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, loaded_at
        ORDER BY (close IS NOT NULL) DESC, close DESC NULLS LAST) AS pick FROM index_closes)
  WHERE pick = 1 AND close IS NOT NULL),
labelled AS (
  SELECT trade_date, close, loaded_at,
         CASE WHEN close <= complacent_max THEN 'complacent' WHEN close <= normal_max THEN 'normal'
              WHEN close <= elevated_max THEN 'elevated' ELSE 'crisis' END AS regime FROM (
    SELECT l.trade_date, CAST(round(CAST(l.close AS DOUBLE) * 100) / 100 AS DECIMAL(18,2)) AS close,
           l.loaded_at, t.complacent_max, t.normal_max, t.elevated_max,
           row_number() OVER (PARTITION BY l.trade_date, l.loaded_at
               ORDER BY t.effective_date DESC, t.version_id DESC) AS pick
    FROM loads l JOIN regime_thresholds t ON t.effective_date <= l.trade_date) WHERE pick = 1)"""

REGIME_SNAPSHOT = "WITH " + REGIME_LOADS + """
SELECT trade_date, close, regime, loaded_at, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY trade_date ORDER BY loaded_at) AS valid_to
FROM labelled"""

REGIME_SNAPSHOT_ON_CHANGE = "WITH " + REGIME_LOADS + """,
changed AS (
  SELECT *, lag(close) OVER w AS prev_close, lag(regime) OVER w AS prev_regime,
         row_number() OVER w AS n
  FROM labelled WINDOW w AS (PARTITION BY trade_date ORDER BY loaded_at))
SELECT trade_date, close, regime, loaded_at, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY trade_date ORDER BY loaded_at) AS valid_to
FROM changed
WHERE n = 1 OR close IS DISTINCT FROM prev_close OR regime IS DISTINCT FROM prev_regime"""

REVISED_SNAPSHOT_KEYS = "WITH " + REGIME_LOADS + """
SELECT trade_date, count(*) AS version_count FROM labelled GROUP BY trade_date HAVING count(*) >= 2"""

CURRENT_VERSIONS_IN_RANGE = "WITH " + REGIME_LOADS + """
SELECT count(DISTINCT trade_date) AS current_versions FROM labelled
WHERE trade_date BETWEEN DATE '2025-11-03' AND DATE '2025-11-28'"""

STOCK_BAR_SNAPSHOT = "WITH " + regimes_sql.CONFORMED + """,
bar_loads AS (
  SELECT trade_date, ticker, open, high, low, close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, ticker, loaded_at
        ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST) AS pick
    FROM conformed WHERE ticker IS NOT NULL) WHERE pick = 1)
SELECT *, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY trade_date, ticker ORDER BY loaded_at) AS valid_to
FROM bar_loads"""

THRESHOLD_CHANGE_IMPACT = """
WITH old_thresholds AS (
  SELECT * FROM regime_thresholds WHERE version_id <> (
    SELECT max(version_id) FROM regime_thresholds WHERE effective_date <= DATE '2025-11-28')),
""" + regimes_sql.VERSIONED.replace("regime_thresholds t", "old_thresholds t").replace(
    "versioned AS (", "versioned_old AS (").replace("index_pick AS (", "index_pick_old AS (").replace(
    "FROM index_pick i", "FROM index_pick_old i") + "," + regimes_sql.VERSIONED + """,
labels AS (
  SELECT 'old' AS side, trade_date, version_id, CASE WHEN close <= complacent_max THEN 'complacent'
         WHEN close <= normal_max THEN 'normal' WHEN close <= elevated_max THEN 'elevated'
         ELSE 'crisis' END AS regime FROM versioned_old
  UNION ALL
  SELECT 'new', trade_date, version_id, CASE WHEN close <= complacent_max THEN 'complacent'
         WHEN close <= normal_max THEN 'normal' WHEN close <= elevated_max THEN 'elevated'
         ELSE 'crisis' END FROM versioned)
SELECT coalesce(o.trade_date, n.trade_date) AS trade_date, o.regime AS old_regime,
       n.regime AS new_regime, o.version_id AS old_version_id, n.version_id AS new_version_id
FROM (SELECT * FROM labels WHERE side = 'old') o
FULL OUTER JOIN (SELECT * FROM labels WHERE side = 'new') n ON o.trade_date = n.trade_date
WHERE o.regime IS DISTINCT FROM n.regime"""
