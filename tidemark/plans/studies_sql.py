"""Reference SQL of the studies and of the stacked price frames, over the raw tables."""

from tidemark.plans.regimes_sql import LATEST_BARS, REGIME_MART_FULL
from tidemark.plans.rsi_sql import RSI_SIGNALS

_LATEST = f"WITH latest_bars AS ({LATEST_BARS}),"
_MART = f"WITH regime_mart AS ({REGIME_MART_FULL}),"

SERIES_GAPS = _LATEST + """
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) n
              FROM (SELECT DISTINCT trade_date FROM latest_bars)),
span AS (SELECT ticker, min(trade_date) lo, max(trade_date) hi FROM latest_bars GROUP BY ticker),
missing AS (SELECT s.ticker, d.trade_date, d.n FROM span s JOIN days d ON d.trade_date BETWEEN s.lo AND s.hi
            ANTI JOIN latest_bars b ON b.ticker = s.ticker AND b.trade_date = d.trade_date),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) run FROM missing)
SELECT ticker, min(trade_date) gap_start, max(trade_date) gap_end, count(*) missing_days
FROM runs GROUP BY ticker, run
"""

RSI_SIGNAL_RETURNS = _MART + f"rsi_signals AS ({RSI_SIGNALS})," + """
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) n FROM regime_mart),
returns AS (SELECT a.regime, s.signal, h.horizon, b.close::DOUBLE / a.close::DOUBLE - 1 r
            FROM numbered a CROSS JOIN (VALUES (1), (5), (20)) h(horizon)
            JOIN numbered b ON b.ticker = a.ticker AND b.n = a.n + h.horizon
            JOIN rsi_signals s ON s.ticker = a.ticker AND s.trade_date = a.trade_date
            WHERE s.sma_rsi IS NOT NULL)
SELECT regime, signal, horizon, count(*) signals, avg(r) avg_return, avg((r > 0)::INT::DOUBLE) share_up
FROM returns GROUP BY ALL
"""

BENCHMARK_BETA_BY_REGIME = _MART + """
returns AS (SELECT trade_date, ticker, regime,
                 close::DOUBLE / lag(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 r
                 FROM regime_mart)
SELECT a.regime, a.ticker, count(*) AS days,
       CASE WHEN min(b.r) < max(b.r) THEN regr_slope(a.r, b.r) END beta,
       CASE WHEN min(b.r) < max(b.r) AND min(a.r) < max(a.r) THEN corr(a.r, b.r) END correlation
FROM returns a JOIN returns b ON b.trade_date = a.trade_date AND b.ticker = 'QZB1'
WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY ALL
"""

STACK_WIDE_BARS = """
WITH cells AS (SELECT frame_id, trade_date, unnest(cells) c FROM wide_prices),
named AS (SELECT frame_id, trade_date, c.ticker ticker, replace(lower(c.field), ' ', '_') field, c.value v FROM cells),
wide AS (SELECT trade_date, ticker, frame_id, max(v) FILTER (field = 'open') AS open,
         max(v) FILTER (field = 'high') AS high, max(v) FILTER (field = 'low') AS low,
         max(v) FILTER (field = 'close') AS close, max(v) FILTER (field = 'adj_close') AS adj_close,
         max(v) FILTER (field = 'volume') AS volume FROM named GROUP BY ALL HAVING count(v) > 0)
SELECT trade_date, ticker, open, high, low, close, adj_close, volume FROM wide
QUALIFY row_number() OVER (PARTITION BY trade_date, ticker ORDER BY frame_id DESC) = 1
"""
