"""RSI kept current from saved per-ticker state (see :mod:`tidemark.operators.rsi_state`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ts_ntz
from tidemark.operators import rsi_state as st
from tidemark.operators.merge import merge_upsert
from tidemark.plans import rsi, settings
from tidemark.plans.regimes import latest_of
from tidemark.sources import tables
from tidemark.workspace import new_workspace


def full_series(latest: DataFrame, period: int = settings.RSI_PERIOD) -> DataFrame:
    return st.series_rows(rsi.smoothed_in_cents(latest, period, ("trade_date", "close")))


def resume(spark: SparkSession, raw: DataFrame, folder: str, run: int,
           period: int = settings.RSI_PERIOD, as_of: str | None = None) -> DataFrame:
    """One run: extend the saved series with new bars, save series and state, return RSI rows.

    ``folder`` holds ``series/run=N`` and ``state/run=N``; run 1 (no saved
    state) computes the whole history.  A restart repeats the last run from
    the state of the run before it.
    """
    latest = latest_of(raw, as_of)
    if run == 1:
        new_series = full_series(latest, period)
    else:
        state = spark.read.parquet(f"{folder}/state/run={run - 1}")
        new_series = st.extend_series(latest, state, period)
    new_series.write.mode("overwrite").parquet(f"{folder}/series/run={run}")
    new_series = spark.read.parquet(f"{folder}/series/run={run}")
    if run == 1:
        after = st.series_state(new_series, period)
    else:
        after = merge_upsert(state, st.advance_state(state, new_series, period), ["ticker"])
    after.write.mode("overwrite").parquet(f"{folder}/state/run={run}")
    return st.rsi_from_series(new_series, period)


def rsi_extend_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI of loads before the cut-off, extended from saved state by all later bars."""
    raw = tables.stock_bars(spark, data_dir)
    folder = new_workspace(spark, "rsi_state")
    first = resume(spark, raw.filter(F.col("loaded_at") < ts_ntz(settings.INCREMENTAL_CUTOFF)),
                   folder, 1, as_of=settings.CLEAN_AS_OF)
    second = resume(spark, raw, folder, 2, as_of=settings.CLEAN_AS_OF)
    return first.unionByName(second)
