"""Volatility regimes: index days labelled by effective-dated bounds,
collapsed into periods, and attached to the daily bars (the regime mart).

Shape of the work at scale: the index and the threshold versions are small
fixed-size tables (one row per business day, a handful of versions); the
bars grow with the number of instruments.  Everything index-side is
computed once and joined to the bars as a broadcast day table whose size is
checked, so the bars are never shuffled for the regime lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import now
from tidemark.functions.numeric import cents, whole
from tidemark.functions.regimes import classify
from tidemark.operators.asof import asof_join
from tidemark.operators.cleaning import (clean_bars, conform_bars, frequent_values, latest_bars, latest_closes,
                                         newest_per_key, rejected_bars)
from tidemark.operators.intervals import interval_join
from tidemark.operators.runs import run_ids, summarize_runs
from tidemark.plans import settings
from tidemark.sources import tables
from tidemark.workspace import shared_dir

VERSION_COLUMNS = ("version_id", "version_name", "complacent_max", "normal_max",
                   "elevated_max", "effective_date")
MART_COLUMNS = ("trade_date", "ticker", "open", "high", "low", "close", "volume", "regime")
PERIOD_COLUMNS = ("regime", "regime_period_id", "days_in_regime", "start_date", "end_date")


# ---------------------------------------------------------------- index side

def chosen_index_rows(index_raw: DataFrame) -> DataFrame:
    """One raw index row per trade_date: the newest load, then a non-NULL and higher close.

    Days whose chosen row has a NULL close (holidays) are dropped, even when
    an older delivery had a value.
    """
    ranked = index_raw.withColumn("_has_close", F.col("close").isNotNull())
    best = newest_per_key(ranked.select("trade_date", "loaded_at", "_has_close", "close"),
                          ("trade_date",), ("loaded_at", "_has_close", "close"))
    return best.filter("_has_close").select("trade_date", "close", "loaded_at")


def index_with_versions(index_raw: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each index day with a close, in cents, and the threshold version in force."""
    days = chosen_index_rows(index_raw).select(
        "trade_date", cents("close").alias("close"), "loaded_at")
    versions = thresholds.select(
        F.col("version_id").cast("int").alias("version_id"), "version_name",
        F.col("complacent_max").cast("int").alias("complacent_max"),
        F.col("normal_max").cast("int").alias("normal_max"),
        F.col("elevated_max").cast("int").alias("elevated_max"),
        "effective_date")
    joined = asof_join(days, versions, on="trade_date", effective="effective_date",
                       tie=("version_id",))
    return joined.withColumn("version_rank", F.lit(1).cast("int"))


def daily_regimes_of(versioned: DataFrame) -> DataFrame:
    """Label each versioned index day with its regime."""
    return versioned.select("trade_date", "close",
                            classify("close").alias("regime"), "loaded_at")


def regime_periods_of(daily: DataFrame) -> DataFrame:
    """Collapse daily regimes into unbroken periods, numbered in date order."""
    runs = run_ids(daily, "regime", "trade_date", out="regime_period_id")
    summary = summarize_runs(runs, "regime_period_id", "regime", "trade_date")
    return summary.select(
        "regime", "regime_period_id",
        F.col("rows").alias("days_in_regime"),
        F.col("start").alias("start_date"), F.col("end").alias("end_date"))


# ----------------------------------------------------------------- bar side

def mart_rows(latest: DataFrame, periods: DataFrame, with_period_id: bool = False) -> DataFrame:
    """Bars with cent prices, whole volume and the regime of the covering period."""
    carry = ["regime"] + (["regime_period_id"] if with_period_id else [])
    tagged = interval_join(latest, periods, on="trade_date", start="start_date",
                           end="end_date", carry=carry, how="left")
    cols = [F.col(c) for c in MART_COLUMNS]
    cols[MART_COLUMNS.index("volume")] = whole("volume").alias("volume")
    if with_period_id:
        cols.append(F.col("regime_period_id"))
    return tagged.select(*cols)


# --------------------------------------------------------- named job inputs

def load_inputs(spark: SparkSession, data_dir: str):
    """The three raw tables of a data folder."""
    return (tables.stock_bars(spark, data_dir), tables.index_closes(spark, data_dir),
            tables.regime_thresholds(spark, data_dir))


def clean_of(raw_bars: DataFrame, as_of: str | None = None) -> DataFrame:
    """Plausible bars as of a moment, by default now; nothing dated or loaded later is kept."""
    return clean_bars(conform_bars(raw_bars), as_of or now())


def latest_of(raw_bars: DataFrame, as_of: str | None = None) -> DataFrame:
    return latest_bars(clean_of(raw_bars, as_of))


def latest_closes_of(raw_bars: DataFrame, as_of: str | None = None) -> DataFrame:
    often = frequent_values(raw_bars, "ticker", settings.OFTEN_SENT)
    return latest_closes(clean_of(raw_bars, as_of), often)


def periods_of(index_raw: DataFrame, thresholds: DataFrame, materialize: bool = True) -> DataFrame:
    """Regime periods of an index; checkpointed once (one row per period, a small table)
    so the size check and the join that use it do not recompute the index pipeline."""
    periods = regime_periods_of(daily_regimes_of(index_with_versions(index_raw, thresholds)))
    if materialize:
        shared_dir(periods.sparkSession)
        periods = periods.checkpoint(eager=True)
    return periods


def mart_of(raw_bars: DataFrame, index_raw: DataFrame, thresholds: DataFrame,
            with_period_id: bool = False, as_of: str | None = None) -> DataFrame:
    return mart_rows(latest_of(raw_bars, as_of), periods_of(index_raw, thresholds), with_period_id)


# --------------------------------------------------------------- named jobs

def conform_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars typed as cents, every row kept."""
    return conform_bars(tables.stock_bars(spark, data_dir))


def clean_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plausible bars; repeats and reloads stay."""
    return clean_of(tables.stock_bars(spark, data_dir), settings.CLEAN_AS_OF)


def rejected_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars cleaning drops, each with the first rule it breaks."""
    return rejected_bars(conform_bars(tables.stock_bars(spark, data_dir)), settings.CLEAN_AS_OF)


def latest_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean bar per (trade_date, ticker): the newest delivery."""
    return latest_of(tables.stock_bars(spark, data_dir), settings.CLEAN_AS_OF)


def index_with_threshold_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index day with a close and the threshold version in force that day."""
    _, index_raw, thresholds = load_inputs(spark, data_dir)
    return index_with_versions(index_raw, thresholds)


def daily_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index day labelled complacent, normal, elevated or crisis."""
    _, index_raw, thresholds = load_inputs(spark, data_dir)
    return daily_regimes_of(index_with_versions(index_raw, thresholds))


def regime_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken periods of one regime over the index days."""
    _, index_raw, thresholds = load_inputs(spark, data_dir)
    return periods_of(index_raw, thresholds, materialize=False)


def regime_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regime mart computed from the raw tables (no table write)."""
    return mart_of(*load_inputs(spark, data_dir), as_of=settings.CLEAN_AS_OF)


def regime_mart_with_period_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regime mart plus the id of the period covering each bar."""
    return mart_of(*load_inputs(spark, data_dir), with_period_id=True, as_of=settings.CLEAN_AS_OF)
