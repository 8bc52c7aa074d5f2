"""SCD-2 histories of the daily regimes and of the raw bars.

A history is what running a snapshot once per load would leave behind.
Rather than looping over load times on the Spark driver, the backfill resolves,
per key and load time, the row the source shows after that load, and lets
:func:`~tidemark.operators.history.replay_history` turn the ordered loads of
each key into versions with a window.  Daily runs use
:func:`~tidemark.operators.history.scd2_merge` on the written history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import date_lit, ts_ntz
from tidemark.functions.numeric import cents
from tidemark.functions.regimes import classify
from tidemark.operators.asof import asof_join
from tidemark.operators.cleaning import DELIVERY_TIE_ORDER, conform_bars, newest_per_key
from tidemark.operators.history import as_of, replay_history
from tidemark.operators.merge import KeyedTable
from tidemark.plans import settings
from tidemark.sources import tables
from tidemark.workspace import new_workspace

REGIME_HISTORY_COLUMNS = ("trade_date", "close", "regime", "loaded_at", "valid_from", "valid_to")
BAR_COLUMNS = ("trade_date", "ticker", "open", "high", "low", "close", "volume", "loaded_at")


def regime_loads(index_raw: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per index day and load time, the daily regime the source shows after that load.

    Loads whose best row (a value beats NULL, then the higher close) has no
    close leave the day out of the source, so they are dropped; days before
    every threshold version never appear.
    """
    ranked = index_raw.withColumn("_has_close", F.col("close").isNotNull())
    best = newest_per_key(ranked.select("trade_date", "loaded_at", "_has_close", "close"),
                          ("trade_date", "loaded_at"), ("_has_close", "close"))
    days = best.filter("_has_close").select("trade_date", cents("close").alias("close"),
                                            "loaded_at")
    versions = thresholds.select("version_id", "complacent_max", "normal_max", "elevated_max",
                                 "effective_date")
    tagged = asof_join(days, versions, on="trade_date", effective="effective_date",
                       tie=("version_id",))
    return tagged.select("trade_date", "close", classify("close").alias("regime"), "loaded_at")


def bar_loads(raw: DataFrame) -> DataFrame:
    """Per bar key and load time, the conformed row that load delivered (best of its copies)."""
    bars = conform_bars(raw).filter(F.col("ticker").isNotNull())
    return newest_per_key(bars, ("trade_date", "ticker", "loaded_at"), DELIVERY_TIE_ORDER) \
        .select(*BAR_COLUMNS)


def regime_history_of(index_raw, thresholds, on_change: bool = False) -> DataFrame:
    loads = regime_loads(index_raw, thresholds)
    hist = replay_history(loads, ["trade_date"], "loaded_at",
                          check_cols=["close", "regime"] if on_change else None)
    return hist.select(*REGIME_HISTORY_COLUMNS)


def bar_history_of(raw: DataFrame) -> DataFrame:
    return replay_history(bar_loads(raw), ["trade_date", "ticker"], "loaded_at") \
        .select(*BAR_COLUMNS, "valid_from", "valid_to")


def merge_bar_loads(history: KeyedTable, loads: DataFrame) -> None:
    """Add loads to a bar history, whatever part of them it already has.

    The stored versions of the affected keys are loads too: they are replayed
    together with the new ones, so late loads find their place and a repeated
    run changes nothing.  ``loads`` is read several times, so it should be stored.
    """
    keys = ["trade_date", "ticker"]
    if history.exists():
        touched = loads.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        same = (F.col("trade_date") == F.col("_trade_date")) & F.col("ticker").eqNullSafe(F.col("_ticker"))
        old = (history.read_months(history.months_of(loads)).join(touched, same, "left_semi")
               .select(*BAR_COLUMNS))
        loads = newest_per_key(old.unionByName(loads), (*keys, "loaded_at"),
                               DELIVERY_TIE_ORDER).select(*BAR_COLUMNS)
    versions = replay_history(loads, keys, "loaded_at").select(*BAR_COLUMNS, "valid_from", "valid_to")
    history.merge(versions)


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = new_workspace(spark, job) + "/history"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _regime_history(spark: SparkSession, data_dir: str, on_change: bool = False) -> DataFrame:
    return regime_history_of(tables.index_closes(spark, data_dir),
                             tables.regime_thresholds(spark, data_dir), on_change)


# --------------------------------------------------------------- named jobs

def regime_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the regime history: one version per newer load of a day."""
    return _written(spark, _regime_history(spark, data_dir), "regime_snapshot")


def regime_snapshot_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the regime history that versions only changed close or regime."""
    return _written(spark, _regime_history(spark, data_dir, on_change=True),
                    "regime_snapshot_on_change")


def stock_bar_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the raw bar history: one version per newer load of a bar."""
    return _written(spark, bar_history_of(tables.stock_bars(spark, data_dir)),
                    "stock_bar_snapshot")


def revised_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index days with more than one version in the regime history."""
    hist = _regime_history(spark, data_dir)
    return (hist.groupBy("trade_date").agg(F.count(F.lit(1)).alias("version_count"))
            .filter(F.col("version_count") >= 2))


def current_versions_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions of the regime history whose day falls in the configured range."""
    lo, hi = settings.CURRENT_RANGE
    hist = _regime_history(spark, data_dir)
    return (hist.filter(F.col("trade_date").between(date_lit(lo), date_lit(hi))
                        & F.col("valid_to").isNull())
            .agg(F.count(F.lit(1)).alias("current_versions")))


def snapshot_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's regime versions numbered in order and marked Current or Historical."""
    hist = _regime_history(spark, data_dir)
    w = Window.partitionBy("trade_date").orderBy("valid_from")
    return hist.select(
        "trade_date", F.row_number().over(w).cast("int").alias("version_no"),
        "close", "regime", "valid_from", "valid_to",
        F.when(F.col("valid_to").isNull(), "Current").otherwise("Historical")
        .alias("version_status"))


def bar_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bars as they were known at the configured moment, from the bar history."""
    hist = bar_history_of(tables.stock_bars(spark, data_dir))
    return as_of(hist, ts_ntz(settings.HISTORY_AS_OF)).select(*BAR_COLUMNS)
