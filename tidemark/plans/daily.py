"""The daily entry point.

Order of work, as a scheduler would run it once a day:

1. ingest newly landed stock and index files into the raw tables;
2. rebuild the small index-side tables (daily regimes, periods);
3. merge the gold tables: the regime mart past its high-water mark and the
   RSI table over its look-back;
4. run the check suite (failures are reported, not raised), on the gold
   tables only over the months written since their last check;
5. update both histories with one SCD-2 run each, the bar history from
   the day's loads only.

Every table lives in ``folder``; raw inputs already held elsewhere are
passed as extra read-only paths.  The result is one row per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.history import scd2_merge
from tidemark.operators.merge import KeyedTable
from tidemark.plans import incremental, ingest, quality, regimes, settings, snapshots
from tidemark.plans.quality_months import MonthlyChecks
from tidemark.sources import tables
from tidemark.workspace import new_workspace


def _regime_history_run(history: KeyedTable, daily: DataFrame, backfill) -> int:
    """One SCD-2 run of the daily regimes, or the first build from every load on record."""
    if not history.exists():
        history.merge(backfill())
    else:
        daily = daily.checkpoint(eager=True)
        touched = history.read_months(history.months_of(daily))
        history.merge(scd2_merge(touched, daily, ["trade_date"], "loaded_at"))
    return history.read().count()


def _bar_history_run(history: KeyedTable, raw: DataFrame, appended: DataFrame) -> int:
    """Add the appended loads that the history lacks, also those of runs that stopped early."""
    if not history.exists():
        history.merge(snapshots.bar_history_of(raw))
    else:
        loads = snapshots.bar_loads(appended)
        known = history.read_months(history.months_of(loads)).select(
            "trade_date", F.col("ticker").alias("_ticker"), "valid_from")
        missing = loads.join(known, (loads["trade_date"] == known["trade_date"])
                             & loads["ticker"].eqNullSafe(known["_ticker"])
                             & (loads["loaded_at"] == known["valid_from"]), "left_anti")
        snapshots.merge_bar_loads(history, missing.checkpoint(eager=True))
    return history.read().count()


def run_daily(spark: SparkSession, lines: DataFrame, raw_bar_paths: list[str],
              raw_index_paths: list[str], thresholds: DataFrame, folder: str,
              load_time: str, declared: DataFrame, as_of: str | None = None) -> DataFrame:
    """One daily run as of a moment, by default now; each step finishes what an earlier run left."""
    steps = []
    appended_bars = ingest.ingest_lines(spark, lines, "stocks", raw_bar_paths,
                                        f"{folder}/raw/stock_bars_appended",
                                        f"{folder}/raw/quarantine_stocks", load_time)
    steps.append(("ingest", "stock_bars", appended_bars.count()))
    appended_index = ingest.ingest_lines(spark, lines, "index", raw_index_paths,
                                         f"{folder}/raw/index_closes_appended",
                                         f"{folder}/raw/quarantine_index", load_time)
    steps.append(("ingest", "index_closes", appended_index.count()))
    raw = spark.read.schema(schemas.RAW_BARS).parquet(
        *raw_bar_paths, f"{folder}/raw/stock_bars_appended")
    index_raw = spark.read.schema(schemas.RAW_INDEX).parquet(
        *raw_index_paths, f"{folder}/raw/index_closes_appended")

    periods = regimes.periods_of(index_raw, thresholds)
    periods.write.mode("overwrite").parquet(f"{folder}/silver/regime_periods")
    steps.append(("rebuild", "regime_periods", spark.read.parquet(f"{folder}/silver/regime_periods").count()))

    mart = incremental.mart_table(spark, f"{folder}/gold/regime_mart")
    incremental.extend_mart(mart, raw, index_raw, thresholds, as_of)
    steps.append(("merge", "regime_mart", mart.read().count()))
    checked = new_workspace(spark, "daily_checks")
    series = quality.stored_series(spark, raw, checked, as_of)
    facts = incremental.rsi_table(spark, f"{folder}/gold/rsi_fact")
    if facts.exists():
        incremental.extend_rsi(facts, raw, as_of, series=series)
    else:
        incremental.refresh_rsi(facts, raw, as_of, series)
    steps.append(("merge", "rsi_fact", facts.read().count()))

    built = quality.suite_tables(spark, raw, index_raw, thresholds, checked, as_of, mart.read(), facts.read(), series)
    monthly = MonthlyChecks(spark, f"{folder}/check_results", {"regime_mart_full": mart, "rsi_fact_full": facts})
    gold = monthly.refresh(declared, as_of)
    others = declared.join(F.broadcast(gold.select("check_id")), "check_id", "left_anti").select(*declared.columns)
    report = quality.run_suite(others, built, as_of).unionByName(gold.drop("months", "checked"))
    failed = report.filter(F.col("status") != "pass").count()
    steps.append(("test", "check_suite", failed))

    daily = regimes.daily_regimes_of(regimes.index_with_versions(index_raw, thresholds))
    regime_history = KeyedTable(spark, f"{folder}/history/regimes", ["trade_date", "valid_from"])
    steps.append(("snapshot", "regime_history", _regime_history_run(
        regime_history, daily, lambda: snapshots.regime_history_of(index_raw, thresholds))))
    bar_history = KeyedTable(spark, f"{folder}/history/bars", ["trade_date", "ticker", "valid_from"])
    appended = spark.read.schema(schemas.RAW_BARS).parquet(f"{folder}/raw/stock_bars_appended")
    steps.append(("snapshot", "bar_history", _bar_history_run(bar_history, raw, appended)))
    return spark.createDataFrame(steps, "step string, target string, rows bigint")


def daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily build over a data folder's raw tables and landed files."""
    folder = new_workspace(spark, "daily_build")
    return run_daily(spark, tables.landed_csv(spark, data_dir),
                     [tables.table_path(data_dir, tables.STOCK_BARS)],
                     [tables.table_path(data_dir, tables.INDEX_CLOSES)],
                     tables.regime_thresholds(spark, data_dir), folder,
                     settings.INGEST_LOAD_TIME,
                     tables.read_table(spark, data_dir, tables.DECLARED_CHECKS), settings.CLEAN_AS_OF)
