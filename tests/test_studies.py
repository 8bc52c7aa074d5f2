"""Cross-ticker studies against reference SQL, and jobs on files, frames and declared checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from tidemark import schemas
from tidemark.plans import (audits, drop_folder, exports, incremental, market_risk, market_risk_sql, quality, regimes,
                            reports, settings, studies, studies_sql, thresholds)
from tidemark.sources import csv_files
from tidemark.workspace import new_workspace

D = dt.date


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_studies_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    for job, sql in ((studies.series_gaps, studies_sql.SERIES_GAPS),
                     (studies.rsi_signal_returns, studies_sql.RSI_SIGNAL_RETURNS),
                     (studies.benchmark_beta_by_regime, studies_sql.BENCHMARK_BETA_BY_REGIME),
                     (market_risk.stress_drawdowns, market_risk_sql.STRESS_DRAWDOWNS),
                     (market_risk.calibrated_signals, market_risk_sql.CALIBRATED_SIGNALS),
                     (exports.stack_wide_bars, studies_sql.STACK_WIDE_BARS)):
        assert_same_rows(spark_rows(job(spark, folder)), duck_rows(sql, folder))


@pytest.mark.parametrize("job", [studies.rsi_signal_returns, reports.stress_signals, audits.rsi_range_violations])
def test_jobs_on_signals_shuffle_the_bars_once_by_ticker(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ticker") == 1
    assert "SortMergeJoin" not in plan and "hashpartitioning(trade_date" not in plan


def test_repair_brings_the_mart_to_the_full_result(spark):
    folder = data_dir("sf0.001")
    inputs = regimes.load_inputs(spark, folder)
    full = regimes.mart_of(*inputs, as_of=settings.CLEAN_AS_OF)
    mart = incremental.mart_table(spark, new_workspace(spark, "repair"))
    changed = F.when(F.dayofmonth("trade_date") == 3, F.col("close") + 1).otherwise(F.col("close")).cast("decimal(18,2)")
    mart.overwrite(full.filter(F.dayofmonth("trade_date") != 9).withColumn("close", changed))
    counts = incremental.repair_mart(mart, full).agg(F.sum("inserted"), F.sum("replaced")).first()
    days = full.groupBy().agg(F.count_if(F.dayofmonth("trade_date") == 9),
                              F.count_if((F.dayofmonth("trade_date") == 3) & F.col("close").isNotNull())).first()
    assert tuple(counts) == tuple(days)
    assert_same_rows(spark_rows(mart.read()), spark_rows(full))
    assert incremental.repair_mart(mart, full).count() == 0


def test_a_threshold_change_rewrites_only_its_months(spark):
    raw, index, new = regimes.load_inputs(spark, data_dir("odd"))
    old = thresholds.without_latest_version(new, settings.THRESHOLD_CHANGE_AS_OF)
    mart = incremental.mart_table(spark, new_workspace(spark, "reclassify"))
    incremental.refresh_mart(mart, raw, index, old, settings.CLEAN_AS_OF)
    before, folders = mart.read().select("trade_date", "ticker", F.col("regime").alias("old_regime")), mart._state()[2]
    periods = [regimes.periods_of(index, t) for t in (old, new)]
    counts = thresholds.reclassify_mart_table(mart, *periods)
    full = regimes.mart_of(raw, index, new, as_of=settings.CLEAN_AS_OF)
    assert_same_rows(spark_rows(mart.read()), spark_rows(full))
    expected = (full.join(before, ["trade_date", "ticker"]).filter(~F.col("regime").eqNullSafe(F.col("old_regime")))
                .groupBy(F.trunc("trade_date", "month").alias("trade_month"), "old_regime", F.col("regime").alias("new_regime"))
                .agg(F.count("*").alias("bars")))
    assert_same_rows(spark_rows(counts), spark_rows(expected))
    written = {month for month, folder in mart._state()[2].items() if folder != folders[month]}
    assert written == {r.trade_month.year * 100 + r.trade_month.month for r in counts.collect()} != set(folders)
    assert thresholds.reclassify_mart_table(mart, *periods).count() == 0


def test_dropped_files_are_counted_and_loaded_once(spark, tmp_path):
    """The files are made up: quoted breaks, a bad number, a repeat and a lost header."""
    head = "Date,Ticker,Open,High,Low,Close,Volume\r\n"
    files = [("stocks/a.csv", head + '2026-01-02,"A\nB",1,2,1,1,5\r\n\r\n2026-01-02,,1,2,1,1,5\n2026-01-02,C,1,2,1,n/a,5'),
             ("stocks/b.csv", "2026-01-02,D,1,2,1,1,5\n"), ("stocks/old/c.csv", head), ("stocks/d.csv.part", head),
             ("stocks/e.csv", head + "2026-01-02,E,1,2,1,1,5\n2026-01-02,E,1,2,1,1,5\n2026-01-02,C\n"), ("stocks/f.csv", "")]
    frame = spark.createDataFrame(files, "path string, content string")
    args = (frame, "stocks", [], f"{tmp_path}/new", f"{tmp_path}/bad", "2026-01-03 00:00:00")
    counts = {r.path[7]: tuple(r)[2:] for r in drop_folder.load_files(spark, *args).collect()}
    assert counts == {"a": (3, 1, 0, 2), "b": (1, 1, 0, 0), "e": (3, 1, 0, 2), "f": (0, 0, 0, 0)}
    again = {r.path[7]: tuple(r)[2:] for r in drop_folder.load_files(spark, *args).collect()}
    assert again == {"a": (3, 1, 2, 0), "b": (1, 1, 0, 0), "e": (3, 1, 2, 0), "f": (0, 0, 0, 0)}
    assert spark.read.parquet(f"{tmp_path}/new").count() == 4 and spark.read.parquet(f"{tmp_path}/bad").count() == 3


def test_conflicts_by_key_column_and_tolerance(spark):
    left = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 5.0), (3, 9.0, 9.0)], "k int, a double, b double")
    right = spark.createDataFrame([(1, 1.05, 3.0), (2, 2.2, 5.0)], "k int, a double, b double")
    found = drop_folder.conflicts(left, right, ["k"], ["a", "b"], tolerance=0.1).collect()
    assert sorted((r.k, r.field, r.file_value, r.stored_value) for r in found) == [(1, "b", None, 3.0), (2, "a", 2.0, 2.2)]


def test_threshold_file_keeps_text_and_reports_problems(spark, tmp_path):
    rows = [(1, "two  spaces", 12, 20, 30, D(2024, 1, 1), None), (2, "é, \"q\"", 12, 12, 30, D(2024, 2, 1), "a\nb"),
            (2, "", 12, 20, 30, D(2024, 1, 1), "")]
    source = spark.createDataFrame(rows, schemas.THRESHOLDS)
    csv_files.write_csv(source.coalesce(1), f"{tmp_path}/csv")
    problems = thresholds.load_threshold_file(spark, f"{tmp_path}/csv", f"{tmp_path}/t")
    assert sorted(map(tuple, problems.collect())) == [(1, "repeated_effective_date"), (2, "bounds_order"),
                                                      (2, "repeated_effective_date"), (2, "repeated_version_id")]
    loaded = spark.read.parquet(f"{tmp_path}/t/regime_thresholds")
    assert sorted(map(str, loaded.collect())) == sorted(map(str, source.collect()))


def test_wide_frames_stack_in_one_pass(spark):
    cell = "array<struct<ticker:string,field:string,value:double>>"
    frames = spark.createDataFrame([
        (1, D(2025, 1, 1), [("A", "Close", 1.0), ("A", "Adj Close", 2.0), ("B", "CLOSE", None)]),
        (2, D(2025, 1, 1), [("A", "close", 3.0), ("B", "Volume", 7.0)])], f"frame_id long, trade_date date, cells {cell}")
    rows = csv_files.stack_frames(frames).select("ticker", "close", "adj_close", "volume").collect()
    assert sorted(map(tuple, rows)) == [("A", 3.0, None, None), ("B", None, None, 7.0)]


def test_declared_checks_find_planted_faults(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (2, -1, "a"), (3, None, "z")], "id int, v int, p string")
    parents = spark.createDataFrame([("a", 5)], "p string, w int")
    declared = spark.createDataFrame([
        (1, "t", "condition", "v >= 0", "true", [], "", "error"), (2, "t", "condition", "v is not null", "id < 3", [], "", "warn"),
        (3, "t", "condition", "v is not null", "true", [], "", "warn"), (4, "t", "unique", "true", "true", ["p"], "", "error"),
        (5, "t", "parent", "true", "true", ["p"], "parents", "error"), (6, "t", "matched", "v = w", "true", ["p"], "parents", "error")],
        "check_id long, table_name string, kind string, condition string, row_filter string, "
        "key_columns array<string>, other_table string, severity string")
    report = quality.run_suite(declared, {"t": rows, "parents": parents})
    assert {r.check_id: (r.failures, r.status) for r in report.collect()} == {
        1: (1, "failure"), 2: (0, "pass"), 3: (1, "warning"), 4: (1, "failure"), 5: (1, "failure"), 6: (1, "failure")}
    assert {tuple(r) for r in quality.tally(report).collect()} == {("error", 4, 0, 4, 0), ("warn", 2, 1, 0, 1)}
