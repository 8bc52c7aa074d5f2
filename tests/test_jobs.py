"""Jobs whose result is a round trip, a rerun law or an estimate."""

from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, spark_rows
from tidemark.plans import exports, reports, rsi, rsi_state, settings, snapshots
from tidemark.sources import tables
from tidemark.workspace import new_workspace


def test_export_round_trip_is_exact(spark):
    folder = data_dir("odd")
    back = exports.export_bars_csv(spark, folder)
    original = tables.stock_bars(spark, folder)
    assert back.schema == original.schema or [f.dataType for f in back.schema] == [
        f.dataType for f in original.schema]
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_approx_profile_within_five_percent(spark):
    folder = data_dir("sf0.01")
    row = reports.approx_bar_profile(spark, folder).first()
    raw = tables.stock_bars(spark, folder)
    tickers = raw.select("ticker").filter("ticker is not null").distinct().count()
    keys = raw.filter("ticker is not null").select("trade_date", "ticker").distinct().count()
    assert abs(row["approx_tickers"] - tickers) <= 0.05 * tickers
    assert abs(row["approx_keys"] - keys) <= 0.05 * keys
    assert row["total_rows"] == raw.count()


def test_bar_history_as_of_equals_newest_known_row(spark):
    folder = data_dir("sf0.001")
    got = spark_rows(snapshots.bar_history_as_of(spark, folder))
    raw = tables.stock_bars(spark, folder).filter(
        F.col("loaded_at") <= F.lit(settings.HISTORY_AS_OF).cast("timestamp_ntz"))
    from tidemark.operators.cleaning import conform_bars, newest_per_key
    want = newest_per_key(conform_bars(raw).filter("ticker is not null"),
                                  ("trade_date", "ticker"),
                                  ("loaded_at", "close", "volume", "open", "high", "low"))
    assert_same_rows(got, spark_rows(want.select(*got.columns)))


def test_regime_history_replays_loads_one_by_one(spark):
    """Run the snapshot once per load time, in order, with plain Python state."""
    import pandas as pd
    folder = data_dir("odd")
    idx = tables.index_closes(spark, folder).toPandas()
    open_version = {}
    versions = set()
    for when, load in idx.groupby("loaded_at", sort=True):
        # At run ``when`` a day's source row changes only if the day has rows loaded then.
        for day, rows in load.groupby("trade_date"):
            close = rows["close"].max()
            if pd.isna(close):
                continue
            if day in open_version and open_version[day] >= when:
                continue
            open_version[day] = when
            versions.add((day, pd.Timestamp(when)))
    got = snapshots.regime_snapshot(spark, folder).select("trade_date", "valid_from").toPandas()
    first_version = tables.regime_thresholds(spark, folder).agg(F.min("effective_date")).first()[0]
    want = {(d, v) for d, v in versions if d >= first_version}
    assert {(d, pd.Timestamp(v)) for d, v in got.itertuples(index=False)} == want


def test_resume_after_stop_repeats_the_last_run(spark):
    folder = data_dir("sf0.001")
    raw = tables.stock_bars(spark, folder)
    ws = new_workspace(spark, "rsi_resume_test")
    early = raw.filter(F.col("loaded_at") < F.lit(settings.INCREMENTAL_CUTOFF).cast("timestamp_ntz"))
    rsi_state.resume(spark, early, ws, 1)
    once = spark_rows(rsi_state.resume(spark, raw, ws, 2))
    again = spark_rows(rsi_state.resume(spark, raw, ws, 2))
    assert_same_rows(again, once)
    assert rsi.rsi_fact(spark, folder).count() >= len(once)


def test_daily_build_rerun_changes_nothing(spark):
    from tidemark.plans import daily
    folder = data_dir("sf0.001")
    ws = new_workspace(spark, "daily_test")
    args = (spark, tables.landed_csv(spark, folder),
            [tables.table_path(folder, "stock_bars")], [tables.table_path(folder, "index_closes")],
            tables.regime_thresholds(spark, folder), ws, settings.INGEST_LOAD_TIME,
            tables.read_table(spark, folder, tables.DECLARED_CHECKS), settings.CLEAN_AS_OF)
    first = {(r["step"], r["target"]): r["rows"] for r in daily.run_daily(*args).collect()}
    second = {(r["step"], r["target"]): r["rows"] for r in daily.run_daily(*args).collect()}
    assert first[("ingest", "stock_bars")] > 0 and second[("ingest", "stock_bars")] == 0
    for key in [("merge", "regime_mart"), ("merge", "rsi_fact"), ("snapshot", "regime_history"),
                ("snapshot", "bar_history")]:
        assert first[key] == second[key]


def test_daily_build_smooths_the_series_once(spark, monkeypatch):
    from tidemark.operators import indicators
    from tidemark.plans import daily
    smooth, calls = indicators.wilder_smooth, []
    monkeypatch.setattr(indicators, "wilder_smooth", lambda *a, **k: calls.append(1) or smooth(*a, **k))
    steps = {(r["step"], r["target"]): r["rows"] for r in daily.daily_build(spark, data_dir("sf0.001")).collect()}
    assert len(calls) == 1 and steps[("merge", "rsi_fact")] > 0
