"""Clocks, damaged tables, stops midway and odd files: what a daily run meets sooner or later."""

import datetime as dt
import os
import random

import pytest

from tidemark import schemas
from tidemark.operators.merge import KeyedTable
from tidemark.plans import incremental, regimes, snapshots
from tidemark.sources import csv_files
from tidemark.workspace import new_workspace

D, T = dt.date, dt.datetime
KEYS = ["trade_date", "ticker"]


def bars(spark, rows):
    """Made-up bars from (trade_date, ticker, close, loaded_at)."""
    return spark.createDataFrame([(d, t, c, c, c, c, 100.0, at) for d, t, c, at in rows], schemas.RAW_BARS)


def series(spark, days, ticker="AB1", start=D(2025, 1, 1)):
    return [(start + dt.timedelta(i), ticker, 50.0 + i * 7 % 11, T(2025, 6, 1)) for i in days]


def contents(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def part_files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")]


def test_bars_up_to_the_clock_reach_the_gold_tables(spark):
    raw = bars(spark, [(D(2026, 7, 1), "AB1", 5.0, T(2026, 7, 2)), (D(2026, 8, 20), "AB1", 5.0, T(2026, 8, 21))])
    index = spark.createDataFrame([(D(2026, 7, 1), 15.0, T(2026, 7, 2))], schemas.RAW_INDEX)
    bounds = spark.createDataFrame([(1, "v", 12, 20, 30, D(2020, 1, 1), None)], schemas.THRESHOLDS)
    folder = new_workspace(spark, "clock")
    mart = incremental.mart_table(spark, f"{folder}/mart")
    incremental.extend_mart(mart, raw, index, bounds, as_of="2026-08-01 00:00:00")
    assert [(r.trade_date, r.regime) for r in mart.read().collect()] == [(D(2026, 7, 1), "normal")]
    rsi = incremental.rsi_table(spark, f"{folder}/rsi")
    incremental.refresh_rsi(rsi, raw, as_of="2026-08-01 00:00:00")
    assert rsi.read().count() == 1
    assert regimes.clean_of(bars(spark, series(spark, range(3)))).count() == 3


def test_empty_tables_few_files_and_refused_refresh(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), KEYS)
    batch = bars(spark, series(spark, range(90)))
    table.overwrite(batch.limit(0))
    assert table.exists() and table.read().schema == batch.schema and table.read().count() == 0
    table.merge(batch.repartition(40))
    assert table.read().count() == 90 and table.high_water() == D(2025, 3, 31)
    assert len(part_files(tmp_path)) <= 12
    with pytest.raises(ValueError):
        table.overwrite(batch.limit(1), check=lambda rows: (_ for _ in ()).throw(ValueError("refused")))
    assert table.read().count() == 90


def test_csv_keeps_quotes_breaks_and_empty_strings(spark, tmp_path):
    odd = ['A"B', 'A\\"B', "a,b", "line\nbreak", "", None, " x ", "\\", '"']
    frame = bars(spark, [(D(2025, 1, 1), t, 1.5, T(2025, 1, 1, 1, 2, 3, 456)) for t in odd])
    csv_files.write_csv(frame, f"{tmp_path}/csv")
    assert contents(csv_files.read_csv(spark, f"{tmp_path}/csv", schemas.RAW_BARS)) == contents(frame)


def test_late_loads_find_their_place_in_the_history(spark):
    day, loads = D(2025, 1, 1), [T(2025, 1, d) for d in (1, 2, 3)]
    rows = [(day, "AB1", float(i), at) for i, at in enumerate(loads, 1)]
    folder = new_workspace(spark, "history")
    table = KeyedTable(spark, folder, ["trade_date", "ticker", "valid_from"])
    for row in (rows[0], rows[2], rows[1], rows[1]):
        snapshots.merge_bar_loads(table, snapshots.bar_loads(bars(spark, [row])))
    assert contents(table.read()) == contents(snapshots.bar_history_of(bars(spark, rows)))


def test_exported_files_are_no_larger_than_a_task_can_read(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_ROWS", 40)
    path = new_workspace(spark, "csv")
    csv_files.write_csv(spark.range(100).coalesce(1), path)
    rows = csv_files.read_csv(spark, path, spark.range(1).schema)
    assert len(rows.inputFiles()) == 3 and rows.count() == 100
