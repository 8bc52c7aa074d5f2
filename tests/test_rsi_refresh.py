"""The RSI table kept current by new, late and revised bars equals a rebuild."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tidemark import schemas
from tidemark.functions.literals import ts_ntz
from tidemark.operators.merge import KeyedTable
from tidemark.plans import regimes, rsi, settings
from tidemark.plans.rsi_refresh import RsiTables
from tidemark.sources import tables
from tidemark.workspace import new_workspace


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def made_up_loads(spark):
    """Loads of made-up bars: new days, gaps filled late, revised closes, repeats and new tickers."""
    rng, loads = random.Random(3), []
    for load in range(3):
        found = []
        for number, ticker in enumerate(["AB1", "CD2", "EF3", "GH4", "IJ5"][:load + 2]):
            days = range(load * 40, load * 40 + 40) if number != 3 else range(load * 9, load * 9 + 9)
            late = rng.sample(range(200), 2) if load and number in (0, 1) else []
            for day in [*(d for d in days if rng.random() < 0.9), *late]:
                close = float(rng.randint(40, 60))
                found.append((dt.date(2025, 1, 1) + dt.timedelta(day), ticker, close, close, close, close, 9.0,
                              dt.datetime(2025, 12, 1 + load)))
        loads.append(found + found[:3])
    return [spark.createDataFrame(load, schemas.RAW_BARS) for load in loads]


def test_refreshes_equal_a_rebuild(spark, monkeypatch):
    loads = made_up_loads(spark)
    kept, seen = RsiTables(spark, new_workspace(spark, "kept")), None
    for load in loads:
        seen = load if seen is None else seen.unionByName(load)
        before = {(r.trade_date, r.ticker): r for r in kept.facts.read().collect()} if kept.facts.exists() else {}
        report = {r.ticker: r for r in kept.refresh(load).collect()}
        expected = rsi.rsi_of(regimes.latest_of(seen)).collect()
        assert rows(kept.facts.read()) == sorted(map(tuple, expected), key=str)
        for ticker, row in report.items():
            own = [r for r in expected if r.ticker == ticker and before.get((r.trade_date, ticker)) != r]
            new = sum((r.trade_date, ticker) not in before for r in own)
            assert (row.inserted, row.replaced) == (new, len(own) - new)
            assert all(r.trade_date >= row.first_change for r in own)
    assert kept.refresh(load).count() == 0
    # A refresh that stops before its last write and is repeated ends in the same table.
    stopped, merge = RsiTables(spark, new_workspace(spark, "stopped")), KeyedTable.merge
    stopped.build(loads[0].unionByName(loads[1]))

    def stop_at_bars(self, batch):
        if self.path.endswith("latest_bars"):
            raise InterruptedError
        merge(self, batch)

    monkeypatch.setattr(KeyedTable, "merge", stop_at_bars)
    with pytest.raises(InterruptedError):
        stopped.refresh(loads[2])
    monkeypatch.setattr(KeyedTable, "merge", merge)
    stopped.refresh(loads[2])
    assert rows(stopped.facts.read()) == rows(kept.facts.read())


def test_an_append_reads_no_stored_series(spark, monkeypatch):
    first, second = (spark.createDataFrame(
        [(dt.date(2025, month, day), "AB1", *[50.0 + day] * 4, 9.0, dt.datetime(2025, 9, month)) for day in range(1, 21)],
        schemas.RAW_BARS) for month in (3, 4))
    kept, reads = RsiTables(spark, new_workspace(spark, "append")), []
    kept.build(first)
    read = KeyedTable.read_months
    monkeypatch.setattr(KeyedTable, "read_months", lambda self, months: reads.append((self.path.split("/")[-1], months)) or read(self, months))
    assert [tuple(r)[2:] for r in kept.refresh(second).collect()] == [(20, 0)]
    assert all(months in ([202504], []) for table, months in reads if table != "rsi_state")


def test_refresh_of_given_bars_equals_a_rebuild(spark):
    raw = tables.stock_bars(spark, data_dir("odd"))
    kept = RsiTables(spark, new_workspace(spark, "given"), as_of=settings.CLEAN_AS_OF)
    early = F.col("loaded_at") < ts_ntz(settings.INCREMENTAL_CUTOFF)
    kept.build(raw.filter(early))
    report = kept.refresh(raw.filter(~early))
    assert report.count() > 0
    assert rows(kept.facts.read()) == rows(rsi.rsi_of(regimes.latest_of(raw, settings.CLEAN_AS_OF)))
