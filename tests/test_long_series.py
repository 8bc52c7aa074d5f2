"""Runs over one long series, and overlapping intervals between moments, against plain versions."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from tidemark.operators.indicators import wilder_step
from tidemark.operators.intervals import overlap_join
from tidemark.operators.runs import long_run_ids, run_ids


@pytest.mark.parametrize("labels", [["x"], ["x", "y", None], ["x"] * 60 + ["y", None], [None]])
def test_runs_found_in_ranges_equal_a_single_pass(spark, labels):
    """The series is made up: short runs, runs over whole ranges, and missing labels."""
    rng = random.Random(len(labels))
    rows = [(i * 3, rng.choice(labels)) for i in range(600)]
    series = spark.createDataFrame(rows, "t int, label string")
    expected = {(r.t, r.run_id) for r in run_ids(series, "label", "t").collect()}
    assert {(r.t, r.run_id) for r in long_run_ids(series, "label", "t").collect()} == expected
    assert long_run_ids(series.limit(0), "label", "t").count() == 0


@pytest.mark.parametrize("closed", [True, False])
@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_overlapping_intervals_between_moments(spark, closed, kind):
    """The intervals are made up: from empty to centuries, reversed, open, and with missing keys."""
    rng, base = random.Random(7), dt.datetime(2025, 3, 30)

    def moment(seconds):
        return None if seconds is None else base + dt.timedelta(seconds=seconds)

    points = [(rng.choice(["a", "b", None]), rng.choice([None, *range(0, 9000, 7)]), i) for i in range(200)]
    intervals = []
    for i in range(120):
        low = rng.randrange(-3000, 9000)
        high = rng.choice([None, low, low - 5, low + 7, low + rng.randrange(5000), low + 10 ** 10])
        intervals.append((rng.choice(["a", "b", None]), low, high, i))
    got = overlap_join(
        spark.createDataFrame([(k, moment(t), i) for k, t, i in points], f"k string, t {kind}, point int"),
        spark.createDataFrame([(k, moment(a), moment(b), i) for k, a, b, i in intervals],
                              f"k string, since {kind}, until {kind}, interval int"),
        on="t", start="since", end="until", by=("k",), closed=closed)
    assert got.columns == ["k", "t", "point", "since", "until", "interval"]
    expected = sorted((p, i) for k, t, p in points for key, a, b, i in intervals
                      if k and k == key and t is not None and a <= t and (b is None or t < b or (closed and t == b)))
    assert sorted((r.point, r.interval) for r in got.collect()) == expected
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()


def test_smoothing_goes_on_across_batches_in_one_sort(spark):
    from tidemark.plans import rsi
    days = [(dt.date(2020, 1, 1) + dt.timedelta(day), ticker, D(40 + day * (7 + n) % 11), None)
            for n, ticker in enumerate(("AB1", "CD2", "EF3")) for day in range(60)]
    latest = spark.createDataFrame(days, "trade_date date, ticker string, close decimal(18,2), loaded_at timestamp_ntz")
    smoothed = rsi.smoothed_of(latest)
    plan = smoothed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange hashpartitioning") == 1
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = smoothed.orderBy("ticker", "rn").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    cents = {(r.ticker, r.rn): r for r in rows}
    assert len(cents) == 180
    for (ticker, rn), r in cents.items():
        if rn < 14:
            assert r.wilder_gain is None and r.wilder_loss is None
        elif rn == 14:
            assert (r.wilder_gain, r.wilder_loss) == (r.sma_gain, r.sma_loss)
        else:
            before = cents[ticker, rn - 1]
            assert r.wilder_gain * 100 == wilder_step(int(before.wilder_gain * 100), int(r.gain * 100))
            assert r.wilder_loss * 100 == wilder_step(int(before.wilder_loss * 100), int(r.loss * 100))


def test_series_in_whole_cents_need_three_passes_and_equal_those_in_decimals(spark):
    from tidemark.operators import indicators as ind
    from tidemark.plans import rsi
    days = [(dt.date(2025, 1, 1) + dt.timedelta(day), f"T{n}", D(4000 + day * (7 + n) % 1101) / 100, None)
            for n in range(3) for day in range(40)]
    latest = spark.createDataFrame(days, "trade_date date, ticker string, close decimal(18,2), loaded_at timestamp_ntz")
    in_decimals = ind.rsi_rows(ind.wilder_smooth(rsi.sma_of(rsi.price_changes_of(latest)), order="trade_date"))
    in_cents = rsi.rsi_of(latest)
    assert in_cents.schema == in_decimals.schema and sorted(in_cents.collect()) == sorted(in_decimals.collect())
    plan = in_cents._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 3
