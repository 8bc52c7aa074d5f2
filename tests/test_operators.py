"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import cleaning, history, merge
from tidemark.operators.cleaning import clean_bars, conform_bars, rejected_bars
from tidemark.plans import regimes, rsi

D = dt.date
T = dt.datetime


def bars(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_BARS)


def series(spark, closes, ticker="ABC", start=D(2024, 1, 1), loaded=T(2024, 6, 1)):
    rows = [(start + dt.timedelta(days=i), ticker, c, c, c, c, 100.0, loaded)
            for i, c in enumerate(closes)]
    return bars(spark, rows)


def test_rsi_alternating_series(spark):
    closes, c = [], 100.0
    for i in range(16):
        closes.append(c)
        c += 2 if i % 2 == 0 else -1
    latest = regimes.latest_of(series(spark, closes))
    facts = {r["trade_date"]: r for r in rsi.rsi_of(latest).collect()}
    smoothed = {r["rn"]: r for r in rsi.smoothed_of(latest).collect()}
    assert (smoothed[14]["sma_gain"], smoothed[14]["sma_loss"]) == (Decimal("1.00"), Decimal("0.43"))
    assert (smoothed[15]["wilder_gain"], smoothed[15]["wilder_loss"]) == (Decimal("0.93"), Decimal("0.47"))
    assert (smoothed[16]["wilder_gain"], smoothed[16]["wilder_loss"]) == (Decimal("1.01"), Decimal("0.44"))
    day15 = D(2024, 1, 15)
    assert facts[day15]["wilder_rs"] == Decimal("1.98") and facts[day15]["wilder_rsi"] == Decimal("66.43")
    assert facts[D(2024, 1, 14)]["sma_rsi"] == Decimal("69.93")
    assert all(facts[D(2024, 1, d)]["sma_rsi"] is None for d in range(1, 14))


@pytest.mark.parametrize("step,expect", [(1.0, (None, None, Decimal("100.00"), Decimal("100.00"))),
                                         (-1.0, (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))),
                                         (0.0, (None, None, None, None))])
def test_rsi_one_sided_series(spark, step, expect):
    latest = regimes.latest_of(series(spark, [100.0 + step * i for i in range(14)]))
    row = rsi.rsi_of(latest).filter(F.col("trade_date") == D(2024, 1, 14)).first()
    assert (row["sma_rs"], row["sma_rsi"], row["wilder_rs"], row["wilder_rsi"]) == expect


def test_series_take_the_close_of_the_newest_bar_without_its_other_values(spark):
    early, late = T(2024, 6, 1), T(2024, 6, 2)
    raw = bars(spark, [(D(2024, 1, 1), "ABC", 5.0, 9.0, 1.0, close, volume, at) for close, volume, at in [
        (8.0, 1.0, early), (6.0, 900.0, late), (7.0, 2.0, late), (7.0, 1.0, late)]])
    closes = regimes.latest_closes_of(raw)
    assert [tuple(r) for r in closes.collect()] == [(D(2024, 1, 1), "ABC", Decimal("7.00"), late)]
    assert closes.collect() == regimes.latest_of(raw).select(*closes.columns).collect()


def test_newest_closes_need_one_shuffle_and_no_sort_of_what_a_task_reads(spark):
    raw = series(spark, [float(x) for x in range(30)])
    plan = rsi.sma_of(rsi.price_changes_of(regimes.latest_closes_of(raw)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1 and "Aggregate" not in plan and plan.count("Sort [") == 1


def test_often_sent_tickers_are_collapsed_to_the_same_closes(spark):
    """The deliveries are made up: ties of the load time, revised closes, a lower-case and a missing ticker."""
    rows = [(D(2024, 1, 1 + i % 9), ticker, 5.0, 9.0, 1.0, 2.0 + i * 7 % 5, 1.0, T(2024, 6, 1 + i * 3 % 4))
            for ticker, n in (("ABC", 90), ("abc", 20), (None, 95), ("DEF", 9)) for i in range(n)]
    raw = bars(spark, rows)
    assert cleaning.frequent_values(raw, "ticker", 20) == ["ABC"]
    clean = regimes.clean_of(raw)
    want = sorted(regimes.latest_of(raw).select("trade_date", "ticker", "close", "loaded_at").collect())
    assert len(want) == 27
    for often in ([], ["ABC"], ["ABC", "abc", "DEF"]):
        assert sorted(cleaning.latest_closes(clean, often).collect()) == want


def test_regime_boundaries_and_interval_tagging(spark):
    thr = spark.createDataFrame(
        [(1, "initial", 12, 20, 30, D(2024, 11, 1), None), (2, "updated", 15, 18, 28, D(2024, 11, 15), "x")],
        schemas.THRESHOLDS)
    idx = spark.createDataFrame([
        (D(2024, 10, 31), 25.0, T(2024, 11, 1)), (D(2024, 11, 1), 12.0, T(2024, 11, 2)),
        (D(2024, 11, 4), 12.01, T(2024, 11, 5)), (D(2024, 11, 5), None, T(2024, 11, 6)),
        (D(2024, 11, 6), 20.0, T(2024, 11, 7)), (D(2024, 11, 7), None, T(2024, 11, 8)),
        (D(2024, 11, 14), 30.0, T(2024, 11, 15)), (D(2024, 11, 15), 30.0, T(2024, 11, 16)),
        (D(2024, 11, 18), 15.004, T(2024, 11, 19))], schemas.RAW_INDEX)
    periods = regimes.periods_of(idx, thr)
    got = [(r["regime"], r["regime_period_id"], r["days_in_regime"]) for r in
           periods.orderBy("regime_period_id").collect()]
    assert got == [("complacent", 1, 1), ("normal", 2, 2), ("elevated", 3, 1), ("crisis", 4, 1),
                   ("complacent", 5, 1)]
    days = [D(2024, 10, 31), D(2024, 11, 5), D(2024, 11, 7), D(2024, 11, 15), D(2024, 11, 19)]
    raw = bars(spark, [(d, "X", 10.0, 10.0, 10.0, 10.0, 1.0, T(2024, 12, 1)) for d in days])
    mart = {r["trade_date"]: r["regime"] for r in regimes.mart_of(raw, idx, thr).collect()}
    assert [mart[d] for d in days] == [None, "normal", None, "crisis", None]


def test_clean_and_rejected_partition_the_rows(spark):
    # Made-up bars: one plausible row and one for each rule.
    rows = [
        (D(2024, 1, 2), "A", 5.0, 5.0, 5.0, 5.0, 0.0, T(2024, 1, 3)),
        (D(2024, 1, 2), "B", 5.0, 5.0, 0.004, 5.0, 1.0, T(2024, 1, 3)),
        (D(2024, 1, 2), "C", 5.0, 5.0, 4.0, 5.0, None, T(2024, 1, 3)),
        (D(2024, 1, 2), "D", 5.0, 5.0, 4.0, 6.0, 1.0, T(2024, 1, 3)),
        (D(2030, 1, 2), "E", 5.0, 5.0, 4.0, 5.0, 1.0, T(2024, 1, 3)),
        (D(2024, 1, 2), None, 5.0, 5.0, 4.0, None, 1.0, T(2024, 1, 3)),
    ]
    conformed = conform_bars(bars(spark, rows))
    kept = {r["ticker"] for r in clean_bars(conformed, "2026-06-30 00:00:00").collect()}
    reasons = {r["ticker"]: r["reason"] for r in rejected_bars(conformed, "2026-06-30 00:00:00").collect()}
    assert kept == {"A"}
    assert reasons == {"B": "nonpositive_price", "C": "bad_volume", "D": "close_out_of_range",
                       "E": "future_trade_date", None: "null_close"}


def test_keyed_merge_guards_and_rerun(spark, tmp_path):
    table = merge.KeyedTable(spark, str(tmp_path / "t"), ["trade_date", "ticker"])
    base = spark.createDataFrame([(D(2024, 3, 30), "a", 1), (D(2024, 3, 31), "b", 2)],
                                 "trade_date date, ticker string, v int")
    table.overwrite(base)
    batch = spark.createDataFrame([(D(2024, 3, 31), "b", 20), (D(2024, 4, 1), "c", 3)],
                                  "trade_date date, ticker string, v int")
    table.merge(batch)
    table.merge(batch)
    assert sorted((r["ticker"], r["v"]) for r in table.read().collect()) == [("a", 1), ("b", 20), ("c", 3)]
    with pytest.raises(merge.SchemaDriftError):
        table.merge(batch.withColumn("extra", F.lit(1)))
    with pytest.raises(merge.DuplicateKeyError):
        table.merge(batch.unionByName(batch))
    assert table.read().count() == 3
    assert merge.after_high_water(batch, D(2024, 3, 31)).count() == 1
    assert merge.after_high_water(batch, None).count() == 2


def test_scd2_merge_run_by_run_equals_replay(spark):
    # Loads of two made-up keys in time order, including a repeat with equal values.
    loads = [(1, 10, T(2024, 1, 1)), (2, 5, T(2024, 1, 1)), (1, 10, T(2024, 1, 2)),
             (1, 11, T(2024, 1, 3)), (2, 6, T(2024, 1, 3))]
    schema = "k int, v int, loaded_at timestamp_ntz"
    hist = spark.createDataFrame([], schema + ", valid_from timestamp_ntz, valid_to timestamp_ntz")
    for when in sorted({x[2] for x in loads}):
        source = spark.createDataFrame(
            [max((x for x in loads if x[0] == k and x[2] <= when), key=lambda x: x[2])
             for k in {x[0] for x in loads if x[2] <= when}], schema)
        hist = spark.createDataFrame(history.scd2_merge(hist, source, ["k"]).collect(), hist.schema)
    again = history.scd2_merge(hist, source, ["k"])
    replay = history.replay_history(spark.createDataFrame(loads, schema), ["k"])
    def as_rows(df):
        return sorted(tuple(r) for r in df.select(hist.columns).collect())
    assert as_rows(hist) == as_rows(replay) == as_rows(again)
    assert len(as_rows(hist)) == 5


def test_rsi_uses_one_shuffle_by_ticker_after_dedup(spark):
    latest = regimes.latest_of(series(spark, [float(x) for x in range(30)]))
    plan = rsi.rsi_of(latest)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") <= 2
    mart_plan = regimes.mart_of(series(spark, [1.0, 2.0]),
                                spark.createDataFrame([], schemas.RAW_INDEX),
                                spark.createDataFrame([], schemas.THRESHOLDS))
    text = mart_plan._jdf.queryExecution().executedPlan().toString()
    # Bars meet the regime periods through an equi-join on the day; the only
    # nested-loop probe left is the index against its handful of versions.
    assert "BroadcastHashJoin" in text and text.count("NestedLoopJoin") <= 1


def test_asof_join_with_ties_keys_and_odd_dates(spark):
    from tidemark.operators import asof
    # Made-up versions per key: two share an effective date, one has none and one lies far ahead.
    versions = spark.createDataFrame(
        [("a", D(2024, 1, 1), 1, "a1"), ("a", D(2024, 1, 10), 2, "a2"), ("a", D(2024, 1, 10), 3, "a3"),
         ("b", D(2024, 1, 5), 1, "b1"), ("b", D(2024, 3, 1), 2, "b2"), ("b", None, 9, "never"),
         ("a", D(9999, 1, 1), 4, "later"), ("a", D(1, 1, 1), 0, "a0")],
        "k string, eff date, vid int, label string")
    points = spark.createDataFrame(
        [("a", D(2023, 12, 31)), ("a", D(2024, 1, 1)), ("a", D(2024, 1, 9)), ("a", D(2024, 1, 10)),
         ("a", D(2024, 2, 1)), ("b", D(2024, 1, 4)), ("b", D(2024, 1, 5)), ("b", D(2024, 2, 29)),
         ("c", D(2024, 1, 5))], "k string, t date")
    joined = asof.asof_join(points, versions, on="t", effective="eff", by=("k",), tie=("vid",))
    labels = {(r[0], r[1]): r[-1] for r in joined.collect()}
    assert labels == {("a", D(2023, 12, 31)): "a0", ("a", D(2024, 1, 1)): "a1", ("a", D(2024, 1, 9)): "a1",
                      ("a", D(2024, 1, 10)): "a3", ("a", D(2024, 2, 1)): "a3",
                      ("b", D(2024, 1, 5)): "b1", ("b", D(2024, 2, 29)): "b1"}


def test_checks_find_planted_faults(spark):
    from tidemark.operators import checks
    df = spark.createDataFrame([(1, 5), (2, -1), (3, None)], "id int, v int")
    assert [r["id"] for r in checks.check_expression(df, "v >= 0").collect()] == [2]
    assert checks.check_not_null(df, "v").count() == 1
    assert checks.check_between(df, "v", 0, 10).count() == 1
    assert checks.check_accepted_values(df, "v", [5, -1]).count() == 0
    thr = spark.createDataFrame([(1, 12, 12, 30), (2, 12, 20, 30), (3, None, 20, 30)],
                                "version_id bigint, complacent_max int, normal_max int, elevated_max int")
    assert [r["version_id"] for r in checks.check_threshold_order(thr).collect()] == [1]
    dup = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    assert checks.check_unique(dup, ["a", "b"]).count() == 1
    child = spark.createDataFrame([(1,), (4,), (None,)], "p int")
    parent = spark.createDataFrame([(1,), (2,)], "q int")
    assert [r["p"] for r in checks.check_relationship(child, "p", parent, "q").collect()] == [4]
