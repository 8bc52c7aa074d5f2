"""What was known when, and the joins over time behind it, against plain versions."""

import datetime as dt
import random

import pytest

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from tidemark.operators.asof import asof_merge
from tidemark.operators.bitemporal import latest_known_day
from tidemark.plans import hindsight, hindsight_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hindsight_matches_reference_sql(spark, scale):
    folder = data_dir(scale)
    for job, sql in ((hindsight.known_regimes, hindsight_sql.KNOWN_REGIMES),
                     (hindsight.mart_history, hindsight_sql.MART_HISTORY)):
        assert_same_rows(spark_rows(job(spark, folder)), duck_rows(sql, folder))


def moment(minute):
    return None if minute is None else dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)


def test_asof_merge_on_moments_with_ties_gaps_and_many_versions(spark):
    """The rows are made up: one key holds most of them, and both sides have NULL keys and times."""
    rng = random.Random(4)
    keys = ["a"] * 6 + ["b", "only left", None]
    left = [(rng.choice(keys), rng.choice([None, *range(200)]), i) for i in range(400)]
    versions = [(rng.choice(["a"] * 6 + ["b", None, "only right"]), rng.choice([None, *range(20, 180)]), i)
                for i in range(400)]
    got = asof_merge(
        spark.createDataFrame([(k, moment(t), i) for k, t, i in left], "k string, at timestamp_ntz, id int"),
        spark.createDataFrame([(k, moment(t), i) for k, t, i in versions], "k string, since timestamp_ntz, version int"),
        on="at", effective="since", by=("k",), tie=("version",))
    assert got.columns == ["k", "at", "id", "since", "version"]
    expected = {}
    for k, t, i in left:
        known = [(s, v) for key, s, v in versions if key == k and None not in (s, t) and s <= t]
        since, version = max(known, default=(None, None))
        expected[i] = (k, moment(t), i, moment(since), version)
    assert {r.id: tuple(r) for r in got.collect()} == expected


def test_latest_known_day_for_facts_in_any_order(spark):
    rng = random.Random(5)
    days = [dt.date(2024, 12, 20) + dt.timedelta(d) for d in range(60)] + [dt.date(1, 1, 1), dt.date(9999, 12, 31)]
    facts = [(rng.choice(days), moment(rng.randrange(300))) for _ in range(70)]
    points = [(rng.choice(days), moment(rng.randrange(300))) for _ in range(300)] + [(None, moment(1)), (days[0], None)]
    got = latest_known_day(spark.createDataFrame(points * 2, "day date, at timestamp_ntz"),
                           spark.createDataFrame(facts, "day date, since timestamp_ntz"), "day", "at", "since")
    expected = {(d, at): max((f for f, since in facts if d and at and f <= d and since <= at), default=None)
                for d, at in points}
    rows = got.collect()
    assert len(rows) == len(expected) and {(r.day, r.at): r.known_day for r in rows} == expected
