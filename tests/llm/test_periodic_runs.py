"""Periodic passages of made-up texts against a search of every period."""

import random
import time

from pyspark.sql import functions as F

from tidemark.llm import jobs, periodic_runs


def plain_runs(words, min_length):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(min_length, 3 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((start, length, q) for (start, length), q in found.items())


def left_over(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_text(rng):
    words = []
    while len(words) < rng.randint(0, 150):
        words += rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 12)) * rng.choice([1, 1, 2, 3, 5, 9])
        if rng.random() < 0.3:
            words += words[:rng.randint(0, len(words))]
    return words


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(1)
    texts = [repetitive_text(rng) for _ in range(400)]
    rows = [(i, rng.choice([" ", "\t\n", "\r "]).join(words)) for i, words in enumerate(texts)]
    rows += [(-1, None), (-2, ""), (-3, " \n"), (None, "ü " * 30), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("old")).repartition(3)
    for min_length in (24, 6):
        found = periodic_runs.collapse_runs(docs, min_length=min_length).collect()
        assert len(found) == len(rows)
        for row in found:
            words = (row.text or "").split()
            runs = plain_runs(words, min_length)
            assert [tuple(r) for r in row.runs] == runs and row.collapsed == left_over(words, runs)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run_of_equals_is_the_earliest(spark):
    text = " ".join(["a b"] * 13 + ["x"] + ["c"] * 13 + ["d"] * 13 + ["e f"] * 14 + ["e g"] * 14)
    row = jobs.periodic_passages(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    strong, none = sorted(row.collect())
    assert (strong.n_runs, strong.start, strong.length, strong.period, strong.exponent_milli) == (3, 53, 29, 2, 14500)
    assert (none.n_runs, none.start, none.period, none.exponent_milli) == (0, None, None, None)


def test_long_texts_take_time_in_proportion():
    start = time.monotonic()
    for words in (["a"] * 300_000, ["a", "b"] * 150_000, [str(i % 700) for i in range(300_000)]):
        (runs, left), = periodic_runs._collapse_group([[w.encode() for w in words]], 24)
        assert len(runs) == 1 and left.count(b" ") == runs[0][2] - 1
    assert time.monotonic() - start < 60
