"""Find and collapse passages that repeat one period of words at least three times in a row.

A run is a stretch of words with smallest period q that no neighbouring word
extends.  Its first ``length - q`` words recur q words later, and both the words
before and the words after these two occurrences differ: a maximal pair.  The
other way round, a maximal pair that is at most half as far apart as it has
words in common is a run.  So the runs of a text are found by listing the close
maximal pairs in the tree of its LCP intervals, from the bottom up.

Suffixes are sorted by prefix doubling for many texts at once.  Suffixes whose
first words occur only once in their text can't start a run and drop out early,
so ordinary prose costs a few sorts and no tree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.runtime import ship_package

FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"

#: Texts are taken in groups of about this many words, however many a batch holds.
GROUP_WORDS = 1 << 20


def shared_suffixes(words: np.ndarray, least: int) -> np.ndarray:
    """Positions whose first words occur elsewhere too, in the order of their suffixes.

    ``words`` are numbers; each text in it ends with a number of its own.  All
    positions sharing ``least`` words with another one are included.
    """
    places = np.arange(len(words))
    active = np.argsort(words, kind="stable")
    key, old = words[active], np.zeros(len(words), np.int64)
    rank, span, shared = np.empty(len(words), np.int64), 1, None
    while True:
        at = places[:len(active)]
        first = np.append(True, key[1:] != key[:-1])[:len(active)]
        group = np.append(True, old[1:] != old[:-1])[:len(active)]
        offset = np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        old = old + offset
        rank[active] = old
        repeated = ~(first & np.append(first[1:], True)[:len(active)])
        active, old = active[repeated], old[repeated]
        if shared is None and 2 * span > least:
            shared = active
        if not len(active):
            break
        key = old * len(words) + rank[active + span]
        order = np.argsort(key, kind="stable")
        active, key, span = active[order], key[order], 2 * span
    return np.array([], np.int64) if shared is None else shared[np.argsort(rank[shared])]


def common_words(words: list[int], order: list[int], least: int) -> list[int]:
    """How many words each suffix in ``order`` shares with the one before it; 0 if fewer than ``least``."""
    before = dict(zip(order[1:], order))
    common, last, n = {}, -2, 0
    for i in sorted(before):
        # The next suffix shares one word less at least, as long as its neighbours are in the order too.
        n = n - 1 if i == last + 1 and n > least else 0
        j = before[i]
        while words[i + n] == words[j + n]:
            n += 1
        common[i], last = n, i
    return [common[i] if common.get(i, 0) >= least else 0 for i in order]


def close_maximal_pairs(words: list[int], order: list[int], common: list[int]):
    """(first, second, words in common) of maximal pairs at most half as far apart as they are long.

    Each interval of the tree keeps its positions in text order, and the word to
    the left of a position is its class.  Positions of one interval that are this
    close lie one period apart, so all but the first have the same word to the
    left.  Hence one comparison tells whether a position pairs with all close
    ones after it, or with the first one before it.
    """
    def merged(a: list[int], b: list[int], n: int):
        small, large = sorted((a, b), key=len)
        reach = n // 2
        for i in small:
            at = bisect_left(large, i)
            if at < len(large) and large[at] - i <= reach and words[large[at] - 1] != words[i - 1]:
                for j in large[at:bisect_left(large, i + reach + 1, at)]:
                    found.append((i, j, n))
            j = bisect_left(large, i - reach, 0, at)
            if j < at and words[large[j] - 1] != words[i - 1]:
                found.append((large[j], i, n))
        for i in small:
            large.insert(bisect_left(large, i), i)
        return large

    found = []
    intervals: list[tuple[int, list[int]]] = []
    for i, n in zip(order + [0], common + [0]):
        while len(intervals) > 1 and intervals[-1][0] >= max(n, 1):
            length, last = intervals.pop()
            left = intervals.pop()
            intervals.append((left[0], merged(left[1], last, length)))
        if not n:
            intervals.clear()
        intervals.append((n, [i]))
    return found


def runs_of(words: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start and period."""
    least = -(-2 * min_length // 3)
    order = shared_suffixes(words, least)
    if not len(order):
        return []
    numbers, order = words.tolist(), order.tolist()
    periods = defaultdict(list)
    for i, j, n in close_maximal_pairs(numbers, order, common_words(numbers, order, least)):
        if j - i + n >= min_length:
            # Multiples of a period give the same stretch; the smallest one counts.
            periods[i, j + n].append(j - i)
    return sorted((i, end - i, min(q)) for (i, end), q in periods.items())


def _collapse_group(texts: list[list[bytes]], min_length: int):
    """Runs and remaining words of each text of a group."""
    numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.append(1, 1 + np.cumsum(sizes))
    words = np.full(starts[-1], -1, np.int64)
    for text, start in zip(texts, starts):
        words[start:start + len(text)] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
    # Equal words of different texts differ here, and so do the marks between texts.
    owner = np.append(0, np.repeat(np.arange(len(texts)), sizes))
    marks = words < 0
    words = np.where(marks, np.cumsum(marks) - 1, marks.sum() + owner * len(numbers) + words)
    runs = defaultdict(list)
    for start, length, period in runs_of(words, min_length):
        text = owner[start]
        runs[text].append((start - starts[text], length, period))
    for k, text in enumerate(texts):
        if k in runs:
            edges = np.zeros(len(text) + 1, np.int64)
            for start, length, period in runs[k]:
                edges[start + period] += 1
                edges[start + length] -= 1
            text = [text[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield runs.get(k, []), b" ".join(text)


def _collapse(texts: pa.Array, min_length: int) -> pa.Array:
    runs, left, group, size = [], [], [], 0

    def finish() -> None:
        for own, text in _collapse_group(group, min_length):
            runs.append([{"start": int(s), "length": n, "period": q} for s, n, q in own])
            left.append(text.decode())
        group.clear()

    for text in texts:
        group.append((text.as_py() or "").encode().split())
        size += len(group[-1])
        if size > GROUP_WORDS:
            finish()
            size = 0
    if group:
        finish()
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(span)), pa.array(left, pa.string())],
                                      names=["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = 24) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with one period left of each run.

    Words are what ASCII white space separates, numbered from 0.  A run has at
    least ``min_length`` words and three times its smallest period; runs may
    overlap.  They are sorted by start, then period.  A word is dropped if it
    lies behind the first period of any run, and the others are joined by single
    spaces.  Null, empty and blank texts have no runs and become empty.  Columns
    of these names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)

    def compute(texts: pa.Array) -> pa.Array:
        return _collapse(texts, min_length)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    found = F.arrow_udf(compute, FOUND).asNondeterministic()(F.col(text_col)).alias("__found")
    return docs.select(*kept, found).select(*kept, "__found.runs", "__found.collapsed")
