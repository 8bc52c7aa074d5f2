"""Find benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words.  A document
contains a window only if it has all of the window's shingles, so it is enough
to join on one necessary shingle per window; the rarest in the corpus gives the
fewest candidates.  Its place in the window then fixes where the window must
start, which bounds the candidates by position and length, and a comparison of
the words decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.runtime import ship_package

SHINGLE = 2
#: Benchmarks are matched in blocks of about this many items and bytes, small enough to send to all tasks.
ITEMS_PER_BLOCK, BYTES_PER_BLOCK = 20_000, 4 << 20

#: Maps A-Z to lower case and every ASCII character but letters and digits to a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

Words = tuple[bytes, ...]


def words_of(data: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters in a UTF-8 text."""
    return data.translate(_LETTERS).split()


def windows_of(words: list[bytes], size: int) -> list[Words]:
    """All windows of ``size`` words; fewer words, but not none, are one window."""
    if not words:
        return []
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]


def _shingles(words: Iterable[bytes], size: int) -> Iterator[Words]:
    return zip(*(words[i:] for i in range(size)))


def _window_shingles(window: Words) -> list[Words]:
    return list(_shingles(window, min(SHINGLE, len(window))))


def shingle_counts(spark: SparkSession, docs: DataFrame, text_col: str,
                   wanted: set[Words]) -> dict[Words, int]:
    """How often each wanted shingle occurs in all documents; at most one entry for each."""
    order = sorted(wanted)
    shared = spark.sparkContext.broadcast({s: i for i, s in enumerate(order)})
    sizes = sorted({len(s) for s in wanted})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found = shared.value, Counter()
        for batch in batches:
            for data in batch.column(0).cast(pa.large_binary()).to_pylist():
                words = words_of(data or b"")
                for size in sizes:
                    found.update(filter(None.__ne__, map(numbers.get, _shingles(words, size))))
        yield pa.RecordBatch.from_pydict({"shingle": pa.array(found.keys(), pa.int64()),
                                          "n": pa.array(found.values(), pa.int64())})

    rows = (docs.select(F.col(text_col)).mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).collect())
    return {order[r.shingle]: r.n for r in rows}


def rarest_shingle_index(windows: dict[Words, list[str]],
                         counts: dict[Words, int]) -> dict[Words, list[tuple[int, Words, list[str]]]]:
    """Per necessary shingle, the windows that need it: its place in them, their words and items."""
    index = defaultdict(list)
    for window, items in windows.items():
        shingles = _window_shingles(window)
        place = min(range(len(shingles)), key=lambda i: (counts.get(shingles[i], 0), i))
        index[shingles[place]].append((place, window, items))
    return dict(index)


def match_windows(words: list[bytes], index: dict, sizes: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans of words inside any occurring window, and the items that have one."""
    spans, items = [], set()
    for size in sizes:
        for at, needing in enumerate(map(index.get, _shingles(words, size))):
            for place, window, owners in needing or ():
                start = at - place
                end = start + len(window)
                if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                    spans.append((start, end))
                    items.update(owners)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged, items


MATCHES = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _matches(text: Column, index: Broadcast, sizes: list[int]) -> Column:
    def find(texts: pa.Array) -> pa.Array:
        counts, spans, items = [], [], []
        for data in texts.cast(pa.large_binary()).to_pylist():
            words = words_of(data or b"")
            found, owners = match_windows(words, index.value, sizes)
            counts.append(len(words))
            spans.append([{"start": s, "end": e} for s, e in found])
            items.append(sorted(owners))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)),
             pa.array(items, pa.list_(pa.string()))], names=["n_words", "spans", "items"])

    return F.arrow_udf(find, MATCHES).asNondeterministic()(text)


def _hit_words(spans: Column) -> Column:
    """Words covered by spans that may overlap."""
    def add(state: Column, span: Column) -> Column:
        start = F.greatest(state["end"], span["start"])
        return F.struct((state["n"] + F.greatest(F.lit(0), span["end"] - start)).alias("n"),
                        F.greatest(state["end"], span["end"]).alias("end"))
    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_sort(spans), F.struct(zero.alias("n"), zero.alias("end")), add,
                       lambda state: state["n"])


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """``docs`` with what they contain of the benchmark.

    Adds n_words, n_hit (words inside any occurrence of a window), hit_spans
    (word positions, end exclusive), hit_items (ids as strings, sorted) and
    contaminated.  Columns of these names in ``docs`` are replaced.  Null and
    empty texts have no words and hit nothing; items without words or without
    an id have no windows; items with equal texts are all reported, repeated
    ids once.  The benchmark is matched in blocks of bounded size, each in a pass
    of its own, so that no process holds more than one.  What several blocks
    find is stored by text and joined to the documents; a single block needs no
    shuffle.
    """
    ship_package(spark)
    added = ["n_words", "n_hit", "hit_spans", "hit_items", "contaminated"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    items = items.dropna()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // ITEMS_PER_BLOCK), -(-size // BYTES_PER_BLOCK))
    text = F.sha2(F.col(text_col).cast("binary"), 256).alias("__text")
    hits = []
    for block in range(blocks):
        windows = defaultdict(list)
        own = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        for item in own.toLocalIterator():
            for w in dict.fromkeys(windows_of(words_of(item.text.encode()), window)):
                windows[w].append(item.id)
        wanted = {s for w in windows for s in _window_shingles(w)}
        counts = shingle_counts(spark, docs, text_col, wanted) if wanted else {}
        index = rarest_shingle_index(windows, counts)
        shared = spark.sparkContext.broadcast(index)
        match = _matches(F.col(text_col), shared, sorted({len(s) for s in index})).alias("__match")
        if blocks > 1:
            own = docs.select(text, match).filter(F.size("__match.items") > 0)
            hits.append(stored(spark, own.groupBy("__text").agg(F.first("__match").alias("__match")), "benchmark-hits"))
            shared.destroy()
    if blocks > 1:
        merged = reduce(DataFrame.union, hits).groupBy("__text").agg(
            F.array_sort(F.flatten(F.collect_list("__match.spans"))).alias("__spans"),
            F.flatten(F.collect_list("__match.items")).alias("__items"))
        only_words = _matches(F.col(text_col), spark.sparkContext.broadcast({}), []).alias("__match")
        marked = docs.select(*kept, text, only_words).join(merged, "__text", "left")
        spans, found = (F.coalesce(name, own) for name, own in (("__spans", F.col("__match.spans")),
                                                                ("__items", F.col("__match.items"))))
    else:
        marked = docs.select(*kept, match)
        spans, found = F.col("__match.spans"), F.col("__match.items")
    hit = F.array_sort(F.array_distinct(found))
    return marked.select(*kept, F.col("__match.n_words").alias("n_words"),
                         _hit_words(spans).alias("n_hit"), spans.alias("hit_spans"),
                         hit.alias("hit_items"), (F.size(hit) > 0).alias("contaminated"))
