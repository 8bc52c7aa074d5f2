"""Near-duplicate documents by SimHash and an index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most three bits differ in at most
three bytes, so they share at least five of their eight positional bytes.
Three of those lie in the same half of the fingerprint.  The inverted index
therefore has an entry for each triple of byte positions inside a half, with
their values: every linked pair meets in some entry, while single bytes would
each be shared by 1/256 of all fingerprints.  Pairs that meet have their shared
bytes tallied, those with fewer than the guaranteed five are discarded, and
the rest are verified by their differing bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.runtime import ship_package

HASH_SEED = 42
BYTES = 8
#: Position triples of the index: all that lie inside one half.
TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
#: An index entry with more fingerprints is compared in blocks of about this many.
BLOCK = 8192

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20
#: For each byte value, a word whose eight bytes are the value's bits.
_SPREAD = np.array([sum((v >> i & 1) << 8 * i for i in range(8)) for v in range(256)], np.uint64)


def _word_runs(data: bytes) -> Iterator[list[bytes]]:
    """The text's words in order, in lists of bounded size."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + _PIECE)
        end = cut.start() if cut else len(data)
        yield data[start:end].lower().split()
        start = end


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """In how many of the hashes each of the 64 bits is set."""
    spread = _SPREAD[hashes.view(np.uint8).reshape(-1, BYTES)]
    sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def simhash(data: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of a UTF-8 text: the bits set in over half of its shingles' hashes.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    digest = xxhash.xxh64_intdigest
    counts, total, tail = np.zeros(64, np.int64), 0, []
    for words in _word_runs(data):
        words = tail + words
        tail = words[max(0, len(words) - shingle_words + 1):]
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
        if len(hashes):
            counts += _bit_counts(hashes)
            total += len(hashes)
    if not total and tail:
        return digest(b" ".join(tail), HASH_SEED)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash fingerprint of a text column as a signed 64-bit number."""

    def compute(texts: pa.Array) -> pa.Array:
        values = (b"" if t is None else t for t in texts.cast(pa.large_binary()).to_pylist())
        return pa.array(np.fromiter((simhash(t, shingle_words) for t in values), np.uint64,
                                    len(texts)).view(np.int64))

    return F.arrow_udf(compute, "long")(text)


def _index_entries(value: Column) -> Column:
    """The index entries of a fingerprint: the triple's number and its three bytes."""
    entries = []
    for number, triple in enumerate(TRIPLES):
        entry = F.lit(number).cast("long")
        for position in triple:
            byte = F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))
            entry = F.shiftleft(entry, 8).bitwiseOR(byte)
        entries.append(entry)
    return F.array(*entries)


def _spanning_links(entry: np.ndarray, value: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that connect what is linked within each entry, without repeating connections.

    Rows are sorted by entry.  Each is compared with the 1st, 2nd, ... row after
    it while these share its entry.
    """
    group = np.arange(len(value))
    found: list[tuple[int, int]] = []
    at, step = np.arange(len(value)), 1
    while True:
        at = at[at + step < len(value)]
        at = at[entry[at] == entry[at + step]]
        if not len(at):
            break
        apart = at[group[at] != group[at + step]]
        differing = value[apart] ^ value[apart + step]
        shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        apart, differing = (x[shared >= BYTES - max_bits] for x in (apart, differing))
        for i in apart[np.bitwise_count(differing) <= max_bits].tolist():
            a, b = i, i + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((i, i + step))
        while not np.array_equal(group, group[group]):
            group = group[group]
        step += 1
    ends = np.array(found, np.int64).reshape(-1, 2)
    signed = value.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signed[ends[:, 0]]), pa.array(signed[ends[:, 1]])],
                                      names=["a", "b"])


def near_links(spark: SparkSession, values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``values`` has one column ``value`` of distinct fingerprints.  The links
    have the same connected components as all pairs within that distance.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees a meeting for up to 3 differing bits")
    entries = values.select("value", F.explode(_index_entries(F.col("value"))).alias("entry"))
    crowded = (entries.groupBy("entry").agg(F.count("*").alias("size")).filter(F.col("size") > BLOCK)
               .select("entry", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    # The blocks of a crowded entry meet pair by pair, so that each task is bounded.
    split = (entries.join(crowded, "entry", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("value"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("value", F.xxhash64("entry", F.least("own", "other"),
                                         F.greatest("own", "other")).alias("entry")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, value = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            entry = np.concatenate([entry, batch.column("entry").to_numpy()])
            value = np.concatenate([value, batch.column("value").to_numpy().view(np.uint64)])
            done = np.searchsorted(entry, entry[-1])  # the last entry may go on in the next batch
            yield _spanning_links(entry[:done], value[:done], max_bits)
            entry, value = entry[done:], value[done:]
        yield _spanning_links(entry, value, max_bits)

    return (split.repartition("entry").sortWithinPartitions("entry")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                    max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest id of the group.  Equal fingerprints are compared
    once, however many documents have them.  Null, empty and blank texts have
    fingerprint 0 and are linked like any other.  Null ids take part, but name a
    group only where it has no other id.  An empty table gives an empty result.
    """
    ship_package(spark)
    rows = stored(spark, docs.select(F.col(id_col).alias("doc_id"),
                                     fingerprint(F.col(text_col), shingle_words).alias("value")),
                  "fingerprints")
    values = stored(spark, rows.groupBy("value").agg(F.min("doc_id").alias("first_id")), "values")
    roots = connected_components(spark, near_links(spark, values.select("value"), max_bits))
    members = (values.join(roots.withColumnRenamed("node", "value"), "value", "left")
               .withColumn("root", F.coalesce("root", "value")))
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = members.join(names, "root").select("value", "component_id")
    return rows.join(labels, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
