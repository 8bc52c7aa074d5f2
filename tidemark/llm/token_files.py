"""Token files: documents as entropy-coded token ids, in order of their id.

A token folder holds two Parquet tables.  ``frequencies`` is the code table
shared by all blocks, from the counts of all ids of the corpus.  ``blocks`` has
one row per block of about a million ids: the documents in it with their
lengths, the position of its first id in its file, the checkpoint from which it
is decoded on its own, the coded words, and a checksum of the ids.  Any number
of tasks can therefore decode a file in parallel.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import range_coder
from tidemark.llm.storage import stored
from tidemark.operators.sizing import bounded_broadcast
from tidemark.runtime import ship_package

BLOCK_IDS = 1 << 20
#: After this many distinct words, a Python worker forgets those it hasn't met for as long.
REMEMBERED = 250_000
#: Texts given to the tokenizer at once; its results take many times their size.
_AT_ONCE = 500
#: Characters of text tokenized at once.
_SLICE = 8 << 20
_SYMBOLS = string.punctuation.replace("'", "")
#: If this comes out as its words' ids in a row, words can be tokenized one by one.
_PROBE = ["Some", "words", "apart", "..", "3x", "it's", "été", "(so)", "so", "ever"]


def _laid_out(pool: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``pool`` named by ``which``, one after the other, and their lengths.

    ``size`` has the lengths of all runs that the pool consists of.
    """
    runs = size[which]
    after = np.cumsum(runs)
    from_pool = (np.cumsum(size) - size)[which] - after + runs
    total = int(runs.sum())
    place = np.int32 if max(total, len(pool)) < 1 << 31 else np.int64
    return pool[np.repeat(from_pool.astype(place), runs) + np.arange(total, dtype=place)], runs


class WordEncoder:
    """Token ids of texts, with each distinct word tokenized once where the tokenizer allows it.

    Tokenizers that drop white space and never join words give a text the ids of
    its words in a row.  For these, the ids of words seen before are remembered.
    Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        apart = [*_PROBE, "some", "so", ")", "("]
        each = dict(zip(apart, self._ids(apart)))
        self.by_word = (b"".join(each[w] for w in _PROBE) == self._ids(["\n ".join(_PROBE)])[0]
                        and each["Some"] == each["some"]
                        and self._ids(["so)"])[0] == each["so"] + each[")"])

    def _ids(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        ids, ends = array("H" if self.dtype.itemsize == 2 else "I"), [0]
        for some in batched(texts, _AT_ONCE):
            for encoding in self.tokenizer.encode_batch_fast(some, add_special_tokens=False):
                ids.extend(encoding.ids)
                ends.append(len(ids) * self.dtype.itemsize)
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise(ends)]

    def _new_ids(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of each part.

        Words of letters only are tokenized many at once, if the vocabulary has
        tokens of its own for the end of a word: these tell the words apart.
        """
        ids: dict[str, bytes] = {}
        for some in batched(filter(str.isalpha, parts), _AT_ONCE):
            encoding, = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            found = np.array(encoding.ids, self.dtype)
            ends = np.flatnonzero(self.ends_word[found]) + 1
            if len(ends) == len(some):
                data, edges = found.tobytes(), (ends * self.dtype.itemsize).tolist()
                ids.update(zip(some, (data[a:b] for a, b in pairwise([0, *edges]))))
        others = [part for part in parts if part not in ids]
        ids.update(zip(others, self._ids(others)))
        return ids

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        """The ids of distinct parts of words, most of them remembered."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        missing = [part for part in parts if part not in known]
        known.update((part, older[part]) for part in missing if part in older)
        known.update(self._new_ids([part for part in missing if part not in known]))
        return list(map(known.__getitem__, parts))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and how many each has.

        A plain word with one symbol at its end is put together from these two.
        Its last letter must be an ASCII one: others may become a letter and a
        combining mark, which the tokenizer joins with the symbol.
        """
        stems = pc.utf8_rtrim(words, characters=_SYMBOLS)
        two = pc.and_(pc.and_(pc.utf8_is_alpha(stems), pc.string_is_ascii(pc.utf8_slice_codeunits(stems, -1))),
                      pc.equal(pc.subtract(pc.binary_length(words), pc.binary_length(stems)), 1))
        parts = pa.concat_arrays([pc.if_else(two, stems, words),
                                  pc.if_else(two, pc.utf8_slice_codeunits(words, -1), "")]).dictionary_encode()
        ids = self._part_ids(parts.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        pool = np.frombuffer(b"".join(ids), self.dtype)
        flat, runs = _laid_out(pool, size, parts.indices.to_numpy().reshape(2, -1).T.ravel())
        return flat, runs.reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text with ``end_id`` at the end, as little-endian numbers of ``dtype``."""
        if not self.by_word:
            end = np.array([end_id], self.dtype).tobytes()
            return pa.array([ids + end for ids in self._ids(texts.to_pylist())], pa.large_binary())
        # A mark may join a small letter but not its capital, so these keep their case.
        lower = pc.if_else(pc.match_substring_regex(texts, r"[A-Z]\p{M}"), texts, pc.ascii_lower(texts))
        words = pc.split_pattern(pc.replace_substring(lower, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        flat, runs = _laid_out(*self._word_ids(coded.dictionary), coded.indices.to_numpy())
        lengths = pc.list_value_length(words).to_numpy()
        ends = np.concatenate([[0], np.cumsum(runs)])[np.cumsum(lengths)]
        flat = np.insert(flat, ends, end_id)
        edges = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * self.dtype.itemsize
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(edges), pa.py_buffer(flat.tobytes())])


@cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallel part
    return WordEncoder(tokenizer_json)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of bounded size; a longer text is a run of its own."""
    size = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def token_ids(spark: SparkSession, text: Column, tokenizer_json: str, end_id: int) -> Column:
    """Token ids of a text column as packed numbers of 2 bytes, or 4 for large vocabularies."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def compute(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = [encoder.encode(part, end_id) for part in _slices(texts)]
        return pa.concat_arrays(parts or [pa.array([], pa.large_binary())]).cast(pa.binary())

    return F.arrow_udf(compute, "binary")(text)


def _count_ids(dtype: str, size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            ids = b"".join(batch.column(0).to_pylist())
            counts += np.bincount(np.frombuffer(ids, dtype), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])
    return count


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str,
                 end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every whole text and write the token files in ascending order of the id.

    ``end_id`` ends each document, so null and empty texts have one id.  Null ids
    come first, and repeated ids follow each other.  An empty table gives files
    without blocks.
    """
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    encoder = WordEncoder(tokenizer_json)
    dtype = encoder.dtype.str
    size = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
    rows = stored(spark, docs.select(F.col(id_col).alias("doc_id"), token_ids(
        spark, F.col(text_col), tokenizer_json, end_id).alias("ids")), "token-ids")

    found = (rows.select("ids").mapInArrow(_count_ids(dtype, size), "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).collect())  # one row per id of the vocabulary
    counts = np.zeros(size, np.int64)
    counts[[r.id for r in found]] = [r.n for r in found]
    table = range_coder.FrequencyTable.from_counts(counts)
    spark.createDataFrame([(int(f),) for f in table.frequency], "frequency long").coalesce(1).select(
        F.monotonically_increasing_id().alias("id"), "frequency").write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, number, held = TaskContext.get().partitionId(), 0, 0, []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([np.frombuffer(i, dtype) for _, i in held])
            states, words = range_coder.encode(ids, shared.value)
            lengths = [len(i) // np.dtype(dtype).itemsize for _, i in held]
            values = {"part": part, "block": number, "first": first, "n_ids": len(ids),
                      "doc_ids": [d for d, _ in held], "lengths": lengths, "checkpoint": states,
                      "words": words, "checksum": zlib.crc32(ids.astype("<u4").tobytes())}
            return pa.RecordBatch.from_pylist([values])

        waiting = 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                held.append((doc, ids))
                waiting += len(ids) // np.dtype(dtype).itemsize
                if waiting >= BLOCK_IDS:
                    yield block()
                    first, number, held, waiting = first + waiting, number + 1, [], 0
        if held:
            yield block()

    id_type = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(pack, f"part long, block long, first long, n_ids long, doc_ids array<{id_type}>, "
                       "lengths array<long>, checkpoint binary, words binary, checksum long")
     .write.parquet(f"{folder}/blocks"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: doc_id, start and ids.

    ``start`` is the number of ids of all documents before, and ``ids`` holds
    little-endian unsigned 32-bit numbers.  A block that doesn't match its
    checksum fails the job.
    """
    ship_package(spark)
    table = spark.read.parquet(f"{folder}/frequencies").orderBy("id").collect()
    shared = spark.sparkContext.broadcast(np.array([r.frequency for r in table], np.int64))
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
              .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))
    placed = blocks.join(bounded_broadcast(starts), "part").withColumn("first", F.col("offset") + F.col("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = range_coder.FrequencyTable.from_frequencies(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = range_coder.decode(row["checkpoint"].as_py(), row["words"].as_py(),
                                         row["n_ids"].as_py(), frequencies).astype("<u4")
                data = ids.tobytes()
                if zlib.crc32(data) != row["checksum"].as_py():
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends = np.cumsum(row["lengths"].values.to_numpy())
                edges = np.concatenate([[0], ends])
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(edges * 4), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(edges[:-1] + row["first"].as_py()),
                     packed.cast(pa.binary())], names=["doc_id", "start", "ids"])

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    columns = ["part", "block", "first", "n_ids", "doc_ids", "lengths", "checkpoint", "words", "checksum"]
    return placed.select(*columns).mapInArrow(unpack, f"doc_id {id_type}, start long, ids binary")
