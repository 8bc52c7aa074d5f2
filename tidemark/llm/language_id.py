"""Language identification with a small convolutional network over bytes.

A text's UTF-8 bytes are cut into fixed-length windows that overlap by the
widest filter, so that no byte sequence is lost.  Each byte is embedded,
filters of several widths slide over the window, the strongest response of each
filter is kept, and a softmax layer turns these into language probabilities.  A
text gets the mean over all its windows, weighted by their bytes.  The network
is trained in numpy on labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.runtime import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
EMBEDDING = 8
UNKNOWN = "und"
#: Windows computed at once; their activations stay inside the CPU cache.
_BATCH = 64


@dataclass
class ByteNetwork:
    """Weights of the network and the languages of its outputs."""

    languages: list[str]
    embedding: np.ndarray   # (256, EMBEDDING)
    filters: np.ndarray     # (widest * EMBEDDING, filters), zero beyond a filter's own width
    bias: np.ndarray        # (filters,)
    output: np.ndarray      # (filters, languages)
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        size = WIDTHS[-1] * EMBEDDING
        scale = np.sqrt(2 / (np.repeat(WIDTHS, FILTERS) * EMBEDDING))
        return cls(languages, rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32),
                   (rng.normal(0, 1, (size, n)) * scale * _width_mask()).astype(np.float32),
                   np.zeros(n, np.float32),
                   rng.normal(0, 0.1, (n, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the filters at each position: (windows, positions, size)."""
        embedded = self.embedding[windows].reshape(len(windows), -1)
        size = WIDTHS[-1] * EMBEDDING
        return np.lib.stride_tricks.sliding_window_view(embedded, size, axis=1)[:, ::EMBEDDING]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses before pooling: (windows, positions, filters)."""
        patches = np.ascontiguousarray(self.patches(windows))
        flat = patches.reshape(-1, patches.shape[-1]) @ self.filters
        return flat.reshape(len(windows), -1, self.filters.shape[1])

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Softmax probabilities from the strongest response of each filter."""
        scores = np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window (windows, languages)."""
        return np.concatenate([self.classify(self.responses(windows[i:i + _BATCH]).max(axis=1))
                               for i in range(0, len(windows), _BATCH)])


def _width_mask() -> np.ndarray:
    reach = np.repeat(np.arange(WIDTHS[-1]), EMBEDDING)[:, None]
    return (reach < np.repeat(WIDTHS, FILTERS)[None, :]).astype(np.float32)


def cut_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over the texts data[start:end]: their bytes, their text's number and their length.

    Bytes beyond a text's end are 0.  An empty text has no window.
    """
    stride = WINDOW - WIDTHS[-1] + 1
    size = ends - starts
    count = np.where(size > 0, np.maximum(1, -(-(size - WIDTHS[-1] + 1) // stride)), 0)
    text = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = starts[text] + number * stride
    length = np.minimum(ends[text] - begin, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[begin]
    short = np.flatnonzero(length < WINDOW)
    windows[short] *= np.arange(WINDOW) < length[short, None]
    return windows, text, length


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12,
          rate: float = 0.003, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on labelled windows; the same input gives the same weights."""
    net = ByteNetwork.untrained(languages, seed)
    mask, rng = _width_mask(), np.random.default_rng(seed)
    names = ["embedding", "filters", "bias", "output", "output_bias"]
    first = {n: np.zeros_like(getattr(net, n)) for n in names}
    second = {n: np.zeros_like(getattr(net, n)) for n in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), _BATCH):
            chosen = order[at:at + _BATCH]
            x, rows = windows[chosen], np.arange(len(chosen))
            responses = net.responses(x)
            peak = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, peak[:, None], axis=1)[:, 0]
            hidden = np.maximum(pooled + net.bias, 0)
            error = net.classify(pooled)
            error[rows, labels[chosen]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (hidden > 0)
            # Only the position of a filter's strongest response passes the error on.
            under = net.patches(x)[rows[:, None], peak]
            spread = back[:, :, None] * net.filters.T
            codes = x[rows[:, None, None], peak[:, :, None] + np.arange(WIDTHS[-1])]
            embedding = np.zeros_like(net.embedding)
            np.add.at(embedding, codes.ravel(), spread.reshape(-1, EMBEDDING))
            gradients = {"embedding": embedding, "bias": back.sum(axis=0),
                         "filters": np.einsum("bf,bfk->kf", back, under) * mask,
                         "output": hidden.T @ error, "output_bias": error.sum(axis=0)}
            step += 1
            for name, g in gradients.items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.001 * (g * g - second[name])
                move = (first[name] / (1 - 0.9 ** step)
                        / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8))
                getattr(net, name)[...] -= rate * move
    return net


def training_sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str,
                    texts_per_language: int, pieces: int = 4) -> list[tuple[str, bytes]]:
    """(language, bytes) pieces spread over the texts of a bounded sample.

    About ``texts_per_language`` texts of each language are chosen by a hash of
    their id, and ``pieces`` windows are taken evenly over the whole of each.
    """
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return []
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, texts_per_language / n))))
    draw = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    data = F.encode(F.col(text_col), "UTF-8")
    room = F.greatest(F.lit(0), F.octet_length(text_col) - WINDOW)
    cuts = [F.substring(data, F.floor(room * (i / max(1, pieces - 1))).cast("int") + 1, F.lit(WINDOW))
            for i in range(pieces)]
    rows = (labelled.filter(draw < share[F.col(lang_col)])
            .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                    F.array_distinct(F.array(*cuts)).alias("cuts"))
            .limit(2 * texts_per_language * len(sizes)).collect())
    return [(r.lang, bytes(cut)) for r in sorted(rows, key=lambda r: (r.lang, str(r.id), r.cuts))
            for cut in r.cuts if cut]


def fit(spark: SparkSession, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", texts_per_language: int = 500) -> ByteNetwork | None:
    """Train on a bounded sample of the rows that have a text and a language.

    Returns None where there is nothing to learn from.
    """
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sample = training_sample(usable, id_col, text_col, lang_col, texts_per_language)
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    ends = np.cumsum([len(cut) for _, cut in sample])
    starts = ends - np.array([len(cut) for _, cut in sample])
    data = np.frombuffer(b"".join(cut for _, cut in sample), np.uint8)
    windows, text, _ = cut_windows(data, starts, ends)
    labels = np.array([languages.index(lang) for lang, _ in sample])[text]
    return train(windows, labels, languages)


def _predict(texts: pa.Array, net: ByteNetwork) -> pa.Array:
    texts = texts.cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    size = np.where(texts.is_valid().to_numpy(zero_copy_only=False), np.diff(edges), 0)
    totals = np.zeros((len(texts), len(net.languages)))
    # Texts are taken in groups of some megabytes, however many a batch holds.
    group = np.cumsum(size) // (4 << 20)
    for g in np.unique(group):
        rows = np.flatnonzero(group == g)
        base, last = edges[rows[0]], edges[rows[-1] + 1]
        starts = edges[rows] - base
        windows, text, length = cut_windows(data[base:last], starts, starts + size[rows])
        if len(windows):
            weighted = net.probabilities(windows) * length[:, None]
            np.add.at(totals, rows[text], weighted)
    totals /= np.maximum(totals.sum(axis=1, keepdims=True), 1e-12)
    best = totals.argmax(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array([net.languages[i] for i in best], pa.string()),
         pa.array(totals[np.arange(len(best)), best], pa.float64())], names=["lang", "score"])


def identify(spark: SparkSession, docs: DataFrame, net: ByteNetwork | None,
             text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language from 0 to 1.

    Texts that are null or have no letter get ``und`` and score 0, as does every
    text where no network could be trained.  Columns of these names in ``docs``
    are replaced.
    """
    ship_package(spark)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    found = F.lit(None).cast("struct<lang:string,score:double>")
    if net is not None:
        shared = spark.sparkContext.broadcast(net)

        def compute(texts: pa.Array) -> pa.Array:
            return _predict(texts, shared.value)

        found = F.arrow_udf(compute, "lang string, score double").asNondeterministic()(F.col(text_col))
    marked = docs.select(*kept, found.alias("__found"), F.col(text_col).rlike(r"\p{L}").alias("__letters"))
    known = F.col("__letters") & F.col("__found").isNotNull()
    return marked.select(
        *kept, F.when(known, F.col("__found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("__found.score")).otherwise(0.0).alias("score"))
