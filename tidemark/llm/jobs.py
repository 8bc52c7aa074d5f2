"""Corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (centroids, decontamination, digest_index, language_id, line_dedup, mixing,
                          page_text, periodic_runs, secret_scan, sharding, simhash, token_files, warc)
from tidemark.sources.tables import read_table
from tidemark.workspace import new_workspace

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
LABELS = "labels"
PAGES = "pages"
EMBEDDINGS = "embeddings"

#: Digests in one bucket of an index, some 100 MB.
ROWS_PER_BUCKET = 2_000_000
#: One document in this many is held out of training, by a checksum of its id.
FOLDS = 5


def held_out() -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network trained on the labelled ones."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    net = language_id.fit(spark, docs.filter(~held_out()))
    found = language_id.identify(spark, docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by fingerprints of three-word shingles, three bits apart at most."""
    return simhash.near_duplicates(spark, read_table(spark, data_dir, DOCUMENTS),
                                   shingle_words=3, max_bits=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word windows of the benchmark."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    found = decontamination.contamination(spark, docs, read_table(spark, data_dir, BENCHMARK),
                                          window=10)
    ids = F.encode(F.concat_ws(",", "hit_items"), "UTF-8")
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards, and its shard once a 17th is added."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(rows, "doc_id", shards=16)
    return placed.withColumn("grown_shard", sharding.jump_shard(F.col("doc_id"), 17))


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weights from 0/1 quality labels; unlabelled documents, at 1, lie between."""
    quality = F.col("quality")
    return read_table(spark, data_dir, LABELS).select(
        "doc_id", F.when(quality == 1, 2.0).when(quality == 0, 0.5).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    mixed = mixing.mix(spark, read_table(spark, data_dir, DOCUMENTS), quality_weights(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, loaded into an empty digest index."""
    folder, docs = new_workspace(spark, "digest-index"), read_table(spark, data_dir, DOCUMENTS)
    index = digest_index.DigestIndex(spark, folder, folder.rpartition("/")[2].replace("-", "_"),
                                     buckets=max(64, docs.count() // ROWS_PER_BUCKET))
    found = digest_index.deduplicate(spark, docs, index)
    index.close()
    return found


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    return line_dedup.drop_boilerplate(spark, read_table(spark, data_dir, DOCUMENTS), min_sites=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written to archives and read back, with the record that stands for each."""
    folder = new_workspace(spark, "archives")
    warc.write_archives(spark, read_table(spark, data_dir, PAGES), folder)
    records = warc.read_archives(spark, folder)
    return records.select(F.regexp_substr("record_id", F.lit(r"-?\d+")).cast("long").alias("page_id"),
                          "payload_bytes", "payload_digest", "record_type",
                          F.regexp_substr("refers_to", F.lit(r"-?\d+")).cast("long").alias("refers_to"),
                          "problem")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as written to token files and read back: where each starts, its length and checksum."""
    folder = new_workspace(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(spark, read_table(spark, data_dir, DOCUMENTS), folder, tokenizer, end_id=2)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of these and all spans."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    found = secret_scan.scan(docs)

    def number_of(kind: str) -> Column:
        own = F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))
        return F.size(own).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.BASE_KINDS))
    counts = map(number_of, secret_scan.BASE_KINDS)
    return found.select("doc_id", *counts,
                        F.sha2(secret_scan.listed(base).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """The strongest run of each document, and digests of all its runs and of what is left without them.

    The strongest run has most periods; then the earliest and shortest-period one counts.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"], F.lit("\n")))
    listed = F.replace(F.array_join(lines, ""), F.lit(",\n"), F.lit("\n"))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    start, period, length = -F.col("best.col2"), -F.col("best.col3"), F.col("best.length")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, started from the vectors with the smallest digests of their ids."""
    vectors = read_table(spark, data_dir, EMBEDDINGS).select("vec_id", "embedding")
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found = centroids.cluster_vectors(spark, vectors, start)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_text(spark, read_table(spark, data_dir, PAGES))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
