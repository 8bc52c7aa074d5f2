"""From raw documents to sharded training data, stage by stage.

Each stage takes all documents that the one before it kept, and its result is
written before the next one starts, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, mixing, sharding, simhash
from tidemark.llm.jobs import BENCHMARK, DOCUMENTS, quality_weights
from tidemark.llm.sharding import row_hash
from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told.

    Without any labelled text to learn from, these are all documents with a letter.
    """
    net = language_id.fit(spark, docs)
    if net is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(spark, docs, net)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Rows are known by id and text, so different texts under one id are judged
    apart.  Of rows that repeat both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("__key", key)
    groups = simhash.near_duplicates(spark, rows, shingle_words=3, max_bits=3, id_col="__key")
    groups = stored(spark, groups.groupBy(F.col("doc_id").alias("__key"), "component_id").count(), "groups")
    first = F.col("__key").eqNullSafe(F.col("component_id"))
    repeated = groups.filter(first & (F.col("count") > 1)).select("__key")
    alone = rows.join(groups.filter(~first | (F.col("count") > 1)).select("__key"), "__key", "left_anti")
    one_row = F.min_by(F.struct(*docs.columns), row_hash(docs)).alias("row")
    merged = rows.join(repeated, "__key", "left_semi").groupBy("__key").agg(one_row)
    return alone.select(docs.columns).union(merged.select("row.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that repeat no passage of the benchmark."""
    benchmark = read_table(spark, data_dir, BENCHMARK)
    found = decontamination.contamination(spark, docs, benchmark, window=10)
    return found.filter(~F.col("contaminated")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights.

    Different documents under one id are all taken as often as the one taken most.
    """
    mixed = mixing.mix(spark, docs, quality_weights(spark, data_dir))
    copies = (mixed.filter("copies > 0").groupBy(F.col("doc_id").alias("__id"))
              .agg(F.max("copies").alias("__copies")))
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__id")))
    return repeated.select(*docs.columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy")).drop("__copy")


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard and its slot there."""
    return sharding.assign_shards(docs, "doc_id", shards=16)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
