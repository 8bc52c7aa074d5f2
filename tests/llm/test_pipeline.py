"""The corpus pipeline on given tables: each stage keeps what it should."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import decontamination
from support import data_dir


def test_stages_take_effect_on_all_rows(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
        docs, kept = documents, {}
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, stage(spark, docs, folder).cache()
            if name != "sharding":
                assert docs.columns == documents.columns
            assert docs.select(documents.columns).exceptAll(before).select("doc_id").distinct().count() <= before.count()
            kept[name] = docs
        assert kept["language"].count() == documents.filter(F.col("text").rlike(r"\p{L}")).count()
        texts = kept["near duplicates"].select("text")
        assert texts.count() == texts.distinct().count()
        found = decontamination.contamination(spark, kept["decontamination"], benchmark)
        assert found.filter("contaminated").count() == 0
        assert kept["sharding"].count() == kept["mixing"].count() > 0
        assert kept["mixing"].groupBy("doc_id").count().filter("count > 3").count() == 0


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 %", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [(1, "some words", None)]


def test_near_duplicates_with_repeated_ids(spark):
    # Made-up texts: ids 5 and null come with two texts each, and one row is there three times.
    one, two, three = ("made up text number " + " ".join(w * n for n in range(1, 40)) for w in ("ab", "cde", "f"))
    rows = [(1, one, "s"), (5, one, "s"), (5, two, "s"), (7, two, "s"), (9, three, "s"), (9, three, "s"),
            (9, three, "s"), (None, one, "s"), (None, "no copy of this one", None), (None, "no copy of this one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, one, "s"), (5, two, "s"), (9, three, "s"), (None, "no copy of this one", None)], key=str)
