"""Corpus operators on made-up texts with very many lines, matches, copies or pages."""

import os
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import digest_index, line_dedup, secret_scan, warc
from tidemark.workspace import new_workspace


def test_many_secrets_in_one_text_take_seconds(spark):
    # Made-up credentials.
    text = "token=abcdefg " * 100_000 + "secret: 'x1' api_key=Zq81 passwd=abcdef"
    start = time.monotonic()
    row = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - start < 60
    expected = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGN, text, re.A) if len(m[2]) >= 6]
    assert [tuple(s) for s in row.secrets] == expected and len(expected) == 100_001


def test_lines_shared_by_many_sites_leave_a_long_document_in_seconds(spark):
    rng = random.Random(1)
    shared = [f"made up line {i}" for i in range(5)]
    rows = [(i, f"own {i}\n" + "\n".join(shared), f"site{i}") for i in range(12)]
    rows.append((99, "\n".join(rng.choice(shared) if i % 2 else f"text {i}" for i in range(200_000)), "site0"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    start = time.monotonic()
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark, docs).collect()}
    assert time.monotonic() - start < 60
    assert found[99].text == "\n".join(f"text {i}" for i in range(0, 200_000, 2)) and found[99].n_removed == 100_000
    assert all(found[i].text == f"own {i}" for i in range(12))


def test_archives_end_at_their_size_and_all_read_back(spark):
    rng = random.Random(2)
    rows = [(i, f"http://made.up/{i}", "".join(rng.choices("abcdef <>", k=900))) for i in range(700)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    for limits in ({"archive_bytes": 60_000}, {"archive_rows": 90}):
        folder = new_workspace(spark, "archives")
        warc.write_archives(spark, pages, folder, **{"archive_rows": 400, **limits})
        files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("length", "content").collect()
        assert len(files) >= 4 and all(bytes(f.content[:4]) == b"\x5d\x2a\x4d\x18" for f in files)
        assert max(f.length for f in files) < 150_000
        read = warc.read_archives(spark, folder).collect()
        assert all(r.problem is None for r in read)
        assert sorted(bytes(r.payload).decode() for r in read) == sorted(r[2] for r in rows)


def test_copies_of_one_text_are_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.files.maxPartitionBytes": "200k",
                "spark.sql.files.openCostInBytes": "100k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        text = F.when(F.col("id") % 2 == 0, "one made up text").otherwise(F.col("id").cast("string"))
        docs = spark.range(100_000).select(F.col("id").alias("doc_id"), text.alias("text")).repartition(16)
        name = "spread_" + os.path.basename(new_workspace(spark, "index")).replace("-", "_")
        index = digest_index.DigestIndex(spark, new_workspace(spark, "index"), name, buckets=8)
        found = digest_index.deduplicate(spark, docs, index).withColumn("task", F.spark_partition_id())
        sizes = Counter(row.task for row in found.select("doc_id", "task").collect()).values()
        assert sum(sizes) == 100_000 and max(sizes) < 40_000
        index.close()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_mixing_stage_takes_any_extra_column(spark):
    from support import data_dir
    docs = spark.createDataFrame([(i, "some made up words", f"s{i % 2}", 1, 2) for i in range(20)],
                                 "doc_id long, text string, source string, id int, copies int")
    mixed = corpus_pipeline.mixed_sources(spark, docs, data_dir("sf0.001"))
    assert mixed.columns == docs.columns and mixed.count() > 0
    for name, stage in corpus_pipeline.STAGES:
        empty = docs.withColumn("lang", F.lit("en")).limit(0)
        assert stage(spark, empty, data_dir("sf0.001")).count() == 0, name
