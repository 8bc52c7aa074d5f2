"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, anti-joined with the index by a sort-merge join that
needs no shuffle of the index, and what is new is appended.  A digest keeps
the document that first brought it, so later loads are measured against
everything seen before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Runs of ASCII white space count as one space.
SPACES = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Binary SHA-256 of the text with white-space runs as one space; null counts as empty."""
    even = F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")
    return F.unhex(F.sha2(F.encode(even, "UTF-8"), 256))


class DigestIndex:
    """The digests seen so far, in a folder that later sessions can open again.

    ``buckets`` is fixed when the folder is first used; size it so that a
    bucket of the expected index fits one task.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, id_type: str = "bigint",
                 buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        location = folder.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` (digest BINARY, keep_id {id_type}) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{location}'")

    def rows(self) -> DataFrame:
        """One row per digest: digest and keep_id."""
        return self.spark.table(self.name)

    def close(self) -> None:
        """Take the index out of this session's catalog; its folder stays and can be opened again."""
        self.spark.sql(f"DROP TABLE `{self.name}`")

    def append(self, digests: DataFrame) -> None:
        """Add the rows whose digest the index lacks; ``digests`` has each digest once."""
        known = self.rows().select("digest").hint("merge")
        fresh = digests.join(known, "digest", "left_anti").select("digest", "keep_id")
        (fresh.repartition(self.buckets, "digest").write.mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").format("parquet")
         .saveAsTable(self.name))


def deduplicate(spark: SparkSession, docs: DataFrame, index: DigestIndex,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``docs`` to the index and say for each row which document stays.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size (rows of
    this load with the same text), kept and text_sha256.  Of equal texts in one
    load the smallest id stays, unless an earlier load brought the text.
    Running a load again gives the same answer.  Repeated rows of the id that
    stays are all kept, since they are the same document.  Null and empty texts
    are equal.  A null id stays only where its text has no other id.
    """
    hashed = stored(spark, docs.select(F.col(id_col).alias("doc_id"),
                                       text_digest(F.col(text_col)).alias("digest")), "digests")
    groups = hashed.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                          F.count("*").alias("group_size"))
    index.append(groups)
    # Stored, it meets the rows in a join with shuffles on both sides, where Spark splits the copies of one text.
    kept = stored(spark, groups.select("digest", "group_size").join(index.rows(), "digest"), "kept-texts")
    return hashed.join(kept, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
