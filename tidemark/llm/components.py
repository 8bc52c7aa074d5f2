"""Connected components of a link table, in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on the smallest node of its neighbourhood."""
    both = pairs.select("high", "low").union(pairs.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("m"))
    smallest = smallest.select("node", F.least("node", "m").alias("root"))
    return (both.filter("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low")))


def _lower_to_smallest(pairs: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("root"))
    moved = pairs.join(smallest, "high").filter("low > root").select(
        F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest.select("high", F.col("root").alias("low")))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it can reach.

    ``links`` has two non-null columns of one orderable type, in any direction
    and with repeats.  Returns node and root for every node that has a link to
    another one.  Each round replaces the links by links to smaller nodes until
    every component is a star, and writes them to the shared folder; only their
    number and a checksum reach the Spark driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = stored(spark, links.filter(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        seen = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state or not seen[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                pairs.select("low", "low").distinct())
        state = seen
        pairs = stored(spark, _lower_to_smallest(_to_smallest(pairs)).distinct(), "links")
