"""Remove boilerplate: lines that many different sites repeat.

How many sites a line occurs on is estimated by a HyperLogLog sketch per line
hash, which Spark merges like any other aggregate.  Lines whose estimate lies
too close to the threshold to be sure are counted exactly.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.runtime import ship_package

#: Sketches have 2 to this power registers.
SKETCH_BITS = 10
#: Three standard errors of such a sketch.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def site_spread(lines: DataFrame, keys: list[str], site: str, min_sites: int) -> DataFrame:
    """The keys of lines that occur on at least ``min_sites`` different sites."""
    spread = lines.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, SKETCH_BITS)).alias("sites"))
    spread = spread.filter(F.col("sites") >= min_sites * (1 - MARGIN))
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    near = lines.join(spread.filter(~sure).select(*keys), keys, "left_semi")
    exact = near.select(*keys, site).distinct().groupBy(*keys).agg(F.count("*").alias("sites"))
    return spread.filter(sure).select(*keys).union(
        exact.filter(F.col("sites") >= min_sites).select(*keys))


def _without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Texts without the lines at the given places."""
    left = []
    for text, own in zip(texts.to_pylist(), places.to_pylist()):
        removed = set(own or ())
        left.append(text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in removed))
    return pa.array(left, pa.string())


def drop_boilerplate(spark: SparkSession, docs: DataFrame, min_sites: int = 10,
                     id_col: str = "doc_id", text_col: str = "text",
                     site_col: str = "source") -> DataFrame:
    """The documents without the lines that at least ``min_sites`` sites share.

    Returns one row per row of ``docs``: doc_id, text with the other lines in
    order, n_lines and n_removed.  Lines are compared without white space at
    their ends, and blank lines always stay.  Null text stays null and has no
    lines.  Rows with a null site count as one more site.  Repeated rows are
    all returned, and an empty table gives an empty result.
    """
    ship_package(spark)
    text = F.col(text_col)
    # Rows and lines are known by 96-bit hashes.
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.concat(F.lit("="), F.col(site_col)).alias("site"),
                       F.xxhash64(id_col, text_col).alias("row1"), F.hash(id_col, text_col).alias("row2"))
    lines = (rows.select("row1", "row2", F.coalesce("site", F.lit("")).alias("site"),
                         F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
             .withColumn("line", F.regexp_replace("line", r"^\s+|\s+$", "")).filter("line != ''")
             .select("row1", "row2", "site", "place", F.xxhash64("line").alias("line1"),
                     F.hash("line").alias("line2")))
    lines = stored(spark, lines, "lines")
    # Stored, it meets the lines in a join with shuffles on both sides, where Spark splits a very common line.
    boilerplate = stored(spark, site_spread(lines, ["line1", "line2"], "site", min_sites), "boilerplate")
    removed = (lines.join(boilerplate, ["line1", "line2"], "left_semi")
               .groupBy("row1", "row2").agg(F.collect_set("place").alias("places")))
    without = F.arrow_udf(_without_lines, "string")(F.when(F.col("places").isNotNull(), F.col("text")), "places")
    return rows.join(removed, ["row1", "row2"], "left").select(
        "doc_id", F.when(F.col("places").isNull(), F.col("text")).otherwise(without).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"))
