"""Mix sources to target weights: whole epochs first, then a weighted sample.

Every source gets a share of the word budget by its weight.  A source that
would have to be repeated more often than allowed is held at that limit, and
the excess goes to the others by weight.  A source's target is met with
complete epochs of all its documents; the remainder is an Efraimidis-Spirakis
sample, in which each document draws an exponential key whose rate is its
quality weight, and the smallest keys are taken until the budget is used up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: A source's keys are summed up in parts of about this many documents.
ROWS_PER_PART = 5_000


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by rank from 1."""
    return ((rank - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column] = cyclic_weight,
                   budget_share: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """Word targets per source from (source, source_size).

    ``weight`` maps a source's rank, by code point with null last, to its
    weight.  Filling up by weight, sources reach their limit in the order of
    limit over weight, so running sums in that order tell for each one whether
    it is held at its limit.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (sizes.select("source", "source_size", F.row_number().over(order).alias("rank"))
              .withColumn("weight", weight(F.col("rank")))
              .withColumn("limit", F.col("source_size") * float(max_epochs))
              .withColumn("level", F.col("limit") / F.col("weight")))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    earlier = Window.orderBy("level", "rank").rowsBetween(Window.unboundedPreceding, -1)
    filled = (ranked.withColumn("budget", F.sum("source_size").over(everything) * budget_share)
              .withColumn("held", F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
              .withColumn("fill", (F.col("budget") - F.col("held")) / F.col("open_weight")))
    # The first source that stays below its limit fixes the common fill level.
    common = F.min(F.when(F.col("level") >= F.col("fill"), F.struct("level", "rank", "fill"))
                   ).over(everything)["fill"]
    target = F.least("limit", F.coalesce(common, F.col("level")) * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def mix(spark: SparkSession, docs: DataFrame, quality: DataFrame | None = None,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weight: Callable[[Column], Column] = cyclic_weight, budget_share: float = 1.0,
        max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs`` with doc_id, size (words), source,
    source_size, target, copies and taken (size times copies).  ``quality`` has a
    document's id and its positive weight, in this order; a document without a
    weight, or with one that isn't positive, counts as 1.
    The same input and seed give the same mix.  A null source is a source of
    its own, null and empty texts have size 0, repeated rows share a key and
    count one by one, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    weight_of = F.lit(1.0)
    if quality is not None:
        # The texts are already reduced to their sizes here, so only numbers are shuffled.
        weights = quality.toDF("doc_id", "quality").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        rows = rows.join(weights, "doc_id", "left")
        weight_of = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = stored(spark, rows.select("doc_id", "source", "size", (-F.log(uniform) / weight_of).alias("key")),
                  "mix-sizes")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("docs"))
    targets = source_targets(sources, weight, budget_share, max_epochs)
    plan = (sources.select(F.col("source").alias("s"), "docs")
            .join(targets, F.col("s").eqNullSafe(F.col("source")))
            .withColumn("epochs", F.when(F.col("source_size") > 0,
                                         F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0).cast("int"))
            .select("s", "source_size", "target", "epochs",
                    (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"),
                    F.ceil(F.col("docs") / ROWS_PER_PART).alias("parts")))
    plan = stored(spark, plan, "mix-plan")

    # 1 - exp(-key) keeps the order of the keys and spreads them over 0 to 1.
    part = F.floor((1 - F.exp(-F.col("key"))) * F.col("parts"))
    keyed = (rows.join(plan, rows["source"].eqNullSafe(plan["s"]))
             .select("doc_id", "source", "size", "key", "source_size", "target", "epochs", "rest",
                     part.alias("part")))
    sums = keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # A document is taken when its middle word lies inside the budget, which
    # ends each source as near to its target as whole documents allow.
    middle = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
    chosen = keyed.join(starts, keyed["source"].eqNullSafe(starts["s"])
                        & (keyed["part"] == starts["p"]))
    copies = F.col("epochs") + F.when(middle < F.col("rest"), 1).otherwise(0)
    return (chosen.select("doc_id", "size", "source", "source_size", "target",
                          copies.alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))
