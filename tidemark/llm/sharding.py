"""Stable shards by jump consistent hashing, with gapless slots inside each shard.

Each row draws a fixed sequence of uniform numbers from its key.  Every draw
says at which shard count the row next moves, so the shard follows from the
key and the count alone: no ring or routing table is kept, and one more shard
takes over only the rows that now belong to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

#: A row moves about ln(n) times on the way to n shards.  More than this many
#: moves has a probability below 1e-60, and would still give a valid shard.
MAX_MOVES = 128

#: Slots are numbered in this many independent parts of each shard, so that
#: no task has to order a whole shard.
PARTS_PER_SHARD = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a row with this key (null is a key too)."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def move(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        moved = F.struct(state["next"].alias("shard"),
                         F.floor((state["next"] + 1) / draw).alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(0), F.lit(min(shards, MAX_MOVES) - 1))
    return F.aggregate(steps, start, move, lambda state: state["shard"].cast("int"))


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns that Spark can hash."""
    hashable = [F.col(f"`{f.name}`") for f in df.schema
                if not isinstance(f.dataType, (MapType, VariantType))]
    return F.xxhash64(*hashable)


def assign_shards(docs: DataFrame, key: str = "doc_id", shards: int = 16) -> DataFrame:
    """``docs`` with an int ``shard`` and a long ``slot``, gapless from 0 in each shard.

    The slot order is a fixed pseudo-random order, the same on every run.
    Rows with a null key share one shard.  Repeated rows share a shard and get
    a slot each.  Columns of these names in ``docs`` are replaced, and an empty
    table stays empty.
    """
    docs = docs.drop("shard", "slot")
    marked = docs.select("*", jump_shard(F.col(key), shards).alias("shard"),
                         row_hash(docs).alias("__order"))
    marked = marked.withColumn("__part", F.pmod("__order", F.lit(PARTS_PER_SHARD)))
    sizes = marked.groupBy("shard", "__part").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    starts = sizes.select("shard", "__part",
                          (F.sum("__rows").over(before) - F.col("__rows")).alias("__start"))
    inside = Window.partitionBy("shard", "__part").orderBy("__order", key)
    slot = F.col("__start") + F.row_number().over(inside) - 1
    return (marked.join(starts, ["shard", "__part"])
            .select(*[f"`{c}`" for c in docs.columns], "shard", slot.alias("slot")))
