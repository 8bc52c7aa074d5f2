"""The latest day that was already known at a moment.

Each fact is about a day and becomes known at some moment, not always in the
order of the days.  A point asks, for its own day and moment, for the latest
day up to its own whose fact was known by then.

Two limits at once can't be met by one order.  So days are grouped into blocks
of 1, 2, 4, 8 and so on.  The days up to any day are a few whole blocks, and
within a block only the moment is left to compare: an as-of join by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_merge

#: Blocks of up to 2 to this power days cover all dates from year 1 to 9999.
LEVELS = 22


def _day_number(day: str) -> Column:
    return F.datediff(F.col(day), F.lit("0001-01-01").cast("date"))


def _blocks(number: Column, wanted) -> Column:
    """Level and block of ``number`` at each level whose block number meets ``wanted``."""
    blocks = [F.struct(F.lit(k).alias("level"), F.shiftright(number, k).alias("block")) for k in range(LEVELS + 1)]
    return F.inline(F.filter(F.array(*blocks), lambda b: wanted(b["block"])))


def latest_known_day(points: DataFrame, facts: DataFrame, day: str, moment: str,
                     known_from: str) -> DataFrame:
    """The distinct (``day``, ``moment``) of ``points`` with their ``known_day``.

    ``facts`` has the same ``day`` column and may repeat days; a day is known
    from its earliest ``known_from`` on.  Pairs without a known day, or with a
    NULL, get NULL.
    """
    pairs = points.select(day, moment).distinct()
    # The days before number n + 1 are the blocks left of its odd ones.
    asked = pairs.select(day, moment, _blocks(_day_number(day) + 1, lambda b: b % 2 == 1)) \
        .withColumn("block", F.col("block") - 1)
    first = facts.groupBy(F.col(day).alias("known_day")).agg(F.min(known_from).alias("_since"))
    steps = first.select("known_day", "_since", _blocks(_day_number("known_day"), lambda b: b % 2 == 0))
    # In each block only a day later than all days known before it changes the answer.
    earlier = (Window.partitionBy("level", "block").orderBy("_since", "known_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    steps = (steps.withColumn("_best", F.max("known_day").over(earlier))
             .filter(F.col("_best").isNull() | (F.col("known_day") > F.col("_best"))).drop("_best"))
    found = asof_merge(asked, steps, on=moment, effective="_since", by=("level", "block"), tie=("known_day",))
    best = found.groupBy(day, moment).agg(F.max("known_day").alias("known_day"))
    same = F.col(f"p.{day}").eqNullSafe(F.col(f"b.{day}")) & F.col(f"p.{moment}").eqNullSafe(F.col(f"b.{moment}"))
    return pairs.alias("p").join(best.alias("b"), same, "left").select("p.*", "b.known_day")
