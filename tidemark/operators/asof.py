"""Backward as-of join: attach to each row the latest version in force.

A version with effective date ``e`` applies to every left row whose date ``t``
satisfies ``e <= t``, until the next version takes effect.  Rows before the
first version get no match and are dropped (inner join).  When two versions
share an effective date, the one greatest by ``tie`` wins.  A version without
an effective date never applies.

Versions are turned into ranges of days, cut to the dates that the left side
has, and joined on the day.  Ranges of one key don't overlap, so the day table
has at most one row per key and day, however many versions there are.

Moments can't be listed like days.  :func:`asof_merge` puts both sides into one
order of key and time instead, and carries the last version along it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.intervals import interval_join
from tidemark.operators.ordered import last_before


def asof_join(left: DataFrame, versions: DataFrame, on: str, effective: str,
              by: tuple[str, ...] = (), tie: tuple[str, ...] = ()) -> DataFrame:
    """Inner backward as-of join of ``left`` on ``versions``.

    ``on`` is the date column of ``left`` and ``effective`` that of
    ``versions``; both sides share the ``by`` key columns.  Output columns
    are those of ``left`` followed by those of ``versions`` other than ``by``.
    """
    carried = [c for c in versions.columns if c not in by]
    first, last = left.agg(F.min(on), F.max(on)).first()
    dated = versions.filter(F.col(effective).isNotNull())
    if tie:
        best = Window.partitionBy(*by, effective).orderBy(*[F.col(t).desc() for t in tie])
        dated = dated.withColumn("_rank", F.row_number().over(best)).filter("_rank = 1").drop("_rank")
    following = F.lead(effective).over(Window.partitionBy(*by).orderBy(effective))
    ranges = (dated.withColumn("_until", F.least(F.date_sub(following, 1), F.lit(last).cast("date")))
              .withColumn("_from", F.greatest(F.col(effective), F.lit(first).cast("date")))
              .filter(F.col("_from") <= F.col("_until")))
    joined = interval_join(left, ranges, on=on, start="_from", end="_until", carry=carried,
                           how="inner", by=tuple(by))
    return joined.select(*left.columns, *carried)


def asof_merge(left: DataFrame, versions: DataFrame, on: str, effective: str,
               by: tuple[str, ...] = (), tie: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``left`` with the latest version of its ``by`` key in force at ``on``.

    Times may be of any ordered type.  Rows without a version, or without a
    time, keep NULL in the version's columns; NULL keys match each other.  Of
    versions with one effective time the greatest by ``tie`` counts.  Output
    columns are those of ``left`` followed by those of ``versions`` other than
    ``by``.  Rows are dealt into ranges of the order, so neither one key nor a
    version table as large as ``left`` ends up in one task.
    """
    keys = [f"__key{i}" for i in range(len(by))]
    named = [F.col(c).alias(k) for c, k in zip(by, keys)]
    ranks = F.struct(F.lit(0).alias("none"), *tie)
    rows = left.select(*named, F.col(on).alias("__time"), F.lit(1).alias("__side"),
                       F.struct(*left.columns).alias("__row"))
    dated = versions.filter(F.col(effective).isNotNull()).select(
        *named, F.col(effective).alias("__time"), F.lit(0).alias("__side"), ranks.alias("__rank"),
        F.struct(*versions.columns).alias("__version"))
    both = rows.unionByName(dated, allowMissingColumns=True)
    held = F.when(F.col("__side") == 0, F.struct(*keys, "__version"))
    merged = last_before(both, [*keys, "__time", "__side", "__rank"], held, "__latest").filter("__side = 1")
    same = F.col("__latest").isNotNull()
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__latest.{k}"))
    return merged.select("__row.*", *[F.when(same, F.col(f"__latest.__version.{c}")).alias(c)
                                      for c in versions.columns if c not in by])
