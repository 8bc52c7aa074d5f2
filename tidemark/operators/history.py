"""Slowly changing dimension, type 2: versioned history of keyed rows.

Each version carries the source columns plus ``valid_from`` and
``valid_to``; the open (current) version has ``valid_to`` NULL.  Two change
rules are supported:

* ``timestamp``: a source row with a newer update time than the key's open
  version closes it at that time and opens a new one, even if the values
  are equal;
* ``check``: a new version opens only when one of ``check_cols`` differs
  (NULL-safe) from the open version, at the time of the run.

:func:`scd2_merge` applies one run to an existing history.
:func:`replay_history` builds, in one pass, the history that running
:func:`scd2_merge` once per distinct update time in increasing order would
produce; it partitions by key, so it replaces a loop on the Spark driver over load
runs with a window over each key's loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _differs(cols, left: str, right: str) -> Column:
    out = None
    for c in cols:
        d = ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        out = d if out is None else out | d
    return out


def replay_history(loads: DataFrame, keys, updated_at: str = "loaded_at",
                   check_cols=None) -> DataFrame:
    """History after one run per distinct update time, in order.

    ``loads`` holds at most one source row per key and update time: the row
    that the key's source shows once that load has run.  Load times at which
    a key is absent from the source must be left out of ``loads``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(updated_at)
    rows = loads
    if check_cols:
        prev = [F.lag(c).over(w) for c in check_cols]
        changed = None
        for c, p in zip(check_cols, prev):
            d = ~F.col(c).eqNullSafe(p)
            changed = d if changed is None else changed | d
        first = F.row_number().over(w) == 1
        rows = rows.withColumn("_opens", first | changed).filter("_opens").drop("_opens")
    return (rows.withColumn("valid_from", F.col(updated_at))
            .withColumn("valid_to", F.lead(updated_at).over(w)))


def scd2_merge(history: DataFrame, source: DataFrame, keys, updated_at: str = "loaded_at",
               check_cols=None, run_time: Column | None = None) -> DataFrame:
    """Apply one snapshot run of ``source`` (one row per key) to ``history``.

    Keys absent from the source and rows that are not newer (timestamp rule)
    or not different (check rule) change nothing.  With the check rule the
    new version opens at ``run_time`` (default: the row's update time).
    """
    keys = list(keys)
    cols = [c for c in source.columns]
    start = run_time if run_time is not None else F.col(f"s.{updated_at}")
    open_v = history.filter(F.col("valid_to").isNull())
    closed_v = history.filter(F.col("valid_to").isNotNull())
    j = open_v.alias("h").join(source.alias("s"), keys, "full_outer")
    has_h = F.col(f"h.valid_from").isNotNull()
    has_s = F.col(f"s.{updated_at}").isNotNull()
    if check_cols:
        change = has_h & has_s & _differs(check_cols, "h", "s")
    else:
        change = has_h & has_s & (F.col(f"s.{updated_at}") > F.col(f"h.{updated_at}"))
    j = j.withColumn("_change", F.coalesce(change, F.lit(False)))
    kept = j.filter(has_h).select(
        *keys, *[F.col(f"h.{c}").alias(c) for c in cols if c not in keys],
        F.col("h.valid_from").alias("valid_from"),
        F.when(F.col("_change"), start).otherwise(F.col("h.valid_to")).alias("valid_to"))
    opened = j.filter((~has_h & has_s) | F.col("_change")).select(
        *keys, *[F.col(f"s.{c}").alias(c) for c in cols if c not in keys],
        F.when(has_h, start).otherwise(F.col(f"s.{updated_at}")).alias("valid_from"),
        F.lit(None).cast(history.schema["valid_to"].dataType).alias("valid_to"))
    order = history.columns
    return closed_v.select(*order).unionByName(kept.select(*order)).unionByName(opened.select(*order))


def as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The versions valid at ``moment``: at most one per key."""
    return history.filter((F.col("valid_from") <= moment) &
                          (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def overlay(history: DataFrame, other: DataFrame, keys, carry) -> DataFrame:
    """``history`` cut wherever a version of ``other`` starts, with ``other``'s ``carry`` columns.

    ``keys`` relate the histories and may be fewer than the keys of ``history``.
    The pieces of a version cover its time without gaps; before the first
    version of ``other``, the carried columns are NULL.  Both sides meet in an
    equi-join on ``keys``, whose matches are exactly the pieces.
    """
    keys, carry = list(keys), list(carry)
    known = other.select(*keys, *carry, F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    # The time before the first version is a piece of its own.
    unknown = other.groupBy(*keys).agg(F.min("valid_from").alias("_to"))
    timeline = known.unionByName(unknown, allowMissingColumns=True)
    timeline = timeline.withColumnsRenamed({k: f"_{k}" for k in keys})
    meets = ((F.col("_to").isNull() | (F.col("_to") > F.col("valid_from")))
             & (F.col("_from").isNull() | F.col("valid_to").isNull() | (F.col("_from") < F.col("valid_to"))))
    for k in keys:
        meets = meets & (F.col(k) == F.col(f"_{k}"))
    pieces = history.join(timeline, meets, "left")
    return (pieces.withColumn("valid_from", F.greatest("valid_from", "_from"))
            .withColumn("valid_to", F.least("valid_to", "_to")).select(*history.columns, *carry))
