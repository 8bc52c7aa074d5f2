"""Gaps and islands: collapse an ordered label series into runs.

A run starts on the first row, on every change of label and on the row
after a NULL label.  The running sum of those starts numbers the runs
1, 2, 3 and so on in time order; a run is then summarised by its row count
and its first and last time.  Only listed rows count: a missing day
neither breaks nor extends a run.

Without ``by`` keys the series is one ordered sequence and the window runs
in a single task.  That suits a daily index (one row per business day, a
few thousand rows per decade); many series should pass ``by`` so each is
numbered in its own partition.  One very long series, such as a reading every
second, goes to :func:`long_run_ids`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import in_ranges


def flag_changes(df: DataFrame, label: str, order: str, by: tuple[str, ...] = (),
                 out: str = "_is_start") -> DataFrame:
    """1 where ``label`` differs from the previous row's or that one is NULL."""
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(label).over(w)
    return df.withColumn(out, F.when(prev.isNull() | (prev != F.col(label)), 1).otherwise(0))


def run_ids(df: DataFrame, label: str, order: str, by: tuple[str, ...] = (),
            out: str = "run_id") -> DataFrame:
    """Number runs of equal ``label`` in ``order`` (per ``by``), starting at 1."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flagged = flag_changes(df, label, order, by)
    return flagged.withColumn(out, F.sum("_is_start").over(w).cast("int")).drop("_is_start")


def long_run_ids(df: DataFrame, label: str, order: str, out: str = "run_id") -> DataFrame:
    """The result of :func:`run_ids` on one series that is too long for a single task.

    Runs are numbered inside ranges of time.  Then one row per range, with its
    first and last label and its number of runs, tells where a run goes on into
    the next range and how many runs came before.  Times must be unique.
    """
    ranged = in_ranges(df, [order], "_part")
    local = run_ids(ranged, label, order, by=("_part",), out="_local")
    edges = local.groupBy("_part").agg(F.max("_local").alias("_runs"), F.min_by(F.struct(label), order).alias("_first"),
                                       F.max_by(F.struct(label), order).alias("_last"))
    in_order = Window.orderBy("_part")  # one row per range, however long the series is
    before = F.lag("_last").over(in_order)
    # A first row with the label of the row before it starts no run of its own.
    joined = edges.withColumn("_goes_on", F.coalesce(before[label] == F.col("_first")[label], F.lit(False)).cast("int"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = joined.select("_part", (F.coalesce(F.sum(F.col("_runs") - F.col("_goes_on")).over(earlier), F.lit(0))
                                      - F.col("_goes_on")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_local") + F.col("_offset")).cast("long").alias(out)))


def summarize_runs(df: DataFrame, run_id: str, label: str, order: str,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """One row per run: label, id, row count, first and last time (NULL labels dropped)."""
    return (df.filter(F.col(label).isNotNull())
            .groupBy(*by, run_id, label)
            .agg(F.count(F.lit(1)).cast("int").alias("rows"),
                 F.min(order).alias("start"), F.max(order).alias("end")))
