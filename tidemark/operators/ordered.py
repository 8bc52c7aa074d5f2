"""Values carried along one global order that is spread over many tasks.

A window over a whole table, or over one huge key, runs in a single task.  Here
the rows are dealt into ranges of the order; each range is a window of its own,
and only the last value of each range is handed on to the ranges after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import shared_dir


def in_ranges(df: DataFrame, order, part: str) -> DataFrame:
    """``df`` dealt into ranges of ``order``, numbered by ``part`` in that order.

    Rows equal in ``order`` share a range.  The ranges are checkpointed, since
    their limits must not change while they are read twice.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)


def last_before(df: DataFrame, order, value: Column, name: str = "before",
                including_row: bool = False) -> DataFrame:
    """``df`` with the last non-null ``value`` among the rows before each row.

    ``order`` names the columns of the order, which should tell all rows apart
    (of equal ones, either may come first); nulls come first.  With
    ``including_row`` a row's own value counts as well.  The first rows get null.
    To keep several series apart, start ``order`` with their key, put the key
    into the value and compare it afterwards.
    """
    order, held, part = list(order), f"__{name}", f"__part_{name}"
    ranged = in_ranges(df.withColumn(held, value), order, part)
    so_far = Window.partitionBy(part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if including_row else -1)
    # One row per range, however many rows the table has.
    ends = ranged.groupBy(part).agg(
        F.max_by(held, F.when(F.col(held).isNotNull(), F.struct(*order))).alias("__end"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(part, F.last("__end", ignorenulls=True).over(earlier).alias("__carried"))
    return (ranged.withColumn(name, F.last(held, ignorenulls=True).over(so_far))
            .join(F.broadcast(carried), part)
            .withColumn(name, F.coalesce(name, "__carried")).drop(part, held, "__carried"))
