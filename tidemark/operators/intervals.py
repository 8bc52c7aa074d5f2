"""Point-in-interval join on dates, without a nested-loop join.

Spark plans ``start <= t AND t <= end`` as a nested-loop join.  Daily
intervals are instead expanded into one row per calendar day they cover
(an interval table of a daily index covers at most one row per day of its
span, a bound that does not grow with the number of points), and the
points join that day table on equality.  The day table is broadcast when
its size is checked to be small, and shuffle-joined otherwise.

Intervals between moments, or overlapping ones, go to :func:`overlap_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidemark.operators.sizing import DEFAULT_BROADCAST_ROWS, fits


def interval_days(intervals: DataFrame, start: str, end: str, day: str,
                  carry: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per day covered by each interval, both ends inclusive.

    An open (NULL) end is clamped to the latest start or end in the table, so
    no interval is expanded towards the far future.
    """
    end_col = F.col(end)
    if intervals.filter(F.col(end).isNull()).limit(1).count():
        horizon = intervals.agg(F.greatest(F.max(start), F.max(end))).first()[0]
        end_col = F.coalesce(end_col, F.lit(str(horizon)).cast("date"))
    # ``sequence`` would count backwards over an empty interval, so drop those.
    return intervals.filter(F.col(start) <= end_col).select(
        F.explode(F.sequence(F.col(start), end_col)).alias(day),
        *[F.col(c) for c in carry])


def interval_join(points: DataFrame, intervals: DataFrame, on: str, start: str, end: str,
                  carry: list[str] | tuple[str, ...], how: str = "left",
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``carry`` columns of the interval containing ``points[on]``.

    Intervals of one ``by`` key must not overlap.  With ``how='left'`` points
    outside every interval keep NULL in the carried columns.
    """
    days = interval_days(intervals, start, end, "_day", list(by) + list(carry))
    if fits(days, max_broadcast_rows):
        days = F.broadcast(days)
    cond = points[on] == days["_day"]
    for k in by:
        cond = cond & (points[k] == days[k])
    joined = points.join(days, cond, how)
    return joined.drop("_day", *[days[k] for k in by])


def _seconds(df: DataFrame, column: str) -> Column:
    """A date or time as a number of seconds that grows with it."""
    if df.schema[column].dataType == TimestampType():
        return F.unix_seconds(column)
    local = F.col(column).cast("timestamp_ntz")  # has no zone, so no hour is skipped or repeated
    return (F.unix_date(F.to_date(local)).cast("long") * 86400
            + F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local))


def overlap_join(points: DataFrame, intervals: DataFrame, on: str, start: str, end: str,
                 by: tuple[str, ...] = (), closed: bool = True) -> DataFrame:
    """Each point with every interval of its ``by`` key that contains it.

    Intervals may overlap and have any length; a NULL end is open, and unless
    ``closed`` the end itself lies outside.  Output columns are those of
    ``points`` followed by those of ``intervals`` other than ``by``.

    Intervals of similar length share buckets at least as long as they are, so
    each lies in two buckets at most.  Points look into one bucket per class of
    length, of which there are about twenty at most, and the exact limits are
    compared there.
    """
    last = points.select(_seconds(points, on).alias("t")).agg(F.max("t")).first()[0]
    low = _seconds(intervals, start)
    high = F.coalesce(_seconds(intervals, end), F.greatest(low, F.lit(last).cast("long")))
    size = F.ceil(F.log(4.0, (high - low + 1).cast("double"))).cast("int")
    bounds = intervals.select(F.struct(*intervals.columns).alias("_i"), low.alias("_low"), high.alias("_high"),
                              size.alias("_size")).filter("_low <= _high")
    width = F.expr("shiftleft(1L, 2 * _size)")
    bucketed = bounds.select(*[F.col(f"_i.{c}").alias(f"_i_{c}") for c in intervals.columns], "_size",
                             F.explode(F.sequence(F.floor(F.col("_low") / width), F.floor(F.col("_high") / width)))
                             .alias("_bucket"))
    sizes = [r[0] for r in bounds.select("_size").distinct().collect()]
    looking = points.withColumn("_t", _seconds(points, on)).withColumn(
        "_p_size", F.explode(F.lit(sizes).cast("array<int>")))
    looking = looking.withColumn("_p_bucket", F.floor(F.col("_t") / F.expr("shiftleft(1L, 2 * _p_size)")))
    at, until = F.col(on), F.col(f"_i_{end}")
    inside = (F.col(f"_i_{start}") <= at) & (until.isNull() | ((at <= until) if closed else (at < until)))
    for k in by:
        inside = inside & (F.col(k) == F.col(f"_i_{k}"))
    found = looking.join(bucketed, (F.col("_p_size") == F.col("_size")) & (F.col("_p_bucket") == F.col("_bucket")) & inside)
    return found.select(*points.columns, *[F.col(f"_i_{c}").alias(c) for c in intervals.columns if c not in by])
