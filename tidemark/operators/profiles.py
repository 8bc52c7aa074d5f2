"""Table profiles and small descriptive aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import to_cent_units


def profile_table(df: DataFrame, time: str = "trade_date", key: str = "ticker") -> DataFrame:
    """One row: rows, earliest and latest time, exact distinct keys."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.min(time).alias("earliest_date"), F.max(time).alias("latest_date"),
                  F.countDistinct(key).alias("unique_tickers"))


def profile_increment(df: DataFrame, after: str, time: str = "trade_date") -> DataFrame:
    """Date range and number of distinct days strictly after ``after``."""
    later = df.filter(F.col(time) > F.lit(after).cast("date"))
    return later.agg(F.min(time).alias("min_date"), F.max(time).alias("max_date"),
                     F.countDistinct(time).alias("trading_days"))


def cent_mean_and_stddev(value: str) -> tuple[Column, Column]:
    """Mean and sample standard deviation of a cent column, as doubles.

    Sums are exact integers of cents (squares in ``decimal(38,0)``), so the
    result does not depend on the order rows reach an aggregate buffer; the
    only roundings are the final division and square root.
    """
    return mean_and_stddev(*cent_sums(value))


def cent_sums(value: str) -> tuple[Column, Column, Column]:
    """Count, sum and sum of squares of a cent column, all exact, so partial ones can be added up."""
    c = to_cent_units(value)
    return F.count(c), F.sum(c), F.sum(c.cast("decimal(38,0)") * c.cast("decimal(38,0)"))


def mean_and_stddev(n: Column, s: Column, ss: Column) -> tuple[Column, Column]:
    """Mean and sample standard deviation from the results of :func:`cent_sums`."""
    mean = s.cast("double") / (F.lit(100.0) * n)
    num = (n.cast("decimal(38,0)") * ss - s.cast("decimal(38,0)") * s.cast("decimal(38,0)"))
    var = num.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    std = F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))) / F.lit(100.0))
    return mean, std


def duplicate_keys(df: DataFrame, keys, count_name: str = "dupes") -> DataFrame:
    """Keys that occur more than once, with their counts (NULL keys group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))
