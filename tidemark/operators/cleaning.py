"""Typing, cleaning and de-duplication of raw daily bars.

Raw bars arrive as doubles, possibly many times per (trade_date, ticker):
exact copies from one load, reloads with revised values and late first
deliveries.  The functions here turn them into cent-typed rows, keep only
plausible ones, say why the others were dropped, and pick one bar per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import as_date, ts_ntz
from tidemark.functions.numeric import cents

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = PRICE_COLUMNS + ("volume",)
BAR_COLUMNS = ("trade_date", "ticker") + VALUE_COLUMNS + ("loaded_at",)

# Order in which a newer delivery of the same bar wins after loaded_at.
DELIVERY_TIE_ORDER = ("close", "volume", "open", "high", "low")


def conform_bars(raw: DataFrame) -> DataFrame:
    """Type raw bars as cents: prices and volume become ``decimal(18,2)``.

    One row per input row; keys, ticker text and load time are untouched.

    The cent values are produced by a one-element ``inline`` generator, so
    each is computed once per row.  A plain projection would be inlined by
    the optimizer into every cleaning rule that reads it (about fifteen
    roundings per row instead of five).  Keys and load time stay outside the
    generator, so filters on them still reach the Parquet scan.
    """
    once = F.inline(F.array(F.struct(*[cents(c).alias(c) for c in VALUE_COLUMNS])))
    return raw.select("trade_date", "ticker", "loaded_at", once).select(*BAR_COLUMNS)


def bar_rules(as_of: str | _dt.datetime) -> list[tuple[str, Column]]:
    """The cleaning rules in the order they are reported, as (reason, must_hold).

    A rule that evaluates to NULL does not hold, so a NULL in any tested
    column rejects the row.  The ticker is deliberately not tested.
    """
    o, h, l, c, v = (F.col(x) for x in VALUE_COLUMNS)
    day = as_date(as_of)
    return [
        ("null_close", c.isNotNull()),
        ("nonpositive_price", (o > 0) & (h > 0) & (l > 0) & (c > 0)),
        ("bad_volume", v >= 0),
        ("close_out_of_range", (l <= c) & (c <= h)),
        ("open_out_of_range", (l <= o) & (o <= h)),
        ("future_trade_date", F.col("trade_date") <= F.lit(str(day)).cast("date")),
        ("future_load", F.col("loaded_at") <= ts_ntz(as_of)),
    ]


def _holds(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def clean_bars(bars: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Keep the cent-typed bars that pass every rule; repeats stay.

    The rules are applied as one plain conjunction (a NULL drops the row),
    so the date and load-time bounds reach the Parquet scan as pushed filters.
    """
    keep = None
    for _, rule in bar_rules(as_of):
        keep = rule if keep is None else keep & rule
    return bars.filter(keep)


def rejected_bars(bars: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """The bars :func:`clean_bars` drops, each with the first rule it breaks."""
    reason = None
    for name, rule in reversed(bar_rules(as_of)):
        reason = (F.when(~_holds(rule), F.lit(name)) if reason is None
                  else F.when(~_holds(rule), F.lit(name)).otherwise(reason))
    return (bars.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()))


def newest_per_key(df: DataFrame, keys: tuple[str, ...] | list[str],
                   order: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared left to right, NULL lowest).

    Written as ``max(struct(...))`` in a hash aggregate, so repeats of a key
    are collapsed map-side before the shuffle.  That keeps a hot key (a
    vendor re-sending the same bars many times) from landing whole in one
    task.  Rows equal in ``order`` and every other column are identical.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_best")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns
                               if c not in keys]).select(*df.columns)


def latest_bars(clean: DataFrame) -> DataFrame:
    """One clean bar per (trade_date, ticker): the newest delivery.

    Ties on load time go to the greater close, then volume, open, high and
    low.  Tickers compare exactly; rows without a ticker are left out.
    """
    return newest_per_key(clean.filter(F.col("ticker").isNotNull()),
                          ("trade_date", "ticker"),
                          ("loaded_at",) + DELIVERY_TIE_ORDER)


def frequent_values(df: DataFrame, column: str, more_than: int) -> list:
    """The values of ``column`` in more than so many rows; there are at most rows / ``more_than`` of them."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.filter((F.col("n") > more_than) & F.col(column).isNotNull()).select(column).collect()]


def latest_closes(clean: DataFrame, often: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Date, ticker, close and load time of the :func:`latest_bars`, for series of closes.

    Of deliveries loaded at the same time the greatest close wins whatever the
    other values are, so those need not be shuffled along.

    All deliveries are shuffled once, by ticker, and the newest of a day is the
    last one in the order that the series needs anyway.  Tickers that are sent
    so ``often`` that they would burden one task are collapsed before.
    """
    order = ("loaded_at",) + DELIVERY_TIE_ORDER[:1]
    closes = clean.filter(F.col("ticker").isNotNull()).select("trade_date", "ticker", "close", "loaded_at")
    if often:
        resent = F.col("ticker").isin(*often)
        closes = closes.filter(~resent).unionByName(newest_per_key(closes.filter(resent), ("trade_date", "ticker"), order))
    # A given number of parts, since adaptive execution would merge them and a task would then sort many times as many rows.
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    following = F.lead("trade_date").over(Window.partitionBy("ticker").orderBy("trade_date", *order))
    return (closes.repartition(parts, "ticker").withColumn("_next", following)
            .filter(F.col("_next").isNull() | (F.col("_next") != F.col("trade_date"))).drop("_next"))
