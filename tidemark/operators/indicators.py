"""Per-series indicators over daily closes: changes, simple and Wilder
averages of gains and losses, and relative strength (RSI).

All windows use one specification, ``partitionBy(by).orderBy(time)``, so
Spark sorts each series once and evaluates the chained windows in a single
pass.  Frames count rows, not calendar days.

Wilder smoothing rounds its state to cents at every step,

    s[n] = cents((13 * s[n-1] + x[n]) / 14),

which is not associative and has no closed form, so it cannot be a window
function or a parallel scan.  It runs over the sorted rows of each partition,
in the same partitioning as the windows (no extra shuffle), and holds one
batch of rows at a time, however many series there are and however long.

Values are decimals or, as ``bigint``, whole cents; results have the type of the
input.  Cents are much faster, since Spark multiplies decimals as objects.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import (CENTS, cent_units_of, cents, from_cent_units, in_cent_units, ratio,
                                        to_cent_units)
from tidemark.runtime import ship_package


def series_window(by, order):
    return Window.partitionBy(*by).orderBy(*order)


def _whole(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.LongType)


def price_changes(bars: DataFrame, by=("ticker",), time="trade_date", value="close",
                  period: int = 14) -> DataFrame:
    """Day-over-day change split into gain and loss, with row number and frame count.

    ``delta`` is NULL on the first row of a series, where gain and loss are 0.
    ``period_check`` is the number of rows in the trailing ``period``-row frame.

    The series are dealt into as many parts as the session's shuffles have.
    Adaptive execution would merge parts by their compressed size, and a task
    would then sort many times as many rows.
    """
    parts = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w, kind = series_window(by, [time]), bars.schema[value].dataType if _whole(bars, value) else CENTS
    zero = F.lit(0).cast(kind)
    # Both in one step, so that they share a pass.
    numbered = bars.repartition(parts, *by).select("*", F.lag(value).over(w).alias("_before"),
                                                   F.row_number().over(w).cast("int").alias("_rn"))
    return (numbered.withColumn("delta", (F.col(value) - F.col("_before")).cast(kind))
            .select(*bars.columns, "delta", F.when(F.col("delta") > 0, F.col("delta")).otherwise(zero).alias("gain"),
                    F.when(F.col("delta") < 0, -F.col("delta")).otherwise(zero).alias("loss"),
                    F.col("_rn").alias("rn"), F.least("_rn", F.lit(period)).cast("int").alias("period_check")))


def moving_average(df: DataFrame, cols, by=("ticker",), order=("rn",), period: int = 14,
                   prefix: str = "sma_") -> DataFrame:
    """Trailing ``period``-row mean of each column, rounded to cents.

    Short frames at the start of a series divide by their own size.  The sum
    is taken exactly in cents and divided once in double precision:
    ``cents(sum_cents / (100 * n))``.  It is the difference of two running sums,
    so a row costs the same for any ``period``.  The columns must not hold NULLs.
    """
    w = series_window(by, list(order))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumns({"_rows": F.count(F.lit(1)).over(running),
                          **{f"_sum_{c}": F.sum(in_cent_units(df, c)).over(running) for c in cols}})
    out = out.withColumns({f"_total_{c}": F.col(f"_sum_{c}") - F.lag(f"_sum_{c}", period, 0).over(w) for c in cols})
    n = F.least("_rows", F.lit(period))
    return out.select(*df.columns, *[
        (cent_units_of if _whole(df, c) else cents)(F.col(f"_total_{c}").cast("double") / (F.lit(100.0) * n)).alias(prefix + c) for c in cols])


# ------------------------------------------------------------ Wilder smoothing

def _round_half_away(v: float) -> int:
    """Round a non-negative double to a whole number, halves away from zero, exactly."""
    f = math.floor(v)
    return f + 1 if v - f >= 0.5 else f


def wilder_step(prev_cents: int, x_cents: int, period: int = 14) -> int:
    """One Wilder step in cents: cents(((period-1) * prev + x) / period) by the cent rule.

    ``(period-1) * prev + x`` is exact in cents; it is converted to double
    (``/ 100``), divided by ``period`` and rounded back to cents.
    """
    v = (((period - 1) * prev_cents + x_cents) / 100.0) / period * 100.0
    f = math.floor(v)
    return f + 1 if v - f >= 0.5 else f


def _wilder_rows(period: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, floor = period - 1, math.floor
        g = l = None
        for batch in batches:
            wilder_gain, wilder_loss = [], []
            columns = (batch.column(c).to_numpy(zero_copy_only=False).tolist()
                       for c in ("rn", "gain_c", "loss_c", "sma_gain_c", "sma_loss_c"))
            for rn, gain, loss, simple_gain, simple_loss in zip(*columns):
                if rn > period:
                    # wilder_step, written out: a call per row would take most of the time.
                    v = ((k * g + gain) / 100.0) / period * 100.0
                    f = floor(v)
                    g = f + 1 if v - f >= 0.5 else f
                    v = ((k * l + loss) / 100.0) / period * 100.0
                    f = floor(v)
                    l = f + 1 if v - f >= 0.5 else f
                elif rn == period:
                    g, l = simple_gain, simple_loss
                else:
                    g = l = None
                wilder_gain.append(g)
                wilder_loss.append(l)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(wilder_gain, pa.int64()), pa.array(wilder_loss, pa.int64())],
                names=[*batch.schema.names, "wilder_gain_c", "wilder_loss_c"])
    return run


def wilder_smooth(sma: DataFrame, by: str = "ticker", period: int = 14,
                  keep: tuple[str, ...] = ("trade_date", "period_check"), order: str = "rn") -> DataFrame:
    """Wilder averages of gain and loss per series, NULL before row ``period``.

    Input: an SMA table (``rn``, ``gain``, ``loss``, ``sma_gain``, ``sma_loss``
    per series, with row numbers from 1 on without gaps).  The seed at row
    ``period`` is the simple average there; later rows apply :func:`wilder_step`.
    Cent values cross into Python as exact integers.  Output: ``by``, ``rn``, the
    ``keep`` columns, ``gain``, ``loss``, ``sma_gain``, ``sma_loss``,
    ``wilder_gain``, ``wilder_loss``.

    ``order`` is a column that sorts a series as ``rn`` does.  With the one that
    the series windows used, their partitioning and sorting serve here too.
    """
    cent_cols = ["gain", "loss", "sma_gain", "sma_loss"]
    result = F.col if _whole(sma, "gain") else from_cent_units
    decimals = [c for c in keep if isinstance(sma.schema[c].dataType, T.DecimalType)]
    slim = sma.repartition(by).sortWithinPartitions(by, order).select(
        by, "rn", *[to_cent_units(c).alias(c) if c in decimals else F.col(c) for c in keep],
        *[in_cent_units(sma, c).alias(c + "_c") for c in cent_cols])
    schema = T.StructType([*slim.schema, T.StructField("wilder_gain_c", T.LongType()),
                           T.StructField("wilder_loss_c", T.LongType())])
    ship_package(sma.sparkSession)
    return slim.mapInArrow(_wilder_rows(period), schema).select(
        by, "rn", *[from_cent_units(c).alias(c) if c in decimals else F.col(c) for c in keep],
        *[result(c + "_c").alias(c) for c in (*cent_cols, "wilder_gain", "wilder_loss")])


# ------------------------------------------------------------------ RSI values

def sma_rsi_columns(gain: str = "sma_gain", loss: str = "sma_loss"):
    """(rs, rsi) from simple averages: NULL when the loss average is 0."""
    return rsi_columns(ratio(gain, loss))


def rsi_columns(rs: Column):
    """(rs, rsi) in cents of a relative strength; NULL where that is NULL."""
    return cents(rs), cents(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs))


def rsi_rows(smoothed: DataFrame, period: int = 14, extra: tuple[str, ...] = ()) -> DataFrame:
    """The RSI fact rows: four indicators, NULL while the frame is still filling.

    From simple averages, both are NULL when the loss average is 0.  From Wilder
    averages they are 100 with only gains, 0 with only losses and NULL with neither.
    ``extra`` columns of the input are passed through after the indicators.
    """
    # In steps, so that each number is computed once per row and not in every branch that reads it.
    averages = ("sma_gain", "sma_loss", "wilder_gain", "wilder_loss")
    rows = smoothed.select("trade_date", "ticker", "period_check", *extra,
                           *[(F.col(c) / F.lit(100.0) if _whole(smoothed, c) else F.col(c).cast("double")).alias(f"_{c}")
                             for c in averages])
    rows = rows.withColumns({"_simple": ratio("_sma_gain", "_sma_loss"), "_wilder": ratio("_wilder_gain", "_wilder_loss")})
    ready = F.col("period_check") >= period
    g, l = F.col("_wilder_gain"), F.col("_wilder_loss")
    only_gains, only_losses = (l == 0) & (g > 0), (l > 0) & (g == 0)

    def wilder(value):
        return (F.when(ready & only_gains, F.lit(100).cast(CENTS)).when(ready & only_losses, F.lit(0).cast(CENTS))
                .when(ready, value))

    s_rs, s_rsi = rsi_columns(F.col("_simple"))
    w_rs, w_rsi = rsi_columns(F.col("_wilder"))
    return rows.select(
        "trade_date", "ticker",
        F.when(ready, s_rs).alias("sma_rs"), F.when(ready, s_rsi).alias("sma_rsi"),
        wilder(w_rs).alias("wilder_rs"), wilder(w_rsi).alias("wilder_rsi"), *extra)


def label_signal(rsi: str = "sma_rsi", low: float = 30, high: float = 70):
    """'Overbought' above ``high``, 'Oversold' below ``low``, else (and for NULL) 'Neutral'."""
    v = F.col(rsi)
    return (F.when(v > high, F.lit("Overbought"))
            .when(v < low, F.lit("Oversold")).otherwise(F.lit("Neutral")))
