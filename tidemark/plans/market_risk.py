"""Studies of bars by market regime: what was known at the time, falls in stress, and fitted signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.intervals import interval_join
from tidemark.plans import regimes, rsi, settings
from tidemark.plans.regimes import load_inputs

STRESS = ("elevated", "crisis")


def drawdowns(bars: DataFrame, groups: list[str]) -> DataFrame:
    """The deepest fall of ``close`` from an earlier to a later row of each group.

    ``max_drawdown`` is 0 and ``trough_date`` null where the close never falls; of
    equally deep falls, the one that ends first counts.
    """
    so_far = Window.partitionBy(*groups).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    fall = F.col("close").cast("double") / F.max("close").over(so_far).cast("double") - 1
    deepest = F.min(F.struct("fall", "trade_date"))
    return (bars.withColumn("fall", fall).groupBy(*groups)
            .agg(F.count("*").alias("bars"), deepest.alias("d"))
            .select(*groups, "bars", F.col("d.fall").alias("max_drawdown"),
                    F.when(F.col("d.fall") < 0, F.col("d.trade_date")).alias("trough_date")))


def stress_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest fall of each ticker inside each elevated or crisis period."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    stress = regimes.periods_of(index_raw, thresholds).filter(F.col("regime").isin(*STRESS))
    bars = regimes.latest_of(raw, settings.CLEAN_AS_OF).select("trade_date", "ticker", "close")
    inside = interval_join(bars, stress, on="trade_date", start="start_date", end="end_date",
                           carry=["regime_period_id", "regime"], how="inner")
    return drawdowns(inside, ["regime_period_id", "regime", "ticker"])


def calibrated_bounds(readings: DataFrame, group: str, value: str, low: float = 30, high: float = 70) -> DataFrame:
    """Bounds per group beyond which no larger share of its values lies than beyond ``low`` and ``high`` overall.

    Works on the counts of distinct values, so a group of any size is a short list.
    """
    counts = readings.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n")).checkpoint(eager=True)
    total, below, above = counts.agg(F.sum("n"), F.sum(F.when(F.col(value) < low, F.col("n")).otherwise(0)),
                                     F.sum(F.when(F.col(value) > high, F.col("n")).otherwise(0))).first()
    ordered = Window.partitionBy(group).orderBy(value)
    size = F.sum("n").over(Window.partitionBy(group))
    under = F.sum("n").over(ordered) - F.col("n")
    over = size - F.sum("n").over(ordered)

    def within(tail: Column, share: int | None) -> Column:
        # Shares are compared as products of whole numbers, which are exact.
        return tail.cast("decimal(38,0)") * F.lit(total or 0) <= size.cast("decimal(38,0)") * F.lit(share or 0)

    marked = counts.select(group, value, within(under, below).alias("low_ok"), within(over, above).alias("high_ok"))
    return marked.groupBy(group).agg(F.max(F.when(F.col("low_ok"), F.col(value))).alias("low_bound"),
                                     F.min(F.when(F.col("high_ok"), F.col(value))).alias("high_bound"))


def calibrated_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI signals with overbought and oversold bounds of their own in each regime."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    facts = rsi.rsi_of(regimes.latest_closes_of(raw, settings.CLEAN_AS_OF)).select("trade_date", "ticker", "sma_rsi")
    # The regime follows from the date alone, so the readings need no join with the bars.
    readings = interval_join(facts, regimes.periods_of(index_raw, thresholds), on="trade_date", start="start_date",
                             end="end_date", carry=["regime"], how="left").checkpoint(eager=True)
    bounds = calibrated_bounds(readings, "regime", "sma_rsi").withColumnRenamed("regime", "_regime")
    signal = (F.when(F.col("sma_rsi") > F.col("high_bound"), "Overbought")
              .when(F.col("sma_rsi") < F.col("low_bound"), "Oversold").otherwise("Neutral"))
    return readings.join(F.broadcast(bounds), F.col("regime").eqNullSafe(F.col("_regime")), "left").select(
        "trade_date", "ticker", "regime", "sma_rsi", "low_bound", "high_bound", signal.alias("signal"))
