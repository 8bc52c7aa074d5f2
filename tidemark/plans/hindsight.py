"""What was known when: regimes at a bar's arrival, and every past state of the mart.

The regime mart labels a bar with today's knowledge.  A back-test that uses it
looks ahead, because index closes arrive late and are revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bitemporal import latest_known_day
from tidemark.operators.history import overlay
from tidemark.operators.intervals import interval_join
from tidemark.operators.sizing import bounded_broadcast
from tidemark.plans import regimes, settings, snapshots
from tidemark.workspace import shared_dir

KNOWN_COLUMNS = ("trade_date", "ticker", "arrived_at", "known_day", "known_regime", "final_regime")


def known_regimes_of(clean: DataFrame, regime_history: DataFrame, periods: DataFrame) -> DataFrame:
    """Each bar key with the regime known at its first arrival and its final one.

    The regime depends on day and arrival only, so it is looked up once for
    each such pair, of which there are far fewer than bars.
    """
    shared_dir(clean.sparkSession)  # so that tables can be checkpointed
    bars = (clean.filter(F.col("ticker").isNotNull()).groupBy("trade_date", "ticker")
            .agg(F.min("loaded_at").alias("arrived_at")).checkpoint(eager=True))
    history = regime_history.select("trade_date", "regime", "valid_from", "valid_to").checkpoint(eager=True)
    pairs = latest_known_day(bars, history, "trade_date", "arrived_at", "valid_from")
    versions = history.select(F.col("trade_date").alias("known_day"), F.col("regime").alias("known_regime"),
                              "valid_from", "valid_to").alias("v")
    in_force = ((F.col("p.known_day") == F.col("v.known_day")) & (F.col("valid_from") <= F.col("arrived_at"))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("arrived_at"))))
    pairs = pairs.alias("p").join(bounded_broadcast(versions), in_force, "left").select("p.*", "known_regime")
    pairs = interval_join(pairs, periods, on="trade_date", start="start_date", end="end_date", carry=["regime"])
    pairs = pairs.withColumnRenamed("regime", "final_regime").checkpoint(eager=True)
    return bars.join(bounded_broadcast(pairs), ["trade_date", "arrived_at"]).select(*KNOWN_COLUMNS)


def mart_history_of(bar_history: DataFrame, regime_history: DataFrame) -> DataFrame:
    """Every state of a bar's close together with its day's regime, and how long it held."""
    bars = bar_history.select("trade_date", "ticker", "valid_from", "valid_to", "close")
    return overlay(bars, regime_history, ["trade_date"], ["regime"])


# --------------------------------------------------------------- named jobs

def known_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar with the regime that was known when it first arrived."""
    raw, index_raw, thresholds = regimes.load_inputs(spark, data_dir)
    return known_regimes_of(regimes.clean_of(raw, settings.CLEAN_AS_OF),
                            snapshots.regime_history_of(index_raw, thresholds),
                            regimes.periods_of(index_raw, thresholds))


def mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail of the mart, from the bar history and the regime history."""
    raw, index_raw, thresholds = regimes.load_inputs(spark, data_dir)
    return mart_history_of(snapshots.bar_history_of(raw), snapshots.regime_history_of(index_raw, thresholds))
