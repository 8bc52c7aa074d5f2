"""Reports over regimes, periods, bars and RSI.

Where a report needs the regime of each bar together with its RSI, both
come from the same de-duplicated bars, so the jobs tag the RSI rows with the
broadcast day-to-regime table instead of joining two bar-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.regimes import STRESS_REGIMES
from tidemark.operators import indicators as ind
from tidemark.operators.intervals import interval_join
from tidemark.operators.profiles import cent_mean_and_stddev, profile_table
from tidemark.plans import regimes, rsi
from tidemark.plans import settings
from tidemark.plans.regimes import latest_closes_of, latest_of, load_inputs, mart_of, periods_of
from tidemark.sources import tables
from tidemark.workspace import new_workspace

PREVIEW_ORDER = ("trade_date", "ticker", "loaded_at", "open", "high", "low", "close", "volume")


def performance_by_regime_of(mart: DataFrame) -> DataFrame:
    mean, std = cent_mean_and_stddev("close")
    return (mart.groupBy("regime", "ticker")
            .agg(mean.alias("avg_price"), std.alias("price_volatility"),
                 F.count(F.lit(1)).alias("trading_days")))


# --------------------------------------------------------------- named jobs

def performance_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regime and ticker: mean close, its sample deviation and trading days."""
    return performance_by_regime_of(mart_of(*load_inputs(spark, data_dir), as_of=settings.CLEAN_AS_OF))


def recent_stress_periods(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` latest elevated or crisis periods."""
    periods = regimes.regime_periods(spark, data_dir)
    return (periods.filter(F.col("regime").isin(*STRESS_REGIMES))
            .orderBy(F.col("start_date").desc()).limit(k)
            .select("regime_period_id", "regime", "start_date", "end_date", "days_in_regime"))


def regime_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regime: number of periods and their length in listed trading days."""
    periods = regimes.regime_periods(spark, data_dir)
    return (periods.groupBy("regime")
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.sum("days_in_regime").cast("bigint").alias("total_days"),
                 F.min("days_in_regime").alias("min_days"),
                 F.max("days_in_regime").alias("max_days"))
            .withColumn("avg_days", F.col("total_days").cast("double") / F.col("periods")))


def regime_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a period of one regime is directly followed by one of another."""
    periods = regimes.regime_periods(spark, data_dir).select("regime_period_id", "regime")
    nxt = periods.select((F.col("regime_period_id") - 1).alias("regime_period_id"),
                         F.col("regime").alias("to_regime"))
    pairs = periods.join(nxt, "regime_period_id", "inner")
    return (pairs.groupBy(F.col("regime").alias("from_regime"), "to_regime")
            .agg(F.count(F.lit(1)).alias("transitions")))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regime period and ticker: first and last close and the simple return."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    bars = interval_join(latest_of(raw, settings.CLEAN_AS_OF).select("trade_date", "ticker", "close"),
                         periods_of(index_raw, thresholds), on="trade_date",
                         start="start_date", end="end_date",
                         carry=["regime_period_id", "regime"], how="inner")
    agg = bars.groupBy("regime_period_id", "regime", "ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min(F.struct("trade_date", "close")).alias("_first"),
        F.max(F.struct("trade_date", "close")).alias("_last"))
    return agg.select(
        "regime_period_id", "regime", "ticker", "bars",
        F.col("_first.close").alias("first_close"), F.col("_last.close").alias("last_close"),
        (F.col("_last.close").cast("double") / F.col("_first.close").cast("double") - 1)
        .alias("period_return"))


def mart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last date and distinct tickers of the regime mart."""
    return profile_table(mart_of(*load_inputs(spark, data_dir), as_of=settings.CLEAN_AS_OF))


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw ticker value: deliveries, distinct days, date range and last load."""
    raw = tables.stock_bars(spark, data_dir)
    return raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("trade_date").alias("trading_days"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"))


def approx_bar_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and date range, approximate distinct tickers and bar keys (HyperLogLog++)."""
    raw = tables.stock_bars(spark, data_dir)
    has_ticker = F.col("ticker").isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("ticker", rsd).alias("approx_tickers"),
        F.approx_count_distinct(F.when(has_ticker, F.struct("trade_date", "ticker")), rsd)
        .alias("approx_keys"),
        F.min("trade_date").alias("earliest_date"), F.max("trade_date").alias("latest_date"))


def preview_bars(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw bars in a fixed order (NULL first in every column)."""
    raw = tables.stock_bars(spark, data_dir)
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n) \
        .select("trade_date", "ticker", "open", "high", "low", "close", "volume", "loaded_at")


def stress_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI signals of bars on elevated and crisis days.

    The rows are not globally sorted here: a range-partitioned sort samples
    its input first, which would run the whole RSI pipeline twice.  Apply
    :func:`newest_first` where the report is displayed.
    """
    tagged = _tagged_signals(spark, data_dir)
    return (tagged.filter(F.col("regime").isin(*STRESS_REGIMES))
            .select("trade_date", "ticker", "close", "regime", "sma_rsi", "wilder_rsi", "signal"))


def newest_first(report: DataFrame) -> DataFrame:
    """Presentation order of the signal reports: newest day first, then ticker."""
    return report.orderBy(F.col("trade_date").desc(), "ticker")


def stress_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signals on elevated and crisis days as a table for reading, newest day first.

    The signals are stored before they are sorted, so that sampling them for
    the sort doesn't compute every RSI twice.
    """
    path = new_workspace(spark, "stress_signals")
    signals = stress_signals(spark, data_dir)
    signals.write.parquet(path)
    return newest_first(spark.read.schema(signals.schema).parquet(path))


def signal_counts_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bars carry each RSI signal in each regime (NULL regime included).

    Signals follow from the simple RSI alone, so nothing is Wilder-smoothed here.
    """
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    averages = rsi.averages_in_cents(latest_closes_of(raw, settings.CLEAN_AS_OF))
    ready = F.col("period_check") >= settings.RSI_PERIOD
    simple = averages.select("trade_date", F.when(ready, ind.sma_rsi_columns()[1]).alias("sma_rsi"))
    tagged = _with_regime(simple, periods_of(index_raw, thresholds))
    return (tagged.groupBy("regime", ind.label_signal().alias("signal"))
            .agg(F.count(F.lit(1)).alias("bars")))


def _with_regime(rows: DataFrame, periods: DataFrame) -> DataFrame:
    return interval_join(rows, periods, on="trade_date", start="start_date", end="end_date",
                         carry=["regime"], how="left")


def _tagged_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    smoothed = rsi.smoothed_in_cents(latest_closes_of(raw, settings.CLEAN_AS_OF), keep=("trade_date", "period_check", "close"))
    facts = rsi.in_decimals(ind.rsi_rows(smoothed, extra=("close",)))
    return _with_regime(facts, periods_of(index_raw, thresholds)).withColumn("signal", ind.label_signal())


def bars_without_index_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mart date without an index reading: bars that day and the regime they got."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    mart = mart_of(raw, index_raw, thresholds, as_of=settings.CLEAN_AS_OF)
    per_day = mart.groupBy("trade_date").agg(F.count(F.lit(1)).alias("bars"),
                                             F.max("regime").alias("regime"))
    daily = regimes.daily_regimes_of(regimes.index_with_versions(index_raw, thresholds))
    return per_day.join(F.broadcast(daily.select("trade_date")), "trade_date", "left_anti") \
        .select("trade_date", "bars", "regime")
