"""Studies of the bars across tickers: missing days, returns after signals, benchmark betas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import indicators as ind
from tidemark.operators.intervals import interval_join
from tidemark.operators.sizing import bounded_broadcast
from tidemark.plans import regimes, rsi, settings
from tidemark.sources import tables

BENCHMARK = "QZB1"
HORIZONS = (1, 5, 20)
KEYS = ["trade_date", "ticker"]


def gaps_of(latest: DataFrame) -> DataFrame:
    """Unbroken runs of market days on which a ticker has no bar between its first and last one.

    Market days are the days with any bar.  They are numbered, one row per day,
    and a jump in a ticker's numbers is a gap.
    """
    in_order = Window.orderBy("trade_date")
    days = latest.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(in_order).cast("long").alias("n"),
        F.lag("trade_date").over(in_order).alias("day_before"),
        F.lead("trade_date").over(in_order).alias("day_after"))
    series = Window.partitionBy("ticker").orderBy("n")
    steps = (latest.select(*KEYS).join(bounded_broadcast(days), "trade_date")
             .select("ticker", F.lag("day_after").over(series).alias("gap_start"),
                     F.col("day_before").alias("gap_end"),
                     (F.col("n") - F.lag("n").over(series) - 1).alias("missing_days")))
    return steps.filter("missing_days > 0")


def returns_after(series: DataFrame, horizons=HORIZONS) -> DataFrame:
    """A series of closes in whole cents with the return over its next rows, ``later_<h>`` for each horizon."""
    rows = Window.partitionBy("ticker").orderBy("trade_date")
    close = F.col("close") / F.lit(100.0)
    return series.select("*", *[(F.lead(close, h).over(rows) / close - 1).alias(f"later_{h}") for h in horizons])


def signal_returns(rated: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Mean return and share of rises over the next rows of a ticker, by regime and signal."""
    later = [F.struct(F.lit(h).alias("horizon"), F.col(f"later_{h}").alias("r")) for h in horizons]
    returns = rated.select("regime", "signal", F.inline(F.array(*later))).filter(F.col("r").isNotNull())
    return returns.groupBy("regime", "signal", "horizon").agg(
        F.count("*").alias("signals"), F.avg("r").alias("avg_return"),
        F.avg((F.col("r") > 0).cast("double")).alias("share_up"))


def betas(mart: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Beta and correlation of each ticker's daily returns with the benchmark's, by regime."""
    close = F.col("close").cast("double")
    before = F.lag(close).over(Window.partitionBy("ticker").orderBy("trade_date"))
    returns = mart.select(*KEYS, "regime", (close / before - 1).alias("own")).filter("own IS NOT NULL")
    market = returns.filter(F.col("ticker") == benchmark).select("trade_date", F.col("own").alias("market"))
    pairs = returns.join(bounded_broadcast(market), "trade_date")

    def varies(column: str) -> Column:
        return F.min(column) < F.max(column)

    def ratio(spread: Column) -> Column:
        return F.covar_pop("own", "market") / F.nullif(spread, F.lit(0.0))

    return pairs.groupBy("regime", "ticker").agg(
        F.count("*").alias("days"), F.when(varies("market"), ratio(F.var_pop("market"))).alias("beta"),
        F.when(varies("market") & varies("own"),
               ratio(F.stddev_pop("own") * F.stddev_pop("market"))).alias("correlation"))


# --------------------------------------------------------------- named jobs

def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market days missing inside each ticker's series."""
    return gaps_of(regimes.latest_of(tables.stock_bars(spark, data_dir), settings.CLEAN_AS_OF))


def rsi_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved after each RSI signal in each regime.

    Closes, signals and later returns come from one series, and the regime
    follows from the date, so no bars have to be joined with each other.
    """
    raw, index_raw, thresholds = regimes.load_inputs(spark, data_dir)
    later = tuple(f"later_{h}" for h in HORIZONS)
    averages = returns_after(rsi.averages_in_cents(regimes.latest_closes_of(raw, settings.CLEAN_AS_OF)))
    smoothed = ind.wilder_smooth(averages, period=settings.RSI_PERIOD, keep=("trade_date", "period_check", *later),
                                 order="trade_date")
    facts = ind.rsi_rows(smoothed, settings.RSI_PERIOD, extra=later).filter(F.col("sma_rsi").isNotNull())
    rated = interval_join(facts.withColumn("signal", ind.label_signal()), regimes.periods_of(index_raw, thresholds),
                          on="trade_date", start="start_date", end="end_date", carry=["regime"], how="left")
    return signal_returns(rated)


def benchmark_beta_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each ticker moves with the benchmark fund in each regime."""
    return betas(regimes.regime_mart(spark, data_dir))
