"""Relative strength per ticker: price changes, simple and Wilder averages,
the RSI fact table and the signals read from it.

The clean closes are shuffled once by ticker.  The choice of one delivery per
trading day, every window and the Wilder pass run inside that partitioning.
Only tickers that are re-sent very often are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import from_cent_units, to_cent_units
from tidemark.operators import indicators as ind
from tidemark.plans import settings
from tidemark.plans.regimes import latest_closes_of
from tidemark.sources import tables

PRICE_CHANGE_COLUMNS = ("trade_date", "ticker", "close", "delta", "gain", "loss", "rn",
                        "period_check", "loaded_at")
SMA_COLUMNS = ("trade_date", "ticker", "close", "delta", "gain", "loss", "sma_gain",
               "sma_loss", "rn", "loaded_at", "period_check")
WILDER_COLUMNS = ("ticker", "rn", "trade_date", "gain", "loss", "wilder_gain", "wilder_loss")
PRICES = ("close", "delta", "gain", "loss", "sma_gain", "sma_loss", "wilder_gain", "wilder_loss")
RSI_COLUMNS = ("trade_date", "ticker", "sma_rs", "sma_rsi", "wilder_rs", "wilder_rsi")


def price_changes_of(latest: DataFrame, period: int = settings.RSI_PERIOD) -> DataFrame:
    pc = ind.price_changes(latest.select("trade_date", "ticker", "close", "loaded_at"),
                           period=period)
    return pc.select(*PRICE_CHANGE_COLUMNS)


def sma_of(changes: DataFrame, period: int = settings.RSI_PERIOD) -> DataFrame:
    return ind.moving_average(changes, ["gain", "loss"], order=("trade_date",), period=period).select(*SMA_COLUMNS)


def averages_in_cents(latest: DataFrame, period: int = settings.RSI_PERIOD) -> DataFrame:
    """The changes and simple averages of every row of every ticker, with all prices in whole cents."""
    return sma_of(price_changes_of(latest.withColumn("close", to_cent_units("close")), period), period)


def smoothed_in_cents(latest: DataFrame, period: int = settings.RSI_PERIOD,
                      keep: tuple[str, ...] = ("trade_date", "period_check")) -> DataFrame:
    """SMA and Wilder averages of every row of every ticker in whole cents."""
    return ind.wilder_smooth(averages_in_cents(latest, period), period=period, keep=keep, order="trade_date")


def in_decimals(series: DataFrame) -> DataFrame:
    """The prices and averages of a series in cents as decimals."""
    return series.select(*[from_cent_units(c).alias(c) if c in PRICES else F.col(c) for c in series.columns])


def smoothed_of(latest: DataFrame, period: int = settings.RSI_PERIOD) -> DataFrame:
    """SMA and Wilder averages of every row of every ticker."""
    return in_decimals(smoothed_in_cents(latest, period))


def wilder_of(smoothed: DataFrame, period: int = settings.RSI_PERIOD) -> DataFrame:
    return smoothed.filter(F.col("rn") >= period).select(*WILDER_COLUMNS)


def rsi_of(latest: DataFrame, period: int = settings.RSI_PERIOD) -> DataFrame:
    return ind.rsi_rows(smoothed_in_cents(latest, period), period)


def signals_of(rsi: DataFrame) -> DataFrame:
    return rsi.select("trade_date", "ticker", "sma_rsi", "wilder_rsi",
                      ind.label_signal().alias("signal"))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_closes_of(tables.stock_bars(spark, data_dir), settings.CLEAN_AS_OF)


# --------------------------------------------------------------- named jobs

def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the day-over-day close change split into gain and loss."""
    return price_changes_of(_latest(spark, data_dir))


def sma_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, trailing 14-row means of gains and losses in cents."""
    return in_decimals(averages_in_cents(_latest(spark, data_dir)))


def wilder_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, Wilder-smoothed gains and losses from row 14 on."""
    return wilder_of(smoothed_of(_latest(spark, data_dir)))


def rsi_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and Wilder relative strength and RSI per ticker and day (no table write)."""
    return rsi_of(_latest(spark, data_dir))


def rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RSI row labelled Overbought, Oversold or Neutral by its simple RSI."""
    return signals_of(rsi_fact(spark, data_dir))


def current_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's most recent RSI reading and signal."""
    averages = averages_in_cents(_latest(spark, data_dir))
    # Marked in the series' own order, the last rows need no further sort or shuffle by ticker.
    last = F.lead("rn").over(ind.series_window(["ticker"], ["trade_date"])).isNull()
    smoothed = ind.wilder_smooth(averages.withColumn("last", last), keep=("trade_date", "period_check", "last"),
                                 period=settings.RSI_PERIOD, order="trade_date")
    newest = signals_of(ind.rsi_rows(smoothed.filter("last"), settings.RSI_PERIOD))
    return newest.select("ticker", "trade_date", "sma_rsi", "wilder_rsi", "signal")


def wilder_seed_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose Wilder seed at row 14 differs from the simple averages there."""
    averages = averages_in_cents(_latest(spark, data_dir))
    seeds = ind.wilder_smooth(averages.filter(F.col("rn") <= settings.RSI_PERIOD), period=settings.RSI_PERIOD,
                              order="trade_date")
    bad = (F.col("wilder_gain") != F.col("sma_gain")) | (F.col("wilder_loss") != F.col("sma_loss"))
    return seeds.filter((F.col("rn") == settings.RSI_PERIOD) & bad).select("ticker", "trade_date")
