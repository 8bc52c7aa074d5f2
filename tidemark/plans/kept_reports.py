"""Reports on the stored regime mart that a load brings up to date without reading the whole mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ts_ntz
from tidemark.operators.merge import KeyedTable
from tidemark.operators.partials import MonthlyPartials
from tidemark.operators.profiles import cent_sums, mean_and_stddev
from tidemark.plans import incremental, regimes, settings
from tidemark.workspace import new_workspace


def _summary(bars) -> DataFrame:
    closes, total, squares = cent_sums("close")
    return bars.agg(F.count("*").alias("bars"), closes.alias("closes"), total.alias("total"), squares.alias("squares"),
                    F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))


def mart_partials(mart: KeyedTable, folder: str) -> MonthlyPartials:
    """Partial results of the mart by month, regime and ticker."""
    return MonthlyPartials(mart, folder, ["regime", "ticker"], _summary)


def performance_from(partials: DataFrame) -> DataFrame:
    """How each ticker trades in each regime; equal to the report on the mart itself."""
    mean, std = mean_and_stddev(F.sum("closes"), F.sum("total"), F.sum("squares").cast("decimal(38,0)"))
    return partials.groupBy("regime", "ticker").agg(mean.alias("avg_price"), std.alias("price_volatility"),
                                                    F.sum("bars").alias("trading_days"))


def profile_from(partials: DataFrame) -> DataFrame:
    """Rows, date range and exact number of tickers of the mart."""
    return partials.agg(F.coalesce(F.sum("bars"), F.lit(0)).alias("total_rows"), F.min("first_date").alias("earliest_date"),
                        F.max("last_date").alias("latest_date"), F.countDistinct("ticker").alias("unique_tickers"))


def refresh_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance by regime after an incremental mart run, from the months before and the new ones."""
    raw, index_raw, thresholds = regimes.load_inputs(spark, data_dir)
    folder, as_of = new_workspace(spark, "kept_reports"), settings.CLEAN_AS_OF
    mart = incremental.mart_table(spark, f"{folder}/mart")
    partials = mart_partials(mart, f"{folder}/partials")
    early = raw.filter(F.col("loaded_at") < ts_ntz(settings.INCREMENTAL_CUTOFF))
    incremental.refresh_mart(mart, early, index_raw, thresholds, as_of)
    partials.refresh()
    incremental.extend_mart(mart, raw, index_raw, thresholds, as_of)
    partials.refresh()
    return performance_from(partials.read())
