"""Threshold versions: loading, validation and the impact of adding a version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.literals import date_lit
from tidemark.operators import checks
from tidemark.operators.intervals import interval_join
from tidemark.operators.merge import KeyedTable
from tidemark.operators.sizing import bounded_broadcast
from tidemark.plans import regimes, settings
from tidemark.plans.incremental import mart_table, refresh_mart
from tidemark.sources import tables
from tidemark.sources.csv_files import read_csv
from tidemark.workspace import new_workspace

THRESHOLD_COLUMNS = [f.name for f in schemas.THRESHOLDS.fields]


def read_thresholds_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a threshold seed file (CSV with a header) with the declared types."""
    return read_csv(spark, path, schemas.THRESHOLDS)


def threshold_problems(thr: DataFrame) -> DataFrame:
    """One row per version and problem: bounds out of order, or a repeated id or date."""
    def repeated(column: str) -> DataFrame:
        twice = thr.groupBy(column).count().filter("count > 1").select(column)
        return thr.join(twice, column, "left_semi").select(
            "version_id", F.lit(f"repeated_{column}").alias("problem"))
    bounds = checks.check_threshold_order(thr).select("version_id", F.lit("bounds_order").alias("problem"))
    return bounds.union(repeated("version_id")).union(repeated("effective_date")).distinct()


def load_thresholds_into(source: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Replace the threshold table in ``folder`` with ``source``, and store the report beside it.

    Returns both.  Bad versions are reported, not removed.
    """
    spark = source.sparkSession
    typed = source.select(*[F.col(f.name).cast(f.dataType) for f in schemas.THRESHOLDS])
    typed.write.mode("overwrite").parquet(f"{folder}/regime_thresholds")
    loaded = spark.read.parquet(f"{folder}/regime_thresholds")
    threshold_problems(loaded).write.mode("overwrite").parquet(f"{folder}/threshold_problems")
    return loaded, spark.read.parquet(f"{folder}/threshold_problems")


def load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load (or replace) the threshold table and return it; its problems are stored beside it."""
    return load_thresholds_into(tables.regime_thresholds(spark, data_dir),
                                new_workspace(spark, "thresholds"))[0]


def load_threshold_file(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Replace the threshold table by the versions of a CSV file and return their problems."""
    return load_thresholds_into(read_thresholds_csv(spark, path), folder)[1]


def without_latest_version(thr: DataFrame, as_of: str) -> DataFrame:
    """The table before its newest version effective on or before ``as_of`` was added."""
    newest = (thr.filter(F.col("effective_date") <= date_lit(as_of))
              .agg(F.max("version_id").alias("version_id")))
    return thr.join(newest, "version_id", "left_anti")


def _labelled(index_raw: DataFrame, thr: DataFrame) -> DataFrame:
    v = regimes.index_with_versions(index_raw, thr)
    return regimes.daily_regimes_of(v).join(v.select("trade_date", "version_id"), "trade_date")


def regime_change_impact(index_raw: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Index days whose regime differs between two threshold tables (or is missing in one)."""
    o = _labelled(index_raw, old).select("trade_date", F.col("regime").alias("old_regime"),
                                         F.col("version_id").alias("old_version_id"))
    n = _labelled(index_raw, new).select("trade_date", F.col("regime").alias("new_regime"),
                                         F.col("version_id").alias("new_version_id"))
    j = o.join(n, "trade_date", "full_outer")
    return (j.filter(~F.col("old_regime").eqNullSafe(F.col("new_regime")))
            .select("trade_date", "old_regime", "new_regime", "old_version_id", "new_version_id"))


def threshold_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days reclassified by the newest threshold version; then rebuilds periods and the mart."""
    raw, index_raw, thr = regimes.load_inputs(spark, data_dir)
    old = without_latest_version(thr, settings.THRESHOLD_CHANGE_AS_OF)
    impact = regime_change_impact(index_raw, old, thr)
    ws = new_workspace(spark, "threshold_change")
    regimes.daily_regimes_of(regimes.index_with_versions(index_raw, thr)).write.parquet(f"{ws}/daily_regimes")
    regimes.periods_of(index_raw, thr).write.mode("overwrite").parquet(f"{ws}/regime_periods")
    refresh_mart(mart_table(spark, f"{ws}/regime_mart"), raw, index_raw, thr, settings.CLEAN_AS_OF)
    return impact


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Calendar days that two tables of regime periods label differently, with the label in ``new``."""
    span = old.unionByName(new).agg(F.min("start_date").alias("first"), F.max("end_date").alias("last")).filter("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("trade_date"))
    for periods, name in ((old, "_old"), (new, "_new")):
        days = interval_join(days, periods, on="trade_date", start="start_date", end="end_date",
                             carry=["regime"], how="left").withColumnRenamed("regime", name)
    return days.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("trade_date", "_new")


def reclassify_mart_table(mart: KeyedTable, old: DataFrame, new: DataFrame) -> DataFrame:
    """Give the bars in ``mart`` the regimes of new periods; returns how many changed by month and label.

    Only months with a day that changes its regime are read, and only those with
    a bar on such a day are written.  Running it again changes nothing.
    """
    days = changed_days(old, new).checkpoint(eager=True)
    bars = mart.read_months(mart.months_of(days)).join(bounded_broadcast(days), "trade_date")
    changed = bars.filter(~F.col("regime").eqNullSafe(F.col("_new"))).checkpoint(eager=True)
    mart.merge(changed.withColumn("regime", F.col("_new")).select(mart.read_months([]).columns))
    return changed.groupBy(F.trunc("trade_date", "month").alias("trade_month"), F.col("regime").alias("old_regime"),
                           F.col("_new").alias("new_regime")).agg(F.count("*").alias("bars"))


def reclassify_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the newest threshold version into a mart that was built without it."""
    raw, index_raw, thr = regimes.load_inputs(spark, data_dir)
    old = without_latest_version(thr, settings.THRESHOLD_CHANGE_AS_OF)
    mart = mart_table(spark, new_workspace(spark, "reclassified_mart") + "/mart")
    refresh_mart(mart, raw, index_raw, old, settings.CLEAN_AS_OF)
    return reclassify_mart_table(mart, regimes.periods_of(index_raw, old), regimes.periods_of(index_raw, thr))
