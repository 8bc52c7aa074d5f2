"""Reading the raw tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads go through ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOCK_BARS = "stock_bars"
INDEX_CLOSES = "index_closes"
REGIME_THRESHOLDS = "regime_thresholds"
LANDED_CSV = "landed_csv"
WIDE_PRICES = "wide_prices"
DROPPED_FILES = "dropped_files"
DECLARED_CHECKS = "declared_checks"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STOCK_BARS)


def index_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INDEX_CLOSES)


def regime_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGIME_THRESHOLDS)


def landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_CSV)
