"""Export of the raw bar table to CSV and reshaping of downloaded wide frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.sources import tables
from tidemark.sources.csv_files import read_csv, stack_frames, write_csv
from tidemark.workspace import new_workspace


def export_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw bars as CSV files and return them read back (a lossless round trip)."""
    path = new_workspace(spark, "export_bars") + "/csv"
    write_csv(tables.stock_bars(spark, data_dir).select(*schemas.RAW_BARS.fieldNames()), path)
    return read_csv(spark, path, schemas.RAW_BARS)


def stack_wide_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded wide price frames as one row per date and ticker."""
    return stack_frames(tables.read_table(spark, data_dir, tables.WIDE_PRICES))
