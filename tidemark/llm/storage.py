"""Cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.workspace import new_workspace


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a scan of that table.

    Later steps read the files instead of recomputing the rows, also after an
    executor is lost.
    """
    path = new_workspace(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
