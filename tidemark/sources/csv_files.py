"""CSV export and wide-frame reshaping at the edges of the raw bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for a quoted empty field while reading, which would else become NULL.
_EMPTY = "\u0001empty\u0001"
#: Most rows in one written file.
FILE_ROWS = 500_000
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with one header line each and no row index; NULL is an empty field.

    Text holding a comma, quote or line break is quoted, surrounding spaces
    are kept, doubles keep every digit and timestamps keep microseconds, so
    the files read back exactly.  Quoted line breaks mean that one task must
    read a whole file, so a file has at most ``FILE_ROWS`` rows.
    """
    (df.write.mode("overwrite").option("header", True).option("maxRecordsPerFile", FILE_ROWS).option("nullValue", "")
     .option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TS_FORMAT).option("escapeQuotes", True)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` with the given schema."""
    rows = (spark.read.option("header", True).option("multiLine", True)
            .option("nullValue", "").option("timestampNTZFormat", TS_FORMAT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("emptyValue", _EMPTY)
            .option("mode", "FAILFAST").schema(schema).csv(path))
    text = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in text})


def stack_frames(frames: DataFrame, fields=("open", "high", "low", "close", "adj_close", "volume")) -> DataFrame:
    """One row per date and ticker from downloaded wide frames, in one pass.

    ``frames`` has frame_id, trade_date and cells, one (ticker, field, value) per
    column of the frame.  Field names are read in any case, with spaces as '_'.
    A ticker whose values are all NULL on a date has no row, and of several
    frames with the same date and ticker the newest (the greatest id) counts.
    """
    ticker = F.explode(F.array_distinct(F.transform("cells", lambda c: c["ticker"]))).alias("ticker")

    def value(name: str):
        own = F.filter("cells", lambda c: c["ticker"].eqNullSafe(F.col("ticker"))
                       & (F.regexp_replace(F.lower(F.trim(c["field"])), r"\s+", "_") == name))
        return F.try_element_at(own, F.lit(1))["value"].alias(name)

    rows = (frames.select("frame_id", "trade_date", "cells", ticker)
            .select("frame_id", "trade_date", "ticker", *map(value, fields)).dropna("all", subset=list(fields)))
    newest = rows.groupBy("trade_date", "ticker").agg(F.max(F.struct("frame_id", *fields)).alias("row"))
    return newest.select("trade_date", "ticker", *[f"row.{f}" for f in fields])
