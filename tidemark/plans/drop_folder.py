"""Load whole CSV files from a drop folder, and compare them with what is stored.

Files of any size are split into records, whose quoted fields may hold commas and
line breaks.  The result says for each file what became of its records.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.literals import date_lit, ts_ntz
from tidemark.operators.cleaning import conform_bars, newest_per_key
from tidemark.plans import regimes, settings
from tidemark.plans.ingest import read_or_empty
from tidemark.sources import landing, tables

#: Source: its fields, the numbers among them, and the schema and key of its table.
SOURCES = {
    "stocks": (landing.STOCK_FIELDS, landing.STOCK_FIELDS[2:], schemas.RAW_BARS, ["trade_date", "ticker"]),
    "index": (landing.INDEX_FIELDS, ("close",), schemas.RAW_INDEX, ["trade_date"]),
}
PRICES = ("open", "high", "low", "close", "volume")


def source_files(files: DataFrame, source: str) -> DataFrame:
    """The CSV files directly in the folder of a source, from (path, content)."""
    return files.filter(F.col("path").rlike(rf"^{source}/[^/]+\.csv$"))


def judged(records: DataFrame, source: str) -> DataFrame:
    """Data records of a source: path, line_no, line, their fields, and a reason if not good."""
    fields, numbers, _, _ = SOURCES[source]
    return landing.judge_records(records, fields, numbers).withColumnRenamed("file_name", "path")


def file_records(files: DataFrame, source: str) -> DataFrame:
    """The data records in those of the ``files`` (path, content) that belong to a source."""
    return judged(landing.csv_records(source_files(files, source)), source)


def load_files(spark: SparkSession, files: DataFrame, source: str, table_paths: list[str],
               append_path: str, quarantine_path: str, loaded_at: str) -> DataFrame:
    """Load the records of whole files (path, content); see :func:`load_records`."""
    return load_records(spark, source_files(files, source), file_records(files, source), source, table_paths,
                        append_path, quarantine_path, loaded_at)


def load_records(spark: SparkSession, files: DataFrame, records: DataFrame, source: str, table_paths: list[str],
                 append_path: str, quarantine_path: str, loaded_at: str) -> DataFrame:
    """Append a source's new good records, quarantine the bad ones, and report per file.

    A record is new if the tables lack its key, NULL keys being equal; the tables
    are read only over the records' dates.  Running the same files again appends
    and quarantines nothing.
    """
    fields, numbers, schema, keys = SOURCES[source]
    records = records.checkpoint(eager=True)
    typed = landing.typed_rows(records, fields, numbers, ts_ntz(loaded_at), keep=("path",))
    stored = read_or_empty(spark, [*table_paths, append_path], schema)
    first, last = typed.agg(F.min("trade_date"), F.max("trade_date")).first()
    stored = stored.filter(F.col("trade_date").between(date_lit(first), date_lit(last))) if first else stored.limit(0)
    known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct().withColumn("_known", F.lit(True))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    good = typed.join(known, same, "left").withColumn("known", F.coalesce("_known", F.lit(False)))
    good = good.select("path", "known", *schema.fieldNames()).checkpoint(eager=True)
    good.filter("NOT known").select(*schema.fieldNames()).write.mode("append").parquet(append_path)

    refused = records.filter("reason IS NOT NULL").select("path", "line_no", "line", "reason")
    seen = read_or_empty(spark, [quarantine_path], refused.schema).select("path", "line_no")
    refused.join(seen, ["path", "line_no"], "left_anti").write.mode("append").parquet(quarantine_path)

    def number(column: Column) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long")

    rejected = refused.groupBy("path").agg(F.count("*").alias("rejected"))
    taken = good.groupBy("path").agg(F.count_if("known").alias("known"),
                                     F.count_if(~F.col("known")).alias("appended"))
    report = files.select("path").join(rejected, "path", "left").join(taken, "path", "left")
    parts = [number(F.col(c)) for c in ("rejected", "known", "appended")]
    return report.select("path", F.lit(source).alias("source"), sum(parts[1:], parts[0]).alias("records"),
                         *[p.alias(n) for p, n in zip(parts, ("rejected", "known", "appended"))])


def load_drop_folder(spark: SparkSession, folder: str, stored: dict[str, list[str]], target: str,
                     loaded_at: str) -> DataFrame:
    """Load all sources from an ordinary folder; new rows and refused records go below ``target``."""
    files = landing.file_names(spark, folder)
    records = landing.read_records(spark, folder, paths=rf"^({'|'.join(SOURCES)})/[^/]+\.csv$")
    reports = []
    for source in SOURCES:
        own = judged(records.filter(F.col("file_name").startswith(f"{source}/")), source)
        reports.append(load_records(spark, source_files(files, source), own, source, stored[source], f"{target}/{source}",
                                    f"{target}/refused-{source}", loaded_at).checkpoint(eager=True))
    return reduce(DataFrame.unionByName, reports)


def conflicts(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str],
              tolerance: float = 1e-9) -> DataFrame:
    """Matched keys and fields whose two values differ by more than ``tolerance`` or are NULL on one side."""
    a, b = left.select(*keys, F.struct(*columns).alias("a")), right.select(*keys, F.struct(*columns).alias("b"))
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"a.{c}").alias("file_value"),
                               F.col(f"b.{c}").alias("stored_value")) for c in columns])
    values = a.join(b, keys).select(*keys, F.inline(pairs))
    one_null = F.col("file_value").isNull() != F.col("stored_value").isNull()
    apart = F.abs(F.col("file_value") - F.col("stored_value")) > tolerance
    return values.filter(one_null | F.coalesce(apart, F.lit(False)))


def dropped_bar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the newest dropped record of a bar disagrees with the stored bar."""
    files = tables.read_table(spark, data_dir, tables.DROPPED_FILES)
    records = file_records(files, "stocks").filter("ticker IS NOT NULL")
    fields, numbers, _, keys = SOURCES["stocks"]
    typed = landing.typed_rows(records, fields, numbers, F.lit(None).cast("timestamp_ntz"), keep=("path", "line_no"))
    newest = newest_per_key(typed, keys, ("path", "line_no", *PRICES))
    stored = regimes.latest_of(tables.stock_bars(spark, data_dir), settings.CLEAN_AS_OF)
    return conflicts(conform_bars(newest.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))),
                     stored, keys, list(PRICES))
