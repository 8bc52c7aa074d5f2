"""Keyed upserts into Parquet tables kept by trade month.

Plain Parquet has no ``MERGE``.  A keyed table here is a folder with the data
of each trade month (``yyyymm``) and a log that says which folders are current.
Every change writes its months to a new folder and then adds one file to the
log, so a stop at any moment leaves the table as it was before or after the
change, and running readers keep their files.  A merge reads and writes only
the months in its batch, and months that the table lacks are written once.
Replaced folders stay until they are removed by hand.

Guards run before the log is changed: a batch whose columns differ from the
table's (schema drift) or that repeats a key is refused.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tidemark.functions.literals import date_lit

PARTITION = "trade_month"
LOG = "version long, refresh boolean, month int, folder string, columns string"


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if that path doesn't exist; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class SchemaDriftError(ValueError):
    """The batch's columns or types differ from the target's."""


class DuplicateKeyError(ValueError):
    """The batch holds a key more than once."""


def check_schema_drift(target: DataFrame, batch: DataFrame) -> None:
    have = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    if have != want:
        raise SchemaDriftError(f"batch columns {have} differ from target columns {want}")


def check_unique_keys(batch: DataFrame, keys) -> None:
    dupes = batch.groupBy(*keys).count().filter("count > 1")
    if dupes.limit(1).count():
        raise DuplicateKeyError(f"batch repeats keys on {list(keys)}")


def merge_upsert(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Target rows whose key the batch lacks, plus the batch (no deletes)."""
    keys = list(keys)
    return target.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def after_high_water(source: DataFrame, high_water, time: str = "trade_date") -> DataFrame:
    """Rows strictly after the target's latest date; all rows when the target is empty."""
    if high_water is None:
        return source
    return source.filter(F.col(time) > date_lit(high_water))


def within_lookback(source: DataFrame, high_water, days: int, time: str = "trade_date",
                    empty_floor: str = "1900-01-01") -> DataFrame:
    """Rows on or after ``high_water - days``; from ``empty_floor`` when the target is empty."""
    floor = date_lit(empty_floor) if high_water is None else F.date_sub(date_lit(high_water), days)
    return source.filter(F.col(time) >= floor)


def month_number(time: str) -> Column:
    """The month of a date as ``yyyymm``; 0 for NULL."""
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0)).cast("int")


def _with_month(df: DataFrame, time: str) -> DataFrame:
    return df.withColumn(PARTITION, month_number(time))


class KeyedTable:
    """A table keyed by ``keys`` and kept by the month of ``time``."""

    def __init__(self, spark: SparkSession, path: str, keys, time: str = "trade_date"):
        self.spark, self.path, self.keys, self.time = spark, path.rstrip("/"), list(keys), time

    def _log(self) -> list:
        """All changes, oldest first; each has one row per month it wrote, or one without a month."""
        log = read_if_present(self.spark, f"{self.path}/log", LOG)
        return [] if log is None else log.orderBy("version").collect()

    def _state(self) -> tuple[int, StructType | None, dict[int, str]]:
        """Latest version, schema and the current folder of each month."""
        version, schema, months = 0, None, {}
        for row in self._log():
            if row.refresh and row.version != version:
                months = {}
            version, schema = row.version, StructType.fromJson(json.loads(row.columns))
            if row.month is not None:
                months[row.month] = row.folder
        return version, schema, months

    def _write(self, df: DataFrame) -> tuple[str, DataFrame]:
        """Write rows with their month to a new folder, in few files per month."""
        folder = f"{self.path}/data-{uuid.uuid4().hex[:12]}"
        df.hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(folder)
        schema = df.drop(PARTITION).schema.add(PARTITION, IntegerType())
        return folder, self.spark.read.schema(schema).parquet(folder)

    def _commit(self, schema: StructType, folders: dict[int, str], refresh: bool) -> None:
        version = self._state()[0] + 1
        rows = [(version, refresh, month, folder, schema.json()) for month, folder in folders.items()]
        self.spark.createDataFrame(rows or [(version, refresh, None, None, schema.json())], LOG) \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def exists(self) -> bool:
        """False only where nothing was written yet; a damaged table raises."""
        return bool(self._log())

    def read(self) -> DataFrame:
        return self.read_months(None)

    def months_of(self, df: DataFrame) -> list[int]:
        """The trade months (``yyyymm``) present in ``df``; one value per month, small."""
        return [r[0] for r in _with_month(df, self.time).select(PARTITION).distinct().collect()]

    def read_months(self, months) -> DataFrame:
        """Only the given trade months; all of them for None."""
        _, schema, folders = self._state()
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        paths = [f"{folder}/{PARTITION}={m}" for m, folder in sorted(folders.items())
                 if months is None or m in months]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def months(self) -> list[int]:
        """The trade months that the table holds, newest first."""
        return sorted(self._state()[2], reverse=True)

    def month_folders(self) -> dict[int, str]:
        """Where each month's rows lie; a month gets another folder whenever it is written."""
        return self._state()[2]

    def high_water(self):
        """Latest ``time`` in the table, from its newest month, or None when absent or empty."""
        months = self._state()[2]
        return self.read_months([max(months)]).agg(F.max(self.time)).first()[0] if months else None

    def overwrite(self, df: DataFrame, check: Callable[[DataFrame], object] | None = None):
        """Replace the whole table with ``df`` (a full refresh).

        ``check`` sees the written rows before they become the table; if it
        raises, the table stays as it is.  Returns what it returns.
        """
        folder, written = self._write(_with_month(df, self.time))
        result = check(written.drop(PARTITION)) if check else None
        months = [r[0] for r in written.select(PARTITION).distinct().collect()]
        self._commit(df.schema, dict.fromkeys(months, folder), refresh=True)
        return result

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch`` on the table's keys, touching only the batch's months."""
        _, schema, current = self._state()
        if schema is not None:
            check_schema_drift(self.spark.createDataFrame([], schema), batch)
        folder, written = self._write(_with_month(batch, self.time))
        check_unique_keys(written, self.keys)
        months = [r[0] for r in written.select(PARTITION).distinct().collect()]
        folders = dict.fromkeys(months, folder)
        shared = [m for m in months if m in current]
        if shared:
            new = written.filter(F.col(PARTITION).isin(shared)).drop(PARTITION)
            merged = merge_upsert(self.read_months(shared), new, self.keys)
            folders |= dict.fromkeys(shared, self._write(_with_month(merged, self.time))[0])
        if folders or schema is None:
            self._commit(batch.schema, folders, refresh=False)
