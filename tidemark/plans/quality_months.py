"""Check results kept by trade month, so that a load only has its own months checked.

Most checks judge a row by itself or within its trade date.  Their failures in
a table are the sum over its months, and a month's count holds until the month
is written again.  Checks across months, such as unique row numbers per ticker,
still need whole tables (see :mod:`tidemark.plans.quality`).
"""

from __future__ import annotations

from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import KeyedTable
from tidemark.plans import incremental, quality, regimes, settings
from tidemark.sources import tables
from tidemark.workspace import new_workspace

RESULT = "check_id long, table_name string, severity string, month int, month_start date, source string, failures long"


class MonthlyChecks:
    """Results of the checks on ``stored`` tables, given by the name that checks use."""

    def __init__(self, spark: SparkSession, folder: str, stored: dict[str, KeyedTable]):
        self.spark, self.stored = spark, stored
        self.results = KeyedTable(spark, folder, ["check_id", "month"], "month_start")

    def covers(self, check) -> bool:
        """Whether the failures of a check are a sum over months of stored tables."""
        return (check.table_name in self.stored and (not check.other_table or check.other_table in self.stored)
                and (check.kind == "condition" or "trade_date" in check.key_columns))

    def _read_by(self, suite: list) -> dict[str, KeyedTable]:
        """The tables that some checks read."""
        names = {c.table_name for c in suite} | {c.other_table for c in suite if c.other_table}
        return {name: self.stored[name] for name in sorted(names)}

    def _sources(self, suite: list) -> dict[int, str]:
        """What the results of one table's checks depend on in each of its months: the checks and the rows read."""
        read = [table.month_folders() for table in self._read_by(suite).values()]
        return {month: f"{crc32(repr(suite).encode())} {[folders.get(month) for folders in read]}"
                for month in self.stored[suite[0].table_name].month_folders()}

    def _results(self, suite: list, months: dict[int, str], as_of: str | None) -> DataFrame:
        """Results of one table's checks in some months, also where nothing fails."""
        read = {name: table.read_months(list(months)) for name, table in self._read_by(suite).items()}
        failures = quality.check_results(suite, read, as_of, by_month=True).select("check_id", "month", "failures")
        every = self.spark.createDataFrame(
            [(c.check_id, c.table_name, c.severity, month, *divmod(month, 100), source)
             for c in suite for month, source in months.items()],
            "check_id long, table_name string, severity string, month int, y int, m int, source string")
        start = F.when(F.col("month") > 0, F.make_date("y", "m", F.lit(1)))
        return every.join(failures, ["check_id", "month"], "left").select(
            "check_id", "table_name", "severity", "month", start.alias("month_start"), "source",
            F.coalesce("failures", F.lit(0).cast("long")).alias("failures"))

    def refresh(self, declared: DataFrame, as_of: str | None = None) -> DataFrame:
        """Check the months written since the last refresh, and report on all of them.

        Returns the covered checks as :func:`quality.run_suite` does, with the
        number of ``months`` in their table and of those ``checked`` now.
        Changed checks are judged again in all months.  Conditions that compare
        with the clock hold as of the time at which their month was checked.
        """
        if not self.results.exists():
            self.results.overwrite(self.spark.createDataFrame([], RESULT))
        suites = {}
        for check in declared.orderBy("check_id").collect():  # a maintained list, not data
            if self.covers(check):
                suites.setdefault(check.table_name, []).append(check)
        # One row per table and month, however many rows the tables have.
        known = {tuple(r) for r in self.results.read().select("table_name", "month", "source").distinct().collect()}
        current, new = [], []
        for name, suite in suites.items():
            sources = self._sources(suite)
            changed = {month: source for month, source in sources.items() if (name, month, source) not in known}
            current += [(name, month, source, int(month in changed)) for month, source in sources.items()]
            if changed:
                new.append(self._results(suite, changed, as_of))
        if new:
            self.results.merge(reduce(DataFrame.unionByName, new))
        valid = self.spark.createDataFrame(current, "table_name string, month int, source string, checked int")
        return quality.with_status(
            self.results.read().join(F.broadcast(valid), ["table_name", "month", "source"])
            .groupBy("check_id", "table_name", "severity")
            .agg(F.sum("failures").alias("failures"), F.count("*").alias("months"), F.sum("checked").alias("checked")))


def refresh_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the gold tables after the loads before the cut-off, then again after the later ones.

    The second time only the months that those loads wrote are read.
    """
    raw, index_raw, thresholds = regimes.load_inputs(spark, data_dir)
    declared = tables.read_table(spark, data_dir, tables.DECLARED_CHECKS)
    folder, as_of = new_workspace(spark, "refresh_checks"), settings.CLEAN_AS_OF
    mart, facts = (incremental.mart_table(spark, f"{folder}/mart"), incremental.rsi_table(spark, f"{folder}/rsi"))
    results = MonthlyChecks(spark, f"{folder}/results", {"regime_mart_full": mart, "rsi_fact_full": facts})
    early = raw.filter(F.col("loaded_at") < F.lit(settings.INCREMENTAL_CUTOFF).cast("timestamp_ntz"))
    incremental.refresh_mart(mart, early, index_raw, thresholds, as_of)
    incremental.refresh_rsi(facts, early, as_of)
    results.refresh(declared, as_of)
    incremental.extend_mart(mart, raw, index_raw, thresholds, as_of)
    incremental.extend_rsi(facts, raw, as_of)
    return results.refresh(declared, as_of)
