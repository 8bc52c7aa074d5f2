"""The declared check suite over the silver and gold tables.

Checks are rows of a table, so that a team can add one without code.  The
conditions on a table are counted together in one scan of it; key, parent and
matching checks are grouped aggregates and joins.  A condition that is NULL
passes.  A failing ``warn`` check is a warning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import now, ts_ntz
from tidemark.operators import checks
from tidemark.operators import indicators as ind
from tidemark.operators.merge import month_number
from tidemark.plans import regimes, rsi, settings
from tidemark.sources import tables
from tidemark.workspace import new_workspace


def _stored(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_series(spark: SparkSession, raw: DataFrame, folder: str, as_of: str | None = None) -> DataFrame:
    """The smoothed series of all tickers, stored in ``folder``, with the columns that the suite checks."""
    return _stored(spark, f"{folder}/series", rsi.in_decimals(rsi.smoothed_in_cents(
        regimes.latest_closes_of(raw, as_of), keep=("trade_date", "period_check", "close", "delta", "loaded_at"))))


def suite_tables(spark: SparkSession, raw: DataFrame, index_raw: DataFrame, thresholds: DataFrame,
                 folder: str, as_of: str | None = None, mart: DataFrame | None = None,
                 facts: DataFrame | None = None, series: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables of the suite by name.

    ``mart`` and ``facts`` are the stored gold tables and ``series`` the
    :func:`stored_series`; where they are missing, they are built and stored in
    ``folder``.  Of the silver tables only the
    smoothed series and the short index are stored, since many checks read them.
    """
    versioned = _stored(spark, f"{folder}/index", regimes.index_with_versions(index_raw, thresholds))
    daily = regimes.daily_regimes_of(versioned)
    if series is None:
        series = stored_series(spark, raw, folder, as_of)
    if mart is None:
        mart = _stored(spark, f"{folder}/mart", regimes.mart_of(raw, index_raw, thresholds, as_of=as_of))
    return {
        "clean_bars": regimes.clean_of(raw, as_of),
        "price_changes": series.select(*rsi.PRICE_CHANGE_COLUMNS),
        "sma_gain_loss": series.select(*rsi.SMA_COLUMNS),
        "wilder_gain_loss": rsi.wilder_of(series),
        "index_with_threshold_versions": versioned,
        "daily_regimes": daily,
        "regime_periods": regimes.regime_periods_of(daily),
        "regime_thresholds": thresholds,
        "regime_mart_full": mart,
        "rsi_fact_full": ind.rsi_rows(series) if facts is None else facts,
    }


def _violations(check, table: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """What breaks a key, parent or matching check."""
    rows, keys = table.filter(check.row_filter), list(check.key_columns)
    if check.kind == "unique":
        return checks.check_unique(rows, keys)
    other = others[check.other_table]
    if check.kind == "parent":
        return rows.dropna(subset=keys).select(*keys).distinct().join(other.select(*keys).distinct(), keys, "left_anti")
    if check.kind == "matched":
        extra = [c for c in other.columns if c not in rows.columns]
        return checks.check_expression(rows.join(other.select(*keys, *extra), keys), check.condition)
    raise ValueError(f"check {check.check_id} has the unknown kind {check.kind!r}")


def check_results(declared: list, by_name: dict[str, DataFrame], as_of: str | None = None,
                  by_month: bool = False) -> DataFrame:
    """Failures of each check: check_id, table_name, severity and failures.

    With ``by_month`` there is a row per check and ``month`` of trade_date;
    months without rows to judge may be missing.
    """
    clock = ts_ntz(as_of or now())
    by_name = {name: df.withColumn("as_of", clock) for name, df in by_name.items()}
    by = [month_number("trade_date").alias("month")] if by_month else []
    parts, conditions = [], {}

    def result(check, failures: Column) -> Column:
        return F.struct(F.lit(check.check_id).alias("check_id"), F.lit(check.table_name).alias("table_name"),
                        F.lit(check.severity).alias("severity"), failures.cast("long").alias("failures"))

    def broken(check) -> Column:
        return F.count_if(F.expr(f"({check.row_filter}) AND NOT ({check.condition})"))

    for check in declared:
        if check.kind == "condition":
            conditions.setdefault(check.table_name, []).append(check)
        else:
            found = _violations(check, by_name[check.table_name], by_name)
            parts.append(found.groupBy(*by).agg(F.array(result(check, F.count("*"))).alias("results")))
    for name, own in conditions.items():
        parts.append(by_name[name].groupBy(*by).agg(F.array(*[result(c, broken(c)) for c in own]).alias("results")))
    # As one query, the checks of different tables run side by side.
    return reduce(DataFrame.union, parts).select(*(["month"] if by_month else []), F.inline("results"))


def with_status(report: DataFrame) -> DataFrame:
    """Each check's ``status``: pass, warning or failure."""
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass")
                             .when(F.col("severity") == "warn", "warning").otherwise("failure"))


def run_suite(declared: DataFrame, by_name: dict[str, DataFrame],
              as_of: str | None = None) -> DataFrame:
    """One row per declared check: check_id, table_name, severity, failures and status."""
    suite = declared.orderBy("check_id").collect()  # a maintained list, not data
    return with_status(check_results(suite, by_name, as_of))


def tally(report: DataFrame) -> DataFrame:
    """Checks, passes, failures and warnings by severity."""
    def number(status: str) -> Column:
        return F.count_if(F.col("status") == status)
    return report.groupBy("severity").agg(F.count("*").alias("checks"), number("pass").alias("passes"),
                                          number("failure").alias("failures"), number("warning").alias("warnings"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared suite, store a row per check and return the tally by severity."""
    folder = new_workspace(spark, "quality")
    built = suite_tables(spark, *regimes.load_inputs(spark, data_dir), folder, settings.CLEAN_AS_OF)
    report = run_suite(tables.read_table(spark, data_dir, tables.DECLARED_CHECKS), built,
                       settings.CLEAN_AS_OF)
    report.write.parquet(f"{folder}/report")
    return tally(spark.read.parquet(f"{folder}/report"))
