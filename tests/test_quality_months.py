"""Check results kept by month equal a full run, while only changed months are read."""

import datetime as dt

from support import data_dir
from tidemark.operators.merge import KeyedTable
from tidemark.plans import quality, quality_months
from tidemark.workspace import new_workspace

D = dt.date
DECLARED = ("check_id long, table_name string, kind string, condition string, row_filter string, "
            "key_columns array<string>, other_table string, severity string")


def by_check(report):
    return {r.check_id: (r.table_name, r.severity, r.failures, r.status) for r in report.collect()}


def test_only_changed_months_are_checked(spark):
    """The rows are made up, with planted faults in three months and a row without a date."""
    folder, columns = new_workspace(spark, "monthly_checks"), "trade_date date, ticker string, v int"
    bars = KeyedTable(spark, f"{folder}/bars", ["trade_date", "ticker"])
    days = KeyedTable(spark, f"{folder}/days", ["trade_date"])
    bars.overwrite(spark.createDataFrame([(D(2025, 1, 2), "a", -1), (D(2025, 1, 3), "a", 1), (D(2025, 2, 3), "a", -1),
                                          (D(2025, 2, 3), "a", -2), (D(2025, 3, 3), "a", 5), (None, "a", -3)], columns))
    days.overwrite(spark.createDataFrame([(D(2025, 1, 2),), (D(2025, 1, 3),), (D(2025, 2, 3),)], "trade_date date"))
    checks = [(1, "bars", "condition", "v > 0", "true", [], "", "error"),
              (2, "bars", "unique", "true", "true", ["trade_date", "ticker"], "", "error"),
              (3, "bars", "parent", "true", "true", ["trade_date"], "days", "warn"),
              (4, "bars", "condition", "trade_date IS NOT NULL", "true", [], "", "warn"),
              (5, "bars", "unique", "true", "true", ["ticker"], "", "error")]  # spans months, so it is not covered
    stored = {"bars": bars, "days": days}
    results = quality_months.MonthlyChecks(spark, f"{folder}/results", stored)

    def refresh(suite):
        declared = spark.createDataFrame(suite, DECLARED)
        report = results.refresh(declared)
        full = by_check(quality.run_suite(declared, {name: table.read() for name, table in stored.items()}))
        assert by_check(report) == {k: v for k, v in full.items() if k != 5}
        return {r.checked for r in report.collect()}

    assert refresh(checks) == {4}
    assert refresh(checks) == {0}
    # A mended row takes its month's failures away; the other months are not read again.
    bars.merge(spark.createDataFrame([(D(2025, 2, 3), "a", 7)], columns))
    assert refresh(checks) == {1}
    # A new parent changes what its month's results depend on.
    days.merge(spark.createDataFrame([(D(2025, 3, 3),)], "trade_date date"))
    assert refresh(checks) == {1}
    assert refresh([(1, "bars", "condition", "v > 5", "true", [], "", "error"), *checks[1:]]) == {4}


def test_gold_tables_after_later_loads(spark):
    rows = quality_months.refresh_checks(spark, data_dir("sf0.001")).collect()
    assert len(rows) > 10 and all(0 < r.checked < r.months for r in rows)
