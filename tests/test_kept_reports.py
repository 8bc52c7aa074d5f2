"""Reports added up from monthly partial results equal those on the whole mart."""

import datetime as dt

import pytest

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from tidemark import schemas
from tidemark.operators.profiles import profile_table
from tidemark.plans import incremental, kept_reports, kept_reports_sql, reports, rsi_sql
from tidemark.plans.reports import performance_by_regime_of
from tidemark.workspace import new_workspace


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_performance_matches_reference_sql(spark, scale):
    assert_same_rows(spark_rows(kept_reports.refresh_performance(spark, data_dir(scale))),
                     duck_rows(kept_reports_sql.REFRESH_PERFORMANCE, data_dir(scale)))


def test_only_written_months_are_summarised(spark):
    """The bars are made up; regimes change, so that groups leave a month and a NULL regime comes and goes."""
    folder = new_workspace(spark, "partials")
    mart = incremental.mart_table(spark, f"{folder}/mart")
    partials = kept_reports.mart_partials(mart, f"{folder}/partials")

    def bars(*rows):
        prices = [(dt.date(2025, month, day), ticker, *[close] * 5, regime) for month, day, ticker, close, regime in rows]
        frame = spark.createDataFrame(prices, "trade_date date, ticker string, open double, high double, low double, "
                                              "close double, volume double, regime string")
        return frame.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                                  for f in schemas.REGIME_MART.fields])

    def reports_agree():
        assert_same_rows(spark_rows(kept_reports.performance_from(partials.read())),
                         spark_rows(performance_by_regime_of(mart.read())))
        assert_same_rows(spark_rows(kept_reports.profile_from(partials.read())), spark_rows(profile_table(mart.read())))

    mart.overwrite(bars())
    assert partials.refresh() == []
    reports_agree()
    mart.merge(bars((1, 2, "a", 1.25, "normal"), (1, 3, "a", 2.5, None), (2, 3, "a", 3.0, "normal"), (2, 4, "b", 9.0, "crisis")))
    assert partials.refresh() == [202501, 202502]
    reports_agree()
    mart.merge(bars((2, 4, "b", 8.0, None), (3, 4, "b", 7.0, "normal")))
    assert partials.refresh() == [202502, 202503] and partials.refresh() == []
    reports_agree()
    mart.merge(bars((2, 4, "b", 8.0, "elevated"), (1, 3, "a", 2.5, "normal")))
    assert partials.refresh() == [202501, 202502]
    reports_agree()


def test_signal_report_is_sorted(spark):
    rows = reports.stress_signal_report(spark, data_dir("sf0.001")).collect()
    assert rows == sorted(rows, key=lambda r: (-r.trade_date.toordinal(), r.ticker)) and len(rows) > 0
    assert len(rows) == len(duck_rows(rsi_sql.STRESS_SIGNALS, data_dir("sf0.001")))
