"""Each job against its reference SQL, run in DuckDB over the same raw tables."""

import pytest

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from tidemark.plans import (audits, audits_sql, incremental, incremental_sql, regimes, regimes_sql,
                            reports, reports_sql, rsi, rsi_sql, snapshots, thresholds)

CASES = [
    (regimes.conform_bars_job, regimes_sql.CONFORM_BARS),
    (regimes.clean_bars_job, regimes_sql.CLEAN_BARS),
    (regimes.rejected_bars_job, regimes_sql.REJECTED_BARS),
    (regimes.latest_bars_job, regimes_sql.LATEST_BARS),
    (regimes.index_with_threshold_versions, regimes_sql.INDEX_WITH_THRESHOLD_VERSIONS),
    (regimes.daily_regimes, regimes_sql.DAILY_REGIMES),
    (regimes.regime_periods, regimes_sql.REGIME_PERIODS),
    (regimes.regime_mart, regimes_sql.REGIME_MART_FULL),
    (regimes.regime_mart_with_period_ids, regimes_sql.REGIME_MART_WITH_PERIOD_IDS),
    (rsi.price_changes, rsi_sql.PRICE_CHANGES),
    (rsi.sma_gain_loss, rsi_sql.SMA_GAIN_LOSS),
    (rsi.wilder_gain_loss, rsi_sql.WILDER_GAIN_LOSS),
    (rsi.rsi_fact, rsi_sql.RSI_FACT_FULL),
    (rsi.rsi_signals, rsi_sql.RSI_SIGNALS),
    (rsi.current_signals, rsi_sql.CURRENT_SIGNALS),
    (rsi.wilder_seed_mismatches, rsi_sql.WILDER_SEED_MISMATCHES),
    (reports.performance_by_regime, reports_sql.PERFORMANCE_BY_REGIME),
    (reports.recent_stress_periods, reports_sql.RECENT_STRESS_PERIODS),
    (reports.regime_duration_stats, reports_sql.REGIME_DURATION_STATS),
    (reports.regime_transition_matrix, reports_sql.REGIME_TRANSITION_MATRIX),
    (reports.period_returns, reports_sql.PERIOD_RETURNS),
    (reports.mart_profile, reports_sql.MART_PROFILE),
    (reports.ticker_profile, reports_sql.TICKER_PROFILE),
    (reports.preview_bars, reports_sql.PREVIEW_BARS),
    (reports.bars_without_index_day, reports_sql.BARS_WITHOUT_INDEX_DAY),
    (reports.stress_signals, rsi_sql.STRESS_SIGNALS),
    (reports.signal_counts_by_regime, rsi_sql.SIGNAL_COUNTS_BY_REGIME),
    (audits.bar_rule_violations, audits_sql.BAR_RULE_VIOLATIONS),
    (audits.price_change_identity_violations, audits_sql.PRICE_CHANGE_IDENTITY_VIOLATIONS),
    (audits.rsi_range_violations, audits_sql.RSI_RANGE_VIOLATIONS),
    (audits.null_regime_bars, audits_sql.NULL_REGIME_BARS),
    (audits.orphan_mart_dates, audits_sql.ORPHAN_MART_DATES),
    (audits.duplicate_bar_keys, audits_sql.DUPLICATE_BAR_KEYS),
    (audits.index_duplicate_days, audits_sql.INDEX_DUPLICATE_DAYS),
    (audits.threshold_order_violations, audits_sql.THRESHOLD_ORDER_VIOLATIONS),
    (audits.source_freshness, audits_sql.SOURCE_FRESHNESS),
    (audits.enforce_gold_contracts, audits_sql.ENFORCE_GOLD_CONTRACTS),
    (incremental.regime_mart_full, regimes_sql.REGIME_MART_FULL),
    (incremental.rsi_fact_full, rsi_sql.RSI_FACT_FULL),
    (incremental.regime_mart_incremental, incremental_sql.REGIME_MART_INCREMENTAL),
    (incremental.row_count_change, incremental_sql.ROW_COUNT_CHANGE),
    (incremental.increment_profile, incremental_sql.INCREMENT_PROFILE),
    (incremental.mart_incremental_drift, incremental_sql.MART_INCREMENTAL_DRIFT),
    (incremental.rsi_fact_incremental, incremental_sql.RSI_FACT_INCREMENTAL),
    (snapshots.regime_snapshot, incremental_sql.REGIME_SNAPSHOT),
    (snapshots.regime_snapshot_on_change, incremental_sql.REGIME_SNAPSHOT_ON_CHANGE),
    (snapshots.revised_snapshot_keys, incremental_sql.REVISED_SNAPSHOT_KEYS),
    (snapshots.current_versions_in_range, incremental_sql.CURRENT_VERSIONS_IN_RANGE),
    (snapshots.stock_bar_snapshot, incremental_sql.STOCK_BAR_SNAPSHOT),
    (thresholds.threshold_change_impact, incremental_sql.THRESHOLD_CHANGE_IMPACT),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(sql, folder))
