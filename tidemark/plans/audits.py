"""Audit jobs: rule violations, key problems, freshness and gold contracts.

Each check job returns the offending rows (an empty result is a pass) or,
for tallies, one row per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.literals import as_date, ts_ntz
from tidemark.operators import checks
from tidemark.operators.cleaning import conform_bars
from tidemark.operators.profiles import duplicate_keys
from tidemark.plans import regimes, rsi, settings
from tidemark.plans.regimes import clean_of, load_inputs, mart_of
from tidemark.sources import tables


def bar_rule_violation_predicates(as_of: str = settings.CLEAN_AS_OF):
    """Violation predicates of the clean-bar checks, each on its own (NULL passes)."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return [
        ("close_in_range", ~((l <= c) & (c <= h))),
        ("open_in_range", ~((l <= o) & (o <= h))),
        ("open_nonneg", o < 0), ("high_nonneg", h < 0), ("low_nonneg", l < 0),
        ("close_nonneg", c < 0), ("volume_nonneg", v < 0),
        ("date_not_future", F.col("trade_date") > F.lit(str(as_date(as_of))).cast("date")),
        ("load_not_future", F.col("loaded_at") > ts_ntz(as_of)),
        ("ticker_not_null", F.col("ticker").isNull()),
        ("close_not_null", c.isNull()),
    ]


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean-bar rule, how many typed raw bars break it (one scan)."""
    bars = conform_bars(tables.stock_bars(spark, data_dir))
    return checks.count_rule_violations(bars, bar_rule_violation_predicates())


def price_change_identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-change rows breaking |delta| = gain + loss or the sign rules."""
    pc = rsi.price_changes(spark, data_dir)
    d, g, l = F.col("delta"), F.col("gain"), F.col("loss")
    rules = [
        ("abs_identity", F.abs(F.abs(d) - (g + l)) <= 1e-9),
        ("gain_sign", ((d > 0) & (g == d)) | ((d <= 0) & (g == 0))),
        ("loss_sign", ((d < 0) & (l == -d)) | ((d >= 0) & (l == 0))),
        ("period_check_range", F.col("period_check").between(1, 14)),
    ]
    return checks.failing_rules(pc, rules, ["ticker", "rn"])


def rsi_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI rows with a negative ratio or an RSI outside 0..100."""
    facts = rsi.rsi_fact(spark, data_dir)
    rules = [
        ("sma_rs", F.col("sma_rs") >= 0), ("wilder_rs", F.col("wilder_rs") >= 0),
        ("sma_rsi", F.col("sma_rsi").between(0, 100)),
        ("wilder_rsi", F.col("wilder_rsi").between(0, 100)),
    ]
    return checks.failing_rules(facts, rules, ["trade_date", "ticker"])


def null_regime_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart bars that got no regime (dated between or after the regime periods)."""
    mart = mart_of(*load_inputs(spark, data_dir), as_of=settings.CLEAN_AS_OF)
    return checks.check_not_null(mart, "regime").select("trade_date", "ticker")


def orphan_mart_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart trade dates that no clean bar has."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    mart = mart_of(raw, index_raw, thresholds, as_of=settings.CLEAN_AS_OF)
    return checks.check_relationship(mart, "trade_date", clean_of(raw, settings.CLEAN_AS_OF), "trade_date")


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trade_date, ticker) keys occurring more than once among the clean bars."""
    return duplicate_keys(clean_of(tables.stock_bars(spark, data_dir), settings.CLEAN_AS_OF),
                          ["trade_date", "ticker"], "dupes")


def index_duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index days delivered more than once, and whether the deliveries disagree."""
    idx = tables.index_closes(spark, data_dir)
    return (idx.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.countDistinct("close").alias("distinct_closes"),
                 F.max(F.col("close").isNull()).alias("has_null"))
            .filter(F.col("deliveries") > 1))


def threshold_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold versions whose bounds do not strictly increase."""
    thr = tables.regime_thresholds(spark, data_dir)
    return checks.check_threshold_order(thr).select(
        "version_id", "complacent_max", "normal_max", "elevated_max")


def freshness_of(sources: dict[str, DataFrame], as_of: str, warn_hours: float = 12,
                 error_hours: float = 24) -> DataFrame:
    """Grade each source by the age of its newest load time."""
    rows = None
    for name, df in sources.items():
        one = df.agg(F.max("loaded_at").alias("max_loaded_at")).select(
            F.lit(name).alias("source"), "max_loaded_at")
        rows = one if rows is None else rows.unionByName(one)
    age = F.expr(f"timestampdiff(MICROSECOND, max_loaded_at, "
                 f"TIMESTAMP_NTZ '{as_of}')").cast("double") / F.lit(3.6e9)
    return (rows.withColumn("age_hours", age)
            .withColumn("status", F.when(F.col("age_hours") > error_hours, "error")
                        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass")))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness grade of the raw bar and index tables."""
    return freshness_of({"stocks": tables.stock_bars(spark, data_dir),
                         "index": tables.index_closes(spark, data_dir)},
                        settings.FRESHNESS_AS_OF)


def enforce_gold_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema check and NULL counts of the nine declared gold not-null constraints."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    facts = rsi.rsi_of(regimes.latest_closes_of(raw, settings.CLEAN_AS_OF))
    mart = mart_of(raw, index_raw, thresholds, as_of=settings.CLEAN_AS_OF)
    a = checks.enforce_contract(facts, schemas.RSI_FACT, schemas.RSI_FACT_NOT_NULL,
                                "rsi_fact", mode="warn")
    b = checks.enforce_contract(mart, schemas.REGIME_MART, schemas.REGIME_MART_NOT_NULL,
                                "regime_mart", mode="warn")
    return a.unionByName(b)
