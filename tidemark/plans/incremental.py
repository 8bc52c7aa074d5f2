"""Gold tables kept incrementally, and the jobs that profile and reconcile them.

Both gold tables are :class:`~tidemark.operators.merge.KeyedTable` folders in
the shared job folder.  The mart advances by a strict high-water mark on
trade_date (late or revised bars on or before it are not picked up); the
RSI table recomputes every series on full history and merges a 30-day
look-back, because a bar changes all later averages of its ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.literals import ts_ntz
from tidemark.operators import checks
from tidemark.operators import indicators as ind
from tidemark.operators.merge import KeyedTable, after_high_water, within_lookback
from tidemark.operators.profiles import profile_increment
from tidemark.plans import regimes, rsi, settings
from tidemark.plans.regimes import load_inputs
from tidemark.workspace import new_workspace

KEYS = ("trade_date", "ticker")


def mart_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, KEYS)


def rsi_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, KEYS)


def _publish(table: KeyedTable, df: DataFrame, declared, not_null, name: str,
             mode: str) -> DataFrame:
    """Check a full refresh against its contract, then replace the table.

    The schema is compared before anything runs.  The rows are written once,
    the not-null constraints are counted on the written rows (raising in
    ``error`` mode), and only then do they become the table.  Returns the
    not-null counts.
    """
    checks.enforce_contract(df, declared, (), name, mode="warn")
    return table.overwrite(df, lambda rows: checks.enforce_contract(rows, declared, not_null, name,
                                                                    mode=mode))


def refresh_mart(table: KeyedTable, raw: DataFrame, index_raw: DataFrame,
                 thresholds: DataFrame, as_of: str | None = None) -> DataFrame:
    """Full refresh of the regime mart: schema checked, NULLs reported, then overwritten."""
    mart = regimes.mart_of(raw, index_raw, thresholds, as_of=as_of)
    return _publish(table, mart, schemas.REGIME_MART, schemas.REGIME_MART_NOT_NULL,
                    "regime_mart", "warn")


def extend_mart(table: KeyedTable, raw: DataFrame, index_raw: DataFrame,
                thresholds: DataFrame, as_of: str | None = None) -> None:
    """Merge the bars dated after the mart's latest date (all bars if it is empty)."""
    hw = table.high_water()
    latest = after_high_water(regimes.latest_of(raw, as_of), hw)
    batch = regimes.mart_rows(latest, regimes.periods_of(index_raw, thresholds))
    table.merge(batch)


def _facts(raw: DataFrame, as_of: str | None, series: DataFrame | None) -> DataFrame:
    return rsi.rsi_of(regimes.latest_closes_of(raw, as_of)) if series is None else ind.rsi_rows(series, settings.RSI_PERIOD)


def refresh_rsi(table: KeyedTable, raw: DataFrame, as_of: str | None = None,
                series: DataFrame | None = None) -> DataFrame:
    """Full refresh of the RSI table; refuses NULL keys or a changed schema.

    ``series`` are the smoothed series of ``raw`` where they are stored already.
    """
    facts = _facts(raw, as_of, series)
    return _publish(table, facts, schemas.RSI_FACT, schemas.RSI_FACT_NOT_NULL, "rsi_fact",
                    "error")


def extend_rsi(table: KeyedTable, raw: DataFrame, as_of: str | None = None,
               lookback_days: int = settings.RSI_LOOKBACK_DAYS, series: DataFrame | None = None) -> None:
    """Recompute RSI on full history, then merge the look-back window and later rows.

    ``series`` are the smoothed series of ``raw`` where they are stored already.
    """
    hw = table.high_water()
    facts = _facts(raw, as_of, series)
    table.merge(within_lookback(facts, hw, lookback_days))


def repair_mart(table: KeyedTable, full: DataFrame) -> DataFrame:
    """Bring the mart to the full result; returns inserted and replaced rows by month.

    Only months with a difference are written, all of them at once.
    """
    values = [c for c in full.columns if c not in KEYS]
    stored = table.read().select(*[F.col(k).alias(f"_{k}") for k in KEYS], F.struct(*values).alias("_old"))
    same_key = (F.col("trade_date") == F.col("_trade_date")) & F.col("ticker").eqNullSafe(F.col("_ticker"))
    drift = (full.join(stored, same_key, "left").filter(~F.struct(*values).eqNullSafe(F.col("_old")))
             .select(*full.columns, F.col("_old").isNull().alias("_new")).checkpoint(eager=True))
    table.merge(drift.drop("_new"))
    return drift.groupBy(F.trunc("trade_date", "month").alias("trade_month")).agg(
        F.count_if("_new").alias("inserted"), F.count_if(~F.col("_new")).alias("replaced"))


def _before_cutoff(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("loaded_at") < ts_ntz(settings.INCREMENTAL_CUTOFF))


def _two_run_mart(spark: SparkSession, data_dir: str, keep_before: bool = False):
    """(profile of run 1's table or None, table after run 2)."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    ws = new_workspace(spark, "regime_mart")
    mart = mart_table(spark, f"{ws}/mart")
    refresh_mart(mart, _before_cutoff(raw), index_raw, thresholds, settings.CLEAN_AS_OF)
    before = None
    if keep_before:
        before = mart.read().agg(F.count(F.lit(1)).alias("rows_before"),
                                 F.max("trade_date").alias("latest_before"))
        before.write.parquet(f"{ws}/before_profile")
        before = spark.read.parquet(f"{ws}/before_profile")
    extend_mart(mart, raw, index_raw, thresholds, settings.CLEAN_AS_OF)
    return before, mart.read()


# --------------------------------------------------------------- named jobs

def regime_mart_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the regime mart table from scratch and return it."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    table = mart_table(spark, new_workspace(spark, "regime_mart") + "/mart")
    refresh_mart(table, raw, index_raw, thresholds, settings.CLEAN_AS_OF)
    return table.read()


def regime_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart built from loads before the cut-off, then extended by all later bars."""
    return _two_run_mart(spark, data_dir)[1]


def row_count_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and latest date of the mart before and after an incremental run."""
    before, after = _two_run_mart(spark, data_dir, keep_before=True)
    after_profile = after.agg(F.count(F.lit(1)).alias("rows"), F.max("trade_date").alias("latest"))
    sides = (before.select(F.lit(0).alias("_side"), F.col("rows_before").alias("rows"),
                           F.col("latest_before").alias("latest"))
             .unionByName(after_profile.select(F.lit(1).alias("_side"), "rows", "latest")))
    is_before, is_after = F.col("_side") == 0, F.col("_side") == 1
    rows_before = F.max(F.when(is_before, F.col("rows")))
    rows_after = F.max(F.when(is_after, F.col("rows")))
    return sides.agg(rows_before.alias("rows_before"), rows_after.alias("rows_after"),
                     (rows_after - rows_before).alias("rows_added"),
                     F.max(F.when(is_before, F.col("latest"))).alias("latest_before"),
                     F.max(F.when(is_after, F.col("latest"))).alias("latest_after"))


def increment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range and trading days of the incremental mart's rows after the cut-off date."""
    return profile_increment(regime_mart_incremental(spark, data_dir), settings.INCREMENT_AFTER)


def repair_mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the late and revised bars that the incremental mart skipped, counted by month."""
    raw, index_raw, thresholds = load_inputs(spark, data_dir)
    mart = mart_table(spark, new_workspace(spark, "regime_mart") + "/mart")
    refresh_mart(mart, _before_cutoff(raw), index_raw, thresholds, settings.CLEAN_AS_OF)
    extend_mart(mart, raw, index_raw, thresholds, settings.CLEAN_AS_OF)
    return repair_mart(mart, regimes.mart_of(raw, index_raw, thresholds, as_of=settings.CLEAN_AS_OF))


def mart_incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose incremental mart row is missing or differs from a full rebuild."""
    inc = regime_mart_incremental(spark, data_dir).withColumn("_present", F.lit(True))
    full = regimes.mart_of(*load_inputs(spark, data_dir), as_of=settings.CLEAN_AS_OF).withColumn("_present", F.lit(True))
    values = ("open", "high", "low", "close", "volume", "regime")
    changed = None
    for c in values:
        d = ~F.col(f"i.{c}").eqNullSafe(F.col(f"f.{c}"))
        changed = d if changed is None else changed | d
    kind = (F.when(F.col("i._present").isNull(), F.lit("only_full"))
            .when(F.col("f._present").isNull(), F.lit("only_incremental"))
            .when(changed, F.lit("changed")))
    j = inc.alias("i").join(full.alias("f"), list(KEYS), "full_outer")
    return j.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(*KEYS, "kind")


def rsi_fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the RSI table from scratch and return it."""
    raw = load_inputs(spark, data_dir)[0]
    table = rsi_table(spark, new_workspace(spark, "rsi_fact") + "/rsi")
    refresh_rsi(table, raw, settings.CLEAN_AS_OF)
    return table.read()


def rsi_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI built from loads before the cut-off, then refreshed over a 30-day look-back."""
    raw = load_inputs(spark, data_dir)[0]
    table = rsi_table(spark, new_workspace(spark, "rsi_fact") + "/rsi")
    refresh_rsi(table, _before_cutoff(raw), settings.CLEAN_AS_OF)
    extend_rsi(table, raw, settings.CLEAN_AS_OF)
    return table.read()
