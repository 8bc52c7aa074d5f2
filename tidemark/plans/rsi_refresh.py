"""An RSI table that each load extends or corrects, without computing its history again.

Beside the RSI table, a folder keeps the newest delivery of every bar, the
averages behind every RSI row, and one small row of state per ticker.  New bars
continue a ticker from that row.  A late or revised bar restarts it from the
averages before that bar, which are looked up month by month, backwards.  Only
rows whose values change are written, and so only their months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.literals import ts_ntz
from tidemark.operators import checks
from tidemark.operators import rsi_state as st
from tidemark.operators.cleaning import DELIVERY_TIE_ORDER
from tidemark.operators.merge import KeyedTable, merge_upsert
from tidemark.operators.sizing import bounded_broadcast
from tidemark.plans import regimes, settings
from tidemark.plans.rsi_state import full_series
from tidemark.sources import tables
from tidemark.workspace import new_workspace

KEYS = ["trade_date", "ticker"]
ORDER = ("loaded_at",) + DELIVERY_TIE_ORDER


def changed_rows(rows: DataFrame, table: KeyedTable) -> DataFrame:
    """The ``rows`` that the table lacks or holds with other values, and whether they are ``_new``."""
    values = F.struct(*[c for c in rows.columns if c not in table.keys])
    stored = table.read_months(table.months_of(rows)).select(*table.keys, values.alias("_old"))
    return (rows.join(stored, table.keys, "left").filter(~values.eqNullSafe(F.col("_old")))
            .select(*rows.columns, F.col("_old").isNull().alias("_new")))


class RsiTables:
    """The RSI table below ``folder`` and what its next refresh starts from."""

    def __init__(self, spark: SparkSession, folder: str, period: int = settings.RSI_PERIOD,
                 as_of: str | None = None):
        self.spark, self.period, self.as_of = spark, period, as_of
        self.bars = KeyedTable(spark, f"{folder}/latest_bars", KEYS)
        self.series = KeyedTable(spark, f"{folder}/rsi_series", KEYS)
        self.facts = KeyedTable(spark, f"{folder}/rsi_fact", KEYS)
        self.state = KeyedTable(spark, f"{folder}/rsi_state", ["ticker"], "last_date")

    def _rows(self, series: DataFrame) -> DataFrame:
        # Past the first period the row number no longer matters; without it, a late bar leaves later rows as they are.
        return series.withColumn("rn", F.least("rn", F.lit(self.period)))

    def build(self, deliveries: DataFrame) -> None:
        """Compute all tables from scratch."""
        latest = regimes.latest_of(deliveries, self.as_of).select(*schemas.CENT_BARS.fieldNames())
        latest = latest.checkpoint(eager=True)
        self.series.overwrite(self._rows(full_series(latest, self.period)))
        self.facts.overwrite(st.rsi_from_series(self.series.read(), self.period), lambda rows: checks.enforce_contract(
            rows, schemas.RSI_FACT, schemas.RSI_FACT_NOT_NULL, "rsi_fact", mode="error"))
        self.state.overwrite(st.series_state(self.series.read(), self.period))
        self.bars.overwrite(latest)

    def _newest(self, deliveries: DataFrame) -> DataFrame:
        """The deliveries that replace a stored bar or add one; ``_changed`` if the close is new."""
        latest = regimes.latest_of(deliveries, self.as_of).select(*schemas.CENT_BARS.fieldNames())
        latest = latest.checkpoint(eager=True)
        stored = self.bars.read_months(self.bars.months_of(latest)).select(*KEYS, F.struct(*ORDER).alias("_stored"))
        newer = F.col("_stored").isNull() | (F.struct(*ORDER) > F.col("_stored"))
        changed = ~F.col("close").eqNullSafe(F.col("_stored.close"))
        return (latest.join(stored, KEYS, "left").filter(newer)
                .select(*latest.columns, changed.alias("_changed")).checkpoint(eager=True))

    def _states_before(self, late: DataFrame) -> DataFrame:
        """The state of each ticker just before its date ``_from``.

        Goes back month by month, in growing steps, until a ticker's last
        ``period - 1`` rows or its first row are found.
        """
        months, found, step = self.series.months(), [], 2
        while True:
            newest = late.agg(F.max(F.year("_from") * 100 + F.month("_from"))).first()[0]
            months = [m for m in months if newest and m <= newest]
            if not months:
                break
            rows = self.series.read_months(months[:step]).join(bounded_broadcast(late), "ticker")
            found.append(rows.filter(F.col("trade_date") < F.col("_from")).drop("_from").checkpoint(eager=True))
            known = reduce(DataFrame.unionByName, found).groupBy("ticker").agg(
                F.count("*").alias("n"), F.min("rn").alias("first")).filter((F.col("n") >= self.period - 1) | (F.col("first") == 1))
            late = late.join(known, "ticker", "left_anti").checkpoint(eager=True)
            months, step = months[step:], 2 * step
        rows = reduce(DataFrame.unionByName, found, self.spark.createDataFrame([], st.SERIES_SCHEMA))
        return st.series_state(rows, self.period)

    def refresh(self, deliveries: DataFrame) -> DataFrame:
        """Take in new deliveries; afterwards all tables equal a build from every delivery so far.

        Returns, for each ticker with a new or changed close, the first such
        date and how many RSI rows were inserted and replaced.  The stored bars
        are updated last, so a refresh repeated after a stop finds the same
        changes; deliveries taken in before change nothing.
        """
        if not self.bars.exists():
            self.build(self.spark.createDataFrame([], schemas.RAW_BARS))
        won = self._newest(deliveries)
        starts = won.filter("_changed").groupBy("ticker").agg(F.min("trade_date").alias("_from"))
        known = starts.join(self.state.read(), "ticker", "left").checkpoint(eager=True)
        behind = F.coalesce(F.col("_from") <= F.col("last_date"), F.lit(False))
        late = known.filter(behind).select("ticker", "_from")
        ahead = known.filter(~behind)
        state = ahead.filter("last_date IS NOT NULL").drop("_from").unionByName(self._states_before(late))
        state = state.checkpoint(eager=True)
        # Tickers that only go on need none of their stored bars.
        new = won.drop("_changed")
        redo = new.join(ahead.select("ticker"), "ticker", "left_semi")
        first = late.agg(F.min(F.year("_from") * 100 + F.month("_from"))).first()[0]
        if first:
            stored = self.bars.read_months([m for m in self.bars.months() if m >= first])
            again = merge_upsert(stored, new, KEYS).join(bounded_broadcast(late), "ticker")
            redo = redo.unionByName(again.filter(F.col("trade_date") >= F.col("_from")).drop("_from"))
        series = self._rows(st.extend_series(redo, state, self.period)).checkpoint(eager=True)
        facts = changed_rows(st.rsi_from_series(series, self.period), self.facts).checkpoint(eager=True)
        self.facts.merge(facts.drop("_new"))
        self.series.merge(changed_rows(series, self.series).drop("_new"))
        after = merge_upsert(self.state.read(), st.advance_state(state, series, self.period), ["ticker"])
        self.state.overwrite(after)
        self.bars.merge(new)
        counts = facts.groupBy("ticker").agg(F.count_if("_new").alias("inserted"), F.count_if(~F.col("_new")).alias("replaced"))
        zero = F.lit(0).cast("long")
        return known.select("ticker", F.col("_from").alias("first_change")).join(counts, "ticker", "left").select(
            "ticker", "first_change", F.coalesce("inserted", zero).alias("inserted"), F.coalesce("replaced", zero).alias("replaced"))


def refresh_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the RSI table of the loads before the cut-off up to date, and report the changes by ticker."""
    raw = tables.stock_bars(spark, data_dir)
    rsi = RsiTables(spark, new_workspace(spark, "rsi_refresh"), as_of=settings.CLEAN_AS_OF)
    early = F.col("loaded_at") < ts_ntz(settings.INCREMENTAL_CUTOFF)
    rsi.build(raw.filter(early))
    return rsi.refresh(raw.filter(~early))
