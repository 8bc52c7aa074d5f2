"""Deliveries that arrive too late for the regular RSI refresh.

The refresh recomputes the last 30 days.  A bar that arrives later than that
changes stored history without being seen, unless it only repeats what is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.cleaning import BAR_COLUMNS, DELIVERY_TIE_ORDER, VALUE_COLUMNS, newest_per_key
from tidemark.plans.settings import RSI_LOOKBACK_DAYS as LATE_DAYS


def deliveries_of(clean: DataFrame) -> DataFrame:
    """One row per bar key and load time; of several, the greatest by close, volume, open, high and low."""
    bars = clean.filter(F.col("ticker").isNotNull()).select(*BAR_COLUMNS)
    return newest_per_key(bars, ("trade_date", "ticker", "loaded_at"), DELIVERY_TIE_ORDER)


def late_deliveries(deliveries: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Deliveries more than ``late_days`` after their trade date, and what they change.

    ``kind`` is ``new`` for the first delivery of its key, ``repeated`` if all
    values equal those of the key's previous delivery, else ``revised``.
    """
    values = F.struct(*VALUE_COLUMNS)
    before = F.lag(values).over(Window.partitionBy("trade_date", "ticker").orderBy("loaded_at"))
    kind = F.when(F.col("_before").isNull(), "new").when(F.col("_before") == values, "repeated").otherwise("revised")
    return (deliveries.withColumn("_before", before)
            .filter(F.date_diff(F.to_date("loaded_at"), "trade_date") > late_days)
            .select("trade_date", "ticker", "loaded_at", "close", "volume", kind.alias("kind")))
