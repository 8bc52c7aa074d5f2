"""Declared schemas of the raw inputs and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

_D2 = T.DecimalType(18, 2)
_D0 = T.DecimalType(18, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_BARS = _schema(
    ("trade_date", T.DateType()), ("ticker", T.StringType()),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("volume", T.DoubleType()),
    ("loaded_at", T.TimestampNTZType()))

RAW_INDEX = _schema(
    ("trade_date", T.DateType()), ("close", T.DoubleType()),
    ("loaded_at", T.TimestampNTZType()))

THRESHOLDS = _schema(
    ("version_id", T.LongType()), ("version_name", T.StringType()),
    ("complacent_max", T.IntegerType()), ("normal_max", T.IntegerType()),
    ("elevated_max", T.IntegerType()), ("effective_date", T.DateType()),
    ("notes", T.StringType()))

CENT_BARS = _schema(
    ("trade_date", T.DateType()), ("ticker", T.StringType()),
    ("open", _D2), ("high", _D2), ("low", _D2), ("close", _D2), ("volume", _D2),
    ("loaded_at", T.TimestampNTZType()))

REGIME_MART = _schema(
    ("trade_date", T.DateType()), ("ticker", T.StringType()),
    ("open", _D2), ("high", _D2), ("low", _D2), ("close", _D2),
    ("volume", _D0), ("regime", T.StringType()))

RSI_FACT = _schema(
    ("trade_date", T.DateType()), ("ticker", T.StringType()),
    ("sma_rs", _D2), ("sma_rsi", _D2), ("wilder_rs", _D2), ("wilder_rsi", _D2))

REGIME_HISTORY = _schema(
    ("trade_date", T.DateType()), ("close", _D2), ("regime", T.StringType()),
    ("loaded_at", T.TimestampNTZType()), ("valid_from", T.TimestampNTZType()),
    ("valid_to", T.TimestampNTZType()))

BAR_HISTORY = _schema(
    *[(f.name, f.dataType) for f in CENT_BARS.fields],
    ("valid_from", T.TimestampNTZType()), ("valid_to", T.TimestampNTZType()))

# Not-null constraints declared on the two gold tables.
RSI_FACT_NOT_NULL = ("trade_date", "ticker")
REGIME_MART_NOT_NULL = ("trade_date", "ticker", "open", "high", "low", "volume", "regime")
