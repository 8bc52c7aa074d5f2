"""Typed literals.

The market tables keep load times as ``timestamp_ntz``.  A Python
``datetime`` literal would become a zoned timestamp, so clocks and
cut-offs are built from text and cast, which involves no zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_ntz(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ``'YYYY-MM-DD HH:MM:SS'`` text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | _dt.date) -> Column:
    """A ``date`` literal from ``'YYYY-MM-DD'`` text or a date."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_date(value: str | _dt.date | _dt.datetime) -> _dt.date:
    """Parse a date-like argument into a ``datetime.date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def now() -> str:
    """The current time in UTC, as text for :func:`ts_ntz`."""
    return _dt.datetime.now(_dt.UTC).replace(tzinfo=None).isoformat(sep=" ")
