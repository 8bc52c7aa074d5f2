"""Cent arithmetic shared by every job.

Prices, averages and indicators are stored as ``decimal(18,2)``.  Values
reach cents through one rule, applied wherever the jobs round:

    cents(x) = round_half_away_from_zero(double(x) * 100) / 100

The multiplication is done in double precision on purpose; it decides
ties the same way wherever the rule is applied, which a direct decimal
cast does not (1.005 would become 1.01 by cast but 1.00 by this rule).

The rounding is written with ``floor`` on the exact double (``a - floor(a)``
is exact), which equals rounding half away from zero and avoids a
``BigDecimal`` per value; the whole number of cents then becomes a decimal
by an exact multiplication with 0.01.  Everything stays a JVM-side
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

CENTS = "decimal(18,2)"
WHOLE = "decimal(18,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(v: Column) -> Column:
    """Whole number (bigint) nearest to a double, halves away from zero."""
    a = F.abs(v)
    f = F.floor(a)
    return F.when(a - f >= 0.5, f + 1).otherwise(f) * F.signum(v).cast("long")


def cent_units_of(x: Column | str) -> Column:
    """Whole number of cents of a number by the double-precision rule."""
    return round_half_away(_col(x).cast("double") * F.lit(100.0))


def cents(x: Column | str) -> Column:
    """Round a number to cents by the double-precision rule; NULL stays NULL."""
    return from_cent_units(cent_units_of(x))


def whole(x: Column | str) -> Column:
    """Round a number to a whole ``decimal(18,0)``, halves away from zero."""
    return F.round(_col(x).cast("decimal(38,2)"), 0).cast(WHOLE)


def to_cent_units(x: Column | str) -> Column:
    """Exact integer number of cents of a ``decimal(18,2)`` value."""
    return (_col(x) * F.lit(100)).cast("bigint")


def in_cent_units(df: DataFrame, x: str) -> Column:
    """A column in whole cents: as it is if it holds whole numbers, else converted."""
    return F.col(x) if isinstance(df.schema[x].dataType, LongType) else to_cent_units(x)


def from_cent_units(x: Column | str) -> Column:
    """Inverse of :func:`to_cent_units`, exact (up to 10^16 cents)."""
    return (_col(x).cast("decimal(16,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(CENTS)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double, NULL when the denominator is 0 or NULL."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)
