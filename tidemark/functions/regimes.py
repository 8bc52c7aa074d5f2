"""Regime labels from effective-dated upper bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regime labels, from calmest to most stressed.
REGIMES = ("complacent", "normal", "elevated", "crisis")
STRESS_REGIMES = ("elevated", "crisis")


def classify(value: Column | str, bounds: tuple[str, str, str] = (
        "complacent_max", "normal_max", "elevated_max"),
        labels: tuple[str, ...] = REGIMES) -> Column:
    """Label ``value`` by inclusive upper bounds, tested in order.

    A value on a bound takes the lower regime and a value above every bound
    takes the last label.  When the bounds do not increase the first
    matching test still wins, so a label can become unreachable.  A NULL
    value gets no label.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(v <= F.col(bounds[0]), F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(v <= F.col(bound), F.lit(label))
    return expr.when(v.isNotNull(), F.lit(labels[-1]))
