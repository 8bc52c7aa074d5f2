"""Data-quality checks.

A check returns the rows that violate it; an empty result is a pass.  A
predicate that evaluates to NULL passes, as in SQL ``WHERE NOT (...)``.
Row-level rules over one table are evaluated together in a single
aggregate (one scan per table); key and relationship checks are grouped
aggregates and anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    cond = F.col(col).isNull()
    return df.filter(cond if where is None else (where & cond))


def check_expression(df: DataFrame, expr: Column | str, where: Column | None = None) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    bad = F.coalesce(~e, F.lit(False))
    return df.filter(bad if where is None else (where & bad))


def check_between(df: DataFrame, col: str, low, high) -> DataFrame:
    return check_expression(df, F.col(col).between(low, high))


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    return check_expression(df, F.col(col).isin(*values))


def check_unique(df: DataFrame, cols) -> DataFrame:
    """Key values (ignoring all-NULL keys) that occur more than once."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = None
    for c in cols:
        present = F.col(c).isNotNull() if present is None else present | F.col(c).isNotNull()
    return (df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .filter("n > 1"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Distinct child values (not NULL) that have no parent row."""
    keys = child.select(col).filter(F.col(col).isNotNull()).distinct()
    parents = parent.select(F.col(field_name).alias(col)).distinct()
    return keys.join(parents, col, "left_anti")


def check_threshold_order(thresholds: DataFrame) -> DataFrame:
    """Versions whose bounds do not strictly increase (a NULL bound is not reported)."""
    ok = (F.col("complacent_max") < F.col("normal_max")) & (F.col("normal_max") < F.col("elevated_max"))
    return thresholds.filter(~ok)


def failing_rules(df: DataFrame, rules: list[tuple[str, Column]], keys: list[str],
                  rule_col: str = "rule") -> DataFrame:
    """One row per (key, rule) that evaluates to false, in a single pass."""
    names = F.array(*[F.when(~rule, F.lit(name)) for name, rule in rules])
    return (df.select(*keys, F.explode(F.array_compact(names)).alias(rule_col)))


def count_rule_violations(df: DataFrame, rules: list[tuple[str, Column]],
                          rule_col: str = "rule", count_col: str = "violations") -> DataFrame:
    """Per rule, the number of rows breaking it; ``rules`` give the violation predicate."""
    agg = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"_r{i}")
                   for i, (_, v) in enumerate(rules)])
    stack = ", ".join(f"'{name}', _r{i}" for i, (name, _) in enumerate(rules))
    return agg.selectExpr(f"stack({len(rules)}, {stack}) AS ({rule_col}, {count_col})")


class ContractError(ValueError):
    """A table does not meet its declared schema or constraints."""


def schema_mismatches(df: DataFrame, declared: T.StructType) -> list[str]:
    """Differences in column names, order and types (nullability is checked as data)."""
    have = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if have == want:
        return []
    return [f"expected {want}, got {have}"]


def null_counts(df: DataFrame, table_name: str, columns) -> DataFrame:
    """One row per declared not-null column with its number of NULLs (one scan)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{table_name}', '{c}', _n{i}" for i, c in enumerate(columns))
    return agg.selectExpr(f"stack({len(columns)}, {stack}) AS (table_name, column_name, null_rows)")


def enforce_contract(df: DataFrame, declared: T.StructType, not_null, table_name: str,
                     mode: str = "error") -> DataFrame:
    """Check a table before it is written.

    Raises :class:`ContractError` when names or types differ from ``declared``.
    Returns the per-column NULL counts; in ``error`` mode a broken
    not-null constraint raises, in ``warn`` mode it is only reported.
    """
    problems = schema_mismatches(df, declared)
    if problems:
        raise ContractError(f"{table_name}: " + "; ".join(problems))
    if not not_null:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, null_rows bigint")
    counts = null_counts(df, table_name, list(not_null))
    if mode == "error":
        broken = [r for r in counts.collect() if r["null_rows"]]
        if broken:
            raise ContractError(f"{table_name}: NULLs in " + ", ".join(
                f"{r['column_name']} ({r['null_rows']})" for r in broken))
    return counts
