"""Impurity formulas over class-count columns.

Counts are kept as one column per class while scoring so that the
expressions stay inside whole-stage code generation. The counts may be
given as Columns or as SQL expressions (strings); with strings the whole
formula becomes one SQL expression, built with a single call into the JVM
instead of one call per operator, which matters for wide label sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _total(counts: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, counts)


def sum_sql(terms: Sequence[str]) -> str:
    """SQL for the left-to-right sum of the terms, parenthesised."""
    return "(" + " + ".join(terms) + ")"


def gini_sql(counts: Sequence[str], n: str | None = None) -> str:
    """SQL for 1 - sum((c / n)^2); 0 for an empty set."""
    n = sum_sql(counts) if n is None else n
    nd = f"CAST({n} AS DOUBLE)"
    squares = sum_sql([f"(CAST({c} AS DOUBLE) * CAST({c} AS DOUBLE))" for c in counts])
    return f"(CASE WHEN {n} > 0 THEN 1.0D - {squares} / ({nd} * {nd}) ELSE 0.0D END)"


def entropy_sql(counts: Sequence[str], n: str | None = None) -> str:
    """SQL for -sum(p log2 p) over classes present; 0 for an empty set."""
    n = sum_sql(counts) if n is None else n
    nd = f"CAST({n} AS DOUBLE)"
    terms = [
        f"(CASE WHEN {c} > 0 THEN (-(CAST({c} AS DOUBLE) / {nd})) * log2(CAST({c} AS DOUBLE) / {nd}) ELSE 0.0D END)"
        for c in counts
    ]
    return f"(CASE WHEN {n} > 0 THEN {sum_sql(terms)} ELSE 0.0D END)"


def gini_of(counts: Sequence[Column | str], n: Column | str | None = None) -> Column:
    """1 - sum((c / n)^2); 0 for an empty set."""
    if counts and all(isinstance(c, str) for c in counts) and (n is None or isinstance(n, str)):
        return F.expr(gini_sql(counts, n))
    n = _total(counts) if n is None else n
    nd = n.cast("double")
    squares = _total([c.cast("double") * c.cast("double") for c in counts])
    return F.when(n > 0, F.lit(1.0) - squares / (nd * nd)).otherwise(F.lit(0.0))


def entropy_of(counts: Sequence[Column | str], n: Column | str | None = None) -> Column:
    """-sum(p log2 p) over classes present; 0 for an empty set."""
    if counts and all(isinstance(c, str) for c in counts) and (n is None or isinstance(n, str)):
        return F.expr(entropy_sql(counts, n))
    n = _total(counts) if n is None else n
    nd = n.cast("double")
    terms = [F.when(c > 0, -(c.cast("double") / nd) * F.log2(c.cast("double") / nd)).otherwise(F.lit(0.0)) for c in counts]
    return F.when(n > 0, _total(terms)).otherwise(F.lit(0.0))


def impurity_of(counts: Column, n: Column, criterion: str) -> Column:
    """Impurity of an array of class counts with the sum ``n``; 0 for an empty set."""
    size = n.cast("double")
    if criterion == "gini":
        value = F.lit(1.0) - F.aggregate(counts, F.lit(0.0), lambda a, c: a + c.cast("double") * c) / (size * size)
    else:
        value = F.aggregate(counts, F.lit(0.0), lambda a, c: a - F.when(c > 0, c / size * F.log2(c / size)).otherwise(0.0))
    return F.when(n > 0, value).otherwise(F.lit(0.0))


def split_info_of(n_left: Column | str, n_right: Column | str) -> Column:
    """Entropy of the two side sizes; an empty side contributes 0."""
    return entropy_of([n_left, n_right])
