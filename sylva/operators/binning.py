"""Binning of continuous, ordered and unordered features.

Equal-frequency bins are fitted, then applied:

- fitting counts rows per (feature, value), takes each value's exact rank
  from the bucketed running sums of the split search, and keeps, per
  feature, the largest value of every non-empty bin: at most ``num_bins``
  edges per feature reach the driver;
- applying compares each value with its feature's edges in one projection,
  so the input rows are never joined, sorted or gathered in one task.

Equal values always share a rank and therefore a bin, which ``ntile`` or a
global ``percent_rank`` window cannot guarantee without sorting everything
in one partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.operators import splits as S


def _sql_double(v: float) -> str:
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{float(v)!r}D"


def value_ranks(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """``(fpos, value, c0, l0, t0)`` per distinct non-NULL value: its rows, rows <= it, and all non-NULL rows.

    NaN is a value here and ranks above every number.
    """
    arr = F.array(*[F.struct(F.lit(i).alias("fpos"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)])
    long_rows = df.select(F.inline(arr)).filter(F.col("value").isNotNull())
    hist = long_rows.groupBy("fpos", "value").agg(F.count(F.lit(1)).alias("c0"))
    cuts = S.feature_cuts(df, columns, buckets)
    return S.running_counts(hist, [], 1, cuts)


def fit_equal_frequency(
    df: DataFrame, columns: Sequence[str], num_bins: Sequence[int] | int, literal: bool = False
) -> dict[str, list[tuple[float, int]]]:
    """Per column, ``[(upper_value, bin), ...]`` ascending: the largest value of each non-empty bin.

    Exact mode: n = non-NULL rows (NaN included), rank = 1 + rows with a
    smaller value, bin = min(k-1, floor((rank-1) k / (n-1))), 0 when n = 1.
    Literal mode reproduces ``int(percent_rank / (1.0 / k))`` with NULLs
    ranked first and counted in n, so a unique maximum lands in bin k.
    """
    bins = [num_bins] * len(columns) if isinstance(num_bins, int) else list(num_bins)
    ranks = value_ranks(df, columns)
    k = F.element_at(F.array(*[F.lit(int(b)) for b in bins]), F.col("fpos") + 1).cast("long")
    smaller = F.col("l0") - F.col("c0")
    if literal:
        nulls = df.agg(
            F.count(F.lit(1)).alias("n_all"), *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(columns)]
        ).first()
        n_all = int(nulls["n_all"])
        null_counts = F.element_at(F.array(*[F.lit(int(nulls[f"z{i}"])) for i in range(len(columns))]), F.col("fpos") + 1)
        rank0 = (smaller + null_counts).cast("double")
        width = F.lit(1.0) / k.cast("double")
        bin_col = F.lit(0).cast("long") if n_all <= 1 else ((rank0 / F.lit(float(n_all - 1))) / width).cast("long")
    else:
        ranks = ranks.withColumn("k", k)
        bin_col = F.expr("CASE WHEN t0 <= 1 THEN 0L ELSE least(k - 1, (l0 - c0) * k div (t0 - 1)) END")
    edges = ranks.withColumn("bin", bin_col).groupBy("fpos", "bin").agg(F.max("value").alias("upper"))
    out: dict[str, list[tuple[float, int]]] = {c: [] for c in columns}
    for r in edges.collect():
        out[columns[r["fpos"]]].append((float(r["upper"]), int(r["bin"])))
    for c in out:
        out[c].sort(key=lambda e: (math.isnan(e[0]), e[0]))
    return out


def apply_edges(column: str, edges: list[tuple[float, int]], null_bin: int | None = None) -> Column:
    """The bin of each value from fitted edges; NULL values get ``null_bin``."""
    if not edges:
        return F.lit(null_bin).cast("int")
    v = f"CAST(`{column}` AS DOUBLE)"
    whens = " ".join(f"WHEN {v} <= {_sql_double(u)} THEN {b}" for u, b in edges[:-1])
    null_sql = "NULL" if null_bin is None else str(int(null_bin))
    return F.expr(f"CASE WHEN `{column}` IS NULL THEN {null_sql} {whens} ELSE {edges[-1][1]} END").cast("int")


def bin_top(column: str, edges: list[tuple[float, int]]) -> Column:
    """The largest value of each value's bin from fitted edges; NULL for the highest bin and for NULL."""
    whens = " ".join(f"WHEN `{column}` <= {_sql_double(u)} THEN {_sql_double(u)}" for u, _ in edges[:-1])
    return F.expr(f"CASE {whens} END" if whens else "NULL").cast("double")


def ordered_codes(column: str, order: Sequence[str]) -> Column:
    """0-based position of the value in a declared order; NULL for NULL or values outside it."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]).cast("array<string>"), F.col(column).cast("string"))
    return F.when(pos > 0, (pos - 1).cast("int"))


def category_codes(df: DataFrame, column: str, limit: int = 100_000) -> Column:
    """0-based position among the column's distinct non-NULL values in code-point order.

    The dictionary (distinct values) is collected once; it is bounded by
    ``limit``.
    """
    values = [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return ordered_codes(column, sorted(values))


def approx_edges(df: DataFrame, columns: Sequence[str], num_bins: int = 10, accuracy: int = 10_000) -> DataFrame:
    """``(feature, q, edge)``: approximate quantile edges q/num_bins of each column in one pass.

    NULL and NaN are skipped; the rank error is at most n / ``accuracy``.
    """
    probs = [q / num_bins for q in range(1, num_bins)]
    clean = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns]
    row = df.agg(*[F.percentile_approx(c, probs, accuracy).alias(f"e{i}") for i, c in enumerate(clean)])
    entries = [
        F.struct(F.lit(c).alias("feature"), F.lit(q).alias("q"), F.col(f"e{i}")[q - 1].alias("edge"))
        for i, c in enumerate(columns)
        for q in range(1, num_bins)
    ]
    return row.select(F.inline(F.array(*entries))).filter(F.col("edge").isNotNull())
