"""Unordered categories: subset masks and the best subset split.

A category with k values has 2^k - 1 non-empty subsets; value j (in
ascending code-point order) owns bit j of the mask. Rows are first reduced
to counts per (value, label), so the subset enumeration works on at most
k x labels rows whatever the table size; each count row is then expanded
to the masks that contain its value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.splits import rounded_gain

MAX_SUBSET_VALUES = 20


def category_values(df: DataFrame, column: str, limit: int = MAX_SUBSET_VALUES) -> list[str]:
    """Distinct non-NULL values in ascending order: the category vocabulary (bounded by ``limit``)."""
    values = [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} values; subset enumeration would exceed 2^{limit} masks")
    return sorted(values)


def value_code(column: str, values: list[str]) -> Column:
    """0-based position of the value in ``values``; NULL for NULL or unknown values."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), F.col(column))
    return F.when(pos > 0, (pos - 1).cast("int"))


def mask_members(mask: Column, values: list[str]) -> Column:
    """The values whose bits are set in ``mask``, ascending."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.filter(arr, lambda _, i: F.bit_get(mask, i) == 1)


def masks_with_bit(code: Column, max_mask: int) -> Column:
    """Array of masks in 1..max_mask whose bit ``code`` is set."""
    seq = F.sequence(F.lit(1).cast("long"), F.lit(max_mask).cast("long"))
    return F.filter(seq, lambda m: F.bit_get(m, code) == 1)


def subset_counts(df: DataFrame, column: str, label: str = "label") -> DataFrame:
    """``(mask, categories, label, rows)`` for every non-empty subset of the values of ``column``.

    Rows with a NULL value or label are ignored.
    """
    rows = df.filter(F.col(column).isNotNull() & F.col(label).isNotNull())
    values = category_values(rows, column)
    if not values:
        return rows.select(
            F.lit(None).cast("long").alias("mask"), F.array().cast("array<string>").alias("categories"),
            F.col(label).alias("label"), F.lit(0).cast("long").alias("rows"),
        ).limit(0)
    counts = rows.groupBy(column, label).agg(F.count(F.lit(1)).alias("cnt"))
    full = (1 << len(values)) - 1
    expanded = counts.select(
        F.explode(masks_with_bit(value_code(column, values), full)).alias("mask"), F.col(label).alias("label"), "cnt"
    )
    out = expanded.groupBy("mask", "label").agg(F.sum("cnt").alias("rows"))
    return out.select("mask", mask_members(F.col("mask"), values).alias("categories"), "label", "rows")


def best_subset_split(df: DataFrame, column: str, label: str = "label") -> DataFrame:
    """The subset of ``column`` values that best separates ``label`` by Gini.

    Each partition is searched once: masks 1 .. 2^(k-1) - 1 keep the last
    value on the right. Left holds rows whose value is in the subset; right
    holds all others, NULL values included. Returns one row
    ``(mask, categories, left_rows, right_rows, gain)`` with the highest
    gain rounded to 10 places, ties to the lowest mask; no row when k < 2.
    """
    rows = df.filter(F.col(label).isNotNull())
    values = category_values(rows, column)
    k = len(values)
    if k < 2:
        return rows.select(
            F.lit(None).cast("long").alias("mask"), F.array().cast("array<string>").alias("categories"),
            F.lit(None).cast("long").alias("left_rows"), F.lit(None).cast("long").alias("right_rows"),
            F.lit(None).cast("double").alias("gain"),
        ).limit(0)
    counts = rows.groupBy(column, label).agg(F.count(F.lit(1)).alias("cnt"))
    # Label totals over every row (NULL categories included) and the table
    # size: a table with one row per label.
    whole = Window.partitionBy(F.lit(0))
    totals = (
        counts.groupBy(label).agg(F.sum("cnt").alias("t"))
        .withColumn("n", F.sum("t").over(whole))
        .withColumn("t2", F.sum(F.col("t").cast("double") * F.col("t")).over(whole))
    )
    max_mask = (1 << (k - 1)) - 1
    expanded = counts.filter(F.col(column).isNotNull()).select(
        F.explode(masks_with_bit(value_code(column, values), max_mask)).alias("mask"), label, "cnt"
    )
    per_label = expanded.groupBy("mask", label).agg(F.sum("cnt").alias("l")).join(F.broadcast(totals), label)
    lt = F.col("t") - F.col("l")
    per_mask = per_label.groupBy("mask").agg(
        F.sum("l").alias("left_rows"),
        F.sum(F.col("l").cast("double") * F.col("l")).alias("l2"),
        F.sum(F.col("t").cast("double") * F.col("t") - lt.cast("double") * lt).alias("corr"),
        F.first("n").alias("n"),
        F.first("t2").alias("t2"),
    )
    n = F.col("n").cast("double")
    nl = F.col("left_rows").cast("double")
    nr = (F.col("n") - F.col("left_rows")).cast("double")
    r2 = (F.col("t2") - F.col("corr")).cast("double")
    g_parent = F.lit(1.0) - F.col("t2").cast("double") / (n * n)
    g_left = F.when(nl > 0, F.lit(1.0) - F.col("l2").cast("double") / (nl * nl)).otherwise(F.lit(0.0))
    g_right = F.when(nr > 0, F.lit(1.0) - r2 / (nr * nr)).otherwise(F.lit(0.0))
    scored = per_mask.select(
        "mask",
        "left_rows",
        (F.col("n") - F.col("left_rows")).alias("right_rows"),
        (g_parent - (nl * g_left + nr * g_right) / n).alias("gain"),
    )
    best = scored.withColumn("gain_r", rounded_gain()).agg(
        F.min(F.struct((-F.col("gain_r")).alias("neg"), "mask", "left_rows", "right_rows", "gain")).alias("b")
    )
    return best.select(
        F.col("b.mask").alias("mask"),
        mask_members(F.col("b.mask"), values).alias("categories"),
        F.col("b.left_rows").alias("left_rows"),
        F.col("b.right_rows").alias("right_rows"),
        F.col("b.gain").alias("gain"),
    ).filter(F.col("mask").isNotNull())
