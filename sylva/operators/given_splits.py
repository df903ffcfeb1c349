"""Scores splits that are given: how well a threshold or a set of categories separates the labels."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.splits import rounded_gain


def score_sides(sides: DataFrame, keys: Sequence[str], label: str = "label", min_instances: int = 10, min_info_gain: float = 0.01) -> DataFrame:
    """Gini gain of every split, from one row per sample and split with the boolean ``goes_left``.

    Returns ``keys, left_rows, right_rows, gain, valid``; a valid split has at least ``min_instances``
    rows on both sides and a gain of at least ``min_info_gain``.
    """
    counts = sides.groupBy(*keys, label).agg(F.count_if("goes_left").alias("l"), F.count_if(~F.col("goes_left")).alias("r"))
    square = {name: F.sum(F.expr(f"CAST({value} AS DOUBLE) * ({value})")).alias(name) for name, value in (("ll", "l"), ("rr", "r"), ("nn", "l + r"))}
    sums = counts.groupBy(*keys).agg(F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"), *square.values())
    gini = "(CASE WHEN {1} > 0 THEN 1 - {0} / (CAST({1} AS DOUBLE) * {1}) ELSE 0 END)"
    left, right, whole = (gini.format(s, n) for s, n in (("ll", "left_rows"), ("rr", "right_rows"), ("nn", "(left_rows + right_rows)")))
    gain = rounded_gain(F.expr(f"{whole} - (left_rows * {left} + right_rows * {right}) / (left_rows + right_rows)"))
    scored = sums.select(*keys, "left_rows", "right_rows", gain.alias("gain"))
    return scored.withColumn("valid", (F.least("left_rows", "right_rows") >= min_instances) & (F.col("gain") >= min_info_gain))


def score_given_splits(df: DataFrame, splits: Sequence[tuple[str, float | Collection[str]]], label: str = "label", **limits) -> DataFrame:
    """Scores a list of ``(feature, threshold)`` and ``(feature, categories)`` on the rows of ``df`` that have a label.

    A row goes left when its value is at most the threshold, or one of the categories; NULL and
    NaN go right. ``split`` in the result is the position in the list. A split of an empty table has no row.
    """
    tests = []
    for at, (feature, rule) in enumerate(splits):
        value = F.col(f"`{feature}`")
        number = value.try_cast("double")
        left = value.cast("string").isin(*rule) if isinstance(rule, Collection) else ~F.isnan(number) & (number <= rule)
        tests.append(F.struct(F.lit(at).alias("split"), F.coalesce(left, F.lit(False)).alias("goes_left")))
    sides = df.where(F.col(label).isNotNull()).select(label, F.inline(F.array(*tests)))
    return score_sides(sides, ["split"], label, **limits)
