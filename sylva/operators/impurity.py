"""Impurity of grouped labels: class distributions, Gini, entropy, majority and centroids.

Every statistic is computed from per-(group, label) counts, which are
aggregated map-side first; a group that holds a third of the table is
therefore reduced to a handful of rows before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_counts(df: DataFrame, by: Sequence[str], label: str = "label", weight: str | None = None) -> DataFrame:
    """``(by, label, cnt)``: rows (or summed weights) per group and label, NULL labels kept."""
    agg = F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))
    return df.groupBy(*by, label).agg(agg.alias("cnt"))


def _xlogx(c: Column) -> Column:
    cd = c.cast("double")
    return F.when(c > 0, cd * F.log2(cd)).otherwise(F.lit(0.0))


def gini_from_counts(n: Column, sum_sq: Column) -> Column:
    nd = n.cast("double")
    return F.when(n > 0, F.lit(1.0) - sum_sq.cast("double") / (nd * nd)).otherwise(F.lit(0.0))


def entropy_from_counts(n: Column, sum_xlogx: Column) -> Column:
    """-sum p log2 p = log2 n - sum(c log2 c) / n."""
    nd = n.cast("double")
    return F.when(n > 0, F.greatest(F.lit(0.0), F.log2(nd) - sum_xlogx / nd)).otherwise(F.lit(0.0))


def impurity_by(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    weight: str | None = None,
) -> DataFrame:
    """``(by, n, gini, entropy, majority, majority_rows)`` per group over non-NULL labels.

    Groups whose labels are all NULL keep a row with n = 0 and impurity 0.
    The majority is the most frequent label, ties to the lowest label.
    """
    counts = label_counts(df, by, label, weight)
    present = F.col(label).isNotNull()
    cnt = F.when(present, F.col("cnt")).otherwise(F.lit(0).cast("long"))
    best = F.min(F.when(present, F.struct((-F.col("cnt")).alias("neg"), F.col(label).alias("label"), F.col("cnt").alias("rows"))))
    out = counts.groupBy(*by).agg(
        F.sum(cnt).alias("n"),
        F.sum(cnt.cast("double") * cnt.cast("double")).alias("sum_sq"),
        F.sum(_xlogx(cnt)).alias("sum_xlogx"),
        best.alias("best"),
    )
    return out.select(
        *by,
        "n",
        gini_from_counts(F.col("n"), F.col("sum_sq")).alias("gini"),
        entropy_from_counts(F.col("n"), F.col("sum_xlogx")).alias("entropy"),
        F.col("best.label").alias("majority"),
        F.col("best.rows").alias("majority_rows"),
    )


def fixed_split_gain(df: DataFrame, by: Sequence[str], left: Column, label: str = "label") -> DataFrame:
    """Information gain and split information of one fixed split, per group.

    ``left`` is a boolean column; rows where it is not true (false or NULL)
    are on the right. Returns ``(by, n, left_rows, right_rows, info_gain,
    split_info, gain_ratio)``; the gain ratio is 0 when the split
    information is 0.
    """
    side = df.select(*by, label, F.coalesce(left, F.lit(False)).alias("is_left"))
    counts = side.groupBy(*by, label).agg(
        F.count_if(F.col("is_left")).alias("cl"),
        F.count_if(~F.col("is_left")).alias("cr"),
    )
    ct = F.col("cl") + F.col("cr")
    per = counts.groupBy(*by).agg(
        F.sum(ct).alias("n"),
        F.sum("cl").alias("left_rows"),
        F.sum("cr").alias("right_rows"),
        F.sum(_xlogx(ct)).alias("xt"),
        F.sum(_xlogx(F.col("cl"))).alias("xl"),
        F.sum(_xlogx(F.col("cr"))).alias("xr"),
    )
    h_all = entropy_from_counts(F.col("n"), F.col("xt"))
    h_left = entropy_from_counts(F.col("left_rows"), F.col("xl"))
    h_right = entropy_from_counts(F.col("right_rows"), F.col("xr"))
    nd = F.col("n").cast("double")
    info = h_all - (F.col("left_rows") * h_left + F.col("right_rows") * h_right) / nd
    split_info = entropy_from_counts(F.col("n"), _xlogx(F.col("left_rows")) + _xlogx(F.col("right_rows")))
    out = per.select(*by, "n", "left_rows", "right_rows", info.alias("info_gain"), split_info.alias("split_info"))
    return out.withColumn(
        "gain_ratio", F.when(F.col("split_info") == 0, F.lit(0.0)).otherwise(F.col("info_gain") / F.col("split_info"))
    )


def centroids(df: DataFrame, by: str, label: str = "label", kind: str = "rate") -> DataFrame:
    """Centroid of each category value, used to order categories for split search.

    ``kind``: ``entropy`` (label entropy, the multi-class centroid),
    ``count`` (rows with label 1, the binary-class centroid) or ``rate``
    (mean label, the regression centroid). Values without rows are absent.
    """
    if kind == "entropy":
        imp = impurity_by(df.filter(F.col(label).isNotNull()), [by], label)
        return imp.select(by, "n", F.col("entropy").alias("centroid"))
    if kind == "count":
        return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("centroid"))
    if kind in ("rate", "regression"):
        return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("centroid"))
    raise ValueError("Unsupported centroid kind: choose 'entropy', 'count' or 'rate'")
