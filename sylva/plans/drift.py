"""How far the features of scoring requests have moved from the table that models are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.labels import BEAN_FEATURES
from sylva.operators import intervals as I
from sylva.operators.prepare import distinct_samples
from sylva.session import cut_lineage
from sylva.sources.tables import read_table


def _running(counts: DataFrame, group: list[str], count: str) -> DataFrame:
    """``counts`` with ``upto``, the sum of ``count`` over the group's values up to each one, and ``total``.

    Each interval of values is summed by itself and then adds the sums of those before it, so
    a feature is never one task.
    """
    inside = Window.partitionBy(*group, "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    sums = counts.groupBy(*group, "cell").agg(F.sum(count).alias("own"))
    sums = sums.select(*group, "cell", (F.sum("own").over(whole.orderBy("cell")) - F.col("own")).alias("before"), F.sum("own").over(whole).alias("total"))
    summed = counts.withColumn("inside", F.sum(count).over(inside)).join(sums, [*group, "cell"])
    return summed.withColumn("upto", F.col("inside") + F.col("before")).drop("inside", "before")


def distances(base: DataFrame, other: DataFrame, group: str) -> DataFrame:
    """Largest distance between the distributions of ``base`` and of each ``group`` of ``other``, per feature.

    Both tables hold ``fpos, cell, value``, one row per value. Between two values of ``other`` its share stays, so the
    distance is largest at one of them or just before it: only there the shares are compared.
    Returns ``group, fpos, samples, others, distance``.
    """
    place = ["fpos", "cell", "value"]
    # Both tables of counts are used several times, so they are computed once and stored.
    mine = cut_lineage(other.groupBy(group, *place).agg(F.count("*").alias("c")))
    known = cut_lineage(base.groupBy(*place).agg(F.count("*").alias("b"))).unionByName(mine.select(*place, F.lit(0).cast("long").alias("b")).distinct())
    known = _running(known.groupBy(*place).agg(F.sum("b").alias("b")), ["fpos"], "b").where("total > 0")
    known = known.select(*place, F.col("total").alias("samples"), (F.col("upto") / F.col("total")).alias("base_upto"), ((F.col("upto") - F.col("b")) / F.col("total")).alias("base_before"))
    both = _running(mine, [group, "fpos"], "c").join(known, place)
    gap = F.greatest(F.abs(F.col("upto") / F.col("total") - F.col("base_upto")), F.abs((F.col("upto") - F.col("c")) / F.col("total") - F.col("base_before")))
    return both.groupBy(group, "fpos").agg(F.first("samples").alias("samples"), F.first("total").alias("others"), F.max(gap).alias("distance"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and feature, the largest distance between the request values and the bean table's."""
    bean = distinct_samples(read_table(spark, data_dir, "bean_samples").select("sample_id", *BEAN_FEATURES))
    month = F.trunc("sent_at", "month").alias("month")
    requests = read_table(spark, data_dir, "score_requests").select("request_id", month, *[F.col(f"features.{f}").alias(f) for f in BEAN_FEATURES])
    cuts = I.interval_cuts(bean, BEAN_FEATURES)[1]

    def values(df: DataFrame, keep: list[str]) -> DataFrame:
        entries = I.with_cells(df, BEAN_FEATURES, cuts, keep).select(*keep, "cells", F.posexplode("values").alias("fpos", "value"))
        return entries.where((F.col("fpos") < len(BEAN_FEATURES)) & F.col("value").isNotNull()).select(*keep, "fpos", F.col("cells")[F.col("fpos")].alias("cell"), "value")

    # A redelivered request repeats its values.
    found = distances(values(bean, []), values(requests, ["request_id", "month"]).distinct(), "month")
    names = F.array(*[F.lit(f) for f in BEAN_FEATURES])
    return found.select("month", F.element_at(names, F.col("fpos") + 1).alias("feature"), "samples", F.col("others").alias("requests"), F.col("distance").alias("drift"))
