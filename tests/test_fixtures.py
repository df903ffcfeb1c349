"""Small hand-built tables with known answers: impurities, splits, trees, pruning, binning, metrics, sampling."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F
from sylva.functions.labels import canonical_label
from sylva.operators import binning as B
from sylva.operators import categories as C
from sylva.operators import impurity as I
from sylva.operators import models as M
from sylva.operators import splits as S

FIVE = [(1, 10.0, "A"), (2, 20.0, "B"), (3, 30.0, "A"), (4, 40.0, "B"), (5, 50.0, "A")]


@pytest.fixture
def five(spark):
    df = spark.createDataFrame(FIVE, "id long, feature double, label string")
    return df.withColumn("label_idx", F.when(F.col("label") == "A", 0).otherwise(1))


def test_split_statistics_of_five_rows(five):
    scored = S.split_search(five, [], ["feature"], "label_idx", 2).collect()
    by_t = {r["threshold"]: r for r in scored}
    assert by_t[10.0]["parent_impurity"] == pytest.approx(0.48)
    assert [by_t[t]["gain"] for t in (10.0, 20.0, 30.0, 40.0, 50.0)] == pytest.approx([0.08, 0.013333, 0.013333, 0.08, 0.0], abs=1e-6)
    ent = {r["threshold"]: r for r in S.split_search(five, [], ["feature"], "label_idx", 2, criterion="entropy").collect()}
    assert ent[10.0]["parent_impurity"] == pytest.approx(0.970951, abs=1e-6)
    assert ent[10.0]["info_gain"] == pytest.approx(0.170951, abs=1e-6)
    assert ent[10.0]["gain"] == pytest.approx(0.236797, abs=1e-6)
    assert ent[20.0]["gain"] == pytest.approx(0.020571, abs=1e-6)
    assert ent[50.0]["gain"] == 0.0


def test_equal_frequency_bins_of_five_rows(five):
    exact = B.fit_equal_frequency(five, ["feature"], 2)["feature"]
    literal = B.fit_equal_frequency(five, ["feature"], 2, literal=True)["feature"]
    rows = five.select("id", B.apply_edges("feature", exact).alias("b"), B.apply_edges("feature", literal, 0).alias("l")).orderBy("id")
    got = rows.collect()
    assert [r["b"] for r in got] == [0, 0, 1, 1, 1]
    assert [r["l"] for r in got] == [0, 0, 1, 1, 2]


CATS = [(c, y) for c, ys in (("a", (0, 0, 0, 1)), ("b", (1, 1, 1, 1)), ("c", (0, 0, 0, 0)), ("d", (0, 1, 1, 1))) for y in ys]


def test_category_subsets_and_centroids(spark):
    df = spark.createDataFrame(CATS, "category string, label int")
    subsets = C.subset_counts(df, "category")
    assert subsets.select("mask").distinct().count() == 15
    best = C.best_subset_split(df, "category").first()
    assert best["mask"] == 5 and best["categories"] == ["a", "c"]
    assert best["gain"] == pytest.approx(0.28125)
    ent = {r["category"]: r["centroid"] for r in I.centroids(df, "category", kind="entropy").collect()}
    assert ent["a"] == pytest.approx(0.811278, abs=1e-6) and ent["b"] == 0.0
    cnt = {r["category"]: r["centroid"] for r in I.centroids(df, "category", kind="count").collect()}
    assert cnt == {"a": 1, "b": 4, "c": 0, "d": 3}
    rate = {r["category"]: r["centroid"] for r in I.centroids(df, "category", kind="rate").collect()}
    assert rate == {"a": 0.25, "b": 1.0, "c": 0.0, "d": 0.75}


def test_vote_ties_go_to_the_first_tree(spark):
    df = spark.createDataFrame([(["B", "A", "A", "B"],), (["A", None, "C", "C"],), ([None, None],)], "v array<string>")
    got = [(r["x"]["prediction"], r["x"]["votes"]) for r in df.select(M.vote(F.col("v")).alias("x")).collect()]
    assert got == [("B", 2), ("C", 2), (None, None)]


def test_canonical_label(spark):
    # Made-up dirty spellings of class names, as they arrive from capture files.
    raw = [(" lima ",), ("Lima ",), ("LIMA",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(raw, "c string").select(canonical_label("c")).collect()]
    assert got == ["LIMA", "LIMA", "LIMA", None, ""]


def test_gain_ratio_of_an_empty_side_is_zero(spark):
    df = spark.createDataFrame([(1, "A", 1.0), (1, "B", 2.0)], "g int, label string, x double")
    row = I.fixed_split_gain(df, ["g"], F.col("x") <= 100.0).first()
    assert row["right_rows"] == 0 and row["split_info"] == 0.0 and row["gain_ratio"] == 0.0
    assert not math.isnan(row["info_gain"])


def test_bucketed_running_sums_equal_one_window(spark):
    rnd = __import__("random").Random(5)
    rows = [(rnd.choice([1, 2]), float(rnd.randint(0, 300)), rnd.choice([None, 1.0, 2.0, float("nan")]), rnd.randint(0, 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "node int, a double, b double, label_idx int")
    hist = S.class_histogram(df, ["node"], ["a", "b"], "label_idx", 3, keep_missing=True)
    cuts = S.feature_cuts(df, ["a", "b"], buckets=6)
    assert cuts[0], "the cut points should split the values"
    plain = sorted(map(tuple, S.running_counts(hist, ["node"], 3, None).collect()))
    bucketed = sorted(map(tuple, S.running_counts(hist, ["node"], 3, cuts).select(*S.running_counts(hist, ["node"], 3, None).columns).collect()))
    assert plain == bucketed
