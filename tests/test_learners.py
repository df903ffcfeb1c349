"""Trainers for any table, with and without bins, against a plain-Python tree."""

from __future__ import annotations

import math
import random

import pytest

from sylva.operators import learners as L
from sylva.streaming import requests
from test_bruteforce import brute_tree


def small_table(spark, seed=3, n=200):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, y = float(rnd.randint(0, 40)), rnd.choice([1.0, 2.0, 3.0, None, math.nan, math.inf])
        rows.append((i, x, y, "b" if x > 17 or (y or 0) == 2.0 else "a"))
    return rows, spark.createDataFrame(rows, "id long, x double, y double, kind string")


def bin_tops(values, k):
    """Each value's bin edge; None in the highest bin."""
    known = sorted(v for v in values if v is not None and not math.isnan(v))
    bins = {v: min(k - 1, known.index(v) * k // (len(known) - 1)) for v in set(known)}
    top = {b: max(v for v in bins if bins[v] == b) for b in bins.values()}
    return [top[bins[v]] if v in bins and bins[v] < max(top) else None for v in values]


def shape(nodes):
    return {r["node_id"]: (r["feature"], r["threshold"], r["n"], list(r["class_counts"])) for r in nodes.collect()}


@pytest.mark.parametrize("max_bins", [None, 5])
def test_tree_matches_brute_force(spark, max_bins):
    rows, df = small_table(spark)
    xs, ys = [r[1] for r in rows], [r[2] for r in rows]
    if max_bins:
        xs, ys = bin_tops(xs, max_bins), bin_tops(ys, max_bins)
    plain = [({"x": x, "y": y}, "ab".index(r[3])) for x, y, r in zip(xs, ys, rows)]
    want = {k: (v["feature"], v["threshold"], v["n"], v["counts"]) for k, v in brute_tree(plain, ["x", "y"], 2, 5, 10, 0.01).items()}
    assert shape(L.fit_tree(df, ["x", "y"], "kind", max_bins=max_bins)) == want


def test_forest_learns_and_predicts(spark):
    rows, df = small_table(spark)
    model = L.fit_forest(df, ["x", "y"], "kind", "id", num_trees=5, strategy="all", max_bins=16)
    got = L.predict(df, model, ["x", "y"]).collect()
    assert len(got) == len(rows)
    assert sum(r["prediction"] == r["kind"] for r in got) > 0.9 * len(rows)


def test_training_without_labels_fails(spark):
    _, df = small_table(spark)
    with pytest.raises(ValueError, match="empty"):
        L.fit_tree(df.where("false"), ["x"], "kind")


def test_requests_for_a_model_on_other_features_go_right(spark):
    layout = "model_name string, tree_id int, node_id long, depth int, feature string, threshold double, categories array<string>, prediction string"
    nodes = spark.createDataFrame(
        [("m", 0, 1, 0, "limit_bal", 5.0, None, "0"), ("m", 0, 2, 1, None, None, None, "0"), ("m", 0, 3, 1, None, None, None, "1")], layout
    )
    features = requests.SCORED_SCHEMA["received_at"].dataType
    batch = spark.createDataFrame([(1, "m"), (2, "other"), (3, None)], "request_id long, model_name string")
    kinds = requests.REQUEST_FEATURES_SCHEMA.simpleString()
    batch = batch.selectExpr("*", f"cast(null as {features.simpleString()}) as sent_at", f"cast(null as {features.simpleString()}) as received_at", f"cast(null as {kinds}) as features")
    got = {r["request_id"]: (r["prediction"], r["status"]) for r in requests.score_batch(batch, nodes).collect()}
    assert got == {1: ("1", "ok"), 2: (None, "unknown_model"), 3: (None, "unknown_model")}
