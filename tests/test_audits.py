"""Stored splits, pruned models, label audit and feature drift against plain Python on the smallest tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sylva.functions.labels import BEAN_CLASSES, BEAN_FEATURES
from sylva.operators import given_splits
from sylva.plans import drift, stored_models

MODELS = ("bean_tree_a", "bean_forest_b")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def canonical(name: str | None) -> str | None:
    return name.strip(" \xa0").upper() if name is not None else None


def goes_left(sample: dict, node: dict) -> bool:
    value = sample[node["feature"]]
    if node["threshold"] is not None:
        return value is not None and value <= node["threshold"]
    return value in node["categories"]


def gini(counts: Counter) -> float:
    return 1 - sum(c * c for c in counts.values()) / counts.total() ** 2 if counts.total() else 0.0


@pytest.fixture(scope="module")
def samples(tiny_dir):
    return {r["sample_id"]: r for r in table(tiny_dir, "bean_samples")}


@pytest.fixture(scope="module")
def trees(tiny_dir):
    found = defaultdict(dict)
    for node in table(tiny_dir, "tree_models"):
        if node["model_name"] in MODELS:
            found[node["model_name"], node["tree_id"]][node["node_id"]] = node
    return found


def test_stored_split_health(spark, tiny_dir, samples, trees):
    reached = defaultdict(lambda: (Counter(), Counter()))
    for sample in samples.values():
        if canonical(sample["class"]) not in BEAN_CLASSES:
            continue
        for tree, nodes in trees.items():
            at = 1
            while nodes[at]["feature"]:
                left = goes_left(sample, nodes[at])
                reached[(*tree, at)][0 if left else 1][canonical(sample["class"])] += 1
                at = 2 * at + (not left)
    got = {(r["model_name"], r["tree_id"], r["node_id"]): r for r in stored_models.stored_split_health(spark, tiny_dir).collect()}
    splits = {(*tree, i): node for tree, nodes in trees.items() for i, node in nodes.items() if node["feature"]}
    assert got.keys() == splits.keys()
    for key, node in splits.items():
        left, right = reached[key]
        n = left.total() + right.total()
        gain = gini(left + right) - (left.total() * gini(left) + right.total() * gini(right)) / n if n else 0.0
        assert (got[key]["left_rows"], got[key]["right_rows"], got[key]["stored_gain"]) == (left.total(), right.total(), node["gain"])
        assert got[key]["gain"] == pytest.approx(gain, abs=1e-10)
        assert got[key]["valid"] == (min(left.total(), right.total()) >= 10 and round(gain, 10) >= 0.01)


def test_given_splits(spark):
    rows = [("a", 1.0, "x"), ("a", 2.0, "y"), ("b", 3.0, "y"), ("b", None, None), ("b", math.nan, "z"), (None, 1.0, "x")]
    df = spark.createDataFrame(rows, "label string, size double, kind string")
    got = {r["split"]: r for r in given_splits.score_given_splits(df, [("size", 2.0), ("kind", ["x", "z"]), ("size", 9.0)], min_instances=2, min_info_gain=0.4).collect()}
    assert [(got[i]["left_rows"], got[i]["right_rows"], got[i]["valid"]) for i in range(3)] == [(2, 3, True), (2, 3, False), (3, 2, False)]
    assert got[0]["gain"] == pytest.approx(0.48)


def plain_vote(votes: list[str]) -> tuple[str | None, int | None]:
    return (max(votes, key=votes.count), max(map(votes.count, votes))) if votes else (None, None)


@pytest.mark.parametrize("limit", [0.0, 0.005, 0.05])
def test_pruned_model_scores(spark, tiny_dir, samples, trees, limit):
    want = {}
    for sample_id, sample in samples.items():
        for model in MODELS:
            votes = []
            for (name, _), nodes in sorted(trees.items()):
                at = 1
                while name == model and nodes[at]["feature"] and (at == 1 or nodes[at]["n"] / nodes[1]["n"] * nodes[at]["gain"] >= limit):
                    at = 2 * at + (not goes_left(sample, nodes[at]))
                votes += [nodes[at]["prediction"]] if name == model else []
            want[model, sample_id] = plain_vote(votes)
    got = stored_models.pruned_model_scores(spark, tiny_dir, limit=limit).collect()
    assert {(r["model_name"], r["sample_id"]): (r["prediction"], r["votes"]) for r in got} == want and len(got) == len(want)


def test_request_feature_drift(spark, tiny_dir, samples):
    present = lambda v: v is not None and not math.isnan(v)
    base = {f: sorted(s[f] for s in samples.values() if present(s[f])) for f in BEAN_FEATURES}
    found = defaultdict(set)
    for r in table(tiny_dir, "score_requests"):
        for f in BEAN_FEATURES:
            if r["features"] and present(r["features"][f]):
                found[r["sent_at"].date().replace(day=1), f].add((r["request_id"], r["features"][f]))
    got = {(r["month"], r["feature"]): (r["samples"], r["requests"], r["drift"]) for r in drift.request_feature_drift(spark, tiny_dir).collect()}
    assert got.keys() == found.keys()
    for (month, f), requests in found.items():
        own = [v for _, v in requests]
        share = lambda values, v: sum(x <= v for x in values) / len(values)
        distance = max(abs(share(base[f], v) - share(own, v)) for v in {*own, *base[f]})
        assert got[month, f] == (len(base[f]), len(own), pytest.approx(distance, abs=1e-12))


def test_equal_distributions_have_no_distance(spark):
    base = spark.createDataFrame([(0, i // 4, float(i)) for i in range(9)], "fpos int, cell int, value double")
    assert drift.distances(base, base.withColumn("month", F.lit(1)), "month").first()["distance"] == 0.0


def test_a_second_run_leaves_earlier_results_readable(spark, tiny_dir):
    first = stored_models.batch_score_table(spark, tiny_dir)
    second = stored_models.batch_score_table(spark, tiny_dir)
    assert first.count() == second.count() > 0
