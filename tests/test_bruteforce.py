"""Jobs without a SQL statement, checked against plain-Python versions written from the same rules."""

from __future__ import annotations

import math
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from sylva.plans import credit, stored_models
from sylva.streaming import requests as request_stream


def _round10(x: float) -> float:
    return math.floor(x * 1e10 + 0.5) / 1e10


def _gini(counts):
    n = sum(counts)
    return 0.0 if n == 0 else 1.0 - sum(c * c for c in counts) / (n * n)


def brute_tree(rows, features, k, max_depth, min_instances, min_gain):
    """Recursive greedy tree: rows are (values, label index); NULL and NaN go right."""
    nodes = {}

    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    def build(node, depth, subset):
        counts = [sum(1 for _, y in subset if y == i) for i in range(k)]
        n = len(subset)
        nodes[node] = {"n": n, "counts": counts, "feature": None, "threshold": None}
        if depth >= max_depth or n <= min_instances:
            return
        best = None
        for fi, f in enumerate(features):
            for t in sorted({v[f] for v, _ in subset if not missing(v[f])}):
                left = [(v, y) for v, y in subset if not missing(v[f]) and v[f] <= t]
                right = [(v, y) for v, y in subset if missing(v[f]) or v[f] > t]
                lc = [sum(1 for _, y in left if y == i) for i in range(k)]
                rc = [sum(1 for _, y in right if y == i) for i in range(k)]
                gain = _round10(_gini(counts) - (len(left) * _gini(lc) + len(right) * _gini(rc)) / n)
                key = (-gain, fi, t)
                if gain > 0 and gain > min_gain and (best is None or key < best[0]):
                    best = (key, f, t, left, right)
        if best:
            nodes[node]["feature"], nodes[node]["threshold"] = best[1], best[2]
            build(2 * node, depth + 1, best[3])
            build(2 * node + 1, depth + 1, best[4])

    build(1, 0, rows)
    return nodes


def _walk(nodes, values):
    node = 1
    while nodes[node]["feature"] is not None:
        r = nodes[node]
        v = values.get(r["feature"])
        if r["threshold"] is not None:
            left = v is not None and not (isinstance(v, float) and math.isnan(v)) and v <= r["threshold"]
        else:
            left = v is not None and str(v) in (r["categories"] or [])
        node = 2 * node if left else 2 * node + 1
    return node


def test_stored_tree_scoring_matches_a_plain_walk(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    models = spark.read.parquet(os.path.join(data_dir, "tree_models.parquet"))
    nodes = {r["node_id"]: r.asDict() for r in models.filter("model_name = 'bean_tree_a'").collect()}
    samples = {r["sample_id"]: r.asDict() for r in spark.read.parquet(os.path.join(data_dir, "bean_samples.parquet")).collect()}
    got = {r["sample_id"]: (r["leaf_id"], r["prediction"]) for r in stored_models.tree_predict(spark, data_dir).collect()}
    assert set(got) == set(samples)
    for sid, values in samples.items():
        leaf = _walk(nodes, values)
        assert got[sid] == (leaf, nodes[leaf]["prediction"])
    paths = {r["sample_id"]: r["path"] for r in stored_models.decision_paths(spark, data_dir).collect()}
    for sid, path in paths.items():
        assert path[0] == 1 and path[-1] == got[sid][0]
        assert all(b in (2 * a, 2 * a + 1) for a, b in zip(path, path[1:]))


def test_forest_vote_matches_a_plain_walk(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    models = spark.read.parquet(os.path.join(data_dir, "tree_models.parquet")).filter("model_name = 'bean_forest_b'").collect()
    trees = {}
    for r in models:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r.asDict()
    samples = {r["sample_id"]: r.asDict() for r in spark.read.parquet(os.path.join(data_dir, "bean_samples.parquet")).collect()}
    got = {r["sample_id"]: (r["prediction"], r["votes"]) for r in stored_models.forest_predict(spark, data_dir).collect()}
    for sid, values in samples.items():
        votes = [trees[t][_walk(trees[t], values)]["prediction"] for t in sorted(trees)]
        top = max(votes.count(v) for v in votes)
        winner = next(v for v in votes if votes.count(v) == top)
        assert got[sid] == (winner, top)


def test_model_node_stats_add_up(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    stats = {r["node_id"]: r for r in stored_models.model_node_stats(spark, data_dir).collect()}
    for node, r in stats.items():
        assert r["n"] == sum(r["class_counts"])
        if 2 * node in stats:
            assert r["n"] == stats[2 * node]["n"] + stats[2 * node + 1]["n"]


def test_outcome_merge_is_idempotent_and_order_free(spark):
    data_dir = os.path.join(data_root(), "odd")
    outcomes = spark.read.parquet(os.path.join(data_dir, "credit_outcomes.parquet"))
    profiles = spark.read.parquet(os.path.join(data_dir, "credit_profiles.parquet"))
    parts = [outcomes.filter(F.pmod(F.col("account_id"), F.lit(3)) == i) for i in range(3)]
    results = []
    for order in ([0, 1, 2], [2, 0, 1, 2, 0]):
        state = tempfile.mkdtemp(prefix="sylva-merge-")
        path = None
        for i in order:
            path = credit.merge_outcomes(spark, state, parts[i])
        results.append(sorted(map(tuple, credit.current_outcomes(spark.read.parquet(path), profiles).collect())))
    assert results[0] == results[1]


def test_request_stream_survives_a_restart(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    table = pq.read_table(os.path.join(data_dir, "score_requests.parquet"))
    scratch = tempfile.mkdtemp(prefix="sylva-stream-")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    chunk = (table.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(table.slice(i * chunk, chunk), os.path.join(src, f"part-{i}.parquet"))
    models = spark.read.parquet(os.path.join(data_dir, "tree_models.parquet"))

    def final(state):
        scored = spark.read.parquet(os.path.join(state, "scored")).select("request_id", "model_name", "received_at", "prediction", "status")
        return sorted(map(tuple, scored.collect()))

    once = os.path.join(scratch, "once")
    request_stream.run(spark, src, models, once, files_per_trigger=1)
    # A second state folder first sees two files, then resumes after the third arrives.
    partial_src = os.path.join(scratch, "partial")
    os.makedirs(partial_src)
    for i in range(2):
        pq.write_table(table.slice(i * chunk, chunk), os.path.join(partial_src, f"part-{i}.parquet"))
    twice = os.path.join(scratch, "twice")
    request_stream.run(spark, partial_src, models, twice, files_per_trigger=1)
    pq.write_table(table.slice(2 * chunk, chunk), os.path.join(partial_src, "part-2.parquet"))
    request_stream.run(spark, partial_src, models, twice, files_per_trigger=1)
    request_stream.run(spark, partial_src, models, twice, files_per_trigger=1)
    assert final(once) == final(twice)
    ids = [r[0] for r in final(once)]
    assert len(ids) == len(set(ids)) == len(set(table.column("request_id").to_pylist()))
