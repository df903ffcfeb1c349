"""The split search that looks into few intervals, against a plain search of every value."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sylva.operators import intervals as I
from sylva.operators import splits as S


def impurity(counts: Counter, criterion: str) -> float:
    n = counts.total()
    shares = [c / n for c in counts.values() if c]
    return (1 - sum(p * p for p in shares) if criterion == "gini" else -sum(p * math.log2(p) for p in shares)) if n else 0.0


def plain_splits(rows: list[tuple], criterion: str) -> dict[tuple, tuple]:
    """(node, feature position, value) -> (left rows, gain)."""
    found = {}
    for node in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == node and r[1] is not None]
        for f in range(2):
            for value in {r[2 + f] for r in own if r[2 + f] is not None and not math.isnan(r[2 + f])}:
                left = Counter(r[1] for r in own if r[2 + f] is not None and r[2 + f] <= value)
                whole = Counter(r[1] for r in own)
                right, n, nl = whole - left, whole.total(), left.total()
                gain = impurity(whole, criterion) - (nl * impurity(left, criterion) + (n - nl) * impurity(right, criterion)) / n
                if criterion == "entropy":
                    info = impurity(Counter(a=nl, b=n - nl), criterion)
                    gain = gain / info if info and gain > 0 else 0.0 if not info else gain
                found[node, f, value] = (nl, gain)
    return found


@pytest.fixture(scope="module")
def rows():
    """Nodes of very different size, repeated values that make gains tie, missing and infinite values."""
    draw = random.Random(6)
    out = []
    for _ in range(2500):
        node, x = draw.choice("aaaab"), draw.gauss(0, 30) // 1
        label = draw.choice(["u", "v", "w"]) if draw.random() < 0.3 else "uvw"[int(x > 5) + int(x > 20)]
        out.append((node, draw.choice([label] * 20 + [None]), draw.choice([x] * 9 + [None, math.nan, math.inf, -math.inf]), x))
    return [*out, ("c", "u", 1.0, 2.0), ("d", None, 1.0, 2.0)]


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_search_matches_every_value(spark, rows, criterion):
    df = spark.createDataFrame(rows, "node string, label string, x double, y double")
    want = plain_splits(rows, criterion)
    search = I.split_search(df, ["node"], ["x", "y"], "label", criterion, intervals=12)
    every = {(r["node"], r["fpos"], r["threshold"]): (r["left_rows"], r["gain"]) for r in search.all_splits().collect()}
    assert every.keys() == want.keys()
    assert all(every[k][0] == want[k][0] and every[k][1] == pytest.approx(want[k][1], abs=1e-11) for k in want)
    best = {r["node"]: (r["fpos"], r["threshold"]) for r in S.best_per_node(search.contenders(), ["node"]).collect()}
    for node in "abc":
        top = min((-round(g, 10), f, v) for (n, f, v), (_, g) in want.items() if n == node)
        assert best[node] == top[1:]
    per_feature = {(r["node"], r["fpos"]): r["threshold"] for r in S.best_per_node(search.contenders(per_feature=True), ["node", "fpos"]).collect()}
    for node, f in per_feature:
        assert per_feature[node, f] == min((-round(g, 10), v) for (n, p, v), (_, g) in want.items() if (n, p) == (node, f))[1]
    search.close()


def test_ten_thousand_labels(spark):
    """Each value has a label of its own; the halves differ in a second feature."""
    df = spark.range(10_000).selectExpr("concat('label ', id) as label", "cast(id as double) as x", "cast(id % 2 as double) as y")
    search = I.split_search(df, [], ["x", "y"], "label")
    best = S.best_per_node(search.contenders(), [], payload=["left_rows", "gain"]).first()
    search.close()
    # All splits leave singletons: 1 - 1/n before, and the same gain of 1/n at every threshold but the last.
    assert (best["fpos"], best["threshold"], best["left_rows"]) == (0, 0.0, 1)
    assert best["gain"] == pytest.approx(1 / 10_000, abs=1e-12)


def test_unknown_criterion_is_named():
    with pytest.raises(ValueError, match="'mse'"):
        I.check_criterion("mse")


def test_values_are_sorted_without_the_map_of_all_labels(spark, capsys):
    df = spark.createDataFrame([(float(i), "ab"[i % 2]) for i in range(20)], "x double, label string")
    I.split_search(df, [], ["x"], "label").all_splits().explain("formatted")
    windows = re.findall(r"\) Window\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert windows and not any("labels#" in columns for columns in windows)


def test_tasks_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(I, "VALUES_PER_TASK", 100)
    assert I.tasks_for(spark.range(1), 5_000) == 50
    df = spark.range(4000).selectExpr("cast(id as double) as x", "if(id % 3 = 0, 'a', 'b') as label")
    # Each task holds whole intervals of at most 1000 values, and no task holds all of them.
    sizes = [len(part) for part in I.split_search(df, [], ["x"], "label", intervals=64).all_splits().rdd.glom().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_frequent_value_has_an_interval_of_its_own():
    assert I._cut_points([1.0, 2.0, 2.0, 3.0, math.inf]) == [1.0, 2.0, math.nextafter(2.0, 3.0), 3.0]


def test_bin_edges_match_ranks(spark):
    draw = random.Random(3)
    values = [draw.choice([1.0, 5.0, draw.random() * 10, None, math.nan]) for _ in range(700)]
    df = spark.createDataFrame([(v, draw.choice("ab")) for v in values], "x double, label string")
    search = I.split_search(df, [], ["x"], "label", intervals=40)
    found = {(r["threshold"], r["candidates"]) for r in search.bin_edges(8).collect()}
    search.close()
    known = sorted(v for v in values if v is not None and not math.isnan(v))
    top = {min(7, known.index(v) * 8 // (len(known) - 1)): v for v in known}
    want = [v for b, v in top.items() if b < max(top)]
    assert found == {(v, len(want)) for v in want}


def test_features_outside_a_trees_subset_are_not_made(spark, capsys):
    df = spark.createDataFrame([(1.0, 2.0, "a", [1])], "x double, y double, label string, allowed array<int>")
    rows = I.with_cells(df, ["x", "y"], [[0.0], [0.0]], ["label", "allowed"])
    entries = I._entries(rows, ["label"], 2, "allowed", whole=True)
    assert sorted((r["fpos"], r["value"]) for r in entries.collect()) == [(1, 2.0), (2, 0.0)]
    entries.explain()
    assert "posexplode" not in capsys.readouterr().out


def test_counts_of_many_nodes_are_divided_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(I, "VALUES_PER_TASK", 100)
    df = spark.range(3000).selectExpr("id % 300 as node", "cast(id as double) as x", "if(id % 7 < 3, 'a', 'b') as label")
    search = I.split_search(df, ["node"], ["x"], "label", intervals=16)
    ends = search._intervals(search.counts.count())
    assert ends.rdd.getNumPartitions() == -(-search.counts.count() // 100)


def test_histogram_counts_in_the_given_number_of_tasks(spark):
    df = spark.range(600).selectExpr("cast(id % 200 as double) as x", "cast(id % 2 as int) as label")
    counted = S.class_histogram(df, [], ["x"], "label", 2, tasks=11)
    assert counted.rdd.getNumPartitions() == 11
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, S.class_histogram(df, [], ["x"], "label", 2).collect()))
