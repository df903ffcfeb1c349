"""Ranked search against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sylva.llm import ranked_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def brute_force(docs: list[tuple], items: dict, k: int) -> dict:
    held = [(i, terms(t)) for i, t, *_ in docs]
    n, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    best = {}
    for item, wanted in items.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in wanted if c[w])
            scores += [(-score, i)] if score > 0 and i is not None else []
        best |= {(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return best


@pytest.fixture(scope="module")
def texts():
    """Many copies, so that scores tie and one length holds most documents."""
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("Ka", "lo", "é", "7") for b in range(30)]
    rows = [" ".join(draw.choices(words, weights=range(1, 121), k=draw.choice([3, 20, 20, 200]))) for _ in range(300)]
    return [None, "", "...", "ka1", "x " * 5000 + "ka1", *rows, *[rows[0]] * 200]


def test_best_documents(spark, texts):
    docs = [(i * 3, t, "x", 0.5) for i, t in enumerate(texts)] + [(None, "ka1 ka2", None, None)]
    items = [("a", texts[5], 1), ("a", "ka1", 2), ("b", "KA3, ka3 é7!", 3), ("c", None, 4), ("d", "nowhere", 5), (None, "lo5 lo6", 6), ("e", texts[7], 7), ("e", texts[7], 7)]
    wanted = {}
    for item, text, _ in items:
        wanted[item] = wanted.get(item, Counter()) | terms(text)
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string, score double")
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id string, text string, rank int"), k=7, block_bytes=900)
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()} == brute_force(docs, wanted, 7)


def test_visits_in_order_of_bounds(texts, monkeypatch):
    """Small visits, most of which the bounds skip, find what one visit to everything finds."""
    monkeypatch.setattr(ranked_search, "VISIT_POSTINGS", 3)
    vocabulary, rows = {}, []
    for i, text in enumerate(texts):
        counts = terms(text)
        known = sorted((vocabulary.setdefault(w, len(vocabulary)), c) for w, c in counts.items())
        if known:
            rows.append((i, 10 + counts.total(), *(np.array(part) for part in zip(*known))))
    ids, m, found, counts = zip(*rows)
    segment = ranked_search.Segment(np.array(ids), np.array(m), found, counts, len(vocabulary))
    none, weights = np.zeros(0, dtype=np.int64), np.arange(len(vocabulary)) + 5
    for wanted in found[::40]:
        total = [(-sum(int(weights[t]) * (10**9 * int(c) // (1000 * int(c) + 8 * n)) for t, c in zip(ts, cs) if t in wanted), i) for i, n, ts, cs in rows]
        best = [(-s, i) for s, i in sorted(total)[:10] if s < 0]
        assert list(zip(*(a.tolist() for a in segment.search(wanted, weights[wanted], 10, none, none)))) == best


def test_benchmark_matches(spark, texts, tmp_path):
    docs = [(i, t) for i, t in enumerate(texts[:60])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[8]), (2, "ka1 lo2")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = ranked_search.benchmark_matches(spark, str(tmp_path))
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()} == brute_force(docs, {1: terms(texts[8]), 2: terms("ka1 lo2")}, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.where("doc_id > 1"), items).count() == 0
    assert ranked_search.search(docs, items.where("item_id > 1")).count() == 0
