"""Conversation trie against brute force. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from sylva.llm import prefix_trie


def plain_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    members, below, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[p] for p in below[path])
    rows = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(own), len(path), parent, len(own), len(below[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(-1 if v is None else v for v in r))


def invented_turns() -> list[tuple]:
    """Common openings, many copies of one conversation, a long one, ties, nulls and repeated rows."""
    draw, rows = random.Random(5), []
    for conv in range(400):
        if conv % 3 == 0:
            said = [("system", "be kind")] + [("user", f"copied {i}") for i in range(3)]
        else:
            said = [("system", "be kind")] + [(draw.choice(["user", None]), draw.choice(["a b", "a  b", "", None, "c"])) for _ in range(draw.choice([0, 1, 2, 5]))]
        rows += [(conv, turn, *s, "x") for turn, s in enumerate(said)]
    rows += [(1001, turn, "user", f"t {turn % 7}", None) for turn in range(700)]
    rows += [(1002, None, "user", "first", None), (1002, 1, "user", "tie b", None), (1002, 1, "user", "tie a", None), (1002, 1, "user", "tie a", None)]
    return rows + [(None, 0, "user", "belongs to none", None)]


@pytest.mark.parametrize("split", [False, True])
def test_shared_openings(spark, tmp_path, split):
    rows = invented_turns()
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").write.parquet(str(tmp_path / "conversations.parquet"))
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in turns}
    rebuilt = {c: tuple(turns.get(c - c % 20, [])[: taken[c]] + own[taken[c] :]) for c, own in turns.items()}
    # Without adaptive execution every shuffle partition becomes a shard of its own.
    spark.conf.set("spark.sql.adaptive.enabled", str(not split).lower())
    try:
        found = prefix_trie.shared_openings(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert in_order(found) == in_order(plain_nodes(rebuilt))


def test_tries_of_any_size_merge_alike():
    """Cutting a shard into small tries leaves the sums of every node unchanged."""
    draw = random.Random(9)
    paths = sorted({b"".join(bytes([draw.randint(0, 3)]) * 16 + (2).to_bytes(4, "big") for _ in range(draw.randint(0, 6))) for _ in range(200)})
    held = [prefix_trie.Sequence(0, p, 1, i, "x") for i, p in enumerate(paths)]

    def totals(tables):
        rows = [r for t in tables for r in t.to_pylist()]
        top = [r for r in rows if r["depth"] == 0]
        return len(rows), [sum(r[c] for r in top) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]

    n, whole = totals([prefix_trie.trie_nodes(held)])
    parts = [[*([held[a - 1].edge()] if a else []), *held[a : a + 9], *([held[a + 9].edge()] if a + 9 < len(held) else [])] for a in range(0, len(held), 9)]
    cut, same = totals([prefix_trie.trie_nodes(p) for p in parts])
    assert same == whole and cut > n


def test_double_array_finds_its_sequences_alone():
    draw = random.Random(2)
    sequences = sorted({tuple(draw.randint(0, 50) for _ in range(draw.randint(1, 5))) for _ in range(500)})
    lengths = np.array([len(s) for s in sequences])
    trie = prefix_trie.DoubleArray(np.concatenate([np.array(s) for s in sequences]), np.cumsum(lengths) - lengths, lengths)
    known = {s[:n] for s in sequences for n in range(len(s) + 1)}
    slots = {(): trie.ROOT}
    for path in sorted(known, key=len):
        for turn in range(51):
            child = int(trie.step(np.array([slots[path]]), np.array([turn]))[0])
            assert (child > 0) == (path + (turn,) in known)
            slots |= {path + (turn,): child} if child else {}
    assert len(set(slots.values())) == len(known)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.turn_paths(empty)).count() == 0


def test_room_follows_the_number_of_nodes():
    """Siblings whose turns are numbered far apart share the room between them."""
    pairs = np.array([[1_000 + i, turn] for i in range(1_000) for turn in (0, 9_000)])
    trie = prefix_trie.DoubleArray(pairs.ravel(), np.arange(0, 4_000, 2), np.full(2_000, 2))
    assert trie.end < 20_000
