"""Segmentations of words without spaces. All texts are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from sylva.llm import pieces


def test_pieces_may_stand_anywhere_in_a_long_word():
    vocabulary = pieces.Vocabulary(pieces.default_model())
    text = "x" * 22 + "nation" + "x" * 400
    across = 0
    for found in pieces.Sampler(vocabulary, 2).sample([text] * 300, np.arange(300)):
        for ids, log_p, _ in found:
            assert vocabulary.decode(ids) == text and np.isfinite(log_p)
            ends = np.cumsum([len(vocabulary.text[i]) for i in ids]) - 1
            across += 24 not in ends  # the byte before the first letter is a space
    assert across > 0


def test_memory_follows_the_slice_and_not_the_batch():
    draw = np.random.default_rng(1)
    texts = ["".join(map(chr, draw.integers(97, 123, 60))) + " " + " ".join("".join(map(chr, draw.integers(97, 123, 7))) for _ in range(500)) for _ in range(130)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["data"])
    sampler = pieces.Sampler(pieces.Vocabulary(pieces.default_model()), 2)
    tracemalloc.start()
    rows = sum(len(sampler.sample(part.column("data").to_pylist(), np.arange(len(part)))) for part in pieces._pieces_of(batch))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == len(texts) and most < 100 << 20
    lists = pa.RecordBatch.from_arrays([pa.array([[1] * 30_000, None, [], [2] * 30_000], pa.list_(pa.int32()))], names=["data"])
    assert [len(part) for part in pieces._pieces_of(lists)] == [3, 1]
