"""Language model scores against plain counting. All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from sylva.llm import language_model as lm

SCHEMA = "doc_id long, text string, score string, row int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def texts(n: int) -> list[str | None]:
    draw = random.Random(4)
    words = ["The", "the", "re-do", "Äh", "äh", "x.", "1 2", "longer-word" * 30, "of"]
    odd = [None, "", " \t\n", "the", "the", "of\x0bthe\x0cof\r", "word " * 70_000]
    return odd + [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(n)]


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + ["the end"]


def test_document_log_probabilities(spark, tmp_path):
    rows = [(i, t, "?", None) for i, t in enumerate(texts(80))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if not held_out[i] for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in lm.document_log_probabilities(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words, r = tokens(text), got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
        assert r["score"] < 0


def test_pairs_help_on_unseen_text(spark):
    """Texts of fixed phrases are likelier than their words alone, also in texts that were not trained on."""
    draw = random.Random(1)
    phrases = [" ".join(draw.choices([f"w{i}" for i in range(300)], k=8)) for _ in range(50)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(phrases, k=20)), None, i) for i in range(300)], SCHEMA)
    got = lm.score(docs.where("doc_id >= 200"), lm.fit(docs.where("doc_id < 200"))).toPandas()
    assert (got["score"] > 0.6 * got["base_score"]).all()


def test_blocks_do_not_change_scores(spark):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts(60))], SCHEMA)
    model = lm.fit(docs, bucket_bytes=1 << 15)
    assert model.count() > 3
    one, many = ({r["row"]["doc_id"]: tuple(r)[1:] for r in lm.score(docs, model, block_bytes=size).collect()} for size in (1 << 28, 1 << 9))
    assert one == many


def test_filter_never_understates(spark):
    """A pair's level is at least that of its true count, and rarely more."""
    pairs = np.random.default_rng(2).integers(0, 1 << 63, 4000, dtype=np.uint64)
    counts = np.random.default_rng(3).integers(1, 40, 4000).astype(np.uint32)
    part = pa.table({"bucket": [0], "words": [b""], "word_counts": [b""], "pairs": [pairs.tobytes()], "pair_counts": [counts.tobytes()]})
    block = lm.Block(spark.createDataFrame(lm._merge(part).append_column("buckets", [[1]])))
    levels, exact = block.pair_levels(pairs), np.array([int(c).bit_length() for c in counts])
    assert (levels >= exact).all() and (levels > exact).mean() < 0.1
    assert (block.pair_levels(pairs + np.uint64(1)) > 0).mean() < 0.1


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    row = lm.score(docs, lm.fit(docs.where("doc_id > 1"))).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert lm.score(docs.where("doc_id > 1"), lm.fit(docs)).count() == 0
