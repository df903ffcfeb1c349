"""Word-pair language model in a log-frequency Bloom filter.

The counts of all words and of all pairs of neighbouring words are gathered from
the training documents. Word counts are kept exactly. A pair's count is rounded
down to a power of two, and a pair of level q enters the filter q times, once for
each level up to q; a lookup asks for level 1, 2, ... until one is missing.

Counting is dealt out to buckets of words and pairs by hash, as many as the text
needs, so no task merges more than a fixed share. A bucket's counts and its piece
of the filter are one row of the model table. Scoring broadcasts as many rows at once
as fit ``BLOCK_BYTES``. A larger model is looked up block after block, each time with
what earlier blocks found beside the text, so its size is bounded only by disk.

Words and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import stored, text_parts
from sylva.sources.tables import read_table

#: Text bytes whose words and pairs make up one bucket, on average.
BUCKET_BYTES = 32 << 20
#: Most model bytes that are broadcast at once.
BLOCK_BYTES = 256 << 20
#: Filter bits for each pair and level, and bits that one lookup tests.
BITS_PER_ENTRY, PROBES = 8, 4
#: Weight of the single-word probability, in occurrences of the preceding word.
BACKOFF_WEIGHT = 40.0

_PIECE = 1 << 18
_FLUSH_TOKENS = 1 << 22
#: Ends a text. No UTF-8 text holds this byte, so it is a word of its own.
_END = b"\xff"

_FACTOR = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SYMBOLS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_SYMBOLS[65:91] = _SYMBOLS[97:123]


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_FACTOR, 2 * _PIECE), _powers(pow(_FACTOR, -1, 1 << 64), 2 * _PIECE)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: bytes) -> np.ndarray:
    """Hashes of the words of ``data``, with A-Z read as a-z; words are what spaces, tabs and line ends part.

    A word's hash is a polynomial in its bytes, taken from running sums over all of ``data``.
    """
    symbols = np.frombuffer(data, dtype=np.uint8)
    space = np.ones(len(symbols) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[symbols]
    edges = np.flatnonzero(space[1:] != space[:-1])
    up, down = (_UP, _DOWN) if len(symbols) <= len(_UP) else (_powers(int(_UP[1]), len(symbols)), _powers(int(_DOWN[1]), len(symbols)))
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[symbols] * up[: len(symbols)], out=sums[1:])
    return _mixed((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]])


END = word_hashes(_END)[0]


def token_runs(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Word hashes of all texts in order, ``END`` after each text, in runs of bounded size.

    A run comes from about ``_PIECE`` bytes, or from one word if that is longer.
    """
    run, size = [], 0
    for text in texts:
        for part in text_parts(text or b"", _PIECE):
            if run and size + len(part) > _PIECE:
                yield word_hashes(b" ".join(run))
                run, size = [], 0
            run.append(part)
            size += len(part)
        run.append(_END)
    if run:
        yield word_hashes(b" ".join(run))


def _pairs(words: np.ndarray, before: np.uint64) -> np.ndarray:
    previous = np.concatenate([[before], words[:-1]]).astype(np.uint64)
    return _mixed(previous * np.uint64(0xD6E8FEB86659FD93) + words)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key; it never falls as the key rises, so sorted keys are sorted by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _count(buckets: int):
    """Turns texts into partial counts: for each bucket its words and pairs, with how often each occurs."""

    def cut(runs: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        keys, counts = np.unique(np.concatenate(runs), return_counts=True)
        edges = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1, dtype=np.uint64))
        return [(keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for a, b in zip(edges[:-1], edges[1:])]

    def flush(words, pairs):
        rows = [(i, *w, *p) for i, (w, p) in enumerate(zip(cut(words), cut(pairs))) if w[0] or p[0]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if at == 0 else pa.binary()) for at, c in enumerate(zip(*rows))], names=["bucket", "words", "word_counts", "pairs", "pair_counts"])

    def run(batches):
        words, pairs, size = [], [], 0
        for batch in batches:
            before = END
            for found in token_runs(batch.column(0).to_pylist()):
                if len(found):
                    words.append(found)
                    pairs.append(_pairs(found, before))
                    before, size = found[-1], size + len(found)
                if size >= _FLUSH_TOKENS:
                    yield flush(words, pairs)
                    words, pairs, size = [], [], 0
        if size:
            yield flush(words, pairs)

    return run


def _merged(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(keys.to_pylist()), dtype=np.uint64)
    counts = np.frombuffer(b"".join(counts.to_pylist()), dtype=np.uint32).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _levels(counts: np.ndarray) -> np.ndarray:
    """Level 1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return np.frexp(counts.astype(np.float64))[1]


def _slots(keys: np.ndarray, level: int, probe: int, size: np.ndarray | int) -> np.ndarray:
    """Bit that one probe for a pair at a level tests, in a piece of ``size`` bits."""
    return _mixed(keys + np.uint64((level * PROBES + probe) * _FACTOR % (1 << 64))) % np.asarray(size, dtype=np.uint64)


def _merge(part: pa.Table) -> pa.Table:
    """One bucket's row of the model: exact word counts and the filter's piece for its pairs."""
    words, word_counts = _merged(part["words"], part["word_counts"])
    pairs, pair_counts = _merged(part["pairs"], part["pair_counts"])
    levels = _levels(pair_counts)
    bits = np.zeros(-(-max(1, int(levels.sum()) * BITS_PER_ENTRY) // 8) * 8, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        inside = pairs[levels >= level]
        for probe in range(PROBES):
            bits[_slots(inside, level, probe, len(bits))] = True
    row = {"bucket": part["bucket"][0].as_py(), "words": words.tobytes(), "word_counts": word_counts.tobytes(), "filter": np.packbits(bits, bitorder="little").tobytes()}
    row |= {"n_words": len(words), "n_tokens": int(word_counts.sum()), "n_texts": int(word_counts[words == END].sum())}
    types = [("bucket", pa.int32()), *((c, pa.binary()) for c in ("words", "word_counts", "filter")), *((c, pa.int64()) for c in ("n_words", "n_tokens", "n_texts"))]
    return pa.Table.from_pylist([row], schema=pa.schema(types))


def fit(docs: DataFrame, text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The model of all texts of ``docs``, one row per bucket, stored in the shared checkpoint folder.

    A text's tokens are its words and one end. A null text has the end alone. Without
    rows the model is empty, and every word is unknown to it.
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = -(-size // bucket_bytes) or 1
    counts = texts.mapInArrow(_count(buckets), "bucket int, words binary, word_counts binary, pairs binary, pair_counts binary")
    merged = counts.groupBy("bucket").applyInArrow(_merge, "bucket int, words binary, word_counts binary, filter binary, n_words long, n_tokens long, n_texts long")
    return stored(merged.withColumn("buckets", F.lit(buckets)), "language-model")


class Block:
    """Some rows of the model table, ready for lookups. The columns are fetched one by one to need less memory."""

    def __init__(self, rows: DataFrame):
        def column(name: str) -> list[bytes]:
            return rows.select("bucket", name).toArrow().sort_by("bucket")[name].to_pylist()

        held = rows.select("bucket", "buckets", F.length("filter").alias("bytes")).toArrow().sort_by("bucket")
        self.buckets = held["buckets"][0].as_py() if len(held) else 1
        self.words = np.frombuffer(b"".join(column("words")), dtype=np.uint64)
        self.counts = np.frombuffer(b"".join(column("word_counts")), dtype=np.int64)
        self.filter = np.frombuffer(b"".join(column("filter")), dtype=np.uint8)
        self.sizes, self.starts = np.zeros(self.buckets, dtype=np.uint64), np.zeros(self.buckets, dtype=np.uint64)
        bits = 8 * held["bytes"].to_numpy().astype(np.int64)
        self.sizes[held["bucket"].to_numpy()] = bits
        self.starts[held["bucket"].to_numpy()] = np.cumsum(bits) - bits

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """How often each word occurs; 0 for words that this block does not hold."""
        if not len(self.words):
            return np.zeros(len(words), dtype=np.int64)
        distinct, back = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return np.where(self.words[at] == distinct, self.counts[at], 0)[back]

    def pair_levels(self, pairs: np.ndarray) -> np.ndarray:
        """Highest level up to which the filter holds each pair; 0 for pairs that this block does not hold."""
        levels = np.zeros(len(pairs), dtype=np.uint8)
        bucket = _bucket(pairs, self.buckets).astype(np.int64)
        left = np.flatnonzero(self.sizes[bucket] > 0)
        for level in range(1, 65):
            for probe in range(PROBES):
                own = bucket[left]
                bit = self.starts[own] + _slots(pairs[left], level, probe, self.sizes[own])
                left = left[(self.filter[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            if not len(left):
                break
            levels[left] = level
        return levels


def log_probabilities(counts: np.ndarray, levels: np.ndarray, before: np.ndarray, tokens: int, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities of tokens by themselves, and after the token before them.

    A level stands for the mean of the counts it covers. The filter can only
    overstate a pair, so its count is held to those of its two words.
    """
    alone = (counts + 1) / (tokens + vocabulary + 1)
    seen = np.where(levels > 0, (3 * np.exp2(levels.astype(np.float64) - 1) - 1) / 2, 0)
    seen = np.minimum(seen, np.minimum(counts, before))
    return np.log10(alone), np.log10((seen + BACKOFF_WEIGHT * alone) / (before + BACKOFF_WEIGHT))


def _look_up(block, last: bool, tokens: int, vocabulary: int, trained: int):
    """Adds what one block knows to what earlier ones found; with the last block, scores the texts."""

    def run(batches):
        for batch in batches:
            n = len(batch)
            known = np.frombuffer(b"".join(v or b"" for v in batch.column("counts").to_pylist()), dtype=np.int64)
            held = np.frombuffer(b"".join(v or b"" for v in batch.column("levels").to_pylist()), dtype=np.uint8)
            sums, kept, at, doc = np.zeros((4, n)), [], 0, 0
            before, before_count = END, trained
            for words in token_runs(batch.column("text").to_pylist()):
                if not len(words):
                    continue
                counts, levels = block.value.word_counts(words), block.value.pair_levels(_pairs(words, before))
                if len(known):
                    counts, levels = counts + known[at : at + len(words)], levels + held[at : at + len(words)]
                at += len(words)
                over = words == END
                if last:
                    docs = doc + np.cumsum(over) - over
                    alone, after = log_probabilities(counts, levels, np.concatenate([[before_count], counts[:-1]]), tokens, vocabulary)
                    for row, values in zip(sums, (np.ones(len(words)), counts > 0, alone, after)):
                        row += np.bincount(docs, weights=values, minlength=n)
                else:
                    kept.append((counts, levels, over))
                doc += int(over.sum())
                before, before_count = words[-1], counts[-1]
            if last:
                found = [pa.array(row.astype(np.int64)) for row in sums[:2]] + [pa.array(row) for row in sums[2:]]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *found], names=["row", "n_tokens", "n_known", "base_score", "score"])
            elif n:
                counts, levels, over = (np.concatenate(part) for part in zip(*kept))
                edges = np.concatenate([[0], np.flatnonzero(over) + 1])
                state = [pa.array([part[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()) for part in (counts, levels)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *state], names=["row", "text", "counts", "levels"])

    return run


def score(docs: DataFrame, model: DataFrame, columns: list[str] | None = None, text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under a model of ``fit``.

    Returns ``row`` (a struct of ``columns``, by default all), ``n_tokens``, ``n_known``
    (tokens that the training texts hold), ``base_score`` (each word by itself, with one
    added to its count) and ``score`` (each word after the one before it). A null text
    has one token, its end.
    """
    spark = docs.sparkSession
    size = F.length("words") + F.length("word_counts") + F.length("filter")
    shape = model.select("bucket", size.alias("bytes"), "n_words", "n_tokens", "n_texts").orderBy("bucket").toArrow().to_pylist()
    tokens, vocabulary, trained = (sum(r[c] for r in shape) for c in ("n_tokens", "n_words", "n_texts"))
    blocks, room = [[]], block_bytes
    for r in shape:
        if blocks[-1] and r["bytes"] > room:
            blocks.append([])
            room = block_bytes
        blocks[-1].append(r["bucket"])
        room -= r["bytes"]
    columns = docs.columns if columns is None else columns
    found = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[text_col].cast("binary").alias("text"), F.lit(None).cast("binary").alias("counts"), F.lit(None).cast("binary").alias("levels"))
    row_type = found.schema["row"].dataType.simpleString()
    for at, held in enumerate(blocks):
        known = spark.sparkContext.broadcast(Block(model.where(F.col("bucket").isin(held))))
        last = at == len(blocks) - 1
        schema = "n_tokens long, n_known long, base_score double, score double" if last else "text binary, counts binary, levels binary"
        found = stored(found.mapInArrow(_look_up(known, last, tokens, vocabulary, trained), f"row {row_type}, {schema}"), "looked-up")
        known.destroy()
    return found.withColumn("train_tokens", F.lit(tokens).cast("long"))


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a key belongs to one of ``folds`` parts, told by the CRC-32 of its text; never for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model of six sevenths of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = score(docs, fit(docs.where(~held_out)), columns=["doc_id"])
    return scored.select("row.doc_id", in_fold(F.col("row.doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
