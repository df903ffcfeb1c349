"""Benchmark decontamination: find, remove or cut out test passages in training text.

The windows of ten consecutive words of all benchmark items form a hash set that
every task holds. It is built in blocks of a fixed number of text bytes. A
benchmark larger than one block is scanned for block after block, so the size of
what is broadcast never grows with the benchmark.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import stored
from sylva.sources.tables import read_table

WINDOW = 10
#: Most benchmark text, in bytes, whose windows are broadcast at once.
BLOCK_BYTES = 32 << 20
#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def words_of(data: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of digits, ASCII letters and any non-ASCII characters."""
    return data.translate(WORD_BYTES).split()


class WindowSet:
    """Word windows of some benchmark items, ready to be looked up in a document."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                self.owners.setdefault(tuple(ids[at : at + window]), set()).update([] if item_id is None else [item_id])
        self.factors = np.random.default_rng(7).integers(1, 1 << 62, window, dtype=np.uint64) | np.uint64(1)
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for key in self.owners:
            by_length.setdefault(len(key), []).append(key)
        self.hashes = {n: np.unique(self._hash(np.array(keys, dtype=np.uint64))) for n, keys in by_length.items()}

    def _hash(self, windows: np.ndarray) -> np.ndarray:
        return (windows * self.factors[: windows.shape[1]]).sum(axis=1, dtype=np.uint64)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Mask of the words inside a benchmark window, and the items these windows belong to."""
        known = self.vocabulary.get
        ids = np.array([known(w, 0) for w in words], dtype=np.uint64)
        hit, items = np.zeros(len(ids), dtype=bool), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for n, hashes in self.hashes.items():
            starts = np.flatnonzero(unknown[n:] == unknown[:-n]) if len(ids) >= n else ()
            if not len(starts):
                continue
            windows = ids[starts[:, None] + np.arange(n)]
            sums = self._hash(windows)
            at = np.minimum(np.searchsorted(hashes, sums), len(hashes) - 1)
            for k in np.flatnonzero(hashes[at] == sums):
                owners = self.owners.get(tuple(windows[k].tolist()))
                if owners is not None:
                    hit[starts[k] : starts[k] + n] = True
                    items |= owners
        return hit, items


def without_words(data: bytes, hit: np.ndarray) -> bytes:
    """``data`` without the words marked in ``hit`` and what stands between neighbouring marked words."""
    spans = [m.span() for m in _WORD.finditer(data.translate(WORD_BYTES))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    out, last = [], 0
    for first, after in edges.reshape(-1, 2):
        out.append(data[last : spans[first][0]])
        last = spans[after - 1][1]
    return b"".join([*out, data[last:]])


def _scan(known, first: bool, last: bool):
    """Looks every text up in one block of the benchmark and adds to what earlier blocks found."""

    def run(batches):
        for batch in batches:
            marks, totals, owners, clean = [], [], [], []
            for at, value in enumerate(batch.column("data")):
                data = value.as_py()
                words = words_of(data or b"")
                hit, items = known.value.find(words)
                if not first:
                    hit |= np.unpackbits(np.frombuffer(batch.column("hit")[at].as_py(), dtype=np.uint8), count=len(words)).astype(bool)
                    items |= set(batch.column("items")[at].as_py())
                marks.append(np.packbits(hit).tobytes())
                totals.append((len(words), int(hit.sum())))
                owners.append(sorted(items))
                clean.append(without_words(data, hit).decode("utf-8", "replace") if last and hit.any() else None)
            made = {"row": batch.column("row"), "data": pa.nulls(len(batch), pa.binary()) if last else batch.column("data")}
            made |= {"hit": pa.array(marks, pa.binary()), "items": pa.array(owners, pa.list_(pa.string())), "n_words": pa.array([t[0] for t in totals], pa.int64())}
            made |= {"n_hit": pa.array([t[1] for t in totals], pa.int64()), "clean_text": pa.array(clean, pa.string())}
            yield pa.RecordBatch.from_arrays(list(made.values()), names=list(made))

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", columns: list[str] | None = None, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of each document that lie inside a benchmark window.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is
    ``window`` consecutive words of an item; an item with fewer words is one
    window, one without words has none. Returns one row per document:
    ``row`` (a struct of ``columns``, by default all), ``n_words``, ``n_hit``,
    ``items`` (sorted ids of the items found, as strings) and ``clean_text``
    (the text without the marked words, null where nothing was marked). A null
    text has no words. Items with a null id mark words but are not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    columns = docs.columns if columns is None else columns
    found = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[text_col].cast("binary").alias("data"))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        known = spark.sparkContext.broadcast(WindowSet(list(zip(part["item_id"].to_pylist(), part["text"].to_pylist())), window))
        row_type = found.schema["row"].dataType.simpleString()
        schema = f"row {row_type}, data binary, hit binary, items array<string>, n_words long, n_hit long, clean_text string"
        found = found.mapInArrow(_scan(known, block == 0, block == n_blocks - 1), schema)
        if block < n_blocks - 1:
            found = stored(found, "scanned")
    return found.drop("data", "hit")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", remove: str = "spans") -> DataFrame:
    """``docs`` without the benchmark's passages, with the same columns.

    ``remove='spans'`` cuts the marked words out of the text and drops a
    document only when no word is left; ``remove='documents'`` drops every
    document that has a marked word. Documents without a hit stay as they are.
    """
    if remove not in ("spans", "documents"):
        raise ValueError(f"remove must be 'spans' or 'documents', not {remove!r}")
    found = find_passages(docs, benchmark, text_col)
    found = found.where("n_hit = 0" if remove == "documents" else "n_hit = 0 or n_hit < n_words")
    text = F.coalesce("clean_text", F.col("row")[text_col])
    return found.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    docs = read_table(spark, data_dir, "documents")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"), columns=["doc_id"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
