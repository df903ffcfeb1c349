"""Exact document deduplication with composable polynomial fingerprints.

A text is hashed in chunks of one megabyte. The hash of two neighbouring chunks
is ``hash(left) * base ** len(right) + hash(right)``, so chunks can be hashed
separately and combined, and a huge document never needs more than one chunk of
working memory. Texts whose fingerprints are equal are then compared chunk by
chunk: for each chunk number of a fingerprint, the smallest and the largest
chunk must be the same bytes. That comparison is an aggregation which each task
starts on its own rows, so a group of copies of any size is never gathered.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import in_bitmap, membership_bitmap, stored
from sylva.sources.tables import read_table

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
CHUNK = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Size of the bitmap that narrows the comparison to repeated fingerprints.
FILTER_BITS = 1 << 23


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** (n - 1), ..., base, 1`` modulo the prime."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME), out])
    return out[-n:]


class Fingerprinter:
    """Hashes byte strings; each instance holds the power tables of one task."""

    def __init__(self, chunk: int = CHUNK):
        self.chunk = chunk
        self.tables = [_powers(b, chunk) for b in BASES]

    def chunk_hashes(self, data: bytes) -> tuple[int, ...]:
        """One hash per base of at most ``chunk`` bytes."""
        if not data:
            return (0,) * len(BASES)
        values = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        return tuple(int((values * t[-len(values) :]).sum()) % PRIME for t in self.tables)

    @staticmethod
    def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
        """Hashes of the concatenation of two strings, from their hashes and the length of the second."""
        return tuple((a * pow(base, right_length, PRIME) + b) % PRIME for a, b, base in zip(left, right, BASES))

    def fingerprint(self, data: bytes) -> int:
        whole = self.chunk_hashes(data[: self.chunk])
        for at in range(self.chunk, len(data), self.chunk):
            part = data[at : at + self.chunk]
            whole = self.combine(whole, self.chunk_hashes(part), len(part))
        return whole[0] << 31 | whole[1]


def _hash_batches(batches):
    hasher = Fingerprinter()
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            data = (value.as_py() or b"").translate(None, WHITE_SPACE)
            rows.append((hasher.fingerprint(data), len(data), hashlib.sha256(data).hexdigest()))
        prints, sizes, digests = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_points"), pa.array(prints, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "n_points", "fingerprint", "n_bytes", "text_sha256"],
        )


def _repeated_chunks(bitmap: np.ndarray):
    def run(batches):
        hasher = Fingerprinter()
        for batch in batches:
            for value in batch.column("text"):
                data = (value.as_py() or b"").translate(None, WHITE_SPACE)
                mark = hasher.fingerprint(data)
                if data and in_bitmap(bitmap, np.array([mark]))[0]:
                    for no, at in enumerate(range(0, len(data), CHUNK)):
                        yield pa.RecordBatch.from_pydict({"fingerprint": pa.array([mark], pa.int64()), "n_bytes": pa.array([len(data)], pa.int64()), "chunk_no": pa.array([no], pa.int32()), "chunk": pa.array([data[at : at + CHUNK]], pa.binary())})

    return run


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal apart from white space.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. The row with the most code points stays, then the smallest
    id. A null text counts as empty, and all empty texts form one group. Rows
    that repeat an id count separately and share its decision. An empty table
    gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    texts = texts.select("doc_id", F.length("t").cast("long").alias("n_points"), F.col("t").cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    hashed = stored(texts.mapInArrow(_hash_batches, f"doc_id {id_type}, n_points long, fingerprint long, n_bytes long, text_sha256 string"), "fingerprints")

    repeated = hashed.groupBy("fingerprint").count().where("count > 1")
    bitmap = membership_bitmap(repeated, "fingerprint", FILTER_BITS)
    chunks = texts.select("text").mapInArrow(_repeated_chunks(bitmap), "fingerprint long, n_bytes long, chunk_no int, chunk binary")
    differing = (
        chunks.groupBy("fingerprint", "n_bytes", "chunk_no")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low <> high")
        .select("fingerprint", "n_bytes", F.lit(True).alias("differs"))
        .distinct()
    )
    differing = stored(differing, "collisions")
    # Texts that share a fingerprint but not their bytes are told apart by their digest.
    told = hashed.join(differing, ["fingerprint", "n_bytes"], "left") if differing.take(1) else hashed.withColumn("differs", F.lit(None).cast("boolean"))
    told = told.withColumn("variant", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    keys = ["fingerprint", "n_bytes", "variant"]
    groups = told.groupBy(*keys).agg(F.count("*").alias("size"), F.min(F.struct((-F.col("n_points")).alias("shorter"), "doc_id")).alias("best"))
    groups = stored(groups.where("size > 1").select(*keys, "size", F.col("best.doc_id").alias("best_id")), "copies")
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return told.join(groups, keys, "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents: who stays, and how large each group is."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
