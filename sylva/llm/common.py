"""Helpers shared by the corpus operators: stored intermediates, components, fixed-size membership bitmaps."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import checkpoint_dir

_SPACE = re.compile(rb"[ \t-\r]")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    The table survives the loss of executors, cuts the lineage and is computed
    once. The folder is new for each call and is removed when the session ends.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def text_parts(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes, cut at a space, tab or line end; such a character is lost at each cut."""
    at = 0
    while len(text) - at > size and (cut := _SPACE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def membership_bitmap(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """One bit per value of ``pmod(column, bits)`` that occurs, as an array of ``bits / 64`` words.

    The size depends on ``bits`` alone. A set bit may stand for several keys, so
    it narrows a scan and never decides a match.
    """
    slot = F.pmod(F.col(column), F.lit(bits))
    words = (
        keys.groupBy((slot / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")).alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["mask"].to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Boolean array: whether each int64 key has its bit set."""
    slots = np.mod(keys, len(bitmap) * 64).astype(np.uint64)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of ``links`` (columns ``a`` and ``b``), as ``id, component_id``.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
