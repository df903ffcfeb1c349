"""Balanced shards by histogram sort.

Rows are ordered by the hash of their text and then by id, so equal texts stand
together and a much-copied text can still be cut. The bytes between candidate
boundaries are counted exactly over all rows; intervals that hold more bytes than
the tolerance allows get new boundaries inside, until none does. The resulting
cells are dealt to shards in order, and rows are exchanged once, by cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import stored
from sylva.sources.tables import read_table

SHARDS = 24
#: Boundaries tried at once inside an interval.
PROBES = 1024
#: An interval may hold this part of a shard's bytes before it is divided again.
TOLERANCE = 1 / 32
ROW_BYTES = 8


@dataclass
class Division:
    """An interval that was too heavy, and the key range that its new boundaries divide."""

    cell: str
    key: str
    low: int
    high: int


def _with_cells(rows: DataFrame, rounds: list[list[Division]]) -> DataFrame:
    """Adds ``cell``: the interval of each row, written so that text order is key order."""
    rows = rows.withColumn("cell", F.lpad(F.hex(F.shiftright("text_hash", 54) + 512), 3, "0"))
    for divisions in rounds:
        table = rows.sparkSession.createDataFrame([(d.cell, d.key, str(d.low), str(d.high)) for d in divisions], "cell string, by string, low string, high string")
        table = table.select("cell", "by", F.col("low").cast("decimal(20,0)").alias("low"), F.col("high").cast("decimal(20,0)").alias("high"))
        value = F.when(F.col("by") == "text_hash", F.col("text_hash")).otherwise(F.col("id")).cast("decimal(20,0)")
        part = F.floor((value - F.col("low")).cast("double") * PROBES / (F.col("high") - F.col("low") + 1).cast("double"))
        inner = F.lpad(F.hex(F.least(part, F.lit(PROBES - 1))), 3, "0")
        # One row for each interval that was divided: at most shards / tolerance.
        rows = rows.join(F.broadcast(table), "cell", "left").withColumn("cell", F.concat("cell", F.coalesce(inner, F.lit("")))).drop("by", "low", "high")
    return rows


def plan_cells(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> tuple[list[list[Division]], list[tuple[str, int, int]]]:
    """Divide the key range of ``rows`` (``text_hash, id, size``) until every cell is light enough.

    Returns the divisions of each round and the final cells in order, each as
    ``(cell, shard, first slot)``. A single row heavier than the tolerance, or
    rows that agree in text and id, stay in one cell.
    """
    rounds: list[list[Division]] = []
    done: set[str] = set()
    while True:
        counted = _with_cells(rows, rounds).groupBy("cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("text_hash").alias("h0"), F.max("text_hash").alias("h1"), F.min("id").alias("i0"), F.max("id").alias("i1"))
        cells = sorted(counted.collect(), key=lambda c: c["cell"])
        most = sum(c["bytes"] for c in cells) / shards * tolerance
        heavy = []
        for c in cells:
            if c["bytes"] > most and c["n"] > 1 and c["cell"] not in done:
                if c["h0"] < c["h1"]:
                    heavy.append(Division(c["cell"], "text_hash", c["h0"], c["h1"]))
                elif c["i0"] < c["i1"]:
                    heavy.append(Division(c["cell"], "id", c["i0"], c["i1"]))
                else:
                    done.add(c["cell"])
        if not heavy:
            break
        rounds.append(heavy)
    total, below, shard, slot, dealt = sum(c["bytes"] for c in cells), 0, 0, 0, []
    for c in cells:
        middle = below + c["bytes"] / 2
        wanted = min(shards - 1, int(middle * shards / total))
        if wanted != shard:
            shard, slot = wanted, 0
        dealt.append((c["cell"], shard, slot))
        slot += c["n"]
        below += c["bytes"]
    return rounds, dealt


def deal_out(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` and ``slot`` (gapless from 0 in each shard) to rows with ``text_hash``, ``id`` and ``size``.

    Each shard gets the same number of bytes up to the tolerance. Equal texts
    stay together except where a boundary cuts them. Rows with a null id come
    first among equal texts. An empty table gives an empty result.
    """
    rounds, dealt = plan_cells(rows, shards)
    table = F.broadcast(rows.sparkSession.createDataFrame(dealt, "cell string, shard int, first_slot long"))
    rank = F.expr("row_number() over (partition by cell order by text_hash, id)")
    return _with_cells(rows, rounds).withColumn("rank", rank).join(table, "cell").withColumn("slot", F.col("first_slot") + F.col("rank") - 1).drop("cell", "rank", "first_slot")


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keys and size of each document: ``id, size, text_crc32, text_hash``. A null text has no bytes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col), F.lit(-(2**63))).alias("id"), F.col(id_col).alias("given_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 24 shards of nearly equal size."""
    rows = deal_out(stored(sized(read_table(spark, data_dir, "documents")), "sizes"))
    return rows.select(F.col("given_id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
