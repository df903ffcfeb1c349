"""Prefix trie over conversations, packed into double arrays.

Conversations that begin with the same turns share nodes, so the trie tells how much
text a cache of common beginnings saves. A turn is known by a key of fixed size, and a
conversation by the keys of its turns in a row, so only keys are sorted and exchanged after
the turns are in order.

Equal conversations are merged first. The rest are sorted and dealt out in ranges, so
each shard holds neighbouring prefixes, however many conversations share a beginning. A
shard numbers its turns densely and packs its trie into two arrays: the child of node ``s``
by turn ``c`` is slot ``BASE[s] + c``, and ``CHECK`` of that slot is ``s``. Only nodes on the
edge to the next shard exist twice. Each shard also receives the conversations next
to its range, without members, and so knows which nodes an earlier shard has counted.
Sums over the shards are then exact, and one aggregation merges these upper nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.common import stored
from sylva.sources.tables import read_table

#: A turn's key: 16 bytes of digest, then the number of words in its text.
KEY = 20
#: Turns that one trie holds, beside those of its last conversation.
TRIE_TURNS = 1 << 18
_NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, key binary, parent_key binary"


@dataclass
class Sequence:
    """One distinct conversation: its turn keys, how many conversations have them, the smallest id, a digest of all ids."""

    shard: int
    path: bytes
    members: int
    lowest: int
    digest: str | None

    def edge(self) -> Sequence:
        return Sequence(self.shard, self.path, 0, np.iinfo(np.int64).max, None)


class DoubleArray:
    """Trie over sorted sequences of turn numbers, as the arrays ``base`` and ``check``."""

    ROOT = 1

    def __init__(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base, self.check = np.zeros(64, dtype=np.int64), np.zeros(64, dtype=np.int64)
        self.check[: self.ROOT + 1] = -1
        self.end = self.open = self.ROOT + 1
        node, depth = np.full(len(starts), self.ROOT), 0
        while len(alive := np.flatnonzero(lengths > depth)):
            parent, turn = node[alive], turns[starts[alive] + depth]
            new = np.concatenate([[True], (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])])
            slots = self._place(parent[new], turn[new])
            node[alive] = slots[np.cumsum(new) - 1]
            depth += 1

    def _gaps(self, n: int) -> np.ndarray:
        """The lowest free slot and other free ones within a distance that follows from ``n``."""
        width = 2 * n + 64
        self._grow(self.end + width)
        while self.check[self.open : self.open + width].all():
            self.open += width
        gaps = self.open + np.flatnonzero(self.check[self.open : self.open + width] == 0)
        self.open = int(gaps[0])
        return gaps

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = (np.concatenate([a, np.zeros(more, dtype=np.int64)]) for a in (self.base, self.check))

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Slots for new nodes, given in order of their parents; fills gaps before it takes new room."""
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(first, len(parents)))
        slots = np.empty(len(parents), dtype=np.int64)
        for at, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = turns[at : at + size] - turns[at : at + size].min()
            gaps = self._gaps(size)[:64]
            self._grow(self.end + int(own.max()) + 1)
            start = next((g for g in gaps[gaps < self.end].tolist() if not self.check[g + own].any()), self.end)
            slots[at : at + size] = start + own
            self.check[start + own] = parents[at]
            self.end = max(self.end, int(start + own.max()) + 1)
        single = first[sizes == 1]
        gaps = self._gaps(len(single))
        gaps = gaps[gaps < self.end][: len(single)]
        slots[single] = np.concatenate([gaps, np.arange(self.end, self.end + len(single) - len(gaps))])
        self.end += len(single) - len(gaps)
        self.check[slots[single]] = parents[single]
        self.base[parents[first]] = slots[first] - turns[first]
        return slots

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``; 0 where there is none."""
        slots = np.clip(self.base[nodes] + turns, 0, len(self.check) - 1)
        return np.where(self.check[slots] == nodes, slots, 0)


def trie_nodes(sequences: list[Sequence]) -> pa.RecordBatch:
    """All nodes with members, for sorted distinct sequences of one shard.

    A sequence without members stands for a neighbouring shard. Nodes on its path carry a
    key by which their parts are merged. What an earlier shard counts is left out here.
    """
    paths = [s.path for s in sequences]
    lengths = np.array([len(p) // KEY for p in paths])
    starts = np.cumsum(lengths) - lengths
    distinct, turns = np.unique(np.frombuffer(b"".join(paths), dtype=f"S{KEY}"), return_inverse=True)
    # Turns are numbered in the order in which the levels of the trie name them, so siblings lie close together.
    at = np.lexsort((np.repeat(np.arange(len(paths)), lengths), np.arange(len(turns)) - np.repeat(starts, lengths)))
    order = at[np.sort(np.unique(turns[at], return_index=True)[1])]
    number = np.empty(len(distinct), dtype=np.int64)
    number[turns[order]] = np.arange(len(distinct))
    distinct, turns = distinct[turns[order]], number[turns]
    words = distinct.view(np.uint8).reshape(-1, KEY)[:, 16:].copy().view(">u4").ravel().astype(np.int64)
    trie = DoubleArray(turns, starts, lengths)
    size, root = trie.end, trie.ROOT
    members, lowest = np.zeros(size, dtype=np.int64), np.full(size, np.iinfo(np.int64).max)
    value, children, leaves = (np.zeros(size, dtype=np.int64) for _ in range(3))
    counted, inner = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    ends, keys = np.full(size, None, dtype=object), np.full(size, None, dtype=object)
    for at, s in enumerate(sequences):
        if not s.members:
            node, digest = root, hashlib.md5()
            keys[node], counted[node] = digest.digest(), counted[node] or at == 0
            for i in range(lengths[at]):
                node = int(trie.step(np.array([node]), turns[starts[at] + i : starts[at] + i + 1])[0])
                digest.update(s.path[i * KEY : (i + 1) * KEY])
                keys[node], counted[node] = digest.digest(), counted[node] or at == 0
    n, low = np.array([s.members for s in sequences]), np.array([s.lowest for s in sequences])
    node, levels, depth = np.full(len(sequences), root), [], 0
    alive = np.arange(len(sequences))
    while len(alive):
        np.add.at(members, node[alive], n[alive])
        np.minimum.at(lowest, node[alive], low[alive])
        levels.append(np.unique(node[alive]))
        done = alive[lengths[alive] == depth]
        ends[node[done]] = [sequences[i].digest for i in done]
        alive = alive[lengths[alive] > depth]
        turn = turns[starts[alive] + depth]
        inner[node[alive]] = True
        node[alive] = trie.step(node[alive], turn)
        value[node[alive]] = words[turn]
        depth += 1
    value = value * members - np.where(counted, 0, value)
    leaves[:] = ~inner & ~counted
    for level in levels[:0:-1]:
        held = level[members[level] > 0]
        above = trie.check[held]
        np.add.at(value, above, value[held])
        np.add.at(leaves, above, leaves[held])
        np.add.at(children, above, ~counted[held])
    slots = np.concatenate(levels)
    depths = np.repeat(np.arange(len(levels)), [len(level) for level in levels])[members[slots] > 0]
    slots = slots[members[slots] > 0]
    above = np.maximum(trie.check[slots], 0)
    parent_keys = np.where(slots == root, None, keys[above])
    local = (slots != root) & np.array([k is None for k in parent_keys], dtype=bool)
    columns = [pa.array(lowest[slots]), pa.array(depths.astype(np.int32)), pa.array(lowest[above], mask=~local), pa.array(members[slots])]
    columns += [pa.array(part[slots]) for part in (children, leaves, value)]
    columns += [pa.array(ends[slots], pa.string()), pa.array(keys[slots], pa.binary()), pa.array(parent_keys, pa.binary())]
    names = [field.split()[0] for field in _NODE.split(", ")]
    return pa.RecordBatch.from_arrays(columns, names=names)


def _sequences(batches) -> Iterator[Sequence]:
    """Distinct sequences of the sorted rows; the ids of each are digested part by part."""
    last, digest = None, None
    for batch in batches:
        for row in batch.select(["shard", "path", "members", "lowest", "ids"]).to_pylist():
            ids = row.pop("ids")
            if last and (last.shard, last.path) == (row["shard"], row["path"]):
                last.members += row["members"]
                last.lowest = min(last.lowest, row["lowest"])
                digest.update(b"," + ids.encode())
                continue
            if last:
                last.digest = digest.hexdigest() if last.members else None
                yield last
            last, digest = Sequence(**row, digest=None), hashlib.sha256((ids or "").encode())
    if last:
        last.digest = digest.hexdigest() if last.members else None
        yield last


def _shard_nodes(batches):
    """Builds the tries of a task, each from one shard and at most about ``TRIE_TURNS`` turns."""
    held, turns = [], 0
    for s in _sequences(batches):
        if held and s.shard != held[-1].shard:
            yield trie_nodes(held)
            held, turns = [], 0
        elif turns > TRIE_TURNS and s.members:
            yield trie_nodes([*held, s.edge()])
            held, turns = [held[-1].edge()], 0
        held.append(s)
        turns += len(s.path) // KEY
    if held:
        yield trie_nodes(held)


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path``: the keys of each conversation's turns in order, as one binary value.

    Turns are ordered by number, null first, then by role and text. A null role or text is
    empty, and rows without a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), F.concat(digest, F.lpad(F.hex(words), 8, "0")).alias("key"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.select("conv_id", "key", F.row_number().over(order).alias("at"))
    keys = F.transform(F.array_sort(F.collect_list(F.struct("at", "key"))), lambda t: t["key"])
    return placed.groupBy("conv_id").agg(F.unhex(F.array_join(keys, "")).alias("path"))


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """The trie over ``conv_id, path`` (distinct ids), one row per node.

    A node is a distinct beginning of ``depth`` turns, from the root without turns on; its members
    are the conversations that begin so. Returns ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children below it, itself
    included), ``saved_tokens`` (words that are stored once instead of for each member, in the whole subtree)
    and ``ends_sha256`` (of the sorted ids of the members that end here). Without
    conversations there are no nodes.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    # Equal conversations are merged in parts of at most 65,536 ids, so copies never meet in one row.
    merged = paths.groupBy("path", F.shiftright("conv_id", 16).alias("part")).agg(F.count("*").alias("members"), F.min("conv_id").alias("lowest"), ids.alias("ids"))
    ranged = stored(merged.repartitionByRange("path").withColumn("shard", F.spark_partition_id()), "conversations")
    row = Window.partitionBy(F.lit(0)).orderBy("shard")
    edges = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("shard", F.array(F.lag("last").over(row), F.lead("first").over(row)).alias("paths"))
    edges = edges.select("shard", F.explode("paths").alias("path")).where("path is not null")
    edges = edges.selectExpr("path", "0L as part", "0L as members", f"{np.iinfo(np.int64).max}L as lowest", "cast(null as string) as ids", "shard")
    nodes = stored(ranged.union(edges).repartition("shard").sortWithinPartitions("shard", "path", "part").mapInArrow(_shard_nodes, _NODE), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("key is not null").groupBy("key", "depth", "parent_key").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("key is null and parent_key is not null").drop("parent_conv_id", "key").unionByName(shared.where("parent_key is not null").drop("key")).join(parents, "parent_key")
    root = shared.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    whole = nodes.where("key is null and parent_key is null").select(columns).union(below.select(columns)).union(root.select(columns))
    return whole.select(F.col("conv_id"), *[F.col(c).cast("long").alias(c) for c in columns[1:-1]], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def with_common_openings(paths: DataFrame, family: int = 20, most: int = 4) -> DataFrame:
    """Replaces the first turns of each conversation by those of the first one of its family of ids.

    ``family`` neighbouring ids share an opening. How many turns it has, fewer than ``most``, follows
    from the CRC-32 of the id. An opening conversation that is missing gives none, a
    short one all its turns.
    """
    first = F.col("conv_id") % family
    openings = paths.where(first == 0).select(F.col("conv_id").alias("family"), F.substring("path", 1, most * KEY).alias("opening"))
    cut = (F.crc32(F.col("conv_id").cast("string")) % most * KEY).cast("int")
    joined = paths.withColumn("family", F.col("conv_id") - first).join(openings, "family", "left")
    opening = F.substring(F.coalesce("opening", F.lit(b"")), F.lit(1), cut)
    return joined.select("conv_id", F.concat(opening, F.substring("path", cut + 1, F.length("path"))).alias("path"))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie of all conversations, after each has taken over the opening of its family."""
    return prefix_nodes(with_common_openings(turn_paths(read_table(spark, data_dir, "conversations"))))
