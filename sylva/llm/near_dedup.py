"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Each text is reduced to the set of its word shingles and that set to MinHash
samples. Samples that agree on a whole band put two documents into one bucket.
The samples are also folded into an odd sketch: a bitmap in which every sample
flips one bit, so the number of ones in the XOR of two sketches tells how many
samples differ, most precisely for very similar sets. Pairs that the sketch
leaves open are confirmed on the full shingle sets.

Large buckets are not paired out. Every member is compared with one hub of its
bucket, and for a few turns members of other components meet a new hub. Documents
that still lie outside the main component of a bucket go through an exact
prefix-filter join: sets with a similarity of 0.8 share one of their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import connected_components, in_bitmap, membership_bitmap, stored
from sylva.sources.tables import read_table

SIMILARITY = 80
#: A pair with a Jaccard similarity of 0.8 misses all bands once in about 70,000 times.
BANDS, BAND_ROWS = 28, 5
SKETCH_BITS = 256
#: A second bitmap, in which every shingle of the set flips one bit. Its XOR never has more ones than shingles differ.
PARITY_BITS = 512
#: Most ones in the XOR of two sketches; five standard deviations above what a similarity of 0.8 gives.
MOST_DIFFERENT = 86
FILTER_BITS = 1 << 23
#: How often buckets choose a hub. More turns leave fewer documents to the prefix join and never change the result.
TURNS = 3
_SEED = np.random.default_rng(20_240_611)
_FACTORS = _SEED.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _SEED.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)
_MIX = _SEED.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE = 20_000


def shingle_set(data: bytes, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text; fewer words than one shingle needs make one shingle."""
    words = data.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    if words_each == 2 and len(words) > 1:
        shingles = [digest(a + b" " + b) for a, b in zip(words, words[1:])]
    else:
        shingles = [digest(b" ".join(words[at : at + words_each])) for at in range(max(1, len(words) - words_each + 1))]
    return np.unique(np.array(shingles, dtype=np.uint64))


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of a non-empty shingle set, and its odd sketch followed by the parity bitmap of all its shingles, as 64-bit words."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), _PIECE):
        lowest = np.minimum(lowest, (shingles[at : at + _PIECE] * _FACTORS[:, None] + _OFFSETS[:, None]).min(axis=1))
    mixed = (lowest ^ lowest >> np.uint64(29)) * _MIX
    mixed ^= mixed >> np.uint64(32)
    flips = np.bincount((mixed * _FACTORS >> np.uint64(56)).astype(np.int64), minlength=SKETCH_BITS) & 1
    parity = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    sketch = np.packbits(np.concatenate([flips, parity]).astype(np.uint8)).view(np.uint64)
    return mixed.reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64) * _MIX[:BANDS], sketch


def _sign(words_each: int):
    def run(batches):
        for batch in batches:
            sizes, marks, bands, sketches = [], [], [], []
            for value in batch.column("data"):
                shingles = shingle_set(value.as_py() or b"", words_each)
                sizes.append(len(shingles))
                marks.append(int(xxhash.xxh3_64_intdigest(shingles.tobytes())))
                keys, sketch = signature(shingles) if len(shingles) else (np.empty(0, np.uint64), np.zeros(0, np.uint64))
                bands.append(keys.view(np.int64))
                sketches.append(sketch.view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(np.array(marks, dtype=np.uint64).view(np.int64)), pa.array(bands, longs), pa.array(sketches, longs)],
                names=["id", "n_shingles", "set_hash", "bands", "sketch"],
            )

    return run


def _sets(bitmap: np.ndarray, words_each: int):
    def run(batches):
        for batch in batches:
            wanted = np.flatnonzero(in_bitmap(bitmap, batch.column("id_hash").to_numpy()))
            for at in range(0, len(wanted), 500):
                rows = pa.array(wanted[at : at + 500])
                sets = [shingle_set(v.as_py() or b"", words_each).view(np.int64) for v in batch.column("data").take(rows)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def _shingle_sets(ids: DataFrame, texts: DataFrame, words_each: int) -> DataFrame:
    """Full shingle sets (``id, shingles``) of the texts whose id occurs in ``ids``, and of a few others."""
    bitmap = membership_bitmap(ids.select(F.xxhash64("id").alias("id_hash")), "id_hash", FILTER_BITS)
    id_type = texts.schema["id"].dataType.simpleString()
    return stored(texts.select("id", F.xxhash64("id").alias("id_hash"), "data").mapInArrow(_sets(bitmap, words_each), f"id {id_type}, shingles array<long>"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets reach the similarity."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb")).cast("long")
    return stored(both.select("a", "b", shared.alias("shared"), (F.size("sa") + F.size("sb")).alias("total")).where(f"100 * shared >= {similarity} * (total - shared)").select("a", "b"), "confirmed")


DIFFERENT = " + ".join(f"bit_count(sa[{i}] ^ sb[{i}])" for i in range(SKETCH_BITS // 64))
CHANGED = " + ".join(f"bit_count(sa[{i}] ^ sb[{i}])" for i in range(SKETCH_BITS // 64, (SKETCH_BITS + PARITY_BITS) // 64))


def _near(similarity: int) -> str:
    """Condition on set sizes and sketches that every pair of similar documents meets."""
    return f"100 * least(na, nb) >= {similarity} * greatest(na, nb) and {DIFFERENT} <= {MOST_DIFFERENT} and {100 + similarity} * ({CHANGED}) <= {100 - similarity} * (na + nb)"


def _side(signs: DataFrame, name: str) -> DataFrame:
    return signs.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n{name}"), F.col("sketch").alias(f"s{name}"))


def _hub_pairs(placed: DataFrame, signs: DataFrame, turn: int, similarity: int) -> DataFrame:
    """Candidates ``a, b`` between members of a bucket and its hub; of each component that a member meets, only the likeliest."""
    # At first buckets with the same members share a hub; later each chooses its own.
    order = F.xxhash64("id", "key", F.lit(turn)) if turn else F.xxhash64("id")
    hubs = placed.groupBy("key").agg(F.min(F.struct(order.alias("order"), "id", "part")).alias("hub"))
    met = placed.join(hubs, "key").where("part <> hub.part").select(F.col("id").alias("a"), F.col("hub.id").alias("b"), F.col("hub.part").alias("pb")).distinct()
    met = met.join(_side(signs, "a"), "a").join(_side(signs, "b"), "b").where(_near(similarity))
    return met.groupBy("a", "pb").agg(F.min(F.struct(F.expr(DIFFERENT).alias("different"), "b")).alias("best")).select("a", "best.b")


def _outside_pairs(placed: DataFrame, signs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """All candidates ``a, b`` of different components in which one lies outside the main component of a bucket."""
    sizes = placed.select("id", "part").distinct().groupBy("part").agg(F.count("*").alias("size"))
    main = placed.join(sizes, "part").groupBy("key").agg(F.max(F.struct("size", "part")).alias("main"), F.min("part").alias("low"), F.max("part").alias("high"))
    outside = F.max(F.col("part") != F.col("main.part")).alias("outside")
    rest = stored(placed.join(main.where("low <> high"), "key").groupBy("id", "part").agg(outside).join(signs, "id"), "outside")

    shingles = sets.join(rest.select("id"), "id").select("id", F.explode("shingles").alias("shingle")).distinct()
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("documents"))
    rare = shingles.join(counts, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias("rare"))
    prefix = F.expr(f"slice(rare, 1, size(rare) - cast(ceil(size(rare) * {similarity} / 100) as int) + 1)")
    postings = rare.select("id", F.posexplode(prefix).alias("at", "entry")).where("entry.documents > 1").select("id", "at", "entry.shingle")
    postings = stored(postings.join(rest, "id"), "postings")

    def side(name: str) -> DataFrame:
        return postings.select("shingle", F.col("id").alias(name), F.col("at").alias(f"at{name}"), F.col("part").alias(f"p{name}"), F.col("n_shingles").alias(f"n{name}"), F.col("sketch").alias(f"s{name}"), F.col("outside").alias(f"o{name}"))

    # The first shingle that two sets share leaves room for all others they must share.
    room = f"{100 + similarity} * least(na - ata, nb - atb) >= {similarity} * (na + nb)"
    found = side("a").where("oa").join(side("b"), "shingle").where(f"pa <> pb and (not ob or a < b) and {room} and {_near(similarity)}")
    return found.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity`` percent.

    Returns one row per input row: ``id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id that links lead to, and the row with
    that id is kept. Null and empty texts have no shingles and are linked with
    nothing. Ids must not repeat for texts that differ; rows that repeat an id
    share its result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("data"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(_sign(words_each), f"id {id_type}, n_shingles long, set_hash long, bands array<long>, sketch array<long>"), "signatures")
    # Documents with the same set are one node from here on.
    nodes = stored(signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("id").alias("node")), "nodes")
    signs = signed.join(nodes.select(F.col("node").alias("id"), "set_hash"), ["id", "set_hash"], "left_semi")
    signs = stored(signs.select("id", "n_shingles", "sketch", "bands").dropDuplicates(["id"]), "distinct")
    members = signs.select("id", F.explode("bands").alias("key"))
    members = stored(members.join(members.groupBy("key").count().where("count > 1").select("key"), "key"), "members")
    signs = signs.select("id", "n_shingles", "sketch")
    sets = _shingle_sets(members.select("id").distinct(), texts, words_each)

    groups = members.select("id", F.col("id").alias("component_id")).limit(0)
    for turn in range(TURNS + 1):
        placed = stored(members.join(groups, "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("part")), "placed")
        pairs = _hub_pairs(placed, signs, turn, similarity) if turn < TURNS else _outside_pairs(placed, signs, sets, similarity)
        links = _confirmed(stored(pairs, "pairs"), sets, similarity)
        groups = stored(connected_components(links.union(groups.select("id", "component_id"))), "components")

    nodes = stored(nodes.join(groups.select(F.col("id").alias("node"), "component_id"), "node", "left").select("set_hash", "n_shingles", F.coalesce("component_id", "node").alias("component_id")), "nodes")
    result = signed.select("id", "n_shingles", "set_hash").join(nodes, ["set_hash", "n_shingles"], "left")
    component = F.coalesce("component_id", "id")
    return result.select("id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, compared on five-word shingles."""
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(F.col("id").alias(id_col)).distinct()
    return docs.join(stored(dropped, "dropped"), id_col, "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, compared on two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_each=2).withColumnRenamed("id", "doc_id")
