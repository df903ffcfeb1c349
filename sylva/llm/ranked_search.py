"""Ranked lexical search over documents grouped by length.

A document's length enters its score only through the normaliser ``m``, so documents
with equal ``m`` form a stratum. Within a stratum, what a term adds to a score depends
on its count alone: postings lie in order of the count, and this impact is computed once
for each count. The largest impact of each of an item's terms bounds the scores of a stratum.
Strata are visited from the highest bound down, until the next bound is below the worst
result that is kept.

The documents are dealt out by ``m`` and id, so a stratum that holds much of the corpus
spreads over several tasks. Each task keeps the best results of every item, and one
aggregation picks the final ones. The terms of the search items are broadcast in blocks
of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.common import stored, text_parts
from sylva.llm.decontaminate import words_of
from sylva.sources.tables import read_table

#: Most text of search items, in bytes, whose terms are broadcast at once.
BLOCK_BYTES = 32 << 20
#: Postings that one task indexes at a time.
SEGMENT_POSTINGS = 1 << 22
#: Postings of one item that are scored between two looks at the bounds.
VISIT_POSTINGS = 1 << 15


def _term_counts(vocabulary):
    """Counts of the known terms in each text, as arrays of term numbers and counts, and the number of all terms."""

    def run(batches):
        for batch in batches:
            lengths, terms, counts = [], [], []
            for value in batch.column("text"):
                n, parts = 0, []
                for part in text_parts(value.as_py() or b"", 1 << 20):
                    words = words_of(part)
                    n += len(words)
                    parts.append(np.fromiter(map(vocabulary.value.get, words, [-1] * len(words)), np.int32, len(words)))
                found = np.concatenate(parts)
                distinct, times = np.unique(found[found >= 0], return_counts=True)
                lengths.append(n)
                terms.append(distinct.astype(np.int32).tobytes())
                counts.append(times.astype(np.int64).tobytes())
            columns = [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "counts"])

    return run


def _holders(batches):
    """How many documents of a task hold each term."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), dtype=np.int32), minlength=len(total))
        found[: len(total)] += total
        total = found
    terms = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int32)), pa.array(total[terms])], names=["term", "df"])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Segment:
    """The stratified index of some documents."""

    def __init__(self, ids: np.ndarray, normalisers: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], vocabulary: int):
        self.ids = ids
        stratum = np.unique(normalisers, return_inverse=True)[1]
        self.strata = int(stratum.max(initial=-1)) + 1
        doc = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        term, count = np.concatenate(terms), np.concatenate(counts)
        order = np.lexsort((count, stratum[doc], term))
        self.doc, term, count = doc[order], term[order], count[order]
        stratum, m = stratum[self.doc], normalisers[self.doc]
        new_list = np.concatenate([[True], (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])])[: len(term)]
        new_count = new_list | np.concatenate([[True], count[1:] != count[:-1]])[: len(term)]
        first = np.flatnonzero(new_count)
        impact = (1_000_000_000 * count[first]) // (1000 * count[first] + 8 * m[first])
        self.impact = np.repeat(impact, np.diff(np.append(first, len(term))))
        # A posting list holds one term in one stratum; its last posting has the highest impact.
        self.list_start = np.flatnonzero(new_list)
        self.list_end = np.append(self.list_start[1:], len(term))[: len(self.list_start)]
        self.list_stratum = stratum[self.list_start]
        self.term_lists = np.searchsorted(term[self.list_start], np.arange(vocabulary + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents among this index and earlier results, equal scores by rising id."""
        first, after = self.term_lists[terms], self.term_lists[terms + 1]
        lists, weight = _ranges(first, after), np.repeat(weights, after - first)
        strata = self.list_stratum[lists]
        bound, postings = np.zeros(self.strata, dtype=np.int64), np.zeros(self.strata, dtype=np.int64)
        np.add.at(bound, strata, weight * self.impact[self.list_end[lists] - 1])
        np.add.at(postings, strata, self.list_end[lists] - self.list_start[lists])
        order = np.argsort(-bound, kind="stable")
        visit = np.empty(self.strata, dtype=np.int64)
        visit[order] = np.cumsum(postings[order]) // VISIT_POSTINGS
        highest = dict(zip(*(a.tolist() for a in (visit[order][::-1], bound[order][::-1]))))
        by_visit = np.argsort(visit[strata], kind="stable")
        edges = np.searchsorted(visit[strata][by_visit], np.arange(int(visit.max(initial=-1)) + 2))
        for at in sorted(highest):
            least = scores[-1] if len(scores) == k else 1
            if highest[at] < least:
                break
            now = by_visit[edges[at] : edges[at + 1]]
            start, end = self.list_start[lists[now]], self.list_end[lists[now]]
            chosen = _ranges(start, end)
            total = np.zeros(len(self.ids), dtype=np.int64)
            np.add.at(total, self.doc[chosen], np.repeat(weight[now], end - start) * self.impact[chosen])
            good = np.flatnonzero(total >= max(least, 1))
            scores, ids = np.concatenate([scores, total[good]]), np.concatenate([ids, self.ids[good]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
        return scores, ids


def _best(items, weights, vocabulary: int, k: int):
    """The best documents of one task for every item."""

    def run(batches):
        names, terms = items.value
        weight = weights.value
        none = np.zeros(0, dtype=np.int64)
        results = [(none, none)] * len(terms)
        held, size = [], 0

        def index():
            ids, m, docs_terms, docs_counts = zip(*held)
            segment = Segment(np.array(ids, dtype=np.int64), np.array(m, dtype=np.int64), docs_terms, docs_counts, vocabulary)
            return [segment.search(t, weight[t], k, *r) for t, r in zip(terms, results)]

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "m", "terms", "counts"))):
                held.append((*row[:2], np.frombuffer(row[2], dtype=np.int32), np.frombuffer(row[3], dtype=np.int64)))
                size += len(held[-1][2])
                if size >= SEGMENT_POSTINGS:
                    results, held, size = index(), [], 0
        if held:
            results = index()
        item = np.repeat(np.arange(len(results)), [len(r[0]) for r in results])
        scores, ids = (np.concatenate([none, *part]) for part in (zip(*results) if results else ((), ())))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(item)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents for each search item: ``item_id, rank, doc_id, score``.

    ``items`` has the columns ``item_id`` and ``text``; rows with the same id are one item
    with the terms of all their texts. Terms are runs of digits, letters and non-ASCII
    characters, with A-Z read as a-z. With N documents that have terms, L terms in all of them
    and ``df`` documents that hold a term, the term weighs ``floor(1000 ln((2N+2)/(2df+1)))``.
    A document of n terms has the normaliser ``m = 10 + 90nN div L``, and a term that occurs ``tf``
    times adds its weight times ``10^9 tf div (1000 tf + 8m)``. Only scores above 0 count, and
    equal scores rank by rising id. Ids are whole numbers; a document with a null id counts in
    N, L and ``df`` but is never returned. A null text has no terms.
    """
    spark = docs.sparkSession
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("binary").alias("text"))
    found = None
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).groupBy("item_id").agg(F.collect_list("text").alias("texts")).toArrow()
        vocabulary: dict[bytes, int] = {}
        terms = [np.unique(np.array([vocabulary.setdefault(w, len(vocabulary)) for t in texts_ for w in words_of(t)], dtype=np.int64)) for texts_ in part["texts"].to_pylist()]
        counted = stored(texts.mapInArrow(_term_counts(spark.sparkContext.broadcast(vocabulary)), "id long, n long, terms binary, counts binary"), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holders = counted.select("terms").mapInArrow(_holders, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
        df = np.zeros(len(vocabulary), dtype=np.int64)
        df[holders["term"].to_numpy()] = holders["df"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
        m = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms or 1}L")
        strata = counted.where("id is not null and length(terms) > 0").select("id", m.alias("m"), "terms", "counts").repartitionByRange("m", "id")
        known = spark.sparkContext.broadcast((part["item_id"].combine_chunks(), terms))
        best = strata.mapInArrow(_best(known, spark.sparkContext.broadcast(weights), len(vocabulary), k), f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
