"""Removal of lines that repeat, exactly or nearly, an earlier line of the corpus.

Lines are compared as sets of five-word shingles by an exact set-similarity
join. Shingles are ordered from rare to frequent, so two lines with a Jaccard
similarity of 0.8 share one of their first few shingles. Only lines that meet
there, with fitting lengths and positions, are verified on their full sets. All of it
runs as Spark SQL expressions. Lines of fewer than five words form no such shingle and
only go if all their words are the same as in an earlier line.

In each group of lines that share a shingle, lines are first compared with the
earliest one. Only lines that this leaves unmatched meet the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import membership_bitmap, stored
from sylva.session import written_once
from sylva.sources.tables import read_table

WORDS_EACH = 5
SIMILARITY = 80
#: Shingles are counted by this many hash values; the table of counts has a fixed size.
COUNTERS = 1 << 14
#: Bits per candidate pair, and most bits, of the filter that picks the lines to verify.
BITS_PER_PAIR = 64
MOST_FILTER_BITS = 1 << 25
_HASH_BITS = 43
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines of at least one word: ``doc, pos, line_hash, words``."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"))
    line = F.when(F.octet_length("line") > F.length("line"), F.regexp_replace("line", UNSPACED, " $1 ")).otherwise(F.col("line"))
    lines = lines.select("doc", "pos", line.alias("line"))
    words = "array_remove(split(replace(replace(lower(line), '\\t', ' '), '\\r', ' '), ' '), '')"
    # The generators keep the arrays from being computed again wherever they are used.
    words = lines.select("doc", "pos", F.explode(F.array(F.expr(words))).alias("words"))
    return words.where(F.size("words") > 0).select("doc", "pos", F.xxhash64("words").alias("line_hash"), "words")


#: Hash of the shingle that begins at word ``i``.
SHINGLE = f"xxhash64({', '.join(f'get(words, i + {k})' for k in range(WORDS_EACH))})"


def _with_shingles(lines: DataFrame) -> DataFrame:
    """``lines`` with ``shingles``, the distinct hashes of five neighbouring words, instead of ``words``."""
    shingles = f"array_distinct(transform(sequence(0, greatest(0, size(words) - {WORDS_EACH})), i -> {SHINGLE}))"
    return lines.select("doc", "pos", "line_hash", F.explode(F.array(F.expr(shingles))).alias("shingles"))


def _rarity(lines: DataFrame) -> np.ndarray:
    """For each counter, how frequent its shingles are over all lines, on a logarithmic scale from 0 to 255."""
    # One row per shingle, instead of an array of them, stays within generated code.
    places = lines.select("words", F.explode(F.expr(f"sequence(0, size(words) - {WORDS_EACH})")).alias("i"))
    counted = places.groupBy(F.expr(f"cast({SHINGLE} & {COUNTERS - 1} as int)").alias("slot")).count().toArrow()
    counts = np.ones(COUNTERS)
    counts[counted["slot"].to_numpy()] += counted["count"].to_numpy()
    return np.minimum(255, 8 * np.log2(counts)).astype(np.int32)


def filter_bits(pairs: int) -> int:
    """Size of the filter for the lines of some candidate pairs. It grows with them, so that few other lines pass."""
    return min(MOST_FILTER_BITS, 1 << max(16, (BITS_PER_PAIR * pairs).bit_length()))


def _constant(numbers: np.ndarray, kind: str) -> F.Column:
    """An array as a constant column, handed over as one text instead of number by number."""
    return F.split(F.lit(" ".join(map(str, numbers.tolist()))), " ").cast(f"array<{kind}>")


def _in_bitmap(bitmap: np.ndarray, column: str) -> F.Column:
    slot = F.pmod(F.col(column), F.lit(64 * len(bitmap)))
    word = F.element_at(_constant(bitmap.view(np.int64), "bigint"), (slot / 64).cast("int") + 1)
    return word.bitwiseAND(F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")) != 0


#: Whether each of 256 shingle classes has an odd number of members, as four numbers.
PARITY = ", ".join(
    f"aggregate(shingles, 0L, (a, s) -> if((shiftrightunsigned(s, 6) & 3) = {k}, a ^ shiftleft(1L, cast(s & 63 as int)), a))" for k in range(4)
)


def possible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``later, earlier``) that can be similar by the ``parity`` and size ``n`` of their sets.

    A class whose parity differs holds at least one shingle that only one line has. Similar lines have few of those,
    so no similar pair is lost.
    """
    side = lambda name: sets.select(F.col("line_hash").alias(name), F.struct("n", "parity").alias(f"{name}_side"))
    both = pairs.join(side("later"), "later").join(side("earlier"), "earlier")
    apart = " + ".join(f"bit_count(later_side.parity[{k}] ^ earlier_side.parity[{k}])" for k in range(4))
    return both.where(f"{100 + SIMILARITY}L * ({apart}) <= {100 - SIMILARITY}L * (later_side.n + earlier_side.n)").select("later", "earlier")


def _verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes of the later lines of those ``pairs`` (``later, earlier``) whose shingle sets are similar enough."""
    with written_once(pairs, "line-pairs") as pairs:
        members = pairs.select(F.explode(F.array("later", "earlier")).alias("line_hash"))
        bitmap = membership_bitmap(members, "line_hash", filter_bits(pairs.count()))
        sets = _with_shingles(lines.where(_in_bitmap(bitmap, "line_hash")))
        sets = sets.groupBy("line_hash").agg(F.first("shingles").alias("shingles"))
        sets = sets.select("*", F.size("shingles").alias("n"), F.expr(f"array({PARITY})").alias("parity"))
        with written_once(sets, "line-sets") as sets:
            side = lambda name: sets.select(F.col("line_hash").alias(name), F.col("shingles").alias(f"{name}_set"))
            # Whole sets are large, so only pairs that can be similar meet theirs.
            both = possible_pairs(pairs, sets).join(side("later"), "later").join(side("earlier"), "earlier")
            both = both.select("later", F.size(F.array_intersect("later_set", "earlier_set")).alias("shared"), (F.size("later_set") + F.size("earlier_set")).alias("total"))
            return stored(both.where(f"100L * shared >= {SIMILARITY}L * (total - shared)").select(F.col("later").alias("line_hash")).distinct(), "similar-lines")


def _similar_lines(lines: DataFrame) -> DataFrame:
    """``line_hash`` of every line that is similar, but not equal, to a line that first occurs before it."""
    shingled = _with_shingles(lines)
    rarity = _constant(_rarity(lines), "int")

    def rank(shingle):
        slot = shingle.bitwiseAND(F.lit(COUNTERS - 1)).cast("int") + 1
        return F.shiftleft(F.element_at(rarity, slot).cast("long"), _HASH_BITS).bitwiseOR(shingle.bitwiseAND(F.lit((1 << _HASH_BITS) - 1)))

    n = F.size("shingles")
    prefix = n - F.ceil(n * SIMILARITY / 100).cast("int") + 1
    ordered = shingled.select("doc", "pos", "line_hash", n.alias("n"), F.explode(F.array(F.slice(F.sort_array(F.transform("shingles", rank)), F.lit(1), prefix))).alias("prefix"))
    postings = ordered.select("doc", "pos", "line_hash", "n", F.posexplode("prefix").alias("at", "shingle"))
    first = "min(struct(doc, pos, line_hash, n, at)) over (partition by shingle)"
    # Copies of the earliest line need no comparison here.
    met = postings.select("*", F.expr(first).alias("hub")).where("line_hash <> hub.line_hash")

    def fits(a: str, b: str) -> str:
        """Length filter, and the overlap that the positions of the shared shingle still allow."""
        lengths = f"100L * least({a}.n, {b}.n) >= {SIMILARITY}L * greatest({a}.n, {b}.n)"
        return f"{lengths} and {100 + SIMILARITY}L * least({a}.n - {a}.at, {b}.n - {b}.at) >= {SIMILARITY}L * ({a}.n + {b}.n)"

    with written_once(met, "met-lines") as met:
        with_hub = met.alias("y").where(fits("y", "hub"))
        similar = _verified(with_hub.select(F.col("line_hash").alias("later"), F.col("hub.line_hash").alias("earlier")).distinct(), lines)

        others = met.groupBy("shingle", "line_hash", "n", "at").agg(F.min(F.struct("doc", "pos")).alias("first"))
        left = others.join(similar, "line_hash", "left_anti")
        rest = left.alias("y").join(others.alias("x"), "shingle").where("x.first < y.first and x.line_hash <> y.line_hash").where(fits("x", "y"))
        return similar.union(_verified(rest.select(F.col("y.line_hash").alias("later"), F.col("x.line_hash").alias("earlier")).distinct(), lines)).distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positions of the lines to remove from each document, as ``doc, removed`` (line numbers from 0).

    A line goes if a line before it, by document id and position, has the same
    words or a shingle similarity of at least 0.8. Blank lines stay.
    """
    lines = _lines(docs, id_col, text_col)
    places = stored(lines.select("doc", "pos", "line_hash"), "lines")
    firsts = places.groupBy("line_hash").agg(F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    similar = _similar_lines(lines.where(F.size("words") >= WORDS_EACH)).select("line_hash", F.lit(True).alias("similar"))
    marked = stored(firsts.select("line_hash", "first").join(similar, "line_hash", "full"), "repeated-lines")
    gone = places.join(marked, "line_hash").where("similar or struct(doc, pos) <> first")
    return gone.groupBy("doc").agg(F.collect_set("pos").alias("removed"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from the text, plus ``n_lines`` and ``n_removed``.

    Null texts stay null and have no lines. Rows that repeat an id share its
    decisions; rows with a null id keep all their lines. Columns of ``docs``
    named like the two counts are replaced.
    """
    removed = stored(repeated_lines(docs, id_col, text_col), "removed-lines").withColumnRenamed("doc", "_doc")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.join(removed, docs[id_col] == removed["_doc"], "left")
    row = F.struct(*[docs[c] for c in kept]).alias("row")
    joined = joined.select(row, F.coalesce("removed", F.array()).alias("removed"), F.explode(F.array(F.split(docs[text_col], "\n"))).alias("lines"))
    stay = F.array_except(F.sequence(F.lit(0), F.greatest(F.size("lines"), F.lit(1)) - 1), F.col("removed"))
    text = F.when(F.size("removed") == 0, F.col("row")[text_col]).otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    counts = (F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.size("removed").alias("n_removed"))
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept], *counts)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
