"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

The lexicon (whole words and word stems) is learned from labelled rows. It is
kept as a trie and intersected with a Levenshtein automaton: a state is a set of
(trie node, errors made) pairs, built the first time a text needs it, so each
later letter costs one lookup. A hit counts as quoted when it stands between
quotation marks that are paired from the start of its line. A logistic regression over the kinds of hits
gives the score.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
MARK = re.compile('["“”„«»‹›\n]')
#: Quotation marks that end a quotation, each with those that may have begun it.
CLOSES = {'"': '"', "”": "“„", "“": "„", "»": "«", "›": "‹"}
OPENING = '"“«„‹'
#: Most labelled rows that a model is fitted on.
FIT_ROWS = 8_000
#: Documents with a score of at least this are called toxic.
THRESHOLD = 0.7
STEMS = range(3, 9)
FEATURES = ("abusive", "quoted", "stem")


class Lexicon:
    """Finds lexicon entries in single words, with at most one error in entries of five letters or more."""

    MOST_STATES = 200_000

    def __init__(self, words: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.error_limit = [0]
        for entry, kind in [*((w, "word") for w in words), *((s, "stem") for s in stems)]:
            node = 0
            for letter in entry:
                if letter not in self.children[node]:
                    self.children.append({})
                    self.error_limit.append(0)
                    self.children[node][letter] = len(self.children) - 1
                if kind == "word" and len(entry) >= 5:
                    self.error_limit[node] = 1
                node = self.children[node][letter]
            if kind == "stem" or node not in self.ends:
                self.ends[node] = kind
            if kind == "word" and len(entry) >= 5:
                self.error_limit[node] = 1
        self._forget()

    def _forget(self) -> None:
        start = self._closed({(0, 0)})
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def _closed(self, pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Adds the pairs reached by letters that the word lacks."""
        more = {(child, 1) for node, errors in pairs if not errors for child in self.children[node].values() if self.error_limit[child]}
        return frozenset(pairs | more)

    def _step(self, state: int, letter: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, errors in self.states[state]:
            if letter in self.children[node]:
                child = self.children[node][letter]
                if not errors or self.error_limit[child]:
                    after.add((child, errors))
            if not errors and self.error_limit[node]:
                after.add((node, 1))
                after |= {(child, 1) for child in self.children[node].values() if self.error_limit[child]}
        closed = self._closed(after)
        if closed not in self.numbers:
            self.numbers[closed] = len(self.states)
            self.states.append(closed)
        return self.numbers[closed]

    def look_up(self, word: str) -> str | None:
        """``abusive`` for an entry, ``misspelled`` for one with an error, ``stem`` for a word that begins with a stem."""
        if len(self.steps) > self.MOST_STATES:
            self._forget()
        state, steps = 0, self.steps
        for letter in word:
            key = (state, letter)
            after = steps.get(key)
            if after is None:
                after = steps[key] = self._step(state, letter)
            state = after
            pairs = self.states[state]
            if not pairs:
                return None
            if any(not errors and self.ends.get(node) == "stem" for node, errors in pairs):
                return "stem"
        found = [errors for node, errors in self.states[state] if self.ends.get(node) == "word"]
        return None if not found else "misspelled" if min(found) else "abusive"


def quoted_ranges(text: str) -> list[tuple[int, int]]:
    """Ranges between quotation marks, in order and apart from each other. Marks are paired within a line, from its start."""
    found: list[tuple[int, int]] = []
    opened: dict[str, int] = {}
    for m in MARK.finditer(text):
        mark, at = m[0], m.start()
        if mark == "\n":
            opened.clear()
            continue
        begins = [opened.pop(o) for o in CLOSES.get(mark, "") if o in opened]
        if begins:
            start = min(begins)
            while found and found[-1][1] > start:
                start = min(start, found.pop()[0])
            found.append((start, at))
        elif mark in OPENING:
            opened.setdefault(mark, at)
    return found


def encloses(ranges: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the ordered ``ranges`` holds all of ``start`` to ``end``."""
    at = bisect_right(ranges, start, key=lambda r: r[0]) - 1
    return at >= 0 and end <= ranges[at][1]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` stands in a quotation on its line."""
    return encloses(quoted_ranges(text), start, end)


@dataclass
class ToxicityModel:
    """Lexicon and weights; small, and sent to every task."""

    words: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    #: Words of clean texts that are one letter away from an entry.
    ordinary: set[str] = field(default_factory=set)
    weights: list[float] = field(default_factory=lambda: [0.0] * len(FEATURES))
    bias: float = -5.0

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """Scores texts in one task and remembers the words it has looked up."""

    MOST_WORDS = 300_000

    def __init__(self, model: ToxicityModel):
        self.model, self.lexicon = model, Lexicon(model.words, model.stems)
        self.known: dict[str, str | None] = {}

    def kind_of(self, word: str) -> str | None:
        """A misspelled entry counts like the entry, unless clean texts use the word too."""
        kind = self.lexicon.look_up(word)
        return kind if kind != "misspelled" else None if word in self.model.ordinary else "abusive"

    def hits(self, text: str) -> list[float]:
        """Logarithmic counts of the kinds of hits, in the order of ``FEATURES``."""
        words, known = set(WORD.findall(text.lower())), self.known
        found = {}
        for word in words:
            if word not in known:
                if len(known) >= self.MOST_WORDS:
                    known.clear()
                known[word] = self.kind_of(word)
            if known[word]:
                found[word] = known[word]
        counts = Counter()
        if found:
            quotations = quoted_ranges(text)
            for m in WORD.finditer(text):
                kind = found.get(m[0].lower())
                if kind:
                    counts["quoted" if encloses(quotations, *m.span()) else kind] += 1
        return [math.log1p(counts[f]) for f in FEATURES]

    def score(self, text: str) -> float:
        x = self.model.bias + sum(w * v for w, v in zip(self.model.weights, self.hits(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def learn_lexicon(texts: list[str], toxic: list[int], least: int = 4, precision: float = 0.93) -> tuple[list[str], list[str]]:
    """Whole words and word stems that mark toxic texts.

    An entry must occur in ``least`` toxic texts, and its toxic share, with
    both classes given equal weight, must reach ``precision``. Texts with the
    same lowest hash of three neighbouring words count once, so that the words of
    one much-copied text do not pass for abuse. A text holds a stem if at least
    two of its words begin with it, since one word may do so by chance. A
    shorter form of an entry is taken only if it finds texts that the entries
    before it missed.
    """

    def entries(text: str) -> set[str]:
        words = set(WORD.findall(text.lower()))
        stems = Counter(w[:n] for w in words for n in STEMS if len(w) > n)
        return {w + "$" for w in words if len(w) > 2} | {stem for stem, n in stems.items() if n > 1}

    holders: dict[str, set[int]] = {}
    for text, label in zip(texts, toxic):
        if label:
            words = WORD.findall(text.lower())
            origin = min((zlib.crc32(" ".join(words[at : at + 3]).encode()) for at in range(max(1, len(words) - 2))))
            for e in entries(text):
                holders.setdefault(e, set()).add(origin)
    holders = {e: origins for e, origins in holders.items() if len(origins) >= least}
    clean: Counter = Counter()
    for text, label in zip(texts, toxic):
        if not label:
            clean.update(entries(text) & holders.keys())
    n_toxic = sum(map(bool, toxic)) or 1
    n_clean = len(toxic) - n_toxic or 1

    def share(e: str) -> float:
        abuse = len(holders[e]) / n_toxic
        return abuse / (abuse + (clean[e] + 0.1) / n_clean)

    covered: set[int] = set()
    words, stems = [], []
    for e in sorted((e for e in holders if share(e) >= precision), key=lambda e: (-len(holders[e]), not e.endswith("$"), -len(e), e)):
        if e.startswith(tuple(stems)):
            continue
        shorter = any(s.startswith(e) for s in stems)
        if len(holders[e]) >= 3 * least and not shorter or len(holders[e] - covered) >= least:
            covered |= holders[e]
            (words if e.endswith("$") else stems).append(e.rstrip("$"))
    return sorted(words), sorted(stems)


def fit(labelled: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` rows of ``labelled`` (``key, text, toxic``), chosen by the hash of their key.

    Rows without a label are left out. Without both classes the model gives
    every text the same score: 1 if all rows are toxic, near 0 otherwise.
    """
    sample = labelled.where("toxic in (0, 1)").orderBy(F.xxhash64(F.col("key").cast("string")), "key").limit(rows)
    table = sample.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")).toArrow()
    texts, toxic = table["text"].to_pylist(), table["toxic"].to_pylist()
    if len(set(toxic)) < 2:
        return ToxicityModel(bias=5.0 if toxic and toxic[0] else -5.0)
    model = ToxicityModel(*learn_lexicon(texts, toxic))
    lexicon = Lexicon(model.words, [])
    clean_words = {w for text, label in zip(texts, toxic) if not label for w in WORD.findall(text.lower())}
    model.ordinary = {w for w in clean_words if lexicon.look_up(w) == "misspelled"}
    scorer = model.scorer()
    x = np.array([[1.0, *scorer.hits(t)] for t in texts])
    y = np.array(toxic, dtype=float)
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[0.02] * len(FEATURES)])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    model.bias, model.weights = float(w[0]), [float(v) for v in w[1:]]
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (a struct of ``columns``, by default all) and ``score`` from 0 to 1.

    A null text counts as empty; an empty text gets the score of a text without hits.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scorer = known.value.scorer()
        for batch in batches:
            scores = [scorer.score(v.as_py() or "") for v in batch.column("data")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], names=["row", "score"])

    columns = docs.columns if columns is None else columns
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[text_col].alias("data"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, as ``key, text, toxic``; the small side is the labels' sample."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "toxic")), "doc_id").select(F.col("doc_id").alias("key"), "text", "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more, fitted on their own labelled rows."""
    scored = score_texts(docs, fit(labelled_texts(docs, labels)))
    return scored.where(F.col("score") < threshold).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them, chosen by the checksum of their id, is never learned from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(labelled_texts(docs, labels.where(~held_out)))
    scored = score_texts(docs, model, columns=["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
