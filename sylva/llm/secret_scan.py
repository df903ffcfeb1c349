"""Secret scan: known credential formats plus strings that look random.

Known formats are found by pattern. Other long tokens go through a battery of
randomness tests for their inferred encoding: a chi-squared test of the
alphabet's uniformity, a runs test and a serial-correlation test. Short tokens
pass such tests by luck more often than long ones, so the score a token needs is
set for each length by false-discovery control: every token is paired with a
decoy of the same length made from the ordinary text before it, and the threshold is
the lowest at which decoys make up at most the wanted share of what passes.
"""

from __future__ import annotations

import hashlib
import math
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import stored
from sylva.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE = 8
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Encodings from the narrowest alphabet to the widest; a token has the first one that holds all its characters.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("letters", string.ascii_lowercase),
    ("base32", string.ascii_uppercase + "234567"),
    ("base36", string.digits + string.ascii_lowercase),
    ("base62", string.digits + string.ascii_uppercase + string.ascii_lowercase),
    ("base64", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"),
    ("base64url", string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_"),
)
#: Share of false discoveries that is accepted among the added tokens of a length class.
FALSE_DISCOVERIES = 0.05
SCORE_STEPS = 200
_LETTERS = re.compile(r"[^A-Za-z]+")
_INDEX = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS}


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> float:
    """Combined p-value of the three tests: uniform for random strings, near 0 for words. 0 if no encoding fits."""
    token = token.rstrip("=")
    n = len(token)
    index = next((i for i in _INDEX.values() if all(c in i for c in token)), None)
    if index is None or n < 8 or token.isdigit():
        return 0.0
    size, codes = len(index), np.array([index[c] for c in token], dtype=float)
    counts = np.bincount(codes.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() / (n / size))
    free = size - 1
    uniform = _normal_tail(((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))
    high = codes >= size / 2
    runs = 1 + int((high[1:] != high[:-1]).sum())
    alternation = 2 * _normal_tail(abs(runs - 1 - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    centred = codes - (size - 1) / 2
    correlation = float((centred[1:] * centred[:-1]).sum()) / ((size**2 - 1) / 12 * math.sqrt(n - 1))
    serial = 2 * _normal_tail(abs(correlation))
    # Fisher's method: the tail of a chi-squared distribution with six degrees of freedom.
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, alternation, serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def length_class(n: int) -> int:
    return min(11, int(2 * math.log2(n)) - 4) if n >= 4 else 0


def decoy(text: str, start: int, n: int) -> str:
    """The ``n`` ASCII letters that stand before ``start``, without what separates them; shorter at a text's start."""
    return _LETTERS.sub("", text[max(0, start - 3 * n) : start])[-n:]


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the known formats, leftmost and non-overlapping within each kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_tokens(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """``(start, end, length class, score, decoy's score)`` of the tokens that no known secret touches."""
    out = []
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if any(s < end and start < e for s, _, e in known):
            continue
        score = int(randomness(m[0]) * SCORE_STEPS)
        other = decoy(text, start, end - start)
        out.append((start, end, length_class(end - start), score, int(randomness(other) * SCORE_STEPS) if len(other) == end - start else -1))
    return out


def written(spans) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


_TOKENS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length_class", pa.int32()), ("score", pa.int32()), ("decoy", pa.int32())]))
_KNOWN = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def _scan(batches):
    for batch in batches:
        spans, digests, tokens = [], [], []
        for value in batch.column("data"):
            text = value.as_py() or ""
            known = known_secrets(text)
            spans.append([dict(zip(("start", "kind", "end"), s)) for s in known])
            digests.append(hashlib.sha256(written(known).encode()).hexdigest())
            tokens.append([dict(zip(("start", "end", "length_class", "score", "decoy"), t)) for t in random_tokens(text, known)])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, _KNOWN), pa.array(digests), pa.array(tokens, _TOKENS)], names=["id", "known", "known_sha256", "tokens"])


def thresholds(scanned: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """Lowest score for each length class at which decoys are at most the given share of the tokens that pass.

    Counts cover all rows; there are at most 12 x 202 of them, whatever the input.
    """
    tokens = scanned.select(F.explode("tokens").alias("t"))
    sides = tokens.select("t.length_class", F.explode(F.array(F.struct(F.col("t.score").alias("score"), F.lit(0).alias("fake")), F.struct(F.col("t.decoy").alias("score"), F.lit(1).alias("fake")))).alias("s"))
    counts: dict[int, np.ndarray] = {}
    for row in sides.where("s.score >= 0").groupBy("length_class", "s.fake", "s.score").count().collect():
        counts.setdefault(row["length_class"], np.zeros((2, SCORE_STEPS + 1)))[row["fake"], row["score"]] += row["count"]
    chosen = {}
    for length, (real, fake) in counts.items():
        passed, false = real[::-1].cumsum()[::-1], fake[::-1].cumsum()[::-1]
        good = np.flatnonzero((false[1:] + 1) / np.maximum(passed[1:], 1) <= false_discoveries)
        if len(good):
            chosen[length] = int(good[0]) + 1
    return chosen


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets of every text: ``id, known, known_sha256, spans``.

    ``known`` lists the spans of known formats, ``spans`` these and the tokens
    that pass as random, as structs ``start, kind, end`` (code points, end
    exclusive; ``kind`` counts in ``KINDS``) in order. A null text counts as
    empty; repeated ids give a row each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("data"))
    span = "struct<start:int,kind:int,end:int>"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, known array<{span}>, known_sha256 string, tokens array<struct<start:int,end:int,length_class:int,score:int,decoy:int>>"
    scanned = stored(rows.mapInArrow(_scan, schema), "secrets")
    needed = thresholds(scanned, false_discoveries)
    passes = " or ".join(f"(t.length_class = {k} and t.score >= {v})" for k, v in sorted(needed.items())) or "false"
    added = F.expr(f"transform(filter(tokens, t -> {passes}), t -> struct(t.start as start, {KINDS.index('random')} as kind, t.end as end))")
    return scanned.select("id", "known", "known_sha256", F.array_sort(F.concat("known", added)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats and all spans in writing."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.expr(f"cast(size(filter(known, s -> s.kind = {KINDS.index(kind)})) as long)").alias(f"n_{kind}")
    names = ", ".join(f"'{k}'" for k in KINDS)
    text = F.expr(f"array_join(transform(spans, s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')")
    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"), F.col("known_sha256").alias("base_sha256"), text.alias("spans"))
