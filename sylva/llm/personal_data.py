"""Personal data in text: candidate spans chosen by boosted trees.

Generators propose spans, some by strict formats and some loosely, so that
candidates overlap. Spans of a valid strict format are always reported. The loose
ones are scored by gradient-boosted trees on how they are written and what stands
around them. The trees learn from the corpus itself: loose candidates on which a
valid span lies are positive examples. The score needed is calibrated on examples
that the trees have not seen. All work on text is done with Spark SQL functions,
the fitted trees included.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import stored
from sylva.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "likely")
#: Java patterns. Possessive repeats and the look-behind keep long runs of letters or digits linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Anything written like a number of some length or like an address with the at sign spelled out.
LOOSE = r"[0-9(+][0-9 ().-]{6,}[0-9]|[A-Za-z0-9._%+-]{2,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{2,64}(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z]{2,10}"
OCTET = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
DIGITS = "regexp_replace(s.text, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": f"s.text rlike '^{OCTET}([.]{OCTET}){{3}}$'",
    "card": f"length({DIGITS}) between 14 and 19 and luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) between 10 and 15",
}
#: Words that often introduce a contact or an account.
CUES = "(?i)(phone|tel|call|fax|mobile|card|visa|account|iban|ssn|social|mail|contact|address|born)"
#: Features of a loose candidate; the plus sign and checksums, which decide the strict formats, are left out.
FEATURES = {
    "digits": f"length({DIGITS})",
    "characters": "length(s.text)",
    "dots": "length(s.text) - length(replace(s.text, '.', ''))",
    "dashes": "length(s.text) - length(replace(s.text, '-', ''))",
    "spaces": "length(s.text) - length(replace(s.text, ' ', ''))",
    "brackets": "length(s.text) - length(translate(s.text, '()[]', ''))",
    "longest_group": "array_max(transform(split(s.text, '[^0-9]+'), g -> length(g)))",
    "letters": "length(regexp_replace(s.text, '[^A-Za-z]', ''))",
    "cue": f"if(s.before rlike '{CUES}', 1, 0)",
    "inside_word": "if(s.before rlike '[A-Za-z0-9_=/#-]$', 1, 0)",
}
LEAST_PRECISION = 0.95
TREES, DEPTH = 10, 3


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def spans_of(pattern: str) -> str:
    """SQL for the matches of a pattern in column ``t``, as structs ``start, end, text, before``.

    ``split`` gives what stands between the matches, so the lengths add up to
    positions. They are added up in blocks of 256 matches and then over the
    blocks, because growing one long array match by match takes quadratic time.
    """
    p = _literal(pattern)
    span = "struct<start:int,end:int,text:string,before:string>"
    block = f"""aggregate(slice(pairs, b * 256 + 1, 256), struct(0 as at, cast(array() as array<{span}>) as found),
        (a, x) -> if(x.hit is null, a, struct(
            a.at + length(x.gap) + length(x.hit) as at,
            array_append(a.found, struct(a.at + length(x.gap) as start, a.at + length(x.gap) + length(x.hit) as end, x.hit as text, right(x.gap, 24) as before)) as found)))"""
    blocks = f"transform(sequence(0, cast((size(pairs) - 1) div 256 as int)), b -> {block})"
    placed = f"""aggregate({blocks}, struct(0 as at, cast(array() as array<struct<base:int,found:array<{span}>>>) as parts),
        (a, x) -> struct(a.at + x.at as at, array_append(a.parts, struct(a.at as base, x.found as found)) as parts), a -> a.parts)"""
    moved = f"flatten(transform({placed}, g -> transform(g.found, s -> struct(g.base + s.start as start, g.base + s.end as end, s.text as text, s.before as before))))"
    pairs = f"zip_with(split(t, {p}, -1), regexp_extract_all(t, {p}, 0), (g, h) -> struct(g as gap, h as hit))"
    return f"element_at(transform(array({pairs}), pairs -> {moved}), 1)"


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, known, loose``: valid spans of the strict formats, and loose spans with features and whether a valid span lies on them."""
    texts = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike("[0-9@]|[(\\[]at[)\\]]"), F.col(text_col)).otherwise("").alias("t"))
    known = ", ".join(f"transform(filter({spans_of(p)}, s -> {VALID[k]}), s -> struct(s.start, {KINDS.index(k)} as kind, s.end))" for k, p in (("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE)))
    found = texts.select("id", F.expr(f"array_sort(concat({known}))").alias("known"), F.expr(spans_of(LOOSE)).alias("loose"))
    features = ", ".join(f"cast({sql} as double) as {name}" for name, sql in FEATURES.items())
    loose = f"transform(loose, s -> struct(s.start, s.end, exists(known, k -> k.start < s.end and s.start < k.end) as valid, {features}))"
    return found.select("id", "known", F.expr(loose).alias("loose"))


def _tree_sql(node) -> str:
    """A fitted tree as nested conditions on the fields of ``s``."""
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction()))
    name = list(FEATURES)[node.split().featureIndex()]
    return f"if(s.{name} <= {float(node.split().threshold())!r}, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})"


def fit_selector(found: DataFrame, precision: float = LEAST_PRECISION) -> str:
    """SQL condition that selects loose candidates ``s``; false if they do not hold both classes.

    The candidates of two thirds of the texts, chosen by hash, fit the trees. On all others, the lowest score is found
    from which on the share of valid candidates is at least ``precision``. Candidates with equal features are counted
    and weigh as many as they are, so the table to fit stays small.
    """
    examples = found.select((F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("held_out"), F.explode("loose").alias("s"))
    examples = examples.select("held_out", F.col("s.valid").cast("double").alias("label"), *[F.col(f"s.{f}").alias(f) for f in FEATURES])
    group = examples.columns
    examples = stored(examples.groupBy(*group).agg(F.count("*").cast("double").alias("n")).orderBy(*group), "examples")
    fitting = examples.where("not held_out")
    if fitting.select("label").distinct().count() < 2:
        return "false"
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(fitting)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="n").fit(table)
    score = " + ".join(f"{w!r} * {_tree_sql(t._java_obj.rootNode())}" for w, t in zip(model.treeWeights, model.trees))
    score = f"round(1 / (1 + exp(-2 * ({score}))), 2)"
    scored = examples.where("held_out").select(F.struct(*FEATURES).alias("s"), "label", "n").groupBy(F.expr(score).alias("score"))
    bins = scored.agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("valid")).orderBy(F.desc("score")).collect()
    seen = valid = 0
    lowest = None
    for b in bins:
        seen, valid = seen + b["n"], valid + b["valid"]
        if valid >= precision * seen:
            lowest = b["score"]
    return "false" if lowest is None else f"{score} >= {lowest!r}"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: ``id, known, spans``, arrays of ``start, kind, end`` in order.

    Positions are code points, ends exclusive; ``kind`` counts in ``KINDS``.
    ``known`` has the valid strict formats, ``spans`` also the loose candidates
    that the trees select and no known span touches. A null text counts as
    empty; repeated ids give a row each; other columns are ignored.
    """
    found = stored(candidates(docs, id_col, text_col), "candidates")
    chosen = F.expr(f"transform(filter(loose, s -> not s.valid and {fit_selector(found)}), s -> struct(s.start, {KINDS.index('likely')} as kind, s.end))")
    return found.select("id", "known", F.array_sort(F.concat("known", chosen)).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[removed]") -> DataFrame:
    """``id`` and ``text`` with every found span replaced by ``mark``; spans that overlap are replaced as one."""
    found = find_personal_data(docs, id_col, text_col).select(F.col("id").alias(id_col), "spans")
    step = f"""aggregate(spans, struct(0 as at, '' as out), (a, s) -> if(s.end <= a.at, a, struct(s.end as at,
        concat(a.out, if(s.start < a.at, '', concat(substring(t, a.at + 1, s.start - a.at), {_literal(mark)}))) as out)),
        a -> concat(a.out, substring(t, a.at + 1)))"""
    return docs.select(id_col, F.col(text_col).alias("t")).join(found, id_col).select(id_col, F.expr(step).alias("text"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict formats and all spans in writing."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.expr(f"cast(size(filter(known, s -> s.kind = {KINDS.index(kind)})) as long)").alias(f"n_{kind}")
    names = ", ".join(f"'{k}'" for k in KINDS)
    written = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')")
    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in KINDS[:4]], F.sha2(written("known"), 256).alias("base_sha256"), written("spans").alias("spans"))
