"""Corpus operators against brute force, round trips and odd rows. All texts and secrets here are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sylva.llm import decontaminate, exact_dedup, line_dedup, near_dedup, page_text, personal_data, pieces, secret_scan, shards, toxicity
from sylva.session import checkpoint_dir

SCHEMA = "doc_id long, text string, n_words string, score string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("ra", "sol", "ti", "vem", "wix", "zu", "dor")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, ties, null and empty texts, and extra columns whose names clash."""
    base = prose(1, 120)
    texts = [base, base, base.replace(" ", "\n", 3), base.rsplit(" ", 1)[0] + " other", None, "", " \n", "one", prose(2, 60), prose(3, 3000)]
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_combine():
    whole, part = exact_dedup.Fingerprinter(64), exact_dedup.Fingerprinter(7)
    data = prose(5, 8)[:60].encode()
    assert whole.fingerprint(data) == part.fingerprint(data) != part.fingerprint(data[::-1])


def test_exact_duplicates(docs, nothing):
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert [(rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) for i in (0, 1, 2, 3)] == [(0, 3, True), (0, 3, False), (0, 3, False), (3, 1, True)]
    assert [rows[i]["keep_id"] for i in (4, 5, 6)] == [6, 6, 6]
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    texts = {r["doc_id"]: (r["text"] or "").split() for r in docs.collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in texts.items()}
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    expected = {i: min(j for j in sets if j == i or linked(i, j)) for i in sets}
    assert {r["id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == expected
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_large_groups_match_brute_force(spark):
    """Edited copies around the limit of similarity, compared on word pairs, with null, empty and one-word texts."""
    draw = random.Random(5)
    texts = {}
    for family in range(6):
        base = prose(200 + family, 60).split()
        for copy in range(40):
            words = [f"edit{draw.randrange(10**6)}" if draw.random() < family / 80 else w for w in base]
            texts[family * 1000 + copy] = " ".join(words[draw.randrange(5) :])
    texts |= {9001: None, 9002: "", 9003: "alone", 9004: " Alone\n", 9005: "alone again"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(9004, texts[9004], "again")]
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    sets = {i: set(zip(w, w[1:])) or {tuple(w)} - {()} for i, w in words.items()}
    expected = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = {i: low if c == high else c for i, c in expected.items()}
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), words_each=2).collect()
    assert len(found) == len(rows)
    assert {r["id"]: (r["component_id"], r["n_shingles"]) for r in found} == {i: (c, len(sets[i])) for i, c in expected.items()}


def test_later_similar_lines_go(spark, nothing):
    line, other = prose(7, 60), prose(8, 30)
    rows = [(1, f"{line}\nshort line\n{other}"), (2, f"{line} end\nshort line\n{prose(9, 20)}"), (3, other.upper()), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(df).collect()}
    assert out == {1: (rows[0][1], 0), 2: (prose(9, 20), 2), 3: ("", 1), 4: (None, 0), 5: ("", 0)}
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_short_and_unspaced_lines_go(spark):
    # Made-up lines: the Chinese ones differ in their last letter only.
    han = "".join(chr(0x4E00 + 37 * i) for i in range(60))
    df = spark.createDataFrame([(1, f"All rights reserved.\n\n{han}"), (2, f"all  rights reserved.\n\n{han}"), (3, f"rights reserved.\n{han[:-1]}x")], "doc_id long, text string")
    out = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(df).collect()}
    assert out == {1: (f"All rights reserved.\n\n{han}", 0), 2: ("", 2), 3: ("rights reserved.", 1)}


def test_benchmark_passages_are_cut_in_blocks(spark, docs, nothing):
    item, tiny = prose(20, 15), "solitary remark"
    bench = spark.createDataFrame([(1, item), (2, tiny), (3, None), (4, "")], "item_id long, text string")
    rows = [(1, f"before {item.upper()}, after"), (2, f"a {tiny}!"), (3, prose(21, 40)), (4, None), (5, item)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (32 << 20, 20):
        found = {r["row"]["doc_id"]: (r["n_hit"], r["items"]) for r in decontaminate.find_passages(df, bench, block_bytes=block).collect()}
        assert found == {1: (15, ["1"]), 2: (2, ["2"]), 3: (0, []), 4: (0, []), 5: (15, ["1"])}
    assert {r["doc_id"]: r["text"] for r in decontaminate.decontaminate(df, bench).collect()} == {1: "before , after", 2: "a !", 3: rows[2][1], 4: None}
    assert decontaminate.decontaminate(docs, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == docs.count()


def test_shards_are_even_and_gapless(spark, nothing):
    rows = [(i, "the same text" if i % 3 == 0 else prose(i, 5)) for i in range(3000)]
    table = shards.deal_out(shards.sized(spark.createDataFrame(rows, "doc_id long, text string")), 6).toPandas()
    sizes = table.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in table.groupby("shard")["slot"])


def test_secrets(spark, nothing):
    draw = random.Random(4)
    token = lambda: "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    rows = [(i, f"{prose(i, 40)} {token()} end") for i in range(150)] + [(900, "Token: 'abcdefgh1' ſecret=abcdefghi"), (901, None)]
    found = {r["id"]: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[900]["spans"]] == [(0, 0, 17)] and found[901]["spans"] == []
    assert sum(any(s["kind"] == 3 for s in found[i]["spans"]) for i in range(150)) > 100
    assert secret_scan.find_secrets(nothing).count() == 0


def test_personal_data_matches_plain_patterns(spark, nothing):
    draw = random.Random(3)
    bits = ["a", "b.", "@", "1", "22", ".", "-", " ", "+1 ", "(555)", "é", "😀", "4111111111111111", "10.0.0.1", "x@y.z", "_", "\n", "300"]
    rows = [(i, "".join(draw.choice(bits) for _ in range(draw.randint(0, 40)))) for i in range(400)] + [(999, None)]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        expected = [m.span() for m in email.finditer(dict(rows)[r["id"]] or "")]
        assert [(s["start"], s["end"]) for s in r["known"] if s["kind"] == 0] == expected
    assert personal_data.find_personal_data(nothing).count() == 0


def test_segmentations_decode_to_the_text(docs, nothing):
    model = pieces.default_model()
    rows = pieces.sample_segmentations(docs, model, samples=3)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(r["text"] == texts[r["id"]] for r in pieces.decode_pieces(rows, model).collect())
    assert rows.where("size(pieces) > 0").count() == rows.where("size(pieces) > 0").select("id", "pieces").distinct().count()
    assert pieces.sample_segmentations(nothing, model).count() == 0


def test_samples_follow_the_probabilities():
    sampler = pieces.Sampler(pieces.Vocabulary(pieces.default_model()), 2)
    draws = sampler.sample(["nowhere"] * 20_000, np.arange(20_000))
    first = [tuple(d[0][0]) for d in draws]
    best = max(set(first), key=first.count)
    chance = next(np.exp(d[0][1]) for d in draws if tuple(d[0][0]) == best)
    assert abs(first.count(best) / len(first) - chance) < 0.015
    assert all(tuple(a[0]) != tuple(b[0]) for a, b in draws)


def test_toxicity_on_unseen_texts(spark, nothing):
    rows = [(i, f"{prose(i, 30)} {'you blockhead' if i % 3 == 0 else 'my friend'} {prose(i + 5000, 9)}", int(i % 3 == 0)) for i in range(300)]
    model = toxicity.fit(spark.createDataFrame(rows, "key long, text string, toxic int"))
    scorer = model.scorer()
    assert scorer.score(prose(9001, 30) + " you blockhaed blockhead") > 0.7 > scorer.score(prose(9002, 30))
    assert scorer.lexicon.look_up("blokhead") == "misspelled" and toxicity.is_quoted('they said "blockhead" twice', 11, 20)
    assert toxicity.score_texts(nothing, model).count() == 0


def test_page_text():
    page = "<nav>menu</nav><div>Shared banner line</div><article><h1>Head</h1><p>One &amp;\n two<br>x<p>Three</article><div>Own line</div><script>var a='<p>no</p>'</script>"
    lines = page_text.page_lines(page)
    assert page_text.main_text(lines, [["Shared banner line", "Else"]]) == "Head\nOne & two x\nThree\nOwn line"
    assert page_text.page_lines("") == []


def test_pages_are_compared_within_a_host(spark):
    rows = [(i, f"http://h.example/{i}", f"<div>Same notice for all</div><article><p>Body {i}</p></article>") for i in range(4)] + [(9, None, None)]
    out = {r["page_id"]: r["text"] for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert out[9] == "" and set(out) == {0, 1, 2, 3, 9} and all(f"Body {i}" in out[i] for i in range(4))


def test_stems_count_only_where_several_words_share_them():
    # Made-up words for the test: "grubba" begins abuse, and a clean text may hold one such word by chance.
    abuse = [f"text{i} grubba{a} walks home grubba{b} today" for i, (a, b) in enumerate(["ler nik", "nik sol", "sol tam", "tam ler", "ler sol", "nik tam"][i % 6].split() for i in range(12))]
    clean = [f"text{i} walks home today {'grubbanik' if i % 3 == 0 else 'slowly'}" for i in range(60)]
    words, stems = toxicity.learn_lexicon(abuse + clean, [1] * len(abuse) + [0] * len(clean))
    assert any("grubba".startswith(s) or s.startswith("grubba") for s in stems)
    assert not {"walks", "home", "today"} & set(words)


def test_line_comparison_leaves_no_large_tables(spark):
    line = prose(31, 60)
    df = spark.createDataFrame([(1, line), (2, f"{line} end"), (3, prose(32, 40))], "doc_id long, text string")
    folder = checkpoint_dir(spark).removeprefix("file:")
    large = lambda: {n for n in os.listdir(folder) if n.startswith(("met-lines", "line-pairs", "line-sets"))}
    before = large()
    assert line_dedup.without_repeated_lines(df).where("n_removed = 1").count() == 1
    assert large() == before
    assert line_dedup.filter_bits(200_000) >= 8 * line_dedup.filter_bits(20_000)


def test_selector_learns_from_all_candidates(spark):
    """Valid candidates stand only in texts behind the first 22,500 candidates by hash."""
    ids = spark.range(60).orderBy(F.xxhash64("id")).select(F.collect_list("id").alias("ids")).first()["ids"]
    late = F.col("id").isin(ids[30:])
    features = [F.when(late, 9.0).otherwise(2.0).alias(f) for f in personal_data.FEATURES]
    found = spark.range(60).select("id", F.array_repeat(F.struct(F.lit(0).alias("start"), F.lit(9).alias("end"), late.alias("valid"), *features), 750).alias("loose"))
    assert personal_data.fit_selector(found) != "false"


def test_pipeline_encodes_with_all_samples(spark):
    df = spark.createDataFrame([(1, prose(51, 30)), (2, None)], "doc_id long, text string")
    found = corpus_pipeline.encode(spark, df, "").groupBy("doc_id").agg(F.countDistinct("pieces").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in found} == {1: pieces.SAMPLES, 2: 1}


def test_only_pairs_that_can_be_similar_meet_their_sets(spark):
    line = prose(41, 80)
    texts = [line, f"{line} end", prose(42, 80)]
    lines = line_dedup._lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    sets = line_dedup._with_shingles(lines).select("doc", F.col("doc").alias("line_hash"), F.size("shingles").alias("n"), F.expr(f"array({line_dedup.PARITY})").alias("parity"))
    pairs = spark.createDataFrame([(1, 0), (2, 0), (2, 1)], "later long, earlier long")
    assert [tuple(r) for r in line_dedup.possible_pairs(pairs, sets).collect()] == [(1, 0)]
