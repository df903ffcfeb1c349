"""Alignment of neighbouring pages. All pages are made up for the tests."""

from __future__ import annotations

import random

from sylva.llm import page_text


def test_long_pages_are_aligned_whole(monkeypatch):
    page = [f"line {i}" for i in range(5000)] + ["shared footer", "last"]
    assert page_text.common_lines(page, ["other", "shared footer", "end"]) == {5000}
    draw = random.Random(2)
    for _ in range(50):
        a, b = ([draw.choice("abcdef") for _ in range(draw.randint(0, 40))] for _ in range(2))
        monkeypatch.setattr(page_text, "MOST_BITS", 1 << 28)
        whole = page_text.common_lines(a, b)
        monkeypatch.setattr(page_text, "MOST_BITS", 20)
        split = page_text.common_lines(a, b)
        rest = iter(b)
        assert len(split) == len(whole) and all(a[i] in rest for i in sorted(split))


def test_notices_inside_articles_go_and_copies_stay():
    page = lambda body: page_text.page_lines(f"<article><p>Read our notice</p><p>{body}</p></article><div>Shared line</div>")
    texts = lambda lines: [t for t, _ in lines]
    one, two = page("The first story is about rivers."), page("Another one tells of hills.")
    usual = frozenset({page_text.line_key("Read our notice")})
    assert page_text.main_text(one, [texts(two)], usual) == "The first story is about rivers."
    assert page_text.main_text(one, [texts(two)]) == "Read our notice\nThe first story is about rivers."
    assert page_text.main_text(one, [texts(one)], usual) == "Read our notice\nThe first story is about rivers."


def test_names_of_wrappers_do_not_remove_the_article():
    text = lambda html: [t for t, _ in page_text.page_lines(html)]
    story = '<article><header class="entry-header"><h1>Title</h1></header><p>Story</p><div class="share">Share</div></article>'
    assert text(f'<div class="content has-sidebar">{story}</div>') == ["Title", "Story"]
    assert text(f'<div class="site nav">Menu<main>{story}</main></div>') == ["Title", "Story"]
    assert text(f'{story}<div class="comments"><article>A longer remark by a reader</article></div>') == ["Title", "Story"]
    assert text(f'{story}<div class="sidebar"><article>Teaser</article></div><nav><article>Menu</article></nav>') == ["Title", "Story"]


def test_texts_do_not_depend_on_the_partitions(spark):
    page = lambda i: f"<div>Top line</div><article><p>Usual notice</p><p>Story {i} is told here at some length.</p>{'<p>Shared by a few</p>' if i % 5 < 2 else ''}</article>"
    rows = [(i, f"http://a.example/{i:03}", page(i), "x") for i in range(60)] + [(70, None, None, "x"), (71, "http://b.example/", page(71), "x"), (5, "http://a.example/005", page(5), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, place string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (1, 8, 16):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted((r["page_id"], r["text"]) for r in page_text.extract_pages(pages).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2] and len(found[0]) == len(rows)
    told = dict(found[0])
    assert told[1] == "Story 1 is told here at some length.\nShared by a few" and told[2] == "Story 2 is told here at some length."
    assert told[70] == "" and told[71].startswith("Top line\nUsual notice\nStory 71")
    assert page_text.extract_pages(pages.limit(0)).count() == 0
