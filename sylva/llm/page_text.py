"""Main text of web pages by comparing each page with its neighbours on the same host.

Markup removes scripts, menus, footers and forms. The other lines are decided by
differencing: pages are ordered by host and URL path, neighbouring pages are aligned
by their longest common subsequence, and shared lines are template text and go.
Lines of the article itself only go if most pages of the host have them too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import stored
from sylva.sources.tables import read_table

#: Elements whose whole content is not main text.
DROPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button", "select", "textarea", "iframe", "svg", "canvas", "object", "menu", "dialog"}
BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | DROPPED
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
_NAME = r"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?:{})(?:$|[\s_-])"
#: Names in class, id or role that mark a container as something beside the main text.
ASIDE = re.compile(_NAME.format(r"ads?|advert\w*|breadcrumbs?|cookies?|consent|footer|menu|nav\w*|newsletter|notices?|popup|promo\w*|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?"), re.IGNORECASE)
#: Names of page headers; inside an article they hold its title.
HEADER = re.compile(_NAME.format("banner|header|masthead"), re.IGNORECASE)
#: Names of containers whose articles are never the main one.
REPLIES = re.compile(_NAME.format("comments?|disqus|related|replies|respond"), re.IGNORECASE)
KEPT, WRAPPED, DROPPED_TEXT = range(3)
_SPACE = re.compile(r"\s+")
#: Most bits that an alignment keeps; larger ones are split where a longest common subsequence passes.
MOST_BITS = 1 << 28


class _Page(HTMLParser):
    """Collects lines as ``(text, in article, state)``.

    An article inside a container that only its name marks as an aside is ``WRAPPED``.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, state, in article, whether only a name dropped it
        self.words: list[str] = []
        self.lines: list[tuple[str, bool, int]] = []
        self.line_settled, self.line_state = False, KEPT

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.words)).strip()
        if text:
            self.lines.append((text, self.line_settled, self.line_state))
        self.words, self.line_settled, self.line_state = [], False, KEPT

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS and any(o[0] == "p" for o in self.open[-3:]):
            while any(o[0] == "p" for o in self.open[-3:]):  # a paragraph ends where the next block begins
                self.open.pop()
        state, article, by_name = self.open[-1][1:] if self.open else (KEPT, False, False)
        if tag in ARTICLE and state == DROPPED_TEXT and by_name:
            state, by_name = WRAPPED, False
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in DROPPED or (tag == "header" and not article) or (marks and tag not in {"main", "body", "html"} and REPLIES.search(marks)):
            state, by_name = DROPPED_TEXT, False
        elif state != DROPPED_TEXT and marks and tag not in ARTICLE | {"body", "html"} and (ASIDE.search(marks) or (not article and HEADER.search(marks))):
            state, by_name = DROPPED_TEXT, not article
        self.open.append((tag, state, article or tag in ARTICLE, by_name))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data):
        state, article = self.open[-1][1:3] if self.open else (KEPT, False)
        if state != DROPPED_TEXT:
            self.words.append(data)
            self.line_settled = self.line_settled or article
            self.line_state = max(self.line_state, state)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """Text lines of a page in order, each with whether its markup places it in the article.

    Articles in containers named like an aside count if they hold more text than the other articles.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    size = lambda wanted: sum(len(text) for text, article, state in page.lines if article and state == wanted)
    wrapped = size(WRAPPED) > size(KEPT)
    return [(text, article) for text, article, state in page.lines if state == KEPT or wrapped]


def line_key(text: str) -> int:
    """Signed 64-bit hash of a line."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(text)).view(np.int64))


def _rows(a: list[str], b: list[str]):
    """Rows of the alignment of ``a`` and ``b``, each one long integer with a bit for each line of ``b``."""
    where: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        where.setdefault(line, []).append(j)
    places: dict[str, int] = {}
    for line, found in where.items():
        bits = bytearray(found[-1] // 8 + 1)
        for j in found:
            bits[j // 8] |= 1 << j % 8
        places[line] = int.from_bytes(bits, "little")
    v = full = (1 << len(b)) - 1
    yield v
    for line in a:
        u = v & places.get(line, 0)
        v = ((v + u) | (v - u)) & full
        yield v


def _common_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    for last in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(last.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    shorter = min(len(a), len(b))
    start = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    end = next((i for i in range(shorter - start) if a[-1 - i] != b[-1 - i]), shorter - start)
    middle_a, middle_b = a[start : len(a) - end], b[start : len(b) - end]
    in_a, in_b = set(middle_a), set(middle_b)
    at = [start + i for i, line in enumerate(middle_a) if line in in_b]
    found = _aligned([a[i] for i in at], [line for line in middle_b if line in in_a])
    return {*range(start), *(at[i] for i in found), *range(len(a) - end, len(a))}


def _aligned(a: list[str], b: list[str]) -> set[int]:
    if len(a) > 1 and len(a) * len(b) > MOST_BITS:
        half = len(a) // 2
        cut = int((_common_lengths(a[:half], b) + _common_lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
        return _aligned(a[:half], b[:cut]) | {half + i for i in _aligned(a[half:], b[cut:])}
    rows = list(_rows(a, b))
    # A zero bit j in row i says that the subsequence of a[:i] and b[:j + 1] is longer than with b[:j].
    found, j = set(), len(b)
    for i in range(len(a), 0, -1):
        while j and rows[i] >> (j - 1) & 1:
            j -= 1
        if j and rows[i - 1] >> (j - 1) & 1:
            found.add(i - 1)
            j -= 1
    return found


def main_text(lines: list[tuple[str, bool]], neighbours: list[list[str]], usual: frozenset[int] = frozenset()) -> str:
    """The lines of a page that no neighbour shares, and the article lines that are not ``usual`` on the host.

    A neighbour that shares more than half of the article's text is taken for a
    copy of it and removes only lines outside the article. A page without
    article lines ignores neighbours with exactly the same lines.
    """
    texts = [text for text, _ in lines]
    article = {i for i, (_, settled) in enumerate(lines) if settled}
    size = lambda at: sum(len(texts[i]) for i in at)
    shared: set[int] = set()
    for other in neighbours:
        if article or other != texts:
            common = common_lines(texts, other)
            copied = 2 * size(common & article) > size(article)
            shared |= {i for i in common if i not in article or (not copied and line_key(texts[i]) in usual)}
    return "\n".join(text for i, text in enumerate(texts) if i not in shared)


def _article_keys(batches):
    for batch in batches:
        keys = [sorted({line_key(text) for text, article in page_lines(v.as_py() or "") if article}) for v in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(keys, pa.list_(pa.int64()))], names=["host", "keys"])


def _usual_lines(pages: DataFrame) -> DataFrame:
    """Article lines that more than half of the pages of a host have, three at least, as ``host, usual``."""
    keys = pages.select("host", "html").mapInArrow(_article_keys, "host string, keys array<long>")
    # A null key stands for the page itself, so that one pass counts pages and lines.
    counts = keys.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "keys")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    counts = stored(counts.where("line is null or n > 2"), "host-lines")
    totals = counts.where("line is null").select("host", F.col("n").alias("pages"))
    return stored(counts.where("line is not null").join(totals, "host").where("2 * n > pages").groupBy("host").agg(F.collect_list("line").alias("usual")), "usual-lines")


def _difference(batches):
    """Compares each page of a sorted section with the page before and the page after it on its host."""
    before = None  # (section, host, lines) of the page before the one that waits
    held = None  # the page that waits for its successor

    def finish(page, after):
        near = [o[2] for o in (before, after) if o and o[:2] == page["texts"][:2]]
        text = main_text(page["lines"], near, frozenset(page["usual"] or ()))
        return pa.RecordBatch.from_arrays([pa.array([page["page_id"]], schema.field("page_id").type), pa.array([page["url"]], pa.string()), pa.array([text], pa.string())], names=["page_id", "url", "text"])

    for batch in batches:
        schema = batch.schema
        for at in range(len(batch)):
            page = {name: batch.column(name)[at].as_py() for name in ("page_id", "url", "host", "section", "guest", "usual")}
            page["lines"] = page_lines(batch.column("html")[at].as_py() or "")
            page["texts"] = (page["section"], page["host"], [t for t, _ in page["lines"]])
            if held:
                if not held["guest"]:
                    yield finish(held, page["texts"])
                before = held["texts"]
            held = page
    if held and not held["guest"]:
        yield finish(held, None)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (``page_id, url, html``), as ``page_id, url, text``.

    Null or empty pages give an empty text. Pages with the same URL are
    neighbours of each other; a page alone on its host keeps all its lines.
    The URL order is cut into sections, so that a large host is spread over many
    tasks. The pages at both sides of a cut visit the other section as
    neighbours, so the result does not depend on the cuts.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:(?:[A-Za-z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    rows = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), F.concat_ws("\x01", F.coalesce(host, F.lit("")), F.coalesce(path, F.lit("")), F.col("page_id").cast("string"), "url").alias("place"), "html")
    places = rows.select("place").distinct()
    # Each section begins with a page drawn by its hash; their number follows the number of tasks, not of pages.
    cuts = [r["place"] for r in places.orderBy(F.xxhash64("place"), "place").limit(4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).collect()]
    if not cuts:
        return pages.select("page_id", "url", F.lit("").alias("text"))
    firsts = F.array(*[F.lit(c) for c in cuts])
    section = F.size(F.filter(firsts, lambda cut: cut <= F.col("place")))
    lasts = F.array(*[F.lit(r["last"]) for r in places.groupBy(section.alias("section")).agg(F.max("place").alias("last")).collect()])
    visits = F.concat(F.array("home"), F.when(F.array_contains(firsts, F.col("place")), F.array(F.col("home") - 1)).otherwise(F.array()), F.when(F.array_contains(lasts, F.col("place")), F.array(F.col("home") + 1)).otherwise(F.array()))

    rows = rows.join(_usual_lines(rows), "host", "left").withColumn("home", section)
    rows = rows.select("*", F.explode(visits).alias("section")).withColumn("guest", F.col("section") != F.col("home"))
    placed = rows.repartition("section").sortWithinPartitions("section", "place", F.xxhash64("html"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return placed.select("page_id", "url", "host", "section", "guest", "usual", "html").mapInArrow(_difference, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page, with its length in code points."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
