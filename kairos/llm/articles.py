"""Main text of web pages: parsing, then differencing against the nearest pages.

Each page is cut into lines, one for each block of text. Elements that by their
name, role or class hold menus, headers, footers, sidebars, notices, adverts, forms,
scripts, styles or reader comments are left out, and so is all text beside
an ``article`` or ``main`` element where a page has one.

Templates that no element names are found by comparing pages. The pages of a host
are put in the order of their paths, each is paired with its neighbours, and the
lines of a pair are aligned by their longest common subsequence. A shared line is
deleted where a page names no article. Inside a named article it could be a quotation
or a passage that many pages carry, so there it is deleted only if ``TEMPLATE_RUN``
pairs in a row share it. Pages that are mostly alike are copies and tell nothing
about templates.

Pages are compared in blocks of ``BLOCK`` neighbours that overlap, so the result
doesn't depend on partitions and a host with a third of all pages is no task of its own.

Defined results: a null html is empty and gives an empty text; unclosed elements end
with the page; pages without ``://`` in their url, or with a null one, form a host
of their own; rows with the same url and html get the same text; a column ``main_text``
of the input is replaced; an empty table stays empty.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.llm.tables import materialize, read_corpus
from kairos.llm.urls import parse_url
from kairos.session import ship_package

#: Elements that never hold an article's text.
LEFT_OUT = frozenset("""nav footer aside form script style noscript template head title iframe object svg canvas
    select textarea button dialog menu audio video""".split())
#: Elements that start a new line of text.
BLOCKS = frozenset("""address article blockquote body br caption center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main ol option p pre section summary table tbody td tfoot th thead
    tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog menu menubar".split())
#: Names of classes and ids, alone or as part of a longer name such as ``cookie-notice``.
NAMES = re.compile(
    r"^(?:.*[-_])?(?:ads?|advert|adverts|advertisement|sponsored|promo|banner|menu|nav|navbar|navigation|breadcrumbs?|"
    r"sidebar|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|disqus|"
    r"masthead|footer|widget)(?:[-_].*)?$|^(?:(?:site|page|global|top)[-_]?)?header$", re.I)
#: Layout classes that only say what else the page has.
LAYOUT = re.compile(r"^(?:with|has|no)[-_]", re.I)

PARSED = T.StructType([T.StructField("lines", T.ArrayType(T.StringType())), T.StructField("named", T.BooleanType())])
BLOCK = 512
TEMPLATE_RUN = 8
COPY_SHARE = 0.8


class _Lines(HTMLParser):
    """Collects the lines of one page and whether each lies in a named article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.left_out, self.depth = None, 0
        self.article_depth = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.article_depth > 0))
        self.text = []

    def _is_left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or tag == "header" and not self.article_depth:
            return True
        if tag in ("html", "body", "main"):
            return False
        given = {name: value or "" for name, value in attrs}
        if "hidden" in given or given.get("role", "").lower() in ROLES:
            return True
        names = f"{given.get('class', '')} {given.get('id', '')}".split()
        return any(NAMES.match(name) and not LAYOUT.match(name) for name in names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "main" or tag == "article" and self.left_out == "form":
            self.left_out = None  # an element was never closed, or a form holds the whole page
        if self.left_out is not None:
            self.depth += tag == self.left_out
            return
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        if self._is_left_out(tag, attrs):
            self.left_out, self.depth = tag, 1
        elif tag in ("article", "main"):
            self.article_depth += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.left_out is not None:
            self.depth -= tag == self.left_out
            if not self.depth:
                self.left_out = None
            return
        if tag in BLOCKS:
            self.end_line()
        if tag in ("article", "main") and self.article_depth:
            self.article_depth -= 1

    def handle_data(self, data: str) -> None:
        if self.left_out is None:
            self.text.append(data)


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The lines that may belong to the article, and whether the page names one."""
    html = html or ""
    last = html.rfind("<")
    if re.match(r"</?[A-Za-z!][^>]*\Z", html[last:]):
        html = html[:last]  # the page ends within a tag
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    inside = [line for line, in_article in parser.lines if in_article]
    return (inside, True) if inside else ([line for line, _ in parser.lines], False)


@F.pandas_udf(PARSED)
def _parsed(html: pd.Series) -> pd.DataFrame:
    found = [page_lines(h) for h in html]
    return pd.DataFrame({"lines": [lines for lines, _ in found], "named": [named for _, named in found]})


def _lcs_row(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each prefix of ``b``."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    bits = np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.concatenate(([0], np.cumsum(1 - np.unpackbits(bits, count=len(b), bitorder="little").astype(np.int64))))


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """The lines of a longest common subsequence of two pages, in memory that grows with their length only."""
    both = set(a) & set(b)
    found: set[int] = set()
    todo = [([x for x in a if x in both], [x for x in b if x in both])] if both else []
    while todo:
        a, b = todo.pop()
        same = 0
        while same < min(len(a), len(b)) and a[same] == b[same]:
            same += 1
        found.update(a[:same])
        a, b = a[same:], b[same:]
        if len(a) == 1:
            found.update(set(a) & set(b))
        elif a and b:
            half = len(a) // 2
            cut = int(np.argmax(_lcs_row(a[:half], b) + _lcs_row(a[half:][::-1], b[::-1])[::-1]))
            todo += [(a[:half], b[:cut]), (a[half:], b[cut:])]
    return found


def _template_lines(pages: pd.DataFrame) -> pd.DataFrame:
    """Per page of one block, in order: the lines that its neighbours repeat as a template."""
    pages = pages.sort_values("place", ignore_index=True)
    lines = [list(x) for x in pages["hashes"]]
    sizes = [dict(zip(x, size)) for x, size in zip(lines, pages["sizes"])]
    shared: list[set[int]] = []
    for i in range(len(pages) - 1):
        common = common_lines(lines[i], lines[i + 1]) if pages["host"][i] == pages["host"][i + 1] else set()
        weight = sum(sizes[i][x] for x in common)
        alike = weight > COPY_SHARE * min(sum(sizes[i].values()), sum(sizes[i + 1].values()))
        shared.append(set() if alike else common)
    before, after = [{} for _ in lines], [{} for _ in lines]
    for i, common in enumerate(shared):
        before[i + 1] = {x: min(before[i].get(x, 0) + 1, TEMPLATE_RUN) for x in common}
    for i, common in reversed(list(enumerate(shared))):
        after[i] = {x: min(after[i + 1].get(x, 0) + 1, TEMPLATE_RUN) for x in common}
    needed = np.where(pages["named"], TEMPLATE_RUN, 1)
    pages["template"] = [[x for x in before[i].keys() | after[i].keys() if before[i].get(x, 0) + after[i].get(x, 0) >= needed[i]]
                         for i in range(len(lines))]
    return pages.loc[pages["own"] & (pages["template"].str.len() > 0), ["host", "page", "template"]]


def _placed(pages: DataFrame) -> DataFrame:
    """Number the pages of all hosts in the order of host and path, counted from one sorted write."""
    order = ["host", "path", "page"]
    part = F.shiftright(F.monotonically_increasing_id(), 33)
    ranged = materialize(pages.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumns({"part": part, "place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), "page_order")
    counts = {row["part"]: row["count"] for row in ranged.groupBy("part").count().collect()}
    starts, total = [], 0
    for number in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(number, 0)
    start = F.get(F.array(*[F.lit(x).cast("long") for x in starts or [0]]), F.col("part").cast("int"))
    return ranged.withColumn("place", start + F.col("place")).drop("part")


def _deleted_lines(parsed: DataFrame) -> DataFrame:
    """``host``, ``page``, ``template``: hashes of the lines to delete, for pages that have any."""
    distinct = parsed.groupBy("host", "page").agg(
        F.min("path").alias("path"), F.first("named").alias("named"), F.first("hashes").alias("hashes"), F.first("sizes").alias("sizes"))
    placed = _placed(distinct)
    own = F.floor(F.col("place") / BLOCK)
    blocks = F.array_distinct(F.array(own, F.floor(F.greatest(F.col("place") - TEMPLATE_RUN, F.lit(0)) / BLOCK),
                                      F.floor((F.col("place") + TEMPLATE_RUN) / BLOCK)))
    dealt = placed.withColumn("block", F.explode(blocks)).withColumn("own", F.col("block") == own)
    return dealt.groupBy("block").applyInPandas(_template_lines, "host string, page binary, template array<long>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``main_text`` in a table with ``url`` and ``html``."""
    ship_package(pages.sparkSession)
    host, path = parse_url(F.col("row.url"))
    names = [c for c in pages.columns if c not in ("html", "main_text")]
    hashes = F.transform("_p.lines", lambda line: F.xxhash64(line))
    parsed = materialize(pages.select(F.struct(*names).alias("row"), _parsed("html").alias("_p")).withColumns({
        "host": host, "page": F.unhex(F.md5(F.array_join("_p.lines", "\n")))}), "page_lines")
    narrow = parsed.select("host", "page", path.alias("path"), "_p.named", hashes.alias("hashes"),
                           F.transform("_p.lines", F.length).alias("sizes"))
    deleted = materialize(_deleted_lines(narrow), "template_lines")
    kept = F.when(F.col("template").isNull(), F.col("_p.lines")).otherwise(
        F.filter("_p.lines", lambda line: ~F.array_contains("template", F.xxhash64(line))))
    texts = parsed.join(deleted, ["host", "page"], "left").select("row", F.array_join(kept, " ").alias("main_text"))
    return texts.select("row.*", "main_text")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its url, the article's text and its length in code points."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                           F.length("main_text").cast("long").alias("n_chars"))
