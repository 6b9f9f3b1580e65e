"""Main text of web pages from parser events, text-to-tag ratios and clustering.

A page is read once as a stream of parser events and cut into lines at block elements.
Lines of an article hold much text and few tags, menus the reverse.  The ratio per line
is smoothed with a Gaussian over neighbouring lines and split into two clusters; the
lines of the upper one point to the element that holds the article, and all of that
element's text is taken, short lines included, except parts marked as something else.
A mark does not count if its element holds the bulk of the dense text: a form or a
"has-sidebar" box around the whole page is no form or sidebar to leave out.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.common import read_table
from zonecast.session import ship_package

SMOOTHING = 1.0      # lines, standard deviation of the Gaussian
REACH = int(3 * SMOOTHING)   # lines on either side that smoothing takes in
MAIN_SHARE = 0.75    # share of the upper cluster's text that the article's element must hold

BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
CONTAINERS = frozenset("html body main article section div table tbody td blockquote ul ol dl figure details".split())
ARTICLES = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not part of the page, elements that mark their text as something else than the article,
# and words in a class, id or role that do so.
HIDDEN_ELEMENTS = frozenset("head script style noscript template button select textarea iframe object svg canvas".split())
OTHER_ELEMENTS = frozenset("nav footer aside form dialog".split())
# Marks of parts that may hold more text than the article beside them.
LONG_ELEMENTS = frozenset("nav footer aside dialog".split())
LONG_WORDS = frozenset("""comment comments consent contentinfo cookie cookies discussion disqus footer gdpr replies respond
reviews""".split())
OTHER_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
comments consent contentinfo complementary cookie cookies disqus discussion dialog footer form gdpr login menu modal nav
navbar navigation newsletter notice notices notification overlay pager pagination popup promo promotion related replies
respond reviews search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
HEADER_WORDS = frozenset("header masthead topbar".split())


class Line(NamedTuple):
    text: str
    tags: int
    around: tuple[int, ...]   # numbers of the containers and marked elements around it, outermost first
    title: bool


class PageLines(HTMLParser):
    """Lines of a page: text, number of tags and the elements around each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.cut: list[tuple[list[tuple[str, tuple[int, ...]]], int, tuple[int, ...], bool]] = []
        self.elements: list[str] = []              # tag per element number
        self.marked: dict[int, bool] = {}          # elements marked as other content, and whether such parts can be long
        self.open: list[tuple[str, int]] = []      # tag and element number, -1 if the text is hidden
        self.hidden = 0                            # open elements with hidden text
        self.marks: tuple[int, ...] = ()           # open marked elements
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.tags = 0
        self.feed(html)
        self.close()
        self.end_line()

    def lines(self, dropped: set[int]) -> list[Line]:
        """Lines with text outside of the ``dropped`` elements."""
        found = []
        for parts, tags, around, title in self.cut:
            text = " ".join("".join([part for part, marks in parts if dropped.isdisjoint(marks)]).split())
            if text:
                found.append(Line(text, tags, around, title))
        return found

    def end_line(self, title: bool = False) -> None:
        if self.parts:
            self.cut.append((self.parts, self.tags, tuple(n for _, n in self.open if n >= 0), title))
        self.parts, self.tags = [], 0

    def mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """None for an element without a mark, else whether parts with its mark can be long."""
        if tag in OTHER_ELEMENTS:
            return tag in LONG_ELEMENTS
        if tag in ("html", "body") or tag in ARTICLES:
            return None
        words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split("[^a-z]+", v.lower())}
        if tag == "header" or words & HEADER_WORDS:
            return None if any(t in ARTICLES for t, _ in self.open) else False
        return bool(words & LONG_WORDS) if words & OTHER_WORDS else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self.open and self.open[-1][0] == "p":   # a paragraph ends where the next block begins
                self.leave(len(self.open) - 1)
        elif tag in ("br", "td", "th"):
            self.parts.append((" ", self.marks))
        if tag == "body":
            while self.open and self.open[-1][0] != "html":
                self.leave(len(self.open) - 1)
        self.tags += 1
        if tag in VOID:
            return
        if tag in HIDDEN_ELEMENTS:
            self.open.append((tag, -1))
            self.hidden += 1
            return
        mark = self.mark(tag, attrs)
        if mark is not None or tag in CONTAINERS:
            number = len(self.elements)
            self.elements.append(tag)
            self.open.append((tag, number))
            if mark is not None:
                self.marked[number] = mark
                self.marks += (number,)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def leave(self, at: int) -> None:
        gone = {n for _, n in self.open[at:]}
        self.hidden -= sum(n < 0 for _, n in self.open[at:])
        self.marks = tuple(n for n in self.marks if n not in gone)
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line(tag == "h1")
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.leave(at)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append((data, self.marks))


def smooth(values: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian mean over neighbouring values; at the ends over those that exist."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return (np.convolve(values, kernel)[reach:reach + len(values)]
            / np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)])


def cluster_threshold(values: np.ndarray) -> float:
    """The value halfway between the means of the two groups it separates, from repeated averaging."""
    cut = float(values.mean())
    for _ in range(20):
        low, high = values[values < cut], values[values >= cut]
        if not len(low) or not len(high):
            break
        new = (low.mean() + high.mean()) / 2
        if new == cut:
            break
        cut = float(new)
    return cut


def measure(lines: list[Line]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters per line, whether it is in the upper cluster, and whether it is so without its neighbours' help."""
    chars = np.array([len(line.text) for line in lines], np.float64)
    ratio = chars / np.maximum([line.tags for line in lines], 1)
    smoothed = smooth(ratio)
    cut = cluster_threshold(smoothed)
    return chars, smoothed >= cut, ratio >= cut


def other_parts(page: PageLines) -> set[int]:
    """Marked elements to leave out: those that do not hold the bulk of the dense text.

    Comments, notices and footers can be longer than the article beside them.  They are
    only taken for a box around it if they hold its title or hardly any text is outside.
    """
    lines = page.lines(set())
    left = set(page.marked)
    if not left or not lines:
        return left
    chars, dense, _ = measure(lines)
    texts = [(set(line.around), size, line.title) for line, size, d in zip(lines, chars, dense) if d or line.title]
    long = {n for n in left if page.marked[n]}
    for n in sorted(long):
        inside = sum(size for around, size, _ in texts if n in around)
        outside = sum(size for around, size, _ in texts if long.isdisjoint(around))
        total = sum(size for _, size, _ in texts)
        if 2 * inside > total and (10 * outside < inside or any(title and n in around for around, _, title in texts)):
            long.discard(n)
            left.discard(n)
    texts = [x for x in texts if long.isdisjoint(x[0])]
    total = sum(size for _, size, _ in texts)
    held: dict[int, float] = {}
    for around, size, _ in texts:
        for n in around & left:
            held[n] = held.get(n, 0.0) + size
    articles = {n for n, tag in enumerate(page.elements) if tag in ARTICLES}
    for n, size in sorted(held.items()):
        if 2 * size <= total:
            continue
        above = next(around for around in (line.around for line in lines) if n in around)
        own = articles.difference(above[:above.index(n)])   # a real article beside the part confirms its mark
        beside = sum(s for around, s, _ in texts if n not in around and around & own and left.isdisjoint(around))
        if 4 * beside < size:
            left.discard(n)
    if all(around & left for around, _, _ in texts):   # the article is spread over several marked parts
        left &= long
    return left


def main_text(html: str | None) -> str:
    """The article of a page: one paragraph per block, joined by blank lines; empty if there is no text."""
    page = PageLines(html or "")
    lines = page.lines(other_parts(page))
    if not lines:
        return ""
    chars, dense, alone = measure(lines)
    inside: dict[int, float] = {}
    for line, size, content in zip(lines, chars, dense):
        if content:
            for n in line.around:
                inside[n] = inside.get(n, 0.0) + size
    enough = [n for n, size in inside.items() if size >= MAIN_SHARE * chars[dense].sum()]
    if not enough:   # text outside of any element
        return "\n\n".join(line.text for line in lines)
    chosen = max(enough)   # numbers rise inwards, and all of these hold the same lines
    held = [i for i, line in enumerate(lines) if chosen in line.around]
    around = [n for n in lines[held[0]].around if n <= chosen]
    article = next((n for n in around if page.elements[n] == "article"), None)
    if article is None:
        # up to the element that also holds the title and the dense lines next to the chosen element's
        first, last = held[0], held[-1]
        while near := [i for i in range(max(0, first - REACH), first) if dense[i] and alone[i] or lines[i].title]:
            first = near[0]
        while near := [i for i in range(last + 1, min(len(lines), last + 1 + REACH)) if dense[i] and alone[i]]:
            last = near[-1]
        around = [n for n in around if n in lines[first].around and n in lines[last].around]
        if not around:
            return "\n\n".join(line.text for line in lines)
        article = next((n for n in around if page.elements[n] == "main"), around[-1])
    return "\n\n".join(line.text for line in lines if article in line.around)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the article of each whole page.

    A null or empty page, or one without text, gives an empty text.  An input column
    ``text`` is replaced, all others stay; repeated rows keep a row each.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype="object")

    return pages.withColumn("text", extract(F.col(html_col)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page of the folder's pages table."""
    found = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
