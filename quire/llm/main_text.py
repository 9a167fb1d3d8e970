"""Main text of web pages by smoothed text-to-tag ratios.

The standard library's streaming parser turns a page into lines, one per block of text, each with its
number of text characters and tags (links count as tags for all their text). The ratio of the two is
high in an article and low in menus and footers. A Gaussian smooths the ratios over neighbouring
lines, so a short paragraph keeps its place between long ones, and a threshold splits the lines into
clusters. The heaviest cluster names the content region: the innermost element around it whose text
it makes up. The region's text is returned without the parts that no article has (menus, forms, adverts,
comments), which are known by element, role or class.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table
from quire.operators.html import LenientParser
from quire.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
SKIPPED = frozenset(
    "script style template noscript head title nav header footer aside form button select option textarea iframe "
    "object svg math canvas audio video dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words in a class or id that name parts other than the article.
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|side-?bar|footer|"
    r"masthead|cookies?|consent|notice|popup|modal|newsletter|subscri\w*|share|sharing|social|related|recommend\w*|"
    r"comments?|comment-?\w*|disqus|respond|replies|pagination|pager|toolbar|login|signup)(?:$|[\s_-])", re.I)
# Classes that say how a page is laid out, like has-sidebar, name no part of it.
LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without)-\S*", re.I)
LISTS = frozenset(("ul", "ol", "dl", "table", "select"))
# An element of the key closes an open one of the values, as browsers do where the end tag is left out.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("html body main article section div center table tbody td blockquote ul ol dl figure".split())
# Elements that a phrase's end tag cannot reach over.
NOT_PHRASES = CONTAINERS | SKIPPED | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre tr th thead tfoot caption".split())
SPACE = re.compile(r"[ \t\n\r\f\v ]+")


@dataclass
class Line:
    """A block's text, where it stands and what counts for its ratio."""

    parts: list[str] = field(default_factory=list)
    place: int | None = None  # innermost container around it, 0 for the page
    tags: int = 0
    linked: int = 0
    boilerplate: bool = False
    text: str = ""


class PageLines(LenientParser):
    """Collects the lines of a page; never fails on malformed markup.

    Containers are numbered as they begin, so those inside one have the numbers that follow its own.
    ``by_name`` says whether classes and ids tell which parts belong to no article.
    """

    def __init__(self, by_name: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.lines: list[Line] = []
        self.around = [0]  # per container, the one it stands in; 0 is the page itself
        self.names = [""]
        self.inside = [0]  # numbers of the open containers
        self.open: list[tuple[str, bool, bool]] = []  # name, whether it and its block are no part of an article
        self.links = 0
        self.line = Line()

    def _end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.line.parts)).strip()
        if text:
            self.line.text = text
            self.lines.append(self.line)
        self.line = Line()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        inline = tag in INLINE
        if not inline:
            self._end_line()
            for closed in CLOSES.get(tag, ()):
                self._close(closed, LISTS)
            self._close("p", NOT_PHRASES)
        self.line.tags += 1
        if tag == "br":
            self.line.parts.append("\n")
        if tag in VOID:
            return
        known = {k: v or "" for k, v in attrs}
        skipped = bool(self.open and self.open[-1][1]) or tag in SKIPPED or known.get("role", "").lower() in ROLES
        if self.by_name and not skipped and not inline and tag not in ("html", "body", "main", "article"):
            skipped = any(NAMED.search(LAYOUT.sub("", known.get(k, ""))) for k in ("class", "id"))
        skipped = skipped or "hidden" in known or known.get("aria-hidden") == "true"
        self.links += tag == "a"
        block = bool(self.open and self.open[-1][2]) if inline else skipped
        self.open.append((tag, skipped, block))
        if tag in CONTAINERS:
            self.around.append(self.inside[-1])
            self.inside.append(len(self.names))
            self.names.append(tag)

    def _close(self, tag: str, limits: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and all in it, unless one of ``limits`` stands between."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == tag:
                if self.links:
                    self.links -= sum(x[0] == "a" for x in self.open[i:])
                if ended := sum(x[0] in CONTAINERS for x in self.open[i:]):
                    del self.inside[-ended:]
                del self.open[i:]
                return
            if name in limits:
                return

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
            self._close(tag)
        else:
            self.line.tags += 1
            self._close(tag, NOT_PHRASES)

    def handle_data(self, data: str) -> None:
        skipped, boilerplate = self.open[-1][1:] if self.open else (False, False)
        if skipped and not boilerplate:
            return  # a hidden inline part within a line of text
        if not self.line.place:
            self.line.boilerplate = boilerplate
            if not boilerplate:
                self.line.place = self.inside[-1]
        self.line.parts.append(data)
        if self.links:
            self.line.linked += len(data)

    def finish(self) -> list[Line]:
        self.close()
        self._end_line()
        return self.lines


def smoothed_ratios(lines: list[Line], sigma: float = 1.5) -> np.ndarray:
    """Text-to-tag ratio of every line, averaged over neighbours with Gaussian weights."""
    ratios = np.array([max(len(x.text) - x.linked, 0) / (1 + x.tags) for x in lines])
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-0.5 * (reach / sigma) ** 2)
    weight = np.convolve(np.ones(len(lines)), kernel)[len(reach) // 2 :][: len(lines)]
    return np.convolve(ratios, kernel)[len(reach) // 2 :][: len(lines)] / weight


def content_region(page: PageLines, lines: list[Line]) -> np.ndarray:
    """Which lines stand in the element that holds the content.

    Lines whose smoothed ratio is above the threshold (half the mean, or a standard deviation under
    the peak if that is lower) form clusters. The heaviest cluster's text, but for a tenth at its rim,
    lies in one innermost container. An article or main element around that is the region. Without
    one, the region grows to its parent as long as most text this adds is above the threshold too.
    """
    smooth = smoothed_ratios(lines)
    above = smooth >= min(smooth.mean() / 2, smooth.max() - smooth.std())
    sizes = np.array([len(x.text) for x in lines])
    places = np.array([x.place for x in lines])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], above.view(np.int8), [0]))))
    start, end = max(zip(edges[::2], edges[1::2]), key=lambda c: (sizes[c[0] : c[1]].sum(), -c[0]))
    held = np.bincount(places[start:end], sizes[start:end], len(page.names)).tolist()
    last = list(range(len(page.names)))  # the highest number inside a container
    for inner in range(len(last) - 1, 0, -1):
        outer = page.around[inner]
        held[outer] += held[inner]
        last[outer] = max(last[outer], last[inner])

    def within(container: int) -> np.ndarray:
        return (places >= container) & (places <= last[container])

    # Containers that hold nine tenths of a text lie in each other; the innermost began last.
    region = max(i for i, size in enumerate(held) if size >= 0.9 * held[0])
    outer = region
    while outer:
        if page.names[outer] in ("article", "main"):
            return within(outer)
        outer = page.around[outer]
    while region:
        wider = within(page.around[region]) & ~within(region)
        if wider.any() and sizes[wider & above].sum() < sizes[wider].sum() / 2:
            break
        region = page.around[region]
    return within(region)


def main_text(html: str | None) -> str:
    """The article's blocks joined by blank lines; empty if the page is NULL or has no text.

    White space inside a block, line breaks included, becomes one space; nothing is shortened. If the
    names of a page's elements leave no text at all, they are not trusted.
    """
    for by_name in (True, False):
        page = PageLines(by_name)
        page.feed(html or "")
        lines = [x for x in page.finish() if not x.boilerplate]
        if lines:
            return "\n\n".join(x.text for x, inside in zip(lines, content_region(page, lines)) if inside)
    return ""


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of column ``html``. Every row stays; an existing ``out`` is replaced."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(out, extract(F.col(html)))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page: (page_id, url, text, n_chars)."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
