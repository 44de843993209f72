"""Extract the main text of HTML pages from the density of their text.

The standard library's parser streams a page's events into lines, one per block
of text.  A line's ratio of characters to tags, smoothed over its neighbours with
a Gaussian, is high in prose and low in menus; the ratios fall into two clusters,
and the smallest part of the page that holds all lines of the upper one is its content.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from rsvpflow.llm.texts import map_slices

#: Elements whose text is never part of an article.
ASIDE_TAGS = frozenset(
    "head nav header footer aside form script style noscript template iframe svg button select textarea dialog menu"
    .split())
#: Words in class, id or role that mark such a part in any other element.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo complementary cookie cookies copyright disqus footer header login masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget widgets".split())
#: Elements that hold blocks and are tracked until they end.
CONTAINERS = frozenset(
    "html body article main section div ul ol dl table tbody thead tfoot tr td th blockquote figure details center"
    .split()) | ASIDE_TAGS
#: Containers that can be a page's content; lists, tables and quotations belong to the one around them.
SECTIONS = frozenset("html body article main section div td center".split())
#: Elements that begin a new line of text besides the containers.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption summary title option".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What keeps a line out of the text: nothing, only a form around it, or a part that is set aside.
PAGE, IN_FORM, ASIDE = range(3)
_WORD = re.compile(r"[a-z]+")


class LineParser(HTMLParser):
    """Collects lines: text, number of tags, PAGE, IN_FORM or ASIDE, and the region it belongs to."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, int]] = [("", PAGE, 0)]
        self.muted: list[str] = []  # an element set aside that is no container, and those of its name inside it
        self.parents, self.articles = [0], set()  # of regions, by number: the one around each, and the articles
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, aside, region = self.open[-1]
            self.lines.append((text, self.tags, aside, region))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if self.muted and (tag == self.muted[0] and tag in BLOCKS or self.muted[0] == "p" and tag in BLOCKS | CONTAINERS):
            self.muted = []  # ended without an end tag
        marked = self.is_marked(tag, attrs)
        if tag in CONTAINERS:
            self.end_line()
            _, aside, region = self.open[-1]
            if tag in SECTIONS and region not in self.articles:  # everything inside an article stays one region
                self.parents.append(region)
                region = len(self.parents) - 1
                if tag in ("article", "main"):
                    self.articles.add(region)
            if tag == "form" and not marked:
                aside = max(aside, IN_FORM)
            elif tag in ASIDE_TAGS or marked or self.muted:
                aside = ASIDE
            self.open.append((tag, aside, region))
        else:
            if tag in BLOCKS:
                self.end_line()
            if tag not in VOID and (tag == self.muted[0] if self.muted else marked):
                self.muted.append(tag)
        self.tags += 1

    def is_marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element's own attributes set it aside; a heading, or an article's header, belongs to the text."""
        if not attrs or tag in ("html", "body", "main", "article"):
            return False
        named = set(_WORD.findall(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()))
        if self.open[-1][2] in self.articles or tag[0] == "h":
            named.discard("header")
        return any(k == "hidden" for k, _ in attrs) or not ASIDE_WORDS.isdisjoint(named)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in CONTAINERS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if self.muted and tag == self.muted[0]:
            self.muted.pop()
        if tag in BLOCKS:
            self.end_line()
        elif tag in CONTAINERS:
            self.end_line()
            self.muted = []
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.muted:
            self.text.append(data)

    def around(self, regions: set[int]) -> set[int]:
        """The smallest region that holds all of these, with every region inside it."""
        found = set(regions)
        for region in range(len(self.parents) - 1, 0, -1):  # a region's number is higher than its parent's
            if len(found) == 1:
                break
            if region in found:
                found.remove(region)
                found.add(self.parents[region])
        for region, parent in enumerate(self.parents):
            if parent in found:
                found.add(region)
        return found


def smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Each value's mean with its neighbours, weighted by a Gaussian of their distance."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")


def split_point(values: np.ndarray) -> float:
    """The value between two clusters: the mean of their means, found by repeated division."""
    point = float(values.mean())
    for _ in range(20):
        upper = values > point
        if upper.all() or not upper.any():
            break
        new = float(values[upper].mean() + values[~upper].mean()) / 2
        if new == point:
            break
        point = new
    return min(point, float(values.max()))


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty for a page without one."""
    if not html:
        return ""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    sizes = [sum(len(text) for text, _, place, _ in parser.lines if place == kind) for kind in (PAGE, IN_FORM)]
    most = IN_FORM if sizes[IN_FORM] > sizes[PAGE] else PAGE  # some sites put the whole page into a form
    lines = [(text, tags, place > most, region) for text, tags, place, region in parser.lines]
    if all(aside for _, _, aside, _ in lines):
        return ""
    own = np.array([0.0 if aside else len(text) / max(tags, 1) for text, tags, aside, _ in lines])
    ratios = smooth(own)
    in_page = np.array([not aside for _, _, aside, _ in lines])
    point = split_point(ratios[in_page])
    dense = in_page & (ratios >= point)
    regions = {lines[i][3] for i in np.flatnonzero(dense)}
    # a menu next to a long paragraph is dense by its neighbour alone and must not widen the content
    prose = {lines[i][3] for i in np.flatnonzero(dense & (own >= point))}
    content = regions & parser.articles or parser.around(prose or regions)
    return "\n".join(text for text, _, aside, region in lines if not aside and region in content)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The main text of every whole page: id, url, text, n_chars (code points).

    One row per input row; a null or empty page, or one without an article, has an empty text.
    """
    def work(batch):
        texts = [main_text(h) for h in batch.column(2).to_pylist()]
        return {"id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    kind = pages.schema[id_col].dataType.simpleString()
    found = map_slices(pages.select(id_col, url_col, html_col), f"id {kind}, url string, text string, n_chars long", work)
    return found.withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)
