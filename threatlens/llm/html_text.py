"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped and every block element becomes a line. Menus, headers,
footers, sidebars, notices, adverts, forms, scripts and reader comments are known
by their elements, roles and class names and give no lines, unless they hold the
article or most of the page's text.

Text lengths are summed over sliding windows of lines: the text surges where a window
rises from nothing and dives where one falls back. Lines that are only links count as
empty, and surges that stay far below the highest one are left out. Where a page marks
its article, that is a hint: only lines in there count, links too, and every surge is
kept. Elsewhere a surge goes on over links and short lines up to the last text of the
element that holds it.

A null page has empty text. Broken or cut markup is read as far as it goes, in time
that grows with its length alone, and very long pages are read whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines in a window, and characters that always make a surge.
WINDOW = 3
SURGE = 100

#: A hidden element with this share of a page's text, and at least a surge of it, is the page's main part.
MOST = 0.8

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none")

# Elements that stand on lines of their own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
ASIDE = frozenset("head nav footer aside form button menu dialog object canvas audio video".split())
# Class names, ids and roles of such elements.
ASIDE_NAMES = frozenset("""ad ads adbox adsense advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus
    footer gdpr login menu menubar modal nav navbar navigation newsletter notice notices overlay pager pagination
    popup promo promotion recommended related replies search share sharing sidebar signup skip social sponsor
    sponsored subscribe toolbar widget widgets""".split())
COMMENTS = frozenset("comment comments reply replies".split())
HEADERS = frozenset("header masthead topbar".split())
# Words that leave the meaning of such a name as it is: a comment-list holds comments, but no-sidebar is no sidebar.
FILLING = frozenset("""area articles bar block body bottom box button buttons container entry form global icons inner
    item items links list main outer posts primary secondary section site slot thread top unit wp wrap
    wrapper""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that group other blocks.
HOLDERS = frozenset("html body div section form center td article main fieldset details".split())
# An opening element that ends an open one of the same kind, up to the element that holds both.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
            "th": ("tr", "table"), "option": ("select",)}


def is_named(attributes: dict[str, str], words: frozenset[str], inside: bool) -> bool:
    """Whether a whole class name, id or role consists of ``words``, with or without filling ones.

    Ids inside the article often repeat a heading, so there only an id that is one of ``words`` counts.
    """
    for attribute in ("class", "id", "role"):
        for name in attributes.get(attribute, "").split():
            own = set(re.findall("[a-z]{2,}", name))
            if name in words or own & words and own <= words | FILLING and not (inside and attribute == "id"):
                return True
    return False


class Aside(NamedTuple):
    """A hidden element: where its tag starts, the hidden one around it, and whether it may hold the main text."""

    start: int
    outer: Aside | None
    doubtful: bool


class Line(NamedTuple):
    """A block's text, its characters outside links, whether it is in the article, and the element that holds it."""

    text: str
    plain: int
    inside: bool
    holder: int


class Place(NamedTuple):
    """An open element and what its text belongs to."""

    element: str = ""
    aside: Aside | None = None
    comments: bool = False
    inside: bool = False  # the article
    article: int = -1  # start of the outermost article with no hidden element between
    header: bool = False
    heading: bool = False
    link: bool = False
    holder: int = -1  # start of the innermost element that groups blocks


class Page:
    """The lines of one page. Elements that start at a place in ``shown`` are not hidden."""

    def __init__(self, source: str, shown: frozenset[int] = frozenset()):
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.plain = 0
        self.open = [Place()]
        self.levels: dict[str, list[int]] = defaultdict(list)  # of the open elements, by name
        self.shown = shown
        self.articles: dict[int, tuple[int, Aside | None]] = {}  # by start: characters, hidden element around it
        self.hidden: dict[Aside | None, int] = defaultdict(int)  # characters right in each hidden element
        self.holders: dict[int, list[int]] = {-1: [0, 0]}  # by start: first line, end of the lines
        at = 0
        for tag in MARKUP.finditer(source):
            self.text(source[at:tag.start()])
            at = tag.end()
            if tag[3] and tag[2]:
                self.close(tag[3].lower())
            elif tag[3]:
                self.start(tag[3].lower(), tag[4], tag.start())
        self.text(source[at:])
        self.end_line()
        self.cut(0)

    def text(self, source: str) -> None:
        place = self.open[-1]
        self.hidden[place.aside] += len(source.strip())
        if place.article >= 0:
            self.articles[place.article] = (
                self.articles.get(place.article, (0, None))[0] + len(source.strip()), place.aside)
        if not source or place.aside or place.header and not place.heading:
            return
        self.parts.append(source)
        if not place.link:
            self.plain += len(source.strip())

    def end_line(self) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                self.lines.append(Line(text, self.plain, self.open[-1].inside, self.open[-1].holder))
            self.parts, self.plain = [], 0

    def start(self, element: str, attributes: str, at: int) -> None:
        if element == "br":
            self.parts.append(" ")
        if element in BLOCKS:
            self.end_line()
            self.leave("p", ("td", "th"))
            if element in SIBLINGS:
                self.leave(element, SIBLINGS[element])
        if element not in VOID and (not attributes.endswith("/") or attributes.endswith("=/")):
            self.levels[element].append(len(self.open))
            self.open.append(self.place(element, attributes, at))
            if element in HOLDERS:
                self.holders[at] = [len(self.lines), 0]

    def place(self, element: str, source: str, at: int) -> Place:
        _, aside, comments, inside, article, header, heading, link, holder = self.open[-1]
        attributes = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(source)}
        heading = heading or element in HEADINGS
        anchor = element == "a" and "href" not in attributes and ("name" in attributes or "id" in attributes)
        named = bool(attributes) and element not in HEADINGS and not anchor
        hidden = False
        if element in ("article", "main") or attributes.get("role") == "main":
            hidden = comments or named and is_named(attributes, COMMENTS, inside)
            if not hidden:
                inside, article = True, at if article < 0 else article
        elif element not in ("html", "body"):
            hidden = (element in ASIDE or named and is_named(attributes, ASIDE_NAMES, inside) or "hidden" in attributes
                      or attributes.get("aria-hidden") == "true"
                      or NO_DISPLAY.search(attributes.get("style", "")) is not None)
            if not hidden and (element == "header" or named and is_named(attributes, HEADERS, inside)):
                header, hidden = header or inside, not inside
            link = link or element == "a" and not anchor
        if hidden and at not in self.shown:
            comments = comments or named and is_named(attributes, COMMENTS, inside)
            aside, article = Aside(at, aside, not comments and (element == "form" or element not in ASIDE)), -1
        return Place(element, aside, comments, inside, article, header, heading, link,
                     at if element in HOLDERS else holder)

    def leave(self, element: str, holders: tuple[str, ...]) -> None:
        """End an open element, if there is one inside the nearest of its holders."""
        level = self.levels[element][-1] if self.levels[element] else 0
        if level and not any(self.levels[holder] and self.levels[holder][-1] > level for holder in holders):
            self.cut(level)

    def cut(self, level: int) -> None:
        """End all elements from a level on."""
        while len(self.open) > max(level, 1):
            place = self.open.pop()
            self.levels[place.element].pop()
            if place.element in HOLDERS:
                self.holders[place.holder][1] = len(self.lines)
        if not level:
            self.holders[-1][1] = len(self.lines)

    def close(self, element: str) -> None:
        if element in BLOCKS:
            self.end_line()
        self.leave(element, ())


def between_surges(lengths: list[int], least: float) -> list[tuple[int, int]]:
    """Spans of lines from a surge to its dive whose highest window reaches ``least``."""
    sums = [sum(lengths[k:k + WINDOW]) for k in range(len(lengths))]
    spans, surge = [], None
    for k, total in enumerate([*sums, 0]):
        if total and surge is None:
            surge = k
        elif not total and surge is not None:
            if max(sums[surge:k]) >= least:
                text = [i for i in range(surge, k) if lengths[i]]
                spans.append((text[0], text[-1] + 1))
            surge = None
    return spans


def main_lines(page: Page) -> list[str]:
    """The lines of a page that are its main text."""
    marked = any(line.inside for line in page.lines)
    if marked:
        lengths, least = [len(line.text) if line.inside else 0 for line in page.lines], 1
    else:
        lengths = [line.plain for line in page.lines]
        highest = max((sum(lengths[k:k + WINDOW]) for k in range(len(lengths))), default=0)
        least = min(SURGE, highest / 2)
    kept, end = [], 0
    for start, stop in between_surges(lengths, least):
        if not marked:
            held = Counter()
            for line in page.lines[start:stop]:
                held[line.holder] += line.plain
            # go on to the first and last text in the element that holds most of this one
            first, last = page.holders[held.most_common(1)[0][0]]
            text = [k for k in range(first, last) if lengths[k]]
            start, stop = min(start, text[0]), max(stop, text[-1] + 1)
        kept += [line.text for line in page.lines[max(start, end):stop] if line.inside or not marked]
        end = max(end, stop)
    return kept


def read_page(source: str) -> Page:
    """The page, with an element that would be hidden shown if it holds most of the text that is no comment."""
    page = Page(source)
    held = dict(page.hidden)
    for aside in sorted((aside for aside in held if aside), key=lambda aside: -aside.start):  # inner ones first
        if aside.doubtful and aside.outer:
            held[aside.outer] = held.get(aside.outer, 0) + held[aside]
    most = MOST * sum(count for aside, count in page.hidden.items() if not aside or aside.doubtful)
    shown = frozenset(aside.start for aside, count in held.items() if aside and aside.doubtful and count >= max(most, SURGE))
    return Page(source, shown) if shown else page


def main_text(source: str | None) -> str:
    """The page's main text, blocks parted by an empty line.

    An article in a hidden element is the page's own if it is longer than any article outside of them or, if
    there is none, than the text found there. The page is then read again with the elements around it shown.
    """
    page = read_page(source or "")
    text = "\n\n".join(main_lines(page))
    size, aside = max(page.articles.values(), key=lambda article: article[0], default=(0, None))
    if not aside or size <= len(text) and not any(line.inside for line in page.lines):
        return text
    shown = set(page.shown)
    while aside:
        shown.add(aside.start)
        aside = aside.outer
    return "\n\n".join(main_lines(Page(source, frozenset(shown))))


def extract_text(source: Column) -> Column:
    """Main text of a column of pages; empty where there is none."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return texts(F.coalesce(source, F.lit("")))
