"""Main text of web pages by the distribution of text over their line blocks.

Markup is stripped into one line per block element.  The text lengths of a
sliding window of lines surge where the article starts and dive where it ends;
the lines between are kept, in every such region.  Lines of parts that are never article text (menus,
footers, adverts and the like) and lines that are mostly links count as empty, and the regions are widened
to the element that holds them all, so short first and last paragraphs stay.  A form, or a part
known only by its class, id or role, isn't trusted to be boilerplate if it holds
the page's article or most of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from merchantlens.llm.common import read_table

WINDOW_LINES = 3
# Characters in a window at which an article can start.
SURGE_CHARS = 60
# So many lines of links in a row are a menu.
MENU_LINES = 3
COPYRIGHT = ("\u00a9", "Copyright ")

# Attributes of a tag; quotes count only after an equals sign.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Comments, elements whose content is not markup, tags, and declarations.  Any other "<" is text.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|math|iframe|object|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({_ATTRIBUTES})>|<[/!?][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that flow inside a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
BOILERPLATE = frozenset("nav header footer aside button select menu dialog head".split())
# Words in class, id or role that mark other boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disqus footer form header masthead menu nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# "related" marks links to other pages if nothing or one of these follows, not a chapter on related work.
RELATED = frozenset("articles box content entries items links list news pages posts products reading stories topics".split())
# Those of readers' comments, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
# A name that starts like this ("has-sidebar") tells of a part elsewhere on the page.
PARTS_ELSEWHERE = frozenset("has no with without".split())
# An end tag of these closes what was left open inside.
CONTAINERS = frozenset("article body div footer aside header main nav section table ul ol form html td tr".split())


@dataclass(slots=True)
class Line:
    """Text of one block, how much of it is links, the innermost element that holds it, and whether it can be article text."""

    text: str
    linked: int
    element: int
    article: bool = True


class Elements:
    """Block elements in the order in which they open; 0 is the page.

    An element holds those from its own number to ``last``.
    """

    def __init__(self):
        self.parent, self.last, self.barred = [0], [0], [False]
        self.named: dict[int, bool] = {}  # elements that only a name marks as boilerplate, and whether as comments
        self.articles: list[tuple[str, int]] = []  # article and main elements

    def open(self, parent: int, barred: bool) -> int:
        self.parent.append(parent)
        self.last.append(len(self.last))
        self.barred.append(barred or self.barred[parent])
        return len(self.last) - 1

    def above(self, elements: list[int]) -> set[int]:
        """All elements that hold one of ``elements``."""
        found: set[int] = set()
        for element in elements:
            while element and (element := self.parent[element]) and element not in found:
                found.add(element)
        return found


def page_lines(page: str) -> tuple[list[Line], Elements]:
    """Non-empty lines of a page in order, and its block elements."""
    lines, text, at, linked, in_link = [], [], 0, 0, False
    elements, stack, opened = Elements(), [], Counter()  # the stack holds name and number of open elements

    def close_line() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            lines.append(Line(words, linked, stack[-1][1] if stack else 0))
        text.clear()
        linked = 0

    def close_from(depth: int) -> None:
        for name, number in stack[depth:]:
            opened[name] -= 1
            elements.last[number] = len(elements.last) - 1
        del stack[depth:]

    for tag in _MARKUP.finditer(page):
        text.append(page[at:tag.start()])
        linked += len(text[-1].strip()) if in_link else 0
        at = tag.end()
        kind, name = tag[2], (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not kind
            if name == "br":
                text.append(" ")
            continue
        close_line()
        if kind:
            depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == name), None) if opened[name] else None
            if depth is not None and (name in CONTAINERS or not any(s[0] in CONTAINERS for s in stack[depth + 1:])):
                close_from(depth)
        elif name not in EMPTY and not tag[4].endswith("/"):
            if name in ("p", "li", "dt", "dd", "option") and stack and stack[-1][0] == name:
                close_from(len(stack) - 1)
            marks = _marks(tag[4])
            number = elements.open(stack[-1][1] if stack else 0, name in BOILERPLATE)
            if name == "main" or name == "article" and not marks:
                elements.articles.append((name, number))
            elif (marks or name == "form") and name not in ("html", "body", "article"):
                elements.named[number] = bool(marks) and marks <= COMMENT_NAMES
            stack.append((name, number))
            opened[name] += 1
    text.append(page[at:])
    close_line()
    close_from(0)
    for line in lines:
        line.article = not elements.barred[line.element]
    if elements.named:
        marked = elements.named.keys() - _unmarked(lines, elements)
        inside = [False] * len(elements.parent)
        for number in range(1, len(inside)):
            inside[number] = number in marked or inside[elements.parent[number]]
        for line in lines:
            line.article = line.article and not inside[line.element]
    return lines, elements


def _marks(attributes: str) -> set[str]:
    """Words in class, id and role that mark an element as boilerplate."""
    if "=" not in attributes:
        return set()
    names = [re.split("[^a-z]+", one) for m in _NAMES.finditer(attributes) for one in "".join(m.groups("")).lower().split()]
    return {word for name in names if name[0] not in PARTS_ELSEWHERE for word, after in zip(name, [*name[1:], ""])
            if word in BOILERPLATE_NAMES and (word != "related" or not after or after in RELATED)}


def _unmarked(lines: list[Line], elements: Elements) -> set[int]:
    """Named elements that hold the page's article or most of its text, so their name tells nothing.

    An article much shorter than the longest is a teaser.  Beside an article, an advert can
    have more text than it, so only an element with nearly all text counts, and comments never do.
    """
    named, chars = elements.named, [0] * len(elements.parent)
    for line in lines:
        if line.article:
            chars[line.element] += len(line.text)
    for number in range(len(chars) - 1, 0, -1):
        chars[elements.parent[number]] += chars[number]
    outer = elements.above([number for _, number in elements.articles])
    longest = max((chars[number] for name, number in elements.articles if name == "article" or number not in outer), default=0)
    found = named.keys() & elements.above([number for name, number in elements.articles
                                           if chars[number] and (name == "main" or 2 * chars[number] >= longest)])
    part = 0.9 if longest else 0.5
    most = {n for n in named if chars[n] >= SURGE_CHARS and chars[n] > part * chars[0]}
    found |= {n for n in most if not named[n]}
    besides, end = chars[0], 0
    for number in sorted(named.keys() - found):
        if number > end:  # not inside the one before
            besides, end = besides - chars[number], elements.last[number]
    return found if longest or besides >= SURGE_CHARS else found | most


def text_regions(lengths: list[int], window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> list[tuple[int, int]]:
    """First line and end of each region between a surge and a dive of the windowed text lengths.

    A window starts at each line.  A region starts where the sum first reaches
    ``surge`` and ends where a window is empty.
    """
    sums = [sum(lengths[i:i + window]) for i in range(len(lengths))]
    regions, start = [], None
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= surge and lengths[i]:
            start = i
        if start is not None and total == 0:
            regions.append((start, i))
            start = None
    return regions


def article_span(lengths: list[int], window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> tuple[int, int]:
    """The region with most text; without any surge, all lines with text are one region."""
    regions = text_regions(lengths, window, surge)
    if regions:
        return max(regions, key=lambda r: sum(lengths[r[0]:r[1]]))
    filled = [i for i, n in enumerate(lengths) if n]
    return (filled[0], filled[-1] + 1) if filled else (0, 0)


def main_text(page: str | None) -> str:
    """Article text of a page: its blocks in order, joined by an empty line; empty if there is none."""
    lines, elements = page_lines(page or "")
    plain = [len(line.text) if line.article and 2 * line.linked <= len(line.text) else 0 for line in lines]
    regions = text_regions(plain) or [article_span([len(line.text) if line.article else 0 for line in lines])]
    inside = [line for start, end in regions for line in lines[start:end] if line.article]
    if not inside:
        return ""
    # the innermost element that holds all regions also holds their short neighbours
    shared = elements.parent[inside[0].element] if len(inside) == 1 else inside[0].element
    first, last = min(line.element for line in inside), max(line.element for line in inside)
    while shared and not shared <= first <= last <= elements.last[shared]:
        shared = elements.parent[shared]
    start, end = _without_edges(lines, regions[0][0], regions[-1][1])
    return "\n\n".join(line.text for line in lines[start:end] if line.article and (not shared or shared <= line.element <= elements.last[shared]))


def _without_edges(lines: list[Line], start: int, end: int) -> tuple[int, int]:
    """Lines around the regions up to the nearest menu (several lines of links in a row) or copyright line on each side."""
    def border(line: Line, others: list[Line]) -> bool:
        links = [2 * one.linked > len(one.text) for one in (line, *others)]
        return len(links) == MENU_LINES and all(links) or line.text.startswith(COPYRIGHT)

    low = next((i + 1 for i in range(start - 1, -1, -1) if border(lines[i], lines[max(0, i - MENU_LINES + 1):i])), 0)
    high = next((i for i in range(end, len(lines)) if border(lines[i], lines[i + 1:i + MENU_LINES])), len(lines))
    while high > start + 1 and (not lines[high - 1].article or lines[high - 1].text.startswith(COPYRIGHT)):
        high -= 1
    return low, high


@arrow_udf(StringType())
def main_text_column(pages: pa.Array) -> pa.Array:
    """Column of article texts of a column of pages; null pages give empty texts."""
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
