"""The main text of web pages, found by how text is distributed over a page's lines.

Markup is stripped into lines, one for each block element.  Menus, page headers and footers,
sidebars, forms, notices, adverts and reader comments are set aside.  Every other line gets a
weight: the length of its text, without link text unless it is a heading or paragraph.  Sums of
the weights over a sliding window of lines rise steeply where an article begins (the surge).  After
its end (the dive) they fall to zero, or only short lines outside of paragraphs and lists follow.
All lines between the two are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 80

# Elements whose content is never page text.
UNREAD = "script style title noscript template iframe textarea select button svg math object canvas audio video"

# Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)

# Elements that hold something other than the article.
ASIDE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())

# Words in class, id and role attributes that mark such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer masthead toolbar share sharing social related recommended "
    "recommendations comment comments disqus reply replies respond widget pagination pager search".split()
)
# Those of them that also name page layouts, such as right-sidebar for a page that has one.
LAYOUT_WORDS = frozenset(
    "banner menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead toolbar share sharing social widget search".split()
)

# First words of names that say what an element lacks or has beside it, or what an article is about.
OTHER_NAMES = frozenset("has with no without category cat tag".split())
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Elements that hold running text even where it is short.
TEXT_ELEMENTS = frozenset("p li dd dt pre blockquote td th figcaption".split())
LONG_LINE = 80
RIGHTS = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved)", re.IGNORECASE)

TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({UNREAD.replace(" ", "|")})\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)>?""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Mark:
    """An element whose class, id or role names say that it isn't part of the article."""

    layout: bool  # the names may only describe the page's layout
    article: bool  # an article or main element, or one that holds the page's title
    chars: int = 0


@dataclass
class Line:
    """Text of one block element: whether an article element holds it, and what it counts for."""

    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    prose: bool = False  # a heading or paragraph, whose links are text too
    title: bool = False
    running: bool = False  # in an element for running text
    in_article: bool = False
    aside: bool = False
    marks: list[Mark] = field(default_factory=list)
    text: str = ""
    weight: int = 0


def aside_words(attributes: str) -> set[str]:
    """Words in class, id or role names that say that an element isn't part of the article."""
    found: set[str] = set()
    for names in NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            words = [w.lower() for w in WORD.findall(name)]
            if words and words[0] not in OTHER_NAMES:
                found |= ASIDE_WORDS.intersection(words)
    return found


def settle_marks(lines: list[Line]) -> None:
    """Set lines aside by the names of their elements, unless such an element holds most of the page's text.

    Reader comments can be longer than the article, and a page can have nothing but a notice.  So
    elements with such names don't count, and stay aside, unless they are or hold the article.
    """
    for line in lines:
        for mark in line.marks:
            mark.article |= line.title
    total = 0
    for line in lines:
        if not line.aside and all(mark.layout or mark.article for mark in line.marks):
            total += len(line.text)
            for mark in line.marks:
                mark.chars += len(line.text)
    for line in lines:
        line.aside = line.aside or any(2 * mark.chars <= total for mark in line.marks)


def page_lines(page: str) -> list[Line]:
    """The lines of a page in order, empty ones left out."""
    lines, line = [], Line()
    open_elements: list[tuple[str, bool, bool, Mark | None]] = []  # name, aside, article, mark
    in_link, at = False, 0

    def start_line(prose: bool = False, title: bool = False) -> None:
        nonlocal line
        if line.parts:
            lines.append(line)
        line = Line(
            prose=prose, title=title, aside=any(e[1] for e in open_elements),
            in_article=any(e[2] for e in open_elements), marks=[e[3] for e in open_elements if e[3]],
            running=any(e[0] in TEXT_ELEMENTS for e in open_elements),
        )

    def add(text: str) -> None:
        if text:
            line.parts.append(text)
            line.link_chars += len(text) * in_link

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        closing, name, attributes = token[2], (token[3] or "").lower(), token[4]
        if not name:
            continue
        if name == "br":
            add(" ")
        elif name == "a":
            in_link = not closing
        block = name in BLOCKS
        if closing:
            depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            if depth is not None and (name not in ("p", "li") or len(open_elements) - depth <= 2):
                del open_elements[depth:]
                block = True
        else:
            if block and open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
            if name == "li" and open_elements and open_elements[-1][0] == "li":
                open_elements.pop()
            within = any(e[2] for e in open_elements)
            aside = name in ASIDE_ELEMENTS or name == "header" and not within
            words = aside_words(attributes) if attributes and name != "body" else None
            mark = Mark(words <= LAYOUT_WORDS, name in ("article", "main")) if words else None
            if (block and name != "hr" or aside or mark) and not attributes.endswith("/"):
                open_elements.append((name, aside, name in ("article", "main"), mark))
                block = True
        if block:
            start_line(name in PROSE and not closing, name == "h1" and not closing)
    add(page[at:])
    start_line()
    for line in lines:
        line.text = " ".join(html.unescape("".join(line.parts)).split())
    lines = [line for line in lines if line.text]
    settle_marks(lines)
    return lines


def goes_on(line: Line) -> bool:
    """Whether an article reaches to this line: short lines outside of text elements, headings and notes on rights may follow it."""
    if line.in_article:
        return True
    return not RIGHTS.match(line.text) and (line.running or len(line.text) >= LONG_LINE or line.text[-1] in ".!?…:;\"'”»。")


def between_surge_and_dive(weights: list[int], window: int, surge: int) -> tuple[int, int]:
    """The range of lines from the surge to the last dive.

    The surge begins the first run of window sums above zero that reaches ``surge`` (or the page's
    peak).  Later runs may be lower: a short last part still belongs to the article.
    """
    sums = [sum(weights[i : i + window]) for i in range(len(weights))]
    least = min(surge, max(sums, default=0))
    if not least:
        return 0, 0
    start = next(i for i, total in enumerate(sums) if total >= least)
    while start and sums[start - 1]:
        start -= 1
    weighty = [i for i, weight in enumerate(weights) if weight and i >= start]
    return weighty[0], weighty[-1] + 1


def main_text(page: str | None, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> str:
    """The article of an HTML page: its blocks, each on one line, with an empty line between."""
    lines = [line for line in page_lines(page or "") if not line.aside]
    if any(line.in_article for line in lines):
        lines, surge = [line for line in lines if line.in_article], 1
    for line in lines:
        line.weight = len(line.text) if line.prose or line.in_article else max(0, len(line.text) - line.link_chars)
    start, end = between_surge_and_dive([line.weight for line in lines], window, surge)
    end = next((i + 1 for i in range(end - 1, start - 1, -1) if goes_on(lines[i])), end)
    return "\n\n".join(line.text for line in lines[start:end])


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its length in characters.

    A page without an article, an empty page and a null page have an empty text.  Broken
    markup is read as browsers do: open elements end with the element around them.  Rows are
    kept as they are, repeated ones too; columns of the two names are replaced.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    texts = pages.withColumn("text", extract(F.col(html_column).cast("string")))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
