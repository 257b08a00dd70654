"""Main text of web pages by two passes over their blocks.

The first pass decides blocks by their share of link text, their length, their share of
stop words and the region they stand in. The second pass decides the blocks that remain
open by the decided blocks around them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from synopflow.llm.html_tags import tags_of

# Frequent function words of the languages the pages are written in.
STOP_WORDS = frozenset(
    "the and of to in a is it that for on with as was be by this are from at or an not which have he she they "  # English
    "der die das und ist nicht mit den dem ein eine zu von im auf für als auch sich es "  # German
    "le la les des un une et est que qui dans pour pas sur au aux du en par avec "  # French
    "el los las del y se no una por con para su al lo como más".split())  # Spanish
# Elements that are never part of the main text, and words that mark others as such in class, id or role.
OTHER_ELEMENTS = frozenset("nav footer aside menu dialog".split())
OTHER_MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer header masthead menu nav navbar navigation newsletter notice popup promo promotion related reply "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MAIN_ELEMENTS = frozenset("article main".split())
CONTAINERS = frozenset("div section header form fieldset figure ul ol dl table".split()) | OTHER_ELEMENTS | MAIN_ELEMENTS
BLOCK_ELEMENTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre address hr body html details summary figcaption center".split()) | CONTAINERS
# Inside an article these name parts of the article itself.
ARTICLE_PARTS = frozenset("header banner notice search".split())
# Layout words also name what an element stands beside, as in "has-sidebar". Comments can be
# longer than the text they are about, so their length doesn't speak for them.
LAYOUT_MARKS = frozenset("banner footer header masthead menu nav navbar navigation search share sidebar social toolbar".split())
COMMENT_MARKS = frozenset("comment comments disqus reply replies".split())
# Last words of a name that leave its meaning to the word before them, as in "comment-list".
CONTAINER_WORDS = frozenset("area bar block box container content group inner item items links list outer panel section wrap wrapper".split())
# A name that begins with one of these says what the page has, not what the element is.
ABSENCES = frozenset("has no not with without".split())
# Marks that are also found at the end or the start of a longer word, as in "leftnav" or "commentlist".
JOINED_MARKS = ("nav", "menu", "footer", "header", "sidebar", "breadcrumbs", "comment", "comments")

MAX_LINK_DENSITY = 0.5
SHORT_CHARS, LONG_CHARS = 70, 200
LOW_STOP_DENSITY, HIGH_STOP_DENSITY = 0.1, 0.2

# Of a page's words fewer than this are stop words: its language isn't among those known here.
KNOWN_STOP_DENSITY = 0.03

_MARKS = re.compile(r"(?:^|[\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD_PARTS = re.compile("[A-Z]*[a-z]+|[A-Z]+")
# Characters of scripts that write a word in one or two of them.
_WIDE = re.compile("[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff\uff00-\uffef]")
_CONCEALED = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)


@dataclass
class Block:
    text: str
    link_chars: int
    region: str  # "main", "other" or ""
    heading: bool


@dataclass
class Area:
    """An element that can change the region, with the lengths of its text without links."""

    element: str
    marks: set[str]
    concealed: bool
    outer: int
    chars: int = 0
    main_chars: int = 0


def marks_of(name: str) -> set[str]:
    """The word that says in a class, id or role what kind of element it marks, if it is one of ``OTHER_MARKS``.

    That is the last word of a compound: "siteFooter" and "leftnav" mark a footer and a
    menu, "comment-list" comments, but "comments-open" and "has-sidebar" nothing.
    """
    words = [word.lower() for word in _WORD_PARTS.findall(name)]
    if not words or words[0] in ABSENCES:
        return set()
    while len(words) > 1 and words[-1] in CONTAINER_WORDS:
        words.pop()
    last = words[-1]
    if last in OTHER_MARKS:
        return {last}
    for mark in JOINED_MARKS:
        if last.endswith(mark) or last.startswith(mark) and last[len(mark):] in CONTAINER_WORDS:
            return {mark}
    return set()


def _area(element: str, attributes: str, outer: int) -> Area | None:
    """The area that an element opens inside the area numbered ``outer``, if any."""
    if element in ("html", "body"):
        return None
    marks, concealed = set(), False
    if attributes:
        for found in _MARKS.findall(attributes):
            marks.update(*map(marks_of, "".join(found).split()))
        concealed = bool(_CONCEALED.search(attributes))
    if marks or concealed or element in OTHER_ELEMENTS or element in MAIN_ELEMENTS or element in ("header", "form"):
        return Area(element, marks, concealed, outer)
    return None


def _unmark_longest(areas: list[Area], in_main: list[bool]) -> None:
    """Take the marks off the longest article of a page where every article has some."""
    outermost = [a for a in areas[1:] if a.element in MAIN_ELEMENTS and not a.concealed and not in_main[a.outer]]
    if outermost and all(a.marks for a in outermost):
        max(outermost, key=lambda a: a.chars).marks = set()


def _regions(areas: list[Area]) -> list[str]:
    """The region of every area; the first area is the page, and outer areas precede inner ones.

    Marks and forms don't count on an element that holds most of the page's main
    elements, or of its text where it has none: such an element wraps the page. Layout
    words don't count on one that holds most of the page's text either. An
    article in another marked element is main text if it is long, and else open; inside
    an article it is a comment or a teaser.
    """
    has_main = any(a.element in MAIN_ELEMENTS for a in areas)
    in_main, in_article = [False], [False]
    for area in areas[1:]:
        in_main.append(in_main[area.outer] or area.element in MAIN_ELEMENTS)
        in_article.append(in_article[area.outer] or area.element == "article")
    for area, inside in zip(areas, in_main):
        area.main_chars = area.chars if inside or not has_main else 0
    for area in reversed(areas[1:]):
        areas[area.outer].chars += area.chars
        areas[area.outer].main_chars += area.main_chars
    _unmark_longest(areas, in_main)
    regions = [""]
    for area in areas[1:]:
        outer, element = regions[area.outer], area.element
        marks = area.marks - ARTICLE_PARTS if outer == "main" or element in MAIN_ELEMENTS else area.marks
        wraps = 2 * area.main_chars > areas[0].main_chars and not marks & COMMENT_MARKS
        wraps |= marks <= LAYOUT_MARKS and area.chars >= LONG_CHARS and 2 * area.chars > areas[0].chars
        if outer == "other" or area.concealed or element in OTHER_ELEMENTS or element == "header" and outer != "main":
            regions.append("other")
        elif (marks or element == "form") and not wraps:
            regions.append("marked")
        elif element not in MAIN_ELEMENTS or outer == "marked" and in_article[area.outer]:
            regions.append(outer)
        else:
            regions.append("main" if outer != "marked" or area.chars >= LONG_CHARS else "")
    return ["other" if region == "marked" else region for region in regions]


def blocks_of(html: str) -> list[Block]:
    """The page's pieces of text between block elements, with white space made single spaces."""
    blocks: list[Block] = []
    areas, places = [Area("", set(), False, 0)], []
    open_elements: list[tuple[str, int]] = []
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    place, heading, links, link_chars, at = 0, False, 0, 0, 0

    def end_block() -> None:
        nonlocal link_chars
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, link_chars, "", heading))
                places.append(place)
                areas[place].chars += max(0, len(text) - link_chars)
            parts.clear()
        link_chars = 0

    for start, end, closes, element, attributes in tags_of(html):
        if start > at:
            parts.append(html[at:start])
            link_chars += len(parts[-1]) * bool(links)
        at = end
        if element == "a":
            links = 0 if closes else 1
        elif element in ("br", "td", "th", "img"):
            parts.append(" ")
        elif element in BLOCK_ELEMENTS:
            end_block()
            links = 0
            if not closes and element in ("p", "li") and open_elements and open_elements[-1][0] == element:
                place = open_elements.pop()[1]  # its end tag was left out
                open_names[element] -= 1
            heading = not closes and element[0] == "h" and element[1:].isdigit()
            area = None if closes else _area(element, attributes, place)
            if not closes and (area or element in CONTAINERS):
                open_elements.append((element, place))
                open_names[element] += 1
                if area:
                    place = len(areas)
                    areas.append(area)
            if closes and open_names[element]:
                while True:
                    name, place = open_elements.pop()
                    open_names[name] -= 1
                    if name == element:
                        break
    parts.append(html[at:])
    end_block()
    regions = _regions(areas)
    for block, place in zip(blocks, places):
        block.region = regions[place]
    return blocks


def _stop_words(text: str) -> tuple[int, int]:
    """How many stop words and words a text has."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def _size(text: str) -> int:
    """Length of a text in letters as the languages with an alphabet would need them."""
    return len(text) + (0 if text.isascii() else len(_WIDE.findall(text)))


def is_main(block: Block, language_known: bool = True) -> bool | None:
    """First pass: whether a block is main text, or None where it can't be told yet.

    On a page whose language has no stop words here, length and links decide alone.
    """
    if block.region == "other":
        return False
    if block.link_chars > MAX_LINK_DENSITY * len(block.text):
        # An article's own title is often a link to it.
        return None if block.heading and block.region == "main" else False
    size = _size(block.text)
    if size < SHORT_CHARS or block.heading:
        return None
    if not language_known:
        return True if size >= LONG_CHARS else None
    stop_words, words = _stop_words(block.text)
    if stop_words >= HIGH_STOP_DENSITY * words:
        return True
    # Tables, code and languages without stop words here are long and still part of an article.
    return None if stop_words >= LOW_STOP_DENSITY * words or size < LONG_CHARS or block.region == "main" else False


def _labels(blocks: list[Block]) -> list[bool | None]:
    """First pass over a page. Beside an article with most of the page's text, no other block is main text."""
    counts = [_stop_words(b.text) for b in blocks if b.region != "other"]
    known = sum(c[0] for c in counts) >= KNOWN_STOP_DENSITY * sum(c[1] for c in counts)
    labels = [is_main(b, known) for b in blocks]
    inside, outside = (sum(len(b.text) for b, label in zip(blocks, labels) if label and (b.region == "main") == main) for main in (True, False))
    if inside >= outside > 0:
        labels = [label and b.region == "main" if label else label for b, label in zip(blocks, labels)]
    return labels


def _nearest(labels: list[bool | None]) -> tuple[list[int], list[int]]:
    """For every block the decided block before it and the one after it, -1 for none."""
    before, after = [], []
    for order, found in ((range(len(labels)), before), (reversed(range(len(labels))), after)):
        last = -1
        for k in order:
            found.append(last)
            last = k if labels[k] is not None else last
    return before, after[::-1]


def main_text(html: str | None) -> str:
    """The main text of one page, a line for each block; empty for null.

    An open block in an article stays unless it stands between two rejected blocks of
    the article. Elsewhere it takes the label of the nearest decided block, of two as near
    the one after it for headings and else the one before; there an article's text speaks
    only for a heading right before it. A page without any decided block is taken whole, or
    its articles where it has some.
    """
    blocks = blocks_of(html or "")
    labels = _labels(blocks)
    page_has_main = any(b.region == "main" for b in blocks)
    before, after = _nearest(labels)
    inside = [k for k, b in enumerate(blocks) if b.region == "main"]
    around = dict(zip(inside, zip(*_nearest([labels[k] for k in inside]))))
    kept = []
    for k, block in enumerate(blocks):
        label = labels[k]
        if label is None and block.region == "main":
            label = any(j < 0 or labels[inside[j]] for j in around[k])
        elif label is None:
            previous, following = before[k], after[k]
            if previous < 0 or following < 0:
                nearest = max(previous, following)
            else:
                nearer = (k - previous) - (following - k)
                nearest = following if nearer > 0 or nearer == 0 and block.heading else previous
            if nearest < 0:
                label = not page_has_main
            else:
                label = labels[nearest] and (blocks[nearest].region != "main" or block.heading and nearest == k + 1)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def main_text_column(html: Column | str) -> Column:
    """Column with the main text of a column of pages; null and empty pages give empty text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extracted(F.col(html) if isinstance(html, str) else html)
