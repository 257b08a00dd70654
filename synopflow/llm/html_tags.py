"""Tags of a web page, found in one pass whose time grows with the page's length only."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Elements whose content is not text.
HIDDEN = frozenset("script style noscript template svg iframe textarea select button head object canvas math".split())

# Quotes hide a ">" only around a value. Possessive quantifiers never try a shorter match.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_BEGIN = re.compile("</?[a-zA-Z]")
_ENDS = {element: re.compile(rf"</{element}(?=[\s/>])", re.IGNORECASE) for element in HIDDEN}


class Tag(NamedTuple):
    """A piece of markup: where it stands and, unless it is to be skipped, its element and attributes."""

    start: int
    end: int
    closes: bool = False
    element: str = ""
    attributes: str = ""


def tags_of(html: str) -> Iterator[Tag]:
    """All markup in page order. Comments, declarations and hidden elements come whole, without an element.

    A "<" that begins no tag is text. If a quote is never closed, tags from there on end at the next ">".
    """
    at, pattern = 0, _TAG
    while (start := html.find("<", at)) >= 0:
        if html.startswith("<!--", start):
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(html)
            yield Tag(start, at)
        elif _BEGIN.match(html, start):
            tag = pattern.match(html, start)
            if not tag:
                pattern = _PLAIN_TAG
                tag = pattern.match(html, start)
            if not tag:  # no tag ends any more
                return
            at, element = tag.end(), tag[2].lower()
            if element in HIDDEN and not tag[1] and not tag[3].endswith("/"):
                end = _ENDS[element].search(html, at)
                at = html.find(">", end.end()) + 1 if end else 0
                at = at or len(html)
                yield Tag(start, at)
            else:
                yield Tag(start, at, bool(tag[1]), element, tag[3])
        elif html.startswith(("<!", "<?", "</"), start):
            at = html.find(">", start) + 1
            if not at:
                return
            yield Tag(start, at)
        else:
            at = start + 1
