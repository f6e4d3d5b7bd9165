"""Parse HTML, including malformed markup, into text runs and a tree of hashed elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

import xxhash

BREAK = "\0"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML block-level elements, and void elements, which never have content.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
    **dict.fromkeys(HEADINGS, (HEADINGS, ())),
}
# Limit the ancestor search for an end tag so that parsing stays linear on adversarial nesting.
_MAX_SEARCH_DEPTH = 512

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>/]).*?(?:</\1[^>]*>|\Z)
        | (/?)([a-z][^\s/>]*) ((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
        | [!?/][^>]*(?:>|\Z) )""",
    re.S | re.I | re.X,
)
# References this long are not valid characters and can exceed Python's integer parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,}")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the text runs in [`start`, `end`); `digest` is its subtree hash."""

    tag: str
    attributes: str
    parent: Element | None
    start: int
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCK_TAGS

    def holds(self, other: Element) -> bool:
        return self.start <= other.start and other.end <= self.end


class Tree:
    """Decoded text `runs`, with a BREAK at each block boundary, and `elements` in document order.

    Scripts, styles and comments are skipped. Subtree hashes cover tags and text but exclude
    attributes, which often vary between pages in otherwise identical parts of a site.
    """

    def __init__(self, html: str) -> None:
        self.runs: list[str] = []
        self.root = self._current = Element("", "", None, 0)
        self.elements = [self.root]
        self._open: Counter[str] = Counter()
        html = html.replace(BREAK, "").removeprefix("\N{BYTE ORDER MARK}")
        cursor = 0
        after_line_break = False
        for markup in _MARKUP.finditer(html):
            if text := html[cursor : markup.start()]:
                self._add_text(text)
                after_line_break &= text.isspace()
            cursor = markup.end()
            _, closing, tag, attributes = markup.groups()
            if not tag:
                continue
            if (tag := tag.lower()) == "br":
                self.runs.append(BREAK if after_line_break else " ")
                after_line_break = True
            elif closing:
                self._end({tag}, () if tag in _BLOCK_TAGS else _BLOCK_TAGS)
            else:
                self._start(tag, attributes)
        self._add_text(html[cursor:])
        while self._current is not None:
            self._close_current()

    def _add_text(self, raw: str) -> None:
        text = unescape(_OVERLONG_CHAR_REFERENCE.sub("&#0", raw)) if "&" in raw else raw
        self.runs.append(text)
        self._current.content.append(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._end({"p"}, ())
            self.runs.append(BREAK)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/") or tag == "a"
        ):
            self._current = Element(tag, attributes, self._current, len(self.runs))
            self.elements.append(self._current)
            self._open[tag] += 1

    def _end(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if not any(map(self._open.get, tags)):
            return
        element = self._current
        for _ in range(_MAX_SEARCH_DEPTH):
            if element.tag in tags or element.tag in boundary_tags:
                break
            element = element.parent
        while element.tag in tags and self._current is not element.parent:
            self._close_current()

    def _close_current(self) -> None:
        element, self._current = self._current, self._current.parent
        self._open[element.tag] -= 1
        if element.is_block:
            self.runs.append(BREAK)
        element.end = len(self.runs)
        content = BREAK.join([element.tag, *filter(None, element.content)])
        element.digest = xxhash.xxh3_64_intdigest(content.encode()) >> 4
        element.content.clear()
        if self._current is not None:
            self._current.content.append(str(element.digest))
