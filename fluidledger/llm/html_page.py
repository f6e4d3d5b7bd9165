"""Single-page content extraction: locate the main article and remove site boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from itertools import accumulate, compress

import xxhash

from fluidledger.llm.html_tree import BREAK, HEADINGS, Element, Tree

_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select template svg object video audio canvas".split()
)
_LEAF_TAGS = HEADINGS | {
    "p",
    "li",
    "dd",
    "dt",
    "pre",
    "td",
    "th",
    "tr",
    "blockquote",
    "figcaption",
}
_LAYOUT_TAGS = frozenset(
    "div section center nav aside header footer form article main".split()
)
_CONTAINER_TAGS = _LAYOUT_TAGS | {"body", "td"}
_STRIP_DIGITS = str.maketrans("", "", "0123456789")
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?:\s*=|/?$|\s+\w+=)|aria-hidden\W+true|display:\s*none|visibility:\s*hidden
    |\srole\W+(?:navigation|banner|contentinfo|complementary|search|(?:alert)?dialog|menu)""",
    re.I | re.X,
)
_ARTICLE_ATTRIBUTE = re.compile(
    r"\srole\W+(?:main|article)|itemprop\W+articleBody", re.I
)
_CLASS_OR_ID_ATTRIBUTE = re.compile(
    r"""\s(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I
)
# Names such as `has-sidebar` or `tag-social` describe the page, not the element they are set on.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class and id tokens commonly used for boilerplate and user comments.
_COMMENT_NAMES = frozenset(
    "comment comments commentlist disqus replies reply respond".split()
)
_HEADER_NAMES = frozenset({"header", "masthead"})
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie
    cookies footer gdpr menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_APPENDIX_HEADING = re.compile(
    r"\W*(?:\d+ )?(?:(?:reader )?comments?|responses|replies|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|kommentare|commentaires|comentarios)[\W\d]*",
    re.I,
)

_LINK_LIST_SHARE = 0.8
_ARTICLE_SHARE = 0.25
_PEER_SHARE = 0.2

# A block's role in the page, encoded in the low bits of its subtree hash.
ROLES = 4
BOX, TEXT, ARTICLE = range(3)


class Page:
    """A parsed page that exposes subtree hashes for counting and removes recurring subtrees."""

    def __init__(self, html: str) -> None:
        self._tree = tree = Tree(html)
        self._lengths = [0 if run == BREAK else len(run.strip()) for run in tree.runs]
        self._alive = bytearray(b"\1" * len(tree.runs))
        self._unlinked = self._alive.copy()
        self._articles = [element for element in tree.elements if _is_article(element)]
        self._in_article = set(self._articles)
        for element in tree.elements:
            if element.parent in self._in_article:
                self._in_article.add(element)
        for link in self._outermost(filter(_is_link, tree.elements)):
            _clear_range(self._unlinked, link.start, link.end)
        self._text = self._running_lengths(self._alive)
        self._cut(self._furniture())

    def subtrees(self) -> list[int]:
        """Return the distinct hashes of blocks with text. A hash modulo ROLES is the block's role.

        ARTICLE blocks are inside the page's article markup. BOX blocks are containers outside the
        main text with no similar sibling, such as menus and ads. All other blocks are TEXT.
        """
        return list({key for key, _ in self._keyed_blocks()})

    def version(self) -> int:
        """Return a content hash of the article that ignores the surrounding boilerplate."""
        text = "".join(
            map(self._text_of, self._outermost(self._articles) or [self._tree.root])
        )
        return xxhash.xxh3_64_intdigest(text.encode()) >> 1

    def main_text(self, template_hashes: Container[int]) -> tuple[str, int]:
        """Return the article text without the site template, and the number of subtrees removed."""
        template_blocks = self._outermost(
            block for key, block in self._keyed_blocks() if key in template_hashes
        )
        self._cut(template_blocks)
        self._cut(self._link_lists())
        blocks = (
            " ".join(block.split())
            for block in self._text_of(self._body()).split(BREAK)
        )
        return "\n\n".join(filter(None, blocks)), len(template_blocks)

    def _keyed_blocks(self) -> Iterator[tuple[int, Element]]:
        blocks = [
            node
            for node in self._tree.elements
            if node.is_block and _range_sum(self._text, node)
        ]
        body = self._body()
        sibling_counts = Counter(map(_sibling_group_key, blocks))
        for block in blocks:
            is_most_of_body = 2 * _range_sum(self._text, block) > _range_sum(
                self._text, body
            )
            is_main_content = block.holds(body) or is_most_of_body and body.holds(block)
            is_box = (
                block.tag in _LAYOUT_TAGS
                and sibling_counts[_sibling_group_key(block)] == 1
                and not is_main_content
            )
            role = ARTICLE if block in self._in_article else BOX if is_box else TEXT
            yield block.digest * ROLES + role, block

    def _furniture(self) -> Iterator[Element]:
        """Yield elements whose tag, role, class or id identifies them as boilerplate."""
        titles = [element for element in self._tree.elements if element.tag == "h1"]
        title_ancestors = _ancestors(titles)
        article_ancestors = _ancestors(self._articles)
        post_elements: set[Element] = set()
        for element in self._tree.elements:
            names = _class_and_id_tokens(element)
            if element.tag == "article" or element.parent in post_elements:
                post_elements.add(element)
            if element.tag in _BOILERPLATE_TAGS or _HIDDEN_ATTRIBUTE.search(
                element.attributes
            ):
                yield element
            elif element.tag == "article" and element.parent in post_elements:
                # Per the HTML standard, a nested article is a comment on the outer one.
                if element not in title_ancestors:
                    yield element
            elif element.tag == "form" or names & _BOILERPLATE_NAMES:
                wraps_content = (
                    element in title_ancestors or element in article_ancestors
                )
                is_layout = (
                    wraps_content
                    and 2 * _range_sum(self._text, element) > self._text[-1]
                )
                if (
                    not is_layout
                    or names & _COMMENT_NAMES
                    and element not in title_ancestors
                ):
                    yield element
            elif element.tag == "header" or names & _HEADER_NAMES:
                is_article_header = element in self._in_article or names & {
                    "article",
                    "entry",
                    "post",
                }
                if not (
                    is_article_header
                    and element in title_ancestors
                    or element in article_ancestors
                ):
                    yield element
            elif element.tag in HEADINGS - {"h1"}:
                if _APPENDIX_HEADING.fullmatch(self._text_of(element)):
                    yield Element(
                        "", "", element.parent, element.start, element.parent.end
                    )

    def _link_lists(self) -> Iterator[Element]:
        """Yield blocks with high link density, except individual paragraphs, headings and cells."""
        text_sums = self._running_lengths(self._alive)
        prose_sums = self._running_lengths(self._alive, self._unlinked)
        for element in self._tree.elements:
            if element.is_block and element.tag not in _LEAF_TAGS:
                prose_length = _range_sum(prose_sums, element)
                text_length = _range_sum(text_sums, element)
                if (
                    prose_length < (1 - _LINK_LIST_SHARE) * text_length
                    and 2 * prose_length <= prose_sums[-1]
                ):
                    yield element

    def _body(self) -> Element:
        """Find the main content element by article markup, title position or text density."""
        prose_sums = self._running_lengths(self._alive, self._unlinked)
        candidates = [
            element
            for element in self._tree.elements
            if _range_sum(prose_sums, element)
        ]
        title_ancestors = _ancestors(
            element for element in candidates if element.tag == "h1"
        )
        titled_articles = [
            article for article in self._articles if article in title_ancestors
        ]
        large_articles = [
            node
            for node in self._articles
            if _range_sum(prose_sums, node) > _ARTICLE_SHARE * prose_sums[-1]
        ]
        region = _lowest_common_ancestor(
            titled_articles or large_articles or [self._tree.root]
        )
        if region.tag == "article" or not candidates:
            return region
        candidates = [
            element
            for element in candidates[candidates.index(region) :]
            if region.holds(element)
        ]
        densest = self._densest(candidates, prose_sums)
        for title in [element for element in candidates if element.tag == "h1"][-1:]:
            min_length = _range_sum(prose_sums, title) + _ARTICLE_SHARE * _range_sum(
                prose_sums, densest
            )
            title_container = title
            while (
                title_container is not region
                and _range_sum(prose_sums, title_container) < min_length
            ):
                title_container = title_container.parent
            if title_container.tag not in ("", "html", "body"):
                return densest if densest.holds(title_container) else title_container
        return densest

    def _densest(self, subtree: list[Element], prose_sums: list[int]) -> Element:
        """Find the container with the most direct paragraph text, expanded to similar siblings."""
        root = subtree[0]
        break_sums = [0, *accumulate(run == BREAK for run in self._tree.runs)]
        container_of = {root: root}
        direct_lengths = Counter({root: _range_sum(prose_sums, root)})
        for element in subtree[1:]:
            container_of[element] = container_of[element.parent]
            if element.tag in _CONTAINER_TAGS and _range_sum(break_sums, element) > 1:
                direct_lengths[container_of[element]] -= _range_sum(prose_sums, element)
                container_of[element], direct_lengths[element] = element, _range_sum(
                    prose_sums, element
                )
        [(best, max_length)] = direct_lengths.most_common(1)
        # Sibling divs without attributes all match, so they need substantial text to count as peers.
        named_containers = {
            node for node in direct_lengths if node.attributes or node.tag == "section"
        }
        peers = (
            node
            for node in direct_lengths
            if direct_lengths[node]
            > (0 if node in named_containers else _PEER_SHARE * max_length)
        )
        sibling_counts = Counter(map(_sibling_group_key, peers))
        paragraph_containers = {
            container_of[element] for element in subtree if element.tag == "p"
        }
        while best is not root and (
            sibling_counts[_sibling_group_key(best)] > 1
            or container_of[best.parent] in paragraph_containers
        ):
            best = container_of[best.parent]
        return best

    def _cut(self, elements: Iterable[Element]) -> None:
        for element in self._outermost(elements):
            _clear_range(self._alive, element.start, element.end)

    def _text_of(self, element: Element) -> str:
        span = slice(element.start, element.end)
        return "".join(compress(self._tree.runs[span], self._alive[span]))

    def _running_lengths(self, *masks: bytearray) -> list[int]:
        combined_mask = map(all, zip(*masks))
        return [
            0,
            *accumulate(
                length * included
                for length, included in zip(self._lengths, combined_mask)
            ),
        ]

    @staticmethod
    def _outermost(ordered_elements: Iterable[Element]) -> list[Element]:
        outermost: list[Element] = []
        for element in ordered_elements:
            if not outermost or not outermost[-1].holds(element):
                outermost.append(element)
        return outermost


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(
        _ARTICLE_ATTRIBUTE.search(element.attributes)
    )


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes.lower()


def _sibling_group_key(element: Element) -> tuple[Element | None, str, str]:
    """Return a key that groups similar siblings, such as an article's paragraphs or sections."""
    attributes = (
        "" if element.tag == "section" else element.attributes.translate(_STRIP_DIGITS)
    )
    return element.parent, element.tag, attributes


def _class_and_id_tokens(element: Element) -> set[str]:
    """Return the lowercase tokens in an element's class and id attributes."""
    if not element.attributes or element.tag in HEADINGS | {"html", "body", "main"}:
        return set()
    names = " ".join(map("".join, _CLASS_OR_ID_ATTRIBUTE.findall(element.attributes)))
    return {
        part.lower() for part in _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", names))
    }


def _ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors: set[Element] = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _lowest_common_ancestor(elements: list[Element]) -> Element:
    """Return the lowest common ancestor of `elements`, ignoring any that contain another."""
    all_ancestors = _ancestors(elements)
    ancestor, *others = (
        element for element in elements if element not in all_ancestors
    )
    while others and not ancestor.holds(others[-1]):
        ancestor = ancestor.parent
    return ancestor


def _range_sum(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.start]


def _clear_range(mask: bytearray, start: int, end: int) -> None:
    mask[start:end] = bytes(end - start)
