"""Parse a web page into a flat sequence of text blocks with shallow features (Kohlschütter et al., 2010)."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose",
    "in_furniture",
    "in_article",
    "next_in_article",
    "page_marks_article",
)

# Tags grouped by their role in text extraction, following the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote p pre".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | PROSE_TAGS
    | frozenset(
        "address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr html legend li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Tags and role, class or id keywords that commonly identify boilerplate and article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
# These identify the main content area, which may contain more than the article.
MAIN_WORDS = frozenset("content main".split())
# Modifier classes like "has-sidebar" or "tag-social" do not identify the element's own role.
QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    # The nearest block-level ancestor.
    container: _Element | None = None
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    article: bool = False
    main: bool = False

    @property
    def block(self) -> _Element:
        return self if self.tag in BLOCK_TAGS else self.container


class _Block(NamedTuple):
    words: list[str]
    n_linked: int
    element: _Element


class _BlockParser(HTMLParser):
    """Lenient HTML parser that tolerates missing or unmatched end tags and truncated pages."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.current = _Element("html", None)
        self.elements = [self.current]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked_words = 0
        self.blocks: list[_Block] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
            while self.current.block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self.current.block.tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.pieces.append(data)
            self.linked_words += len(data.split()) if self.current.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base method raises on most such sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self.pieces).split():
            self.blocks.append(
                _Block(words, min(self.linked_words, len(words)), self.current.block)
            )
        self.pieces, self.linked_words = [], 0

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.current
        element = _Element(
            tag,
            parent,
            parent.block,
            parent.unseen or tag in NON_CONTENT_TAGS,
            parent.linked,
        )
        element.furniture, element.article, element.main = (
            tag in BOILERPLATE_TAGS,
            tag == "article",
            tag == "main",
        )
        if attributes and tag not in ("html", "body"):
            element.linked |= tag == "a" and "href" in attributes
            element.unseen |= "hidden" in attributes or bool(
                HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            if tag in BLOCK_TAGS:
                attribute_text = QUALIFIER_PATTERN.sub(
                    "",
                    " ".join(
                        attributes.get(name) or "" for name in ("role", "class", "id")
                    ),
                )
                words = {
                    word.lower() for word in NAME_WORD_PATTERN.findall(attribute_text)
                }
                element.furniture |= not words.isdisjoint(BOILERPLATE_WORDS)
                element.article |= not words.isdisjoint(ARTICLE_WORDS)
                element.main |= not words.isdisjoint(MAIN_WORDS)
        self.current = element
        self.elements.append(element)
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self.open_tags[tag] - 1
        while 0 <= target_depth < self.open_tags[tag]:
            if self.current.tag in BLOCK_TAGS:
                self.end_block()
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent


def _propagate_boilerplate_flag(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, exempting the first article/main headline and its ancestors."""
    content_elements = set()
    for element in elements:
        if element.tag in ("article", "main") or element.parent in content_elements:
            content_elements.add(element)
    ancestor = next(
        (
            element
            for element in elements
            if element.tag == "h1" and element in content_elements
        ),
        None,
    )
    while ancestor:
        ancestor.furniture, ancestor = False, ancestor.parent
    for element in elements[1:]:
        element.furniture |= element.parent.furniture


def _find_article_candidates(blocks: list[_Block]) -> set[_Element]:
    """Find direct containers of both a headline and prose, or else one whose prose has most of the non-link words."""
    prose_word_counts: Counter[_Element] = Counter()
    for words, n_linked, element in blocks:
        if element.tag in PROSE_TAGS and element.container.tag not in ("html", "body"):
            prose_word_counts[element.container] += len(words) - n_linked
    headline_containers = {
        block.element.container for block in blocks if block.element.tag == "h1"
    } & prose_word_counts.keys()
    n_unlinked = sum(len(block.words) - block.n_linked for block in blocks)
    return headline_containers or {
        container
        for container, count in prose_word_counts.items()
        if 4 * count > 3 * n_unlinked
    }


def _mark_article_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    """Flag article elements using article markup if it has the headline, else the main area, else a heuristic."""

    def mark_subtrees(roots: set[_Element]) -> None:
        for element in elements[1:]:
            element.article |= element.parent.article or element in roots

    blocks = [block for block in blocks if not block.element.furniture]
    mark_subtrees(set())
    if not any(block.element.article and block.element.tag == "h1" for block in blocks):
        mark_subtrees({element for element in elements if element.main})
    if not any(block.element.article for block in blocks):
        mark_subtrees(_find_article_candidates(blocks))


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return each block's visible text, with whitespace collapsed, and a ``FEATURES`` matrix with one row per block."""
    parser = _BlockParser()
    # Replace oversized numeric character references: Python refuses to parse integers with thousands of digits.
    parser.feed(
        re.sub(
            r"&#0*[1-9][0-9]{7,};?|&#0{99,}[0-9]*;?",
            "\ufffd",
            html.removeprefix("\ufeff"),
        )
    )
    parser.close()
    parser.end_block()
    _propagate_boilerplate_flag(parser.elements)
    _mark_article_elements(parser.elements, parser.blocks)

    text_stats = np.array(
        [
            (0, 0),
            *(
                (len(words), n_linked / len(words))
                for words, n_linked, _ in parser.blocks
            ),
            (0, 0),
        ]
    )
    elements = [block.element for block in parser.blocks]
    element_flags = np.reshape(
        [(e.tag in HEADING_TAGS, e.tag in PROSE_TAGS, e.furniture) for e in elements],
        (-1, 3),
    )
    in_article = np.array(
        [*(element.article and not element.furniture for element in elements), False]
    )
    article_flags = (
        in_article[:-1],
        in_article[1:],
        np.full(len(elements), in_article.any()),
    )
    features = np.column_stack(
        [
            text_stats[1:-1],
            text_stats[:-2],
            text_stats[2:],
            element_flags,
            *article_flags,
        ]
    )
    return [" ".join(block.words) for block in parser.blocks], features.astype(float)
