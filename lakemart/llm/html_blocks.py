"""Parse HTML pages into sequences of leaf text blocks and build a feature vector for each block."""

from __future__ import annotations

import functools
import operator
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemart.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words

# HTML tags grouped by the kind of content they indicate. These tags delimit blocks.
_TAGS_BY_KIND = {
    "article": "article",
    "main": "main",
    "section": "section",
    "division": "div center address details summary hgroup hr body",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quotation": "blockquote pre",
    "figure": "figure figcaption",
    "header": "header",
    "menu": "nav menu",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form fieldset legend",
    "notice": "dialog",
}

# Common tokens in class, id and role attributes, grouped by the kind of content they indicate.
NAMES_BY_KIND = {
    "content": "article content entry main post story text body prose",
    "header": "header masthead topbar logo brand",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar tags skip",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "sidebar side aside complementary rail widget related recommended popular trending share sharing social",
    "form": "form search login signup subscribe newsletter",
    "notice": "notice cookie cookies consent gdpr alert banner modal popup dialog disclaimer",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion",
    "comment": "comment comments reply replies responses discussion feedback",
}

_KIND_BITS = {
    kind: 1 << bit for bit, kind in enumerate({**_TAGS_BY_KIND, **NAMES_BY_KIND})
}
_KIND_BIT_BY_TAG = {
    tag: _KIND_BITS[kind]
    for kind, tags in _TAGS_BY_KIND.items()
    for tag in tags.split()
}
_KIND_BIT_BY_NAME = {
    name: _KIND_BITS[kind]
    for kind, names in NAMES_BY_KIND.items()
    for name in names.split()
}


def kind_mask(*kinds: str) -> int:
    """Return the bitmask for the given kinds."""
    return sum(_KIND_BITS[kind] for kind in kinds)


BOILERPLATE_MASK = kind_mask(
    "menu", "footer", "sidebar", "form", "notice", "advert", "comment"
)
_ROLE_MASK = BOILERPLATE_MASK | kind_mask("article", "main", "content", "header")
_TEXT_ONLY_MASK = kind_mask("paragraph", "headline", "heading")
_TEXT_FLOW_MASK = _TEXT_ONLY_MASK | kind_mask("list", "item", "quotation", "figure")

_IGNORED_TAGS = set(
    "title script style noscript template svg canvas iframe object select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_WORD_BUCKETS = 24
_NUM_LAYOUT_FEATURES = 22
VECTOR_SIZE = 3 * len(_KIND_BITS) + _WORD_BUCKETS + _NUM_LAYOUT_FEATURES


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with bitmasks of its ``own`` kinds, all kinds on its ``path`` and the ``nearest`` semantic role.

    ``container`` is the closest element that groups paragraphs, either this element or an ancestor.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    own: int = 0
    path: int = 0
    nearest: int = 0
    unseen: bool = False
    css_class: str | None = None
    container: Element | None = None

    def is_twin_of(self, other: Element) -> bool:
        """Return whether ``other`` is a sibling with the same tag and class, as sections of one article often are."""
        return (
            self.parent is other.parent
            and self.tag == other.tag
            and self.css_class == other.css_class
        )


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    linked_share: float


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with entities decoded and whitespace collapsed.

    Unclosed tags are tolerated. A single ``<br>`` counts as whitespace, and two in a row end a block.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but the standard library parser fails on unrecognized ones.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("")
        self._element.container = self._element
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = self._after_break = False
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _KIND_BIT_BY_TAG or tag == "br" and self._after_break:
            self.end_block()
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        own_kinds = _KIND_BIT_BY_TAG.get(tag, 0)
        is_hidden = tag in _IGNORED_TAGS
        if own_kinds and (
            self._element.own & _TEXT_ONLY_MASK
            or self._element.own & own_kinds & kind_mask("item", "cell")
        ):
            self._leave()
        for name, value in attrs if tag not in ("html", "body") else ():
            if name in ("class", "id", "role") and value:
                own_kinds |= sum(
                    {
                        _KIND_BIT_BY_NAME.get(word.lower(), 0)
                        for word in _NAME_TOKEN_PATTERN.findall(value)
                    }
                )
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
        if tag in _KIND_BIT_BY_TAG or is_hidden or self._open[tag]:
            self._enter(tag, own_kinds, is_hidden, dict(attrs).get("class"))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _KIND_BIT_BY_TAG:
            self.end_block()
        if self._open[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._element.unseen:
            self._parts.append(data)
            self._linked += len(data) * self._in_link
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if self._parts and not self._element.unseen:
            raw_text = "".join(self._parts)
            if text := " ".join(raw_text.split()):
                self.blocks.append(
                    Block(text, self._element, min(self._linked / len(text), 1.0))
                )
            self._parts, self._linked = [], 0

    def _enter(
        self, tag: str, own_kinds: int, is_hidden: bool, css_class: str | None
    ) -> None:
        parent = self._element
        nearest_role = own_kinds & _ROLE_MASK or parent.nearest
        is_hidden = is_hidden or parent.unseen
        self._element = Element(
            tag,
            parent,
            parent.depth + 1,
            own_kinds,
            parent.path | own_kinds,
            nearest_role,
            is_hidden,
            css_class,
        )
        self._element.container = (
            parent.container if own_kinds & _TEXT_FLOW_MASK else self._element
        )
        self._open[tag] += 1

    def _leave(self) -> str:
        tag, self._element = self._element.tag, self._element.parent
        self._open[tag] -= 1
        return tag


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block: tag path, hashed bag of words, and size and layout features."""
    blocks = [block for page in pages for block in page]
    masks = np.array(
        [(b.element.own, b.element.nearest, b.element.path) for b in blocks], np.int64
    ).reshape(-1, 3, 1)
    tag_paths = (masks >> np.arange(len(_KIND_BITS)) & 1).reshape(
        len(blocks), 3 * len(_KIND_BITS)
    )

    words = Words(
        pc.ascii_lower(pa.array([b.text for b in blocks], pa.large_string())),
        WHITE_SPACE_AND_PUNCTUATION,
    )
    flat_indices = words.rows * _WORD_BUCKETS + (
        words.hashes() % np.uint64(_WORD_BUCKETS)
    ).view(np.int64)
    hashed_words = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)

    layout = np.array(
        [row for page in pages for row in _layout_features(page)], np.float32
    ).reshape(-1, _NUM_LAYOUT_FEATURES)
    return np.hstack(
        [tag_paths, hashed_words / (words.counts[:, None] + 4), np.log1p(layout)],
        dtype=np.float32,
    )


def _page_boilerplate_mask(blocks: Sequence[Block]) -> int:
    """Return the page's boilerplate mask, excluding kinds that also wrap every headline, such as ``has-sidebar``."""
    headline_paths = [
        block.element.path
        for block in blocks
        if block.element.own & _KIND_BITS["headline"]
    ]
    return BOILERPLATE_MASK & ~functools.reduce(operator.and_, headline_paths or [0])


def find_main_container(
    blocks: Sequence[Block],
) -> tuple[Element | None, Counter[Element]]:
    """Return the container with the most non-link text, and all scores. Marked boilerplate is heavily down-weighted."""
    scores: Counter[Element] = Counter()
    boilerplate_mask = _page_boilerplate_mask(blocks)
    for block in blocks:
        element = block.element
        score = (
            len(block.text)
            * (1 - block.linked_share)
            * (0.002 if element.path & boilerplate_mask else 1)
        )
        scores[element.container] += score
        if element.container is element and element.parent:
            scores[element.parent.container] += 0.7 * score
    return max(scores, key=scores.get, default=None), scores


def _layout_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    main_container, scores = find_main_container(blocks)
    headline_mask = kind_mask("headline")
    boilerplate_mask = _page_boilerplate_mask(blocks)
    rows = []
    prev_ancestors = headline_parent = None
    for block in blocks:
        element, text = block.element, block.text
        ancestors = [element]
        while len(ancestors) < 6 and ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        if element.own & headline_mask:
            headline_parent = element.parent
        steps_down = next(
            (
                steps
                for steps, ancestor in enumerate(ancestors)
                if ancestor in (prev_ancestors or ancestors)
            ),
            len(ancestors),
        )
        steps_up = steps_down + (prev_ancestors or ancestors)[0].depth - element.depth
        rows.append(
            (
                len(text) / 40,
                len(text) < 25,
                2 * block.linked_share,
                block.linked_share > 0,
                text[-1] in ".!?。",
                "©" in text,
                element.path & boilerplate_mask > 0,
                element.path & BOILERPLATE_MASK & ~main_container.path > 0,
                2 * scores[element.container] / (scores[main_container] + 1),
                scores[element.container] / 400,
                element.container is main_container,
                element.parent is main_container,
                main_container in ancestors,
                any(map(main_container.is_twin_of, ancestors)),
                element.is_twin_of((prev_ancestors or ancestors)[0]),
                element.container.css_class is None,
                main_container.tag == "td",
                main_container.parent in ancestors[:3],
                element.parent is headline_parent,
                headline_parent in ancestors,
                steps_down,
                min(max(steps_up, 0), 6),
            )
        )
        prev_ancestors = ancestors
    return rows
