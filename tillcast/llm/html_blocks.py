"""Parse an HTML page into leaf text blocks and convert each block to a feature vector.

A block is the text between two block-level tags. Its vector contains the hashed tags and class tokens
on its DOM path, its hashed words, and a few layout features. Parsing takes a single linear-time pass
and handles unclosed or unmatched tags as browsers do.
"""

import math
import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np

PATH_BUCKETS, WORD_BUCKETS = 48, 32

# HTML tags grouped by parsing behavior.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "iframe noscript script style svg template textarea title".split()
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY_SIBLING |= {"tr": {"td", "th", "tr"}, "option": {"option"}, "body": {"head"}}
_CONTAINERS = {"article", "body", "center", "div", "form", "main", "section", "td"}

# Tags, roles and class name tokens that commonly identify page regions.
BOILERPLATE_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs button "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr label legal login menu modal nav navbar navigation newsletter notice "
    "pager pagination popular popup promo recommended related replies reply respond responses search select "
    "share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar trending widget".split()
)
HEADER_WORDS = {"header", "masthead", "topbar"}
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(RAW_TAGS)})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_MAX_PATH_TOKENS = 24
_ARTICLE_WEIGHT = 4


class Element:
    """An HTML element with the context inherited from its ancestors.

    ``total`` is the length of all its text, and ``prose`` measures its own text outside links.
    """

    __slots__ = "tag parent section path aside header content article form container prose total".split()

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        use_attributes = tag not in ("html", "body") and attributes
        attribute_values = (
            " ".join(_NAME_ATTRIBUTE.findall(attributes)) if use_attributes else ""
        )
        tokens = {tag, *map(str.lower, _NAME_WORD.findall(attribute_values))}
        is_boilerplate = (
            tag not in ("article", "main")
            and not BOILERPLATE_WORDS.isdisjoint(tokens)
            or "comment" in tokens
        )
        self.tag = tag
        self.parent = parent
        self.prose = 0
        self.total = 0
        self.section = tag if tag == "section" else tag == "div" and attribute_values
        self.path = (
            *(parent.path if parent else ()),
            *sorted(crc32(token.encode()) for token in tokens),
        )[-_MAX_PATH_TOKENS:]
        self.aside = (
            self
            if is_boilerplate or use_attributes and _HIDDEN.search(attributes)
            else parent and parent.aside
        )
        self.form = self if tag == "form" else parent and parent.form
        self.header = not HEADER_WORDS.isdisjoint(tokens) or bool(
            parent and parent.header
        )
        self.content = not CONTENT_WORDS.isdisjoint(tokens) or bool(
            parent and parent.content
        )
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.container = self if tag in _CONTAINERS or not parent else parent.container


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text with its enclosing element and link density."""

    text: str
    element: Element
    linked: float


def parse_leaf_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse a page into its non-empty text blocks and its elements, both in document order."""
    elements = [Element("html", "", None)]
    current, open_tag_counts = elements[0], Counter()
    blocks, text_parts, n_link_chars, in_link, position = [], [], 0, False, 0

    def flush_block():
        nonlocal n_link_chars
        raw_text = "".join(text_parts)
        if text := " ".join(raw_text.split()):
            blocks.append(Block(text, current, n_link_chars / len(raw_text)))
        text_parts.clear()
        n_link_chars = 0

    def close_element():
        nonlocal current
        open_tag_counts[current.tag] -= 1
        closed_tag, current = current.tag, current.parent
        return closed_tag

    html = _OVERLONG_REFERENCE.sub("�", html)
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            text_parts.append(unescape(html[position : match.start()]))
            n_link_chars += in_link * len(text_parts[-1])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        elif tag == "br":
            text_parts.append(" ")
        elif tag and tag not in INLINE_TAGS:
            if text_parts:
                flush_block()
            if closing_slash:
                in_link = False
                while open_tag_counts[tag] and close_element() != tag:
                    pass
            elif tag not in VOID_TAGS:
                while current.tag == "p" or current.tag in _CLOSED_BY_SIBLING.get(
                    tag, ()
                ):
                    close_element()
                elements.append(current := Element(tag, attributes, current))
                open_tag_counts[tag] += 1
    text_parts.append(unescape(html[position:]))
    flush_block()
    return blocks, elements


class LayoutFeatures(NamedTuple):
    """Features describing a block's place in the page layout, each roughly in the range 0 to 1."""

    aside: bool
    header: bool
    content: bool
    in_body: bool
    page_has_article: bool
    linked: float
    title: bool
    heading: bool
    paragraph: bool
    item: bool
    length: float
    sentence: bool


N_FEATURES = len(LayoutFeatures._fields) + PATH_BUCKETS + WORD_BUCKETS


def compute_layout_features(
    blocks: list[Block], elements: list[Element]
) -> list[LayoutFeatures]:
    """Compute the layout features of each block.

    The main body is an article with a headline or, failing that, the element with the most non-link text.
    """
    for block in blocks:
        block.element.total += len(block.text)
    main_ancestors = set()
    for element in reversed(elements[1:]):
        element.parent.total += element.total
        if element.tag in ("h1", "main") or element in main_ancestors:
            main_ancestors.add(element.parent)

    def is_boilerplate(element: Element) -> bool:
        """Check whether the element is in a boilerplate region or a form.

        A region that wraps the headline and at least a third of the page's text is a layout wrapper instead.
        """
        regions = (region for region in (element.aside, element.form) if region)
        return any(
            region not in main_ancestors or 3 * region.total < elements[0].total
            for region in regions
        )

    boilerplate_flags = [is_boilerplate(block.element) for block in blocks]
    for block, in_boilerplate in zip(blocks, boilerplate_flags):
        if not in_boilerplate and not block.element.header:
            (block.element.article or block.element.container).prose += len(
                block.text
            ) * (1.01 - block.linked)

    def score_body_candidate(element: Element) -> tuple[bool, float]:
        is_article = element.tag == "article" and element.prose > 0
        return is_article and element in main_ancestors, element.prose * (
            _ARTICLE_WEIGHT if is_article else 1
        )

    body = max(elements, key=score_body_candidate)
    body_elements = _find_body_elements(body, elements)
    return [
        LayoutFeatures(
            in_boilerplate,
            element.header,
            element.content,
            element in body_elements,
            body.tag == "article",
            link_density,
            element.tag == "h1",
            element.tag in HEADINGS,
            element.tag == "p",
            element.tag == "li",
            math.log(len(text)) / 6,
            text[-1] in ".!?",
        )
        for (text, element, link_density), in_boilerplate in zip(
            blocks, boilerplate_flags
        )
    ]


def vectorize_blocks(
    blocks: list[Block], layout_features: list[LayoutFeatures]
) -> np.ndarray:
    """Build one feature vector per block from its layout features, hashed DOM path and hashed words."""
    vectors = np.zeros((len(blocks), N_FEATURES), np.float32)
    if blocks:
        words_per_block = [block.text.lower().encode().split() for block in blocks]
        hashed_words = [list(map(crc32, words)) for words in words_per_block]
        paths = [block.element.path for block in blocks]
        vectors[:] = np.hstack(
            [
                layout_features,
                _vectorize_hashes(paths, PATH_BUCKETS),
                _vectorize_hashes(hashed_words, WORD_BUCKETS),
            ]
        )
    return vectors


def _find_body_elements(body: Element, elements: list[Element]) -> set[Element]:
    """Return the body, same-named sections that share its grandparent, and all of their descendants."""

    def get_grandparent(element: Element) -> "Element | None":
        return element.parent and element.parent.parent

    body_elements = set()
    for element in elements:
        is_continuation = (
            body.section
            and element.section == body.section
            and get_grandparent(element) is get_grandparent(body)
        )
        if element is body or element.parent in body_elements or is_continuation:
            body_elements.add(element)
    return body_elements


def _vectorize_hashes(hashes: list, n_buckets: int) -> np.ndarray:
    """Return L2-normalized bucket counts, one row per list of hashes."""
    row_indices = np.repeat(np.arange(len(hashes)), [len(row) for row in hashes])
    flat_hashes = np.fromiter(
        (value for row in hashes for value in row), np.int64, len(row_indices)
    )
    counts = np.bincount(
        row_indices * n_buckets + flat_hashes % n_buckets,
        minlength=len(hashes) * n_buckets,
    ).reshape(-1, n_buckets)
    return counts / np.sqrt(np.einsum("ij,ij->i", counts, counts))[:, None]
