"""Parsing of HTML into text blocks and their enclosing elements, with a subtree hash for each element.

Real pages contain unclosed and unmatched tags. As in a browser, a block closes an open paragraph, an end tag closes
all nested elements, and unmatched end tags are ignored. Parsing is linear in page size, regardless of nesting depth.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

from tallyhouse.llm.pages.markup import (
    BLOCK_TAGS,
    AUTO_CLOSE_RULES,
    HEADING_TAGS,
    IMPLIED_TAGS,
    RAW_TEXT_TAGS,
    VOID_TAGS,
    TagSemantics,
    classify_tag,
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|!\[CDATA\[.*?(?:]]>|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_SEMANTIC_ATTRIBUTE = re.compile(
    r"(?:class|id|role|style|itemprop)\s*=|hidden", re.IGNORECASE
)
_LONG_CHAR_REFERENCE = re.compile(r"&#(\d{9,})")
_SEMANTICS_CACHE_SIZE = 10_000


class Block(NamedTuple):
    """A run of text between block-level tags. ``linked`` is the number of characters inside links."""

    text: str
    linked: int


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning the page's ``blocks[first:end]``.

    ``subtree`` hashes its tag, text and child elements. Attributes are excluded because they vary within a template,
    for example to mark the current menu item. ``slot`` hashes its position: its DOM path and its classes.
    """

    tag: str
    role: str
    parent: "Element | None"
    path: int
    slot: int
    first: int
    end: int = 0
    subtree: int = 0
    children: int = 0


@dataclass
class Page:
    """A parsed page. ``elements`` lists the block-level elements that contain text, in post-order."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


class PageParser:
    """A reusable HTML parser that caches tag classifications across pages."""

    def __init__(self):
        self._meanings: dict[tuple[str, str], TagSemantics] = {}

    def parse(self, source: str) -> Page:
        self._page, self._pieces, self._linked, self._muted = Page(), [], 0, 0
        self._current = Element("", "", None, 0, 0, 0)
        self._open: list[tuple[str, Element | None, bool]] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        position = 0
        while match := _MARKUP.search(source, position):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position, (closing, tag, attributes) = match.end(), match.groups()
            if tag is None or (tag := tag.lower()) in IMPLIED_TAGS:
                continue
            if closing:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(source, position).end()
        self._add_text(source[position:])
        self._close_to(0)
        self._end_block()
        return self._page

    def _add_text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            # Python rejects integers with thousands of digits. Truncate to eight, which is still out of range.
            text = html.unescape(
                _LONG_CHAR_REFERENCE.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
                )
            )
        self._pieces.append(text)
        if self._depths["a"]:
            self._linked += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._page.blocks.append(Block(text, self._linked))
                self._current.subtree = xxhash.xxh3_64_intdigest(
                    text.encode(), self._current.subtree
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in AUTO_CLOSE_RULES:
            close_depth, scope_depth = map(self._innermost, AUTO_CLOSE_RULES[tag])
            if close_depth > scope_depth:
                self._close_to(close_depth)
        is_block = tag in BLOCK_TAGS
        if is_block:
            if self._depths["p"]:
                self._close_to(self._depths["p"][-1])
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or attributes.endswith("/") and not is_block and tag != "a":
            return
        role, label = self._meaning(tag, attributes)
        element = None
        suppresses_text = role == "hidden" or role == "furniture" and not is_block
        if is_block:
            parent = self._current
            path = xxhash.xxh3_64_intdigest(
                f"{tag}{parent.children}".encode(), parent.path
            )
            slot = xxhash.xxh3_64_intdigest(label.encode(), path)
            self._current = element = Element(
                tag, role, parent, path, slot, len(self._page.blocks)
            )
            parent.children += 1
        self._muted += suppresses_text
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, suppresses_text))

    def _end(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if depth >= 0:
            self._close_to(depth)
        elif tag == "p":
            self._end_block()
        elif tag == "br":
            self._add_text(" ")

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or -1 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=-1
        )

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, suppresses_text = self._open.pop()
            self._depths[tag].pop()
            self._muted -= suppresses_text
            if element:
                self._end_block()
                self._current = parent = element.parent
                element.end = len(self._page.blocks)
                if element.end > element.first:
                    element.subtree = xxhash.xxh3_64_intdigest(
                        tag.encode(), element.subtree
                    )
                    parent.subtree = xxhash.xxh3_64_intdigest(
                        element.subtree.to_bytes(8), parent.subtree
                    )
                    self._page.elements.append(element)

    def _meaning(self, tag: str, attributes: str) -> TagSemantics:
        key = tag, (
            attributes if attributes and _SEMANTIC_ATTRIBUTE.search(attributes) else ""
        )
        if key not in self._meanings:
            if len(self._meanings) == _SEMANTICS_CACHE_SIZE:
                self._meanings.clear()
            self._meanings[key] = classify_tag(*key)
        return self._meanings[key]
