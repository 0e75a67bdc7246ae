"""A lenient, linear-time parser for the block structure of HTML pages.

Nodes are block elements and the text runs between them, numbered in document order. Inline
elements do not become nodes; they only contribute statistics, such as a run's link text length.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from carebeacon.llm.web.markup import (
    BLOCK_TAG_FLAGS,
    CONTROL_TAGS,
    NON_TEXT_TAGS,
    VOID_TAGS,
    ElementFlag,
    get_attribute_flags,
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?][^>]*+>?
      | (script|style|title|textarea|noscript|iframe)(?![^\s/>])(?:[^<]++|<(?!/\1))*+(?:<[^>]*+>?)?
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Maps a start tag to the open blocks it implicitly closes. Any block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dt", "dd"), ("p", "dt", "dd")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
    **dict.fromkeys(_HEADING_TAGS, ("p", *_HEADING_TAGS)),
}
_IGNORED_TAGS = frozenset(["html", "head", "body"])

_HIDDEN = ElementFlag.HIDDEN.value
_CHROME_NAME = ElementFlag.CHROME_NAME.value
_IN_LINK = _HIDDEN << 1
_IN_INLINE_CHROME = _HIDDEN << 2


class DomForest(NamedTuple):
    """The DOM nodes of a batch of pages in columnar form. Counts exclude a node's descendants.

    A page's root is its own parent. The subtree of node i spans the half-open range `[i, end[i])`.
    """

    texts: list[str]
    end: np.ndarray
    controls: np.ndarray
    root: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    marks: np.ndarray
    inherited: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    chrome_chars: np.ndarray
    punctuation: np.ndarray


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse whole HTML pages. Any input is accepted; unclosed elements are closed at the end of the page."""
    builder = _DomForestBuilder()
    for page in pages:
        builder.add_page(page)
    columns = np.array(builder.rows, np.int64).reshape(-1, len(DomForest._fields) - 3).T
    ends_and_controls = np.array(builder.ends, np.int64), np.array(
        builder.controls, np.int64
    )
    return DomForest(builder.texts, *ends_and_controls, *np.ascontiguousarray(columns))


class _OpenElement(NamedTuple):
    """An entry on the open element stack. `node`, `depth` and `level` (stack index) refer to its nearest block."""

    tag: str
    node: int
    depth: int
    level: int
    inherited: int


class _DomForestBuilder:
    def __init__(self) -> None:
        self.rows: list[tuple[int, ...]] = []
        self.texts: list[str] = []
        self.ends: list[int] = []
        self.controls: list[int] = []
        self._stack: list[_OpenElement] = []
        self._levels: defaultdict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._root = self._link_chars = self._chrome_chars = 0
        self._after_break = False

    def add_page(self, page: str) -> None:
        self._root = len(self.rows)
        self._add_node("", self._root, 0, 0, 0, 0, 0, 0, 0)
        self._levels.clear()
        self._push(_OpenElement("", self._root, 0, 0, 0))
        parts = _MARKUP_PATTERN.split(
            page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(parts[-1])
        self._end_run()
        self._close(0)

    def _start_tag(self, tag: str, attributes: str) -> None:
        flags = get_attribute_flags(attributes) if attributes else 0
        if tag in BLOCK_TAG_FLAGS:
            self._start_block(tag, flags | BLOCK_TAG_FLAGS[tag])
        elif tag == "br":
            self._break_line()
        elif tag not in _IGNORED_TAGS:
            self._start_inline(tag, attributes, flags)

    def _start_block(self, tag: str, flags: int) -> None:
        stack = self._stack
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ("p",))
        self._end_run()
        while stack[stack[-1].level].tag in tags_to_close:
            self._close(stack[-1].level)
        if tag not in VOID_TAGS:
            _, parent, depth, _, inherited_flags = stack[-1]
            self._push(
                _OpenElement(
                    tag, len(self.rows), depth + 1, len(stack), inherited_flags | flags
                )
            )
            self._add_node(
                "", parent, depth + 1, flags, inherited_flags | flags, 0, 0, 0, 0
            )

    def _start_inline(self, tag: str, attributes: str, flags: int) -> None:
        inline_flags = _HIDDEN if flags & _HIDDEN or tag in NON_TEXT_TAGS else 0
        if tag == "a":
            self._end_tag(tag)
            inline_flags |= _IN_LINK if "href" in attributes.lower() else 0
        if flags & _CHROME_NAME:
            inline_flags |= _IN_INLINE_CHROME
        _, node, depth, level, inherited_flags = self._stack[-1]
        self.controls[node] += tag in CONTROL_TAGS
        if tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._push(
                _OpenElement(tag, node, depth, level, inherited_flags | inline_flags)
            )

    def _end_tag(self, tag: str) -> None:
        current_block = self._stack[self._stack[-1].level]
        if tag in _HEADING_TAGS and current_block.tag in _HEADING_TAGS:
            tag = current_block.tag
        open_levels = self._levels.get(tag)
        if tag == "p" or (open_levels and tag in BLOCK_TAG_FLAGS):
            self._end_run()
        # A misnested inline end tag does not close blocks that were opened after its start tag.
        if open_levels and (
            tag in BLOCK_TAG_FLAGS
            or tag in NON_TEXT_TAGS
            or open_levels[-1] > current_block.level
        ):
            self._close(open_levels[-1])

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_run()
        self._run.append(" ")
        self._after_break = True

    def _add_text(self, text: str) -> None:
        inherited_flags = self._stack[-1].inherited
        if inherited_flags & _HIDDEN:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._run.append(text)
        self._after_break = self._after_break and text.isspace()
        if inherited_flags & _IN_LINK:
            self._link_chars += len(text.strip())
        if inherited_flags & _IN_INLINE_CHROME:
            self._chrome_chars += len(text.strip())

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            _, parent, depth, _, inherited_flags = self._stack[-1]
            n_chars = len(text)
            n_punctuation = text.count(".") + text.count(",")
            counts = (
                n_chars,
                min(self._link_chars, n_chars),
                min(self._chrome_chars, n_chars),
                n_punctuation,
            )
            self._add_node(text, parent, depth + 1, 0, inherited_flags, *counts)
        self._run.clear()
        self._link_chars = self._chrome_chars = 0
        self._after_break = False

    def _add_node(self, text: str, *properties: int) -> None:
        self.rows.append((self._root, *properties))
        self.texts.append(text)
        self.ends.append(len(self.rows))
        self.controls.append(0)

    def _push(self, element: _OpenElement) -> None:
        self._levels[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _close(self, level: int) -> None:
        while len(self._stack) > level:
            element = self._stack.pop()
            self._levels[element.tag].pop()
            self.ends[element.node] = len(self.rows)
