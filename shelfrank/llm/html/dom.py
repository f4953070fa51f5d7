"""Parse the block structure of HTML pages into flat arrays in document order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

from shelfrank.llm.html.vocabulary import (
    IMPLIED_END_TAGS,
    INLINE_TAGS,
    OPAQUE_TAGS,
    TEXT_BIT,
    VOID_TAGS,
    get_kind_bitmask,
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(OPAQUE_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python's int conversion fails on thousands of digits, and no valid code point is that long.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_TAGS_CLOSED_BY_ANY_BLOCK = ("p", "head")


class DomForest:
    """DOM trees for a batch of pages: a root per page, its block elements, and text blocks as leaves.

    The subtree of node ``i`` is the range from ``i`` to ``end[i]``, and a root is its own parent.
    Missing and unmatched end tags are tolerated. Parsing is iterative, so nesting depth is unlimited.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.texts: list[str] = []
        self._nodes: list[list[int]] = []
        for page in pages:
            self._read(page)
        columns = np.array(self._nodes, np.int64).reshape(-1, 7).T.copy()
        (
            self.end,
            self.parent,
            self.depth,
            self.kinds,
            self.chars,
            self.linked,
            self.tags,
        ) = columns
        self.roots = np.flatnonzero(self.depth == 0)
        self.root = np.repeat(self.roots, np.diff(self.roots, append=len(self.depth)))

    def __len__(self) -> int:
        return len(self.texts)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(self) + 1)[:-1])

    def _read(self, page: str) -> None:
        nodes, texts = self._nodes, self.texts
        stack, open_counts = [("", len(nodes))], Counter[str]()
        nodes.append([0, len(nodes), 0, 0, 0, 0, 0])
        texts.append("")
        text_buffer: list[str] = []
        # ``link_depth`` is the stack depth at which the current link opened, or 0 outside a link.
        link_depth, n_link_chars, n_inline_tags = 0, 0, 0

        def add_node(kinds: int, text: str, link_chars: int, n_tags: int) -> None:
            nodes.append(
                [
                    len(nodes) + 1,
                    stack[-1][1],
                    len(stack),
                    kinds,
                    len(text),
                    link_chars,
                    n_tags,
                ]
            )
            texts.append(text)

        def close_element() -> str:
            nonlocal link_depth
            link_depth = 0 if link_depth == len(stack) else link_depth
            name, node = stack.pop()
            nodes[node][0] = len(nodes)
            open_counts[name] -= 1
            return name

        # Append a sentinel end tag to flush the last text block.
        tokens = iter(
            [*_MARKUP_PATTERN.split(page.removeprefix("\ufeff")), None, "/", "html", ""]
        )
        for text, _, end_slash, tag, attributes in zip(*[tokens] * 5, strict=True):
            if text:
                text_buffer.append(_unescape_html(text) if "&" in text else text)
                n_link_chars += len(text) if link_depth else 0
            if tag is None:
                continue
            tag = tag.lower()
            if tag in INLINE_TAGS:
                n_inline_tags += not end_slash
                if tag == "a":
                    link_depth = len(stack) if "href" in attributes.lower() else 0
                continue
            if text_buffer and (block := " ".join("".join(text_buffer).split())):
                add_node(TEXT_BIT, block, min(n_link_chars, len(block)), n_inline_tags)
            text_buffer, n_link_chars, n_inline_tags = [], 0, 0
            if end_slash:
                while open_counts[tag] and close_element() != tag:
                    pass
            elif tag == "input":
                add_node(get_kind_bitmask(tag, ""), "", 0, 1)
            elif tag not in VOID_TAGS:
                tags_to_close = IMPLIED_END_TAGS.get(tag, ())
                while (
                    stack[-1][0] in _TAGS_CLOSED_BY_ANY_BLOCK
                    or stack[-1][0] in tags_to_close
                ):
                    close_element()
                add_node(get_kind_bitmask(tag, attributes), "", 0, 1)
                if not attributes.endswith("/"):
                    stack.append((tag, len(nodes) - 1))
                    open_counts[tag] += 1
        while stack:
            close_element()


def _unescape_html(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
