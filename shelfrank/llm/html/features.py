"""Numeric features for each DOM node, based on its subtree, attributes, position and siblings."""

from __future__ import annotations

import numpy as np

from shelfrank.llm.html.dom import DomForest
from shelfrank.llm.html.vocabulary import KINDS

_BOILERPLATE_KINDS = ("furniture", "comment_hint", "control", "hidden")
_NODE_KINDS = ("prose", "headline", "heading", "list")
_ANCESTOR_KINDS = ("article", "main", "header", "form", "content_hint", "list")
_DESCENDANT_KINDS = ("headline", "article", "control")


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix with one row per node. All features are language-independent."""
    is_kind = {name: forest.kinds >> bit & 1 for bit, name in enumerate(KINDS)}
    parent, root = forest.parent, forest.root

    # A wrapper such as <div class="sidebar-layout"> is named like boilerplate but holds the article.
    wraps_article = forest.below(is_kind["headline"] | is_kind["main"]) > 0
    is_boilerplate = np.bitwise_or.reduce(
        [is_kind[name] for name in _BOILERPLATE_KINDS]
    )
    boilerplate_depth = forest.above(is_boilerplate & ~wraps_article)
    hint_depth = forest.above(is_kind["furniture_hint"] & ~wraps_article)
    outside_boilerplate = boilerplate_depth + hint_depth == 0

    n_chars = forest.below(forest.chars)
    n_blocks = forest.below(is_kind["text"])
    link_density = _safe_ratio(forest.below(forest.linked), n_chars)
    content_chars = forest.below((forest.chars - forest.linked) * outside_boilerplate)
    char_offset = np.cumsum(forest.chars) - forest.chars
    # Map each text block to its enclosing element, and each element to itself.
    element = np.where(is_kind["text"], parent, np.arange(len(forest)))

    columns = [
        is_kind["text"],
        *(is_kind[name][element] for name in _NODE_KINDS),
        *(forest.above(is_kind[name]) for name in _ANCESTOR_KINDS),
        *(forest.below(is_kind[name]) > 0 for name in _DESCENDANT_KINDS),
        boilerplate_depth,
        hint_depth,
        forest.above(is_boilerplate | is_kind["furniture_hint"]),
        forest.below(is_kind["article"] * outside_boilerplate)[root] > 0,
        forest.depth,
        n_chars,
        n_blocks,
        content_chars,
        _safe_ratio(n_chars, n_blocks),
        _safe_ratio(n_chars, forest.below(forest.tags)),
        link_density,
        link_density[parent[element]],
        _ratio_or_sentinel(content_chars, content_chars[root]),
        _ratio_or_sentinel(content_chars[parent[element]], content_chars[root]),
        _safe_ratio(char_offset - char_offset[root], n_chars[root]),
        *(
            values[element]
            for values in _sibling_features(
                forest, content_chars, link_density, is_kind
            )
        ),
        *_headline_features(
            forest, is_kind["headline"] * outside_boilerplate, content_chars
        ),
    ]
    return np.array(columns, np.float32).T


def _sibling_features(
    forest: DomForest,
    content_chars: np.ndarray,
    link_density: np.ndarray,
    is_kind: dict[str, np.ndarray],
) -> list[np.ndarray]:
    def sum_over_siblings(values: np.ndarray) -> np.ndarray:
        return np.bincount(forest.parent, values * (forest.depth > 0), len(forest))[
            forest.parent
        ]

    n_siblings = sum_over_siblings(np.ones(len(forest)))
    return [
        n_siblings,
        _safe_ratio(sum_over_siblings(is_kind["prose"]), n_siblings),
        _safe_ratio(sum_over_siblings(link_density), n_siblings),
        _ratio_or_sentinel(
            content_chars * n_siblings, sum_over_siblings(content_chars)
        ),
        sum_over_siblings(is_kind["headline"]),
    ]


def _headline_features(
    forest: DomForest, is_headline: np.ndarray, content_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to the page's last headline and its container."""
    nodes, root = np.arange(len(forest)), forest.root
    last_headline = np.zeros(len(forest), np.int64)
    np.maximum.at(last_headline, root, np.where(is_headline, nodes, root))
    headline = last_headline[root]
    contains_headline = (nodes <= headline) & (headline < forest.end)

    # The container is the headline's nearest ancestor that also has other content text.
    is_container_or_ancestor = contains_headline & (
        (content_chars > content_chars[headline]) | (forest.depth == 0)
    )
    shared_depth = forest.above(is_container_or_ancestor)
    container_depth = forest.below(is_container_or_ancestor)[root]
    return [
        headline != root,
        np.where(contains_headline, 0, np.sign(nodes - headline)),
        container_depth - shared_depth,
        forest.depth + 1 - shared_depth,
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _ratio_or_sentinel(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return the ratio, or -1 if the numerator is zero.

    The sentinel lets tree splits distinguish no text from a single word on a very large page.
    """
    return np.where(numerator > 0, _safe_ratio(numerator, denominator), -1)
