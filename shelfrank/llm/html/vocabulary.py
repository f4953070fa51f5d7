"""Lookup tables for classifying HTML elements by tag and common class names."""

from __future__ import annotations

import re

# Elements that do not interrupt a block of text.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture
    q rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Elements without content or an end tag.
VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
# Elements whose content is excluded from the page text.
OPAQUE_TAGS = ("script", "style", "title", "textarea", "noscript", "template", "iframe")

_HEADING_TAGS = "h1 h2 h3 h4 h5 h6"
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    start_tag: frozenset(closed_tags.split())
    for start_tags, closed_tags in {
        "li": "li",
        "dt dd": "dt dd",
        "td th": "td th",
        "tr": "td th tr",
        "option": "option",
        f"p {_HEADING_TAGS}": _HEADING_TAGS,
    }.items()
    for start_tag in start_tags.split()
}

# Tags grouped by element kind. The "furniture" kind covers boilerplate such as navigation.
TAG_KINDS = {
    "prose": "p blockquote pre td th dt dd figcaption caption",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li table tbody thead tr figure",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "control": "button input label select option fieldset legend svg",
    "furniture": "nav aside footer menu dialog address",
}
# Keywords in class, id, role and itemprop attributes, grouped by the element kind they suggest.
HINT_KINDS = {
    "content_hint": "article articlebody body content entry main post prose story text",
    "header": "header head masthead top topbar",
    "furniture_hint": """nav navbar navigation menu breadcrumb breadcrumbs crumbs pager pagination
        toolbar footer foot bottom contentinfo copyright legal sidebar side aside rail widget
        complementary related recommended popular trending tags share sharing social notice
        cookie cookies consent gdpr alert banner popup modal overlay dialog disclaimer newsletter
        subscribe signup login search ad ads adv advert adverts advertisement advertising adslot
        sponsor sponsored promo promotion""",
    "comment_hint": """comment comments commentlist reply replies respond response responses
        discussion disqus feedback reviews""",
}
KINDS = tuple(dict.fromkeys(["text", "hidden", *TAG_KINDS, *HINT_KINDS]))

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I
)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"\shidden(?:\s*$|\s*=|\s+[\w-]+=)|display:\s*none|aria-hidden=.true", re.I
)
# Modifier names such as "has-sidebar" describe what an element contains, not what it is.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _build_keyword_bitmasks(keywords_by_kind: dict[str, str]) -> dict[str, int]:
    return {
        word: 1 << KINDS.index(kind)
        for kind, words in keywords_by_kind.items()
        for word in words.split()
    }


_TAG_BITS = _build_keyword_bitmasks(TAG_KINDS)
_HINT_BITS = _build_keyword_bitmasks(HINT_KINDS)
TEXT_BIT = 1 << KINDS.index("text")
_HIDDEN_BIT = 1 << KINDS.index("hidden")


def get_kind_bitmask(tag: str, attributes: str) -> int:
    """Return a bitmask of the ``KINDS`` that an element's tag or attributes match."""
    bitmask = _TAG_BITS.get(tag, 0)
    if attributes and tag not in ("html", "body"):
        names = _MODIFIER_NAME_PATTERN.sub(
            "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        for token in _NAME_TOKEN_PATTERN.findall(names):
            bitmask |= _HINT_BITS.get(token.lower(), 0)
        if _HIDDEN_ATTRIBUTE_PATTERN.search(attributes):
            bitmask |= _HIDDEN_BIT
    return bitmask
