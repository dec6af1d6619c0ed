"""Detect boilerplate markers in an HTML element's tag, classes, ID and role."""

import re
from functools import lru_cache

# Tags and keywords that indicate boilerplate, meaning any content outside the main article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
BOILERPLATE_WORDS = (
    BOILERPLATE_TAGS
    | ADVERT_WORDS
    | COMMENT_WORDS
    | frozenset(
        "banner breadcrumb breadcrumbs byline complementary consent contentinfo cookie cookies "
        "copyright disclaimer foot gdpr masthead modal navbar navigation newsletter notice pager "
        "pagination popup promo related share sharing sidebar signup social sponsor sponsored "
        "subscribe tags toolbar topbar".split()
    )
)
# Boilerplate keywords that are also common nouns and can end a topic name, e.g. "market-share".
TOPICAL_WORDS = frozenset(
    "advertising banner consent cookie cookies copyright foot form menu navigation notice share "
    "sharing sponsor tags".split()
)
# Keywords that are about equally likely to indicate boilerplate or article content.
AMBIGUOUS_WORDS = frozenset(
    "alert bio discussion feedback responses side widget".split()
)
# Keywords that only describe layout or position, e.g. "slot" and "top" in "ad-slot-top".
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons col column container content inner item items "
    "left links list main module outer panel posts primary right row secondary section slot "
    "stories text thread top unit widgets wrap wrapper".split()
)
# Keywords that give the scope of a boilerplate element, e.g. "site" in "site-notice".
PAGE_SCOPE_WORDS = frozenset("article entry global legal page post site story".split())
# Class prefixes that indicate a state or topic, e.g. "has-sidebar" or "tag-cookies".
QUALIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
# Classes and IDs on these elements describe page state or table structure, never boilerplate.
NAME_EXEMPT_TAGS = frozenset("body html main tfoot th thead tr".split())

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the boilerplate and ambiguous keywords indicated by an element's tag and attributes."""
    markers = BOILERPLATE_TAGS & {tag}
    if not attributes and "-" not in tag or tag in NAME_EXEMPT_TAGS:
        return markers
    # Ignore heading IDs and multi-word labels, which are usually derived from the element's text.
    keys = (
        ("role",) if re.fullmatch(r"h\d", tag) else ("class", "id", "role", "itemprop")
    )
    names = [name for key in keys for name in attributes.get(key, "").split()]
    names += [
        name for name in (tag, attributes.get("aria-label", "")) if " " not in name
    ]
    return markers.union(*map(_get_subject_markers, names))


def is_topical(name: str) -> bool:
    """Return whether ``name`` is a topical word preceded by words unrelated to page structure."""
    *leading, last = split_name(name) or [""]
    is_neutral = (
        BOILERPLATE_WORDS | AMBIGUOUS_WORDS | LAYOUT_WORDS | PAGE_SCOPE_WORDS
    ).isdisjoint(leading)
    return bool(leading) and is_neutral and last in TOPICAL_WORDS


def split_name(name: str) -> list[str]:
    """Split a name such as ``cookieNotice`` or ``related-work`` into lowercase words."""
    return [word.lower() for word in _NAME_PART_PATTERN.findall(name)]


@lru_cache(maxsize=4_096)
def _get_subject_markers(name: str) -> frozenset[str]:
    """Return the trailing boilerplate and ambiguous keywords in ``name``, skipping layout words.

    For example, "comment-list" gives "comment", while "side-effects" gives no markers.
    """
    markers = set()
    for word in reversed(
        [] if name.startswith(QUALIFIER_PREFIXES) else split_name(name)
    ):
        if word in BOILERPLATE_WORDS or word in AMBIGUOUS_WORDS:
            markers.add(word)
        elif word not in LAYOUT_WORDS:
            break
    return frozenset(markers)
