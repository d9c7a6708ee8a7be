"""Boilerplate heuristics based on HTML attributes. The inferred template takes precedence."""

from __future__ import annotations

import re
from enum import IntEnum
from itertools import starmap

_ATTRIBUTE_RE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Keywords in a class, id or role attribute that indicate boilerplate around an article.
_BOILERPLATE_WORDS = {
    *"aside footer menu nav navbar navigation sidebar toolbar topbar".split(),
    *"ad ads adsbygoogle advert advertisement adverts banner promo sponsored".split(),
    *"breadcrumb breadcrumbs contentinfo copyright masthead pager pagination".split(),
    *"complementary share consent gdpr modal newsletter popup signup subscribe".split(),
    *"comment comments disqus replies respond".split(),
}
# Keywords that can indicate either boilerplate or part of the article.
_AMBIGUOUS_WORDS = {
    *"alert cookie cookies discussion foot header notice recommended related".split(),
    *"reply sharing side social sponsor widget".split(),
}
# Keywords that describe layout or position, as in "share-bar" or "topMenu".
_LAYOUT_WORDS = {
    *"area bar block box button buttons container icons inner links list panel posts".split(),
    *"section slot unit wrap wrapper bottom left main page right site top".split(),
}
# Keywords for the article itself, and prefixes of classes that only describe a state or topic.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MODIFIER_WORDS = {"category", "has", "is", "no", "tag", "with"}


class BoilerplateLevel(IntEnum):
    """How strongly the markup suggests that an element is boilerplate."""

    NO = 0
    # The name could also belong to a section of the article.
    PERHAPS = 1
    # The name could also belong to a wrapper around the article, but not to a section of it.
    PROBABLY = 2
    CLEARLY = 3
    HIDDEN = 4


def meaning_of(attributes: str) -> tuple[str, BoilerplateLevel]:
    """Return an element's normalized name and boilerplate level, based on its attributes.

    Numbers and topics are removed from the name because they vary between pages.
    """
    values = {key.lower(): value for key, value in _ATTRIBUTE_RE.findall(attributes)}
    names = [
        ([word.lower() for word in _NAME_WORD_RE.findall(name)], key == "id")
        for key in ("id", "class", "role")
        for name in values.get(key, "").split()
    ]
    names = [
        (words, is_id)
        for words, is_id in names
        if words and words[0] not in _MODIFIER_WORDS
    ]
    boilerplate_level = max(starmap(_classify_name, names), default=BoilerplateLevel.NO)
    if "hidden" in values or _HIDDEN_STYLE_RE.search(values.get("style", "")):
        boilerplate_level = BoilerplateLevel.HIDDEN
    return " ".join(word for words, _ in names for word in words), boilerplate_level


def _classify_name(words: list[str], is_id: bool) -> BoilerplateLevel:
    """Return the boilerplate level of a single class, id or role name.

    Only unambiguous names are rated ``CLEARLY``: "related-links" is, but "related-work" is not.
    IDs are weaker evidence, as they are often generated from section titles and can hold any word.
    """
    keywords = set(words) & (_BOILERPLATE_WORDS | _AMBIGUOUS_WORDS)
    if not keywords or keywords == {"header"} and not _ARTICLE_WORDS.isdisjoint(words):
        return BoilerplateLevel.NO
    is_ambiguous = keywords <= _AMBIGUOUS_WORDS
    if set(words) <= keywords | _LAYOUT_WORDS | _ARTICLE_WORDS and (
        words[1:] or not is_ambiguous
    ):
        return BoilerplateLevel.CLEARLY
    return (
        BoilerplateLevel.PERHAPS if is_ambiguous or is_id else BoilerplateLevel.PROBABLY
    )
