"""Lenient, browser-style parsing of HTML into block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html import unescape

from xxhash import xxh3_64_intdigest

from footfall.llm.html_names import BoilerplateLevel, meaning_of

ROLE_LIMIT = 2**62

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe|template)(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>
        .*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Used to truncate numeric references to 8 digits. Longer values are outside the Unicode range,
# and thousands of digits would exceed Python's integer conversion limit.
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*(?=[0-9])([0-9]{0,8})[0-9]*")

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BLOCK_TAGS = {
    *HEADINGS,
    *_BOILERPLATE_TAGS,
    *"address article blockquote caption center dd details div dl dt fieldset figcaption".split(),
    "header",
    *"figure hgroup li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
}
_BREAK_TAGS = {"br", "hr", "body", "head", "html"}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
_CONTROL_TAGS = {"audio", "button", "canvas", "object", "select", "svg", "video"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(slots=True, eq=False)
class Element:
    """A block-level HTML element.

    ``article`` is the nearest enclosing ``<article>``, which may be the element itself. ``role`` is
    a hash of the element's path from the root and is stable across pages.
    """

    tag: str
    role: int
    parent: Element | None
    furniture: BoilerplateLevel = BoilerplateLevel.NO
    article: Element | None = None
    unnamed_children: int = 0


@dataclass(slots=True, eq=False)
class Block:
    """Text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


@dataclass(slots=True)
class Page:
    """A parsed page.

    In ``tokens``, ``role`` opens an element, ``~role`` closes it and ``(role, text)`` is a block.
    """

    tokens: list[int | tuple[int, str]] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def text_hash(text: str, seed: int = 0) -> int:
    """Return a hash below ``ROLE_LIMIT`` that is deterministic across processes."""
    return xxh3_64_intdigest(text.encode(errors="surrogatepass"), seed) % ROLE_LIMIT


class PageParser:
    """Parses HTML pages, assigning the same role to elements with the same path."""

    def __init__(self) -> None:
        self._roles: dict[tuple[int, str, str | int], int] = {}
        self._meaning = cache(meaning_of)

    def cut(self, html: str) -> Page:
        root = Element("", 0, None)
        self._page, self._inside, self._open = (
            Page([root.role], [root]),
            root,
            Counter(),
        )
        self._texts, self._link_chars, self._in_link, self._muted = [], 0, False, []
        self._in_code = False
        parts = _MARKUP_RE.split(html)
        self._add_text(parts[0].removeprefix("\ufeff"))
        for slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._inside:
            self._close()
        return self._page

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._inside.tag == "p" or self._inside.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._enter(tag, *self._meaning(attributes))
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._in_link |= tag == "a"
            self._in_code |= tag == "code"
            # In code blocks, class names such as "comment" are only used for syntax highlighting.
            threshold = (
                BoilerplateLevel.HIDDEN
                if self._in_code or self._open["pre"]
                else BoilerplateLevel.CLEARLY
            )
            if (
                tag in self._muted
                or tag in _CONTROL_TAGS
                or self._meaning(attributes)[1] >= threshold
            ):
                self._muted.append(tag)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            depth = self._open[tag]
            while depth and self._open[tag] == depth:
                self._close()
        else:
            self._in_link &= tag != "a"
            self._in_code &= tag != "code"
            if tag in self._muted:
                self._muted.remove(tag)

    def _add_text(self, text: str) -> None:
        if not self._muted:
            sanitized = (
                _NUMERIC_CHAR_REF_RE.sub(r"&#\1", text) if "&#" in text else text
            )
            self._texts.append(unescape(sanitized))
            self._link_chars += len(text) * self._in_link

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            self._page.tokens.append((self._inside.role, text))
            self._page.blocks.append(
                Block(self._inside, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0

    def _enter(
        self, tag: str, name: str | int, boilerplate_level: BoilerplateLevel
    ) -> None:
        parent = self._inside
        if not name and tag in ("div", "td"):
            name = parent.unnamed_children = parent.unnamed_children + 1
        if (role := self._roles.get((parent.role, tag, name))) is None:
            role = self._roles[parent.role, tag, name] = text_hash(
                f"{tag} {name}", parent.role
            )
        if tag in _BOILERPLATE_TAGS:
            boilerplate_level = max(boilerplate_level, BoilerplateLevel.CLEARLY)
        elif tag == "header" and not (parent.article or self._open["main"]):
            boilerplate_level = max(boilerplate_level, BoilerplateLevel.PROBABLY)
        elif tag in HEADINGS and boilerplate_level is not BoilerplateLevel.HIDDEN:
            boilerplate_level = BoilerplateLevel.NO
        self._inside = Element(tag, role, parent, boilerplate_level, parent.article)
        if tag == "article":
            self._inside.article = self._inside
        self._open[tag] += 1
        self._page.elements.append(self._inside)
        self._page.tokens.append(role)

    def _close(self) -> None:
        self._open[self._inside.tag] -= 1
        self._page.tokens.append(~self._inside.role)
        self._inside, self._in_link = self._inside.parent, False
        self._muted.clear()
