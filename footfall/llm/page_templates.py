"""Infer the template shared by a host's pages (Arasu and Garcia-Molina, 2003).

Tokens with the same occurrence count on every page form an equivalence class. A class is valid if
its tokens always appear in the same order and within the same gap of one other class. The nested
valid classes form the template, and the text remaining in its gaps fills the template's slots.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

from footfall.llm.html_blocks import ROLE_LIMIT
from footfall.llm.page_stories import ArticleFingerprint, cluster_stories

# Template text must appear in at least this many stories, and in more than half of all stories.
MIN_PAGES = 3
# Stricter story count and percentage thresholds for roles that also contain varying text.
MIN_PAGES_AMID_CONTENT = 8
MIN_PERCENT_AMID_CONTENT = 90
MENU_LINK_PERCENT = 80

_ROOT_GAP = ~ROLE_LIMIT


class PageOutline(NamedTuple):
    """The structure of a page, without its text.

    In ``tokens``, each block is a hash of its role and text, with a value of at least
    ``ROLE_LIMIT``. ``roles``, ``chars`` and ``link_chars`` have one entry per block; ``chars`` is 0
    for boilerplate blocks. The remaining fields match ``ArticleFingerprint``; ``mark`` is None for
    a page that contains only boilerplate.
    """

    tokens: list[int]
    roles: list[int]
    chars: list[int]
    link_chars: list[int]
    mark: int | None
    size: int
    texts: dict[int, int]


class TokenClass(NamedTuple):
    """A token's class id (None if invalidated), and whether it occurs at most once per page."""

    group: int | None
    once: bool


class Slot(NamedTuple):
    """The indices of a page's ``blocks`` in a template gap, with host-wide statistics for the slot.

    ``pages`` counts the pages that fill the slot, and ``prose`` their total non-link characters.
    ``varies`` is true if the text differs between pages, and ``is_menu`` if it is mostly links.
    """

    blocks: list[int]
    pages: int
    prose: int
    is_menu: bool
    varies: bool


class Template(NamedTuple):
    """The structure that a page shares with the other pages of its host.

    ``fixed_roles`` occur at most once per page. ``record_roles`` belong to repeating multi-element
    structures, such as comments. ``constant_blocks`` holds the indices of the blocks that are part
    of the template; the other blocks are in ``slots``, which are in page order.
    """

    fixed_roles: list[int]
    record_roles: list[int]
    constant_blocks: list[int]
    slots: list[Slot]


class SlotContent(NamedTuple):
    """One page's content in the slot keyed by ``gap, role``. ``content`` is a hash of the text."""

    gap: int
    role: int
    chars: int
    link_chars: int
    content: int
    blocks: list[int]


class ParseResult(NamedTuple):
    """The result of parsing a page against the equivalence classes.

    A gap within a class is identified by the token that precedes it. ``places`` holds the
    ``class, token, gap`` positions at which tokens were found.
    """

    fixed_roles: list[int]
    record_roles: list[int]
    constant_blocks: list[int]
    fillings: list[SlotContent]
    places: list[tuple[int, int, int]]
    misfit: int | None


def infer_templates(pages: list[PageOutline]) -> list[Template]:
    """Return the template of each page, given all distinct pages of a host."""
    kinds = _build_equivalence_classes(pages, _find_constant_texts(pages))
    while True:
        results = [
            fit(page.tokens, page.roles, page.chars, page.link_chars, kinds)
            for page in pages
        ]
        gap_counts = Counter(
            position[:2]
            for position in {
                position for result in results for position in result.places
            }
        )
        invalid_ids = {
            class_id for (class_id, _), count in gap_counts.items() if count > 1
        }
        invalid_ids |= {result.misfit for result in results} - {None}
        if not invalid_ids:
            break
        kinds |= {
            t: TokenClass(None, kind.once)
            for t, kind in kinds.items()
            if kind.group in invalid_ids
        }

    contents_by_slot = defaultdict(list)
    for content in (content for result in results for content in result.fillings):
        contents_by_slot[content[:2]].append(content)
    slot_stats = {
        slot: _aggregate_slot_stats(contents)
        for slot, contents in contents_by_slot.items()
    }
    slots_per_page = (
        sorted(Slot(c.blocks, *slot_stats[c[:2]]) for c in result.fillings)
        for result in results
    )
    return [
        Template(*result[:3], slots) for result, slots in zip(results, slots_per_page)
    ]


def fit(
    tokens: list[int],
    roles: list[int],
    chars: list[int],
    link_chars: list[int],
    kinds: dict[int, TokenClass],
) -> ParseResult:
    """Parse one page using ``kinds``, the classes of its host's tags and constant texts.

    Constant texts and fixed roles are retained even if their class is invalid, since a single
    outlier page can invalidate a class.
    """
    page_kinds = {token: kinds[token] for token in tokens if token in kinds}
    classes = defaultdict(list)
    for token, kind in page_kinds.items():
        if kind.group is not None:
            classes[kind.group].append(token)
    gaps, positions, invalid_id = _parse_nesting(classes, tokens)

    text_tokens = [token for token in tokens if token >= ROLE_LIMIT]
    blocks_by_slot = defaultdict(list)
    for index, gap in enumerate(gaps):
        if text_tokens[index] not in page_kinds and chars[index]:
            blocks_by_slot[gap, roles[index]].append(index)
    contents = []
    for slot, blocks in blocks_by_slot.items():
        sums = (
            sum(values[i] for i in blocks) % ROLE_LIMIT
            for values in (chars, link_chars, text_tokens)
        )
        contents.append(SlotContent(*slot, *sums, blocks))
    roles_per_class = (
        [t for t in members if 0 <= t < ROLE_LIMIT] for members in classes.values()
    )
    return ParseResult(
        [
            token
            for token, kind in page_kinds.items()
            if kind.once and 0 <= token < ROLE_LIMIT
        ],
        [
            role
            for class_roles in roles_per_class
            if len(class_roles) > 1
            for role in class_roles
            if not page_kinds[role].once
        ],
        [
            index
            for index, token in enumerate(text_tokens)
            if token in page_kinds and chars[index]
        ],
        contents,
        list(positions),
        invalid_id,
    )


def _aggregate_slot_stats(contents: list[SlotContent]) -> tuple[int, int, bool, bool]:
    chars = sum(c.chars for c in contents)
    link_chars = sum(c.link_chars for c in contents)
    is_menu = 100 * link_chars >= MENU_LINK_PERCENT * chars
    return (
        len(contents),
        chars - link_chars,
        is_menu,
        len({c.content for c in contents}) > 1,
    )


def _find_constant_texts(pages: list[PageOutline]) -> set[int]:
    """Return the text tokens frequent enough to belong to a class, counting each story once."""
    pages = [page for page in pages if page.mark is not None]
    story_ids = cluster_stories(
        [ArticleFingerprint(page.mark, page.size, page.texts) for page in pages]
    )
    support = defaultdict(set)
    for page in pages:
        for block in zip(
            page.roles, (token for token in page.tokens if token >= ROLE_LIMIT)
        ):
            support[block].add(story_ids[page.mark])
    num_stories = len(set(story_ids.values()))
    min_support = max(MIN_PAGES, num_stories // 2 + 1)
    varying_roles = {
        role for (role, _), stories in support.items() if len(stories) < min_support
    }
    strict_min_support = max(
        MIN_PAGES_AMID_CONTENT, num_stories * MIN_PERCENT_AMID_CONTENT / 100
    )
    return {
        token
        for (role, token), stories in support.items()
        if len(stories)
        >= (strict_min_support if role in varying_roles else min_support)
    }


def _build_equivalence_classes(
    pages: list[PageOutline], constants: set[int]
) -> dict[int, TokenClass]:
    """Group tokens into equivalence classes by occurrence vector."""
    vectors = defaultdict(list)
    for page_index, page in enumerate(pages):
        for token, count in Counter(page.tokens).items():
            if token < ROLE_LIMIT or token in constants:
                vectors[token].append((page_index, count))
    class_ids = {}
    return {
        token: TokenClass(
            class_ids.setdefault(tuple(vector), len(class_ids)),
            all(n == 1 for _, n in vector),
        )
        for token, vector in vectors.items()
    }


def _parse_nesting(
    classes: dict[int, list[int]], tokens: list[int]
) -> tuple[list[int], set, int | None]:
    """Return each block's gap, the class tokens' positions, and the invalid class id, if any.

    Parsing stops at the first ordering or nesting violation, as it could cascade to other classes.
    """
    ranks = {
        t: (class_id, i)
        for class_id, members in classes.items()
        for i, t in enumerate(members)
    }
    gaps = []
    positions = set()
    gap_stack = []
    gap = _ROOT_GAP
    for token in tokens:
        if token >= ROLE_LIMIT:
            gaps.append(gap)
        if token not in ranks:
            continue
        class_id, rank = ranks[token]
        members = classes[class_id]
        if rank == 0:
            gap_stack.append(gap)
        elif gap != members[rank - 1]:
            is_overlapped = any(outer_gap in members for outer_gap in gap_stack)
            return gaps, positions, ranks[gap][0] if is_overlapped else class_id
        positions.add((class_id, token, gap))
        gap = gap_stack.pop() if token == members[-1] else token
    return gaps, positions, None
