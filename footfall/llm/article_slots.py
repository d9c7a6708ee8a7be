"""Select a page's article content from the slots of its host's template.

The *body* is the slot with the most prose per page across the host, with repeated records such as
comments down-weighted. The article is the content of the element that contains the body and the
headline, starting at the headline and excluding constant template text, menus and short trailing
fields that appear on every page.

Markup only narrows the candidates, because ads vary between pages just as the article does. A name
that unambiguously indicates boilerplate excludes a slot. Ambiguous names only lower its weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import dropwhile, takewhile

from footfall.llm.html_blocks import HEADINGS, Block, Element, Page
from footfall.llm.html_names import BoilerplateLevel
from footfall.llm.page_templates import MIN_PAGES, Slot, Template

# Minimum fraction of a page's prose that the article container must hold if there is no h1 headline.
_BODY_FRACTION = 0.6
# Weight of prose before the headline, in repeated records or in suspected boilerplate.
_SUSPECT_WEIGHT = 0.1
# Weight of prose outside an article declared in the markup.
_UNDECLARED_WEIGHT = 0.25
# A trailing field with less than this fraction of the body's prose is excluded from the article.
_FIELD_FRACTION = 0.25
_WRAPPER_FRACTION = 0.7
_CONTAINER_TAGS = {"", "article", "center", "div", "form", "main", "td"}
_LABEL_TAGS = {*HEADINGS, "caption", "dt", "th"}
_SUSPECT_LEVELS = (BoilerplateLevel.PERHAPS, BoilerplateLevel.PROBABLY)

# Maps each block that belongs to a slot to that slot, in page order.
SlotsByBlock = dict[Block, Slot]


def find_candidate_blocks(page: Page) -> list[Block]:
    """Return the blocks that the markup does not mark as hidden or as clear boilerplate.

    Elements containing a declared article's headline are never treated as boilerplate, regardless
    of name. Neither are wrappers, which contain the page's first heading and most of its text.
    """
    hidden = {
        element
        for element in page.elements
        if element.furniture is BoilerplateLevel.HIDDEN
    }
    boilerplate = {
        element
        for element in page.elements
        if element.furniture is BoilerplateLevel.CLEARLY
    }
    headlines = {element for element in page.elements if element.tag in ("h1", "main")}
    if boilerplate & _collect_ancestors(headlines):
        declared = _collect_descendants(
            page, {e for e in page.elements if e.tag in ("article", "main")}
        )
        boilerplate -= _collect_ancestors(headlines & declared)
    first_heading = next(
        (element for element in page.elements if element.tag in HEADINGS), None
    )
    if wrappers := boilerplate.intersection(_iter_ancestors(first_heading)):
        char_counts = _sum_by_subtree(
            page, ((block, len(block.text)) for block in page.blocks)
        )
        min_chars = _WRAPPER_FRACTION * char_counts[page.elements[0]]
        boilerplate -= {
            e
            for e in wrappers
            if e.tag in _CONTAINER_TAGS and char_counts[e] >= min_chars
        }
    excluded = _collect_descendants(page, boilerplate | hidden)
    return [block for block in page.blocks if block.element not in excluded]


def estimate_article_blocks(page: Page, blocks: list[Block]) -> list[Block]:
    """Estimate the article without a template, accurately enough to detect versions of a page."""
    if declared := [block for block in blocks if block.element.article]:
        return declared
    h1_indices = [
        index for index, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    candidates = blocks[max(h1_indices, default=0) :]
    prose_blocks = [
        block for block in candidates[1:] if 2 * block.link_chars < len(block.text)
    ]
    if not h1_indices or not prose_blocks:
        return candidates
    longest = max(prose_blocks, key=lambda block: len(block.text))
    subtree = _collect_descendants(
        page, {_lowest_common_ancestor(candidates[0].element, longest.element)}
    )
    return [block for block in candidates if block.element in subtree]


def extract_article_blocks(page: Page, template: Template) -> list[Block]:
    """Return the blocks of a page's article, in page order."""
    indexed_slots = sorted(
        (index, slot) for slot in template.slots for index in slot.blocks
    )
    if not (slots := {page.blocks[index]: slot for index, slot in indexed_slots}):
        return []
    suspect_roots = {
        element for element in page.elements if element.furniture in _SUSPECT_LEVELS
    }
    suspects = _collect_descendants(page, suspect_roots)
    record_roles = set(template.record_roles)
    weights = _compute_block_weights(slots, suspects, record_roles)
    body = max(
        template.slots,
        key=lambda slot: sum(weights[page.blocks[i]] for i in slot.blocks),
    )
    first, last = (page.blocks[body.blocks[end]] for end in (0, -1))
    if first.element.article is not last.element.article:
        first = last = max(
            (page.blocks[i] for i in body.blocks), key=lambda b: len(b.text)
        )

    headline = _find_headline(slots, first, suspects)
    article = _find_container(page, first, last, headline, weights)
    if body.pages < MIN_PAGES and headline and headline.element.tag == "h1":
        # Too few pages to justify overriding the article declared in the markup.
        article = headline.element.article or article
    suspect_roots -= _collect_ancestors(
        {block.element for block in (first, last, headline or first)}
    )
    article_elements = _find_article_elements(
        page, article, suspect_roots, slots, record_roles
    )

    constant_blocks = {page.blocks[index] for index in template.constant_blocks}
    blocks = [
        block for block in page.blocks if block in slots or block in constant_blocks
    ]
    if article.tag != "article":
        blocks = blocks[blocks.index(headline) if headline else 0 :]
        blocks = [
            b
            for b in blocks
            if b is headline or b in constant_blocks or not slots[b].is_menu
        ]
    blocks = [block for block in blocks if block.element in article_elements]

    def is_trailing_boilerplate(block: Block) -> bool:
        return block in constant_blocks or _is_template_field(
            block, slots[block], body, template
        )

    while blocks and is_trailing_boilerplate(blocks[-1]):
        blocks.pop()
    # Drop constant template text, except for headings and labels between the article's slots.
    blocks = dropwhile(constant_blocks.__contains__, blocks)
    return [
        block for block in blocks if block in slots or block.element.tag in _LABEL_TAGS
    ]


def _compute_block_weights(
    slots: SlotsByBlock, suspects: set[Element], record_roles: set[int]
) -> dict[Block, float]:
    """Weight each block by an equal share of its slot's mean prose per page, scaled by confidence."""
    headlines = (
        b for b in slots if b.element.tag == "h1" and b.element not in suspects
    )
    pending_headline = next(headlines, None)
    weights = {}
    for block, slot in slots.items():
        element = block.element
        pending_headline = None if block is pending_headline else pending_headline
        confidence = (
            _SUSPECT_WEIGHT
            if pending_headline or element in suspects or element.role in record_roles
            else 1
        )
        confidence *= (
            0
            if element.tag in HEADINGS
            else 1 if element.article else _UNDECLARED_WEIGHT
        )
        weights[block] = confidence * slot.prose / slot.pages / len(slot.blocks)
    return weights


def _find_headline(
    slots: SlotsByBlock, first: Block, suspects: set[Element]
) -> Block | None:
    """Return the last h1 up to the body, or else the highest-level heading since the last menu.

    A heading in the page header may be the site name, so it is skipped unless the template shows
    that it varies between pages.
    """
    best = None
    for block, slot in slots.items():
        element = block.element
        if element.tag not in HEADINGS:
            best = None if slot.is_menu and best and best.element.tag != "h1" else best
        elif element not in suspects or first.element in suspects or slot.varies:
            best = best if best and best.element.tag < element.tag else block
        if block is first:
            break
    return best


def _find_container(
    page: Page,
    first: Block,
    last: Block,
    headline: Block | None,
    weights: dict[Block, float],
) -> Element:
    """Return the nearest container of the body and headline, preferring a declared article."""
    if declared := first.element.article:
        headline_article = headline.element.article if headline else None
        return (
            headline_article
            if headline_article in _collect_ancestors({declared})
            else declared
        )
    has_h1 = headline is not None and headline.element.tag == "h1"
    prose_totals = _sum_by_subtree(page, weights.items())
    min_prose = 0 if has_h1 else _BODY_FRACTION * prose_totals[page.elements[0]]
    start = _lowest_common_ancestor((headline or first).element, last.element)
    if start is first.element and not headline:
        start = start.parent or start
    return next(
        e
        for e in _iter_ancestors(start)
        if e.tag in _CONTAINER_TAGS and prose_totals[e] >= min_prose
    )


def _find_article_elements(
    page: Page,
    article: Element,
    suspect_roots: set[Element],
    slots: SlotsByBlock,
    record_roles: set[int],
) -> set[Element]:
    """Return an article's elements, excluding comments and most subtrees in ``suspect_roots``.

    Nested articles are treated as comments, following the HTML standard. A suspect subtree is kept
    if it looks like a section: paragraphs without menus or records, either under their own heading
    or in an element declared as an article or section.
    """
    subtree = _collect_descendants(page, {article})
    nested_articles = {
        e for e in subtree if e.tag == article.tag == "article" and e is not article
    }
    if suspect_roots := suspect_roots & subtree:
        non_prose = {
            b.element
            for b in slots
            if b.element.tag == "div" or b.element.role in record_roles
        }
        non_prose |= {block.element for block, slot in slots.items() if slot.is_menu}
        sections = _collect_ancestors(
            {element for element in subtree if element.tag in HEADINGS}
        )
        sections |= {
            element
            for element in suspect_roots
            if element.article or element.tag == "section"
        }
        suspect_roots -= {
            e
            for e in sections - _collect_ancestors(non_prose)
            if e.furniture is BoilerplateLevel.PERHAPS
        }
    return subtree - _collect_descendants(page, nested_articles | suspect_roots)


def _is_template_field(
    block: Block, slot: Slot, body: Slot, template: Template
) -> bool:
    """Return whether a block is a short plain-text field that occurs once on most template pages."""
    return (
        body.varies
        and block.element.tag in ("address", "center", "div")
        and block.element.role in template.fixed_roles
        and slot.pages >= max(MIN_PAGES, body.pages / 2)
        and slot.prose / slot.pages < _FIELD_FRACTION * body.prose / body.pages
    )


def _sum_by_subtree(
    page: Page, block_values: Iterable[tuple[Block, float]]
) -> Counter[Element]:
    """Sum the block values in each element's subtree."""
    totals = Counter()
    for block, value in block_values:
        totals[block.element] += value
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _lowest_common_ancestor(left: Element, right: Element) -> Element:
    left_ancestors = set(_iter_ancestors(left))
    return next(
        element for element in _iter_ancestors(right) if element in left_ancestors
    )


def _collect_ancestors(elements: set[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    ancestors = set()
    for element in elements:
        ancestors.update(
            takewhile(
                lambda ancestor: ancestor not in ancestors, _iter_ancestors(element)
            )
        )
    return ancestors


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _collect_descendants(page: Page, roots: set[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    descendants = set(roots)
    for element in page.elements if roots else ():
        if element.parent in descendants:
            descendants.add(element)
    return descendants
