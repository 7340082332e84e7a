"""HTML boilerplate detection based on tags, class names and headings.

These markers can give false positives: a form may contain the whole page, and an article may have
the class ``post comments-open``. An element that wraps the main content is never boilerplate.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from functools import lru_cache

from barloom.llm.markup import ADVERT_WORDS, HEADINGS, Block, Element

# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb comentario comment commentaire complementary consent contentinfo
    cookie copyright discussion disqus foot footer gdpr kommentare login masthead menu modal nav
    navigation newsletter notice pager pagination popup promo publicidad publicite recommended
    related replies reply respond share sharing side signup social subscribe toolbar topbar werbung
    widget""".split()
)

# A boilerplate word may have a position prefix or a component suffix: "topnav", "cookiebar".
_BOILERPLATE_NAME = re.compile(
    rf"(?:bottom|left|main|page|reader|right|site|sub|top|user)?(?:{'|'.join(BOILERPLATE_WORDS)})s?"
    r"(?:area|banner|bar|block|box|container|form|links|list|notice|posts|section|slot|unit|wrap)?"
)

# Prefixes of modifier classes, which describe an element rather than identify it: "has-sidebar".
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")

# Per-language patterns for comment and related-article headings, and for advert labels.
_BOILERPLATE_HEADINGS = {
    "en": r"(?:(?:no|readers?'?|user) )?comments?|\d+ (?:repl(?:y|ies)|responses?)"
    r"|leave a (?:comment|reply)|(?:more|related) (?:articles|posts|stories)",
    "de": r"(?:keine |leser)?kommentare|\d+ kommentar|kommentar schreiben|ähnliche artikel",
    "es": r"(?:sin )?comentarios|\d+ comentario|deja un comentario|artículos relacionados",
    "fr": r"commentaires|(?:\d+|aucun|laisser un) commentaire|articles (?:liés|similaires)",
}
_ADVERT_LABELS = {
    "en": r"advertisement|sponsored(?: content| links)?",
    "de": r"anzeige|werbung",
    "es": r"publicidad",
    "fr": r"publicité",
}

_BOILERPLATE_HEADING = re.compile(
    rf"(?:\d+ )?(?:{'|'.join(_BOILERPLATE_HEADINGS.values())})(?: \(\d+\))?(?: ?:)?",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile("|".join(_ADVERT_LABELS.values()), re.IGNORECASE)
_COPYRIGHT = re.compile(r"(?:©|copyright (?:©|\(c\)|\d{4})).{0,160}", re.IGNORECASE)


@lru_cache(4096)
def naming_words(tag: str, names: tuple[str, ...]) -> frozenset[str]:
    """Return an element's tag and the individual words of its names, ignoring modifier classes."""
    identifying_names = (
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    return frozenset([tag, *"-".join(identifying_names).split("-")])


def find_boilerplate(
    elements: list[Element], blocks: list[Block]
) -> tuple[set[Element], set[Element]]:
    """Return the roots of boilerplate subtrees and the elements that wrap the main content."""
    anchors = _heading_anchors(blocks)
    flagged = {
        element
        for element in elements
        if _has_boilerplate_marker(element.tag, element.names, anchors.get(element))
    }
    flagged |= _find_nested_articles(elements, blocks, flagged)
    wrappers = _find_content_wrappers(elements, blocks, flagged)
    return flagged - wrappers, wrappers


def drop_labelled_boilerplate(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Drop advert labels, a final copyright line, and trailing sections such as "3 comments".

    A trailing section runs to the end of its container. If a sibling heading of the same or higher
    rank follows, the section is treated as main content and kept.
    """
    if blocks and _COPYRIGHT.fullmatch(blocks[-1].text):
        if not any(
            ancestor.tag in ("article", "main")
            for ancestor in _self_and_ancestors(blocks[-1].element)
        ):
            blocks = blocks[:-1]
    last_indices = _last_block_indices(elements, blocks)
    content_blocks = []
    pending_blocks = []
    section_heading = None
    for index, block in enumerate(blocks):
        element = block.element
        starts_boilerplate = (
            element.tag in HEADINGS
            and element.tag != "h1"
            and _BOILERPLATE_HEADING.fullmatch(block.text)
        )
        if section_heading and index > last_indices[section_heading.parent]:
            section_heading, pending_blocks = None, []
        elif (
            section_heading
            and not starts_boilerplate
            and _starts_next_section(element, section_heading)
        ):
            content_blocks += pending_blocks
            section_heading, pending_blocks = None, []
        if starts_boilerplate and not section_heading:
            section_heading = element
        if not _ADVERT_LABEL.fullmatch(block.text):
            (pending_blocks if section_heading else content_blocks).append(block)
    return content_blocks


def _starts_next_section(element: Element, heading: Element) -> bool:
    is_sibling = element.parent is heading.parent
    return is_sibling and element.tag in HEADINGS and element.tag <= heading.tag


def _last_block_indices(elements: list[Element], blocks: list[Block]) -> Counter:
    """Return the index of the last block in each element's subtree."""
    last_indices = Counter({block.element: index for index, block in enumerate(blocks)})
    for element in reversed(elements):
        last_indices[element.parent] = max(
            last_indices[element.parent], last_indices[element]
        )
    return last_indices


@lru_cache(4096)
def _has_boilerplate_marker(
    tag: str, names: tuple[str, ...], anchor: str | None
) -> bool:
    words = naming_words(tag, tuple(name for name in names if name != anchor))
    has_boilerplate_name = tag not in HEADINGS and any(
        map(_BOILERPLATE_NAME.fullmatch, words)
    )
    return has_boilerplate_name or tag in BOILERPLATE_TAGS


def _heading_anchors(blocks: list[Block]) -> dict[Element, str]:
    """Map sections to their heading slugs, so ``side-effects`` is not mistaken for a sidebar."""
    return {
        block.element.parent: "-".join(re.findall(r"[^\W\d_]+", block.text.lower()))
        for block in reversed(blocks)
        if block.element.tag in HEADINGS and block.element.parent.tag == "section"
        if not all(map(_BOILERPLATE_NAME.fullmatch, block.text.lower().split()))
    }


def _find_nested_articles(
    elements: list[Element], blocks: list[Block], flagged: set[Element]
) -> set[Element]:
    """Find articles nested in one with its own paragraphs, the HTML convention for user comments."""
    articles = {element for element in elements if element.tag == "article"}
    if len(articles) < 2:
        return set()
    paragraphs = (block for block in blocks if block.element.tag == "p")
    headers = {element for element in elements if element.tag == "header"}
    own_text_lengths = _unlinked_text_lengths(
        elements, paragraphs, articles | flagged | headers
    )
    closest_article = {None: None}
    for element in elements:
        closest_article[element] = (
            element if element in articles else closest_article[element.parent]
        )
    articles_with_h1 = {
        closest_article[element] for element in elements if element.tag == "h1"
    }
    nested = {
        article
        for article in articles - articles_with_h1
        if closest_article[article.parent]
    }
    return {
        article
        for article in nested
        if own_text_lengths[closest_article[article.parent]]
    }


def _find_content_wrappers(
    elements: list[Element], blocks: list[Block], flagged: set[Element]
) -> set[Element]:
    """Find the elements that wrap the main content, even if they have boilerplate markers."""
    root = elements[0]
    total_lengths = _unlinked_text_lengths(elements, blocks)
    content_lengths = _unlinked_text_lengths(elements, blocks, flagged)
    first_by_tag = {element.tag: element for element in reversed(elements)}
    wrappers = set(_self_and_ancestors(first_by_tag.get("main")))
    for tag in ("article", "h1"):
        title_length = (
            total_lengths[first_by_tag[tag]]
            if tag == "h1" and tag in first_by_tag
            else 0
        )
        wrappers.update(
            e
            for e in _self_and_ancestors(first_by_tag.get(tag))
            if 2 * (total_lengths[e] - title_length) > total_lengths[root]
        )

    # Comments may be longer than the main content, so also detect it by its title and nearby text.
    excluded = set()
    with_h1 = {element for element in elements if element.tag == "h1"}
    for element in elements:
        if (
            element.parent in excluded
            or element.tag in BOILERPLATE_TAGS
            and element.tag != "form"
        ):
            excluded.add(element)
    for element in reversed(elements):
        if element in with_h1 and element.parent:
            with_h1.add(element.parent)
    candidates = [
        e for e in elements if e.tag == "article" and e in with_h1 and e not in excluded
    ]
    if not with_h1 and not first_by_tag.keys() & {"article", "main"}:
        # With no landmarks, fall back to a text-heavy layout container around other boilerplate.
        containers = {element.parent for element in flagged} & flagged - excluded
        candidates = [
            e
            for e in elements
            if e in containers
            and _is_layout_container(e)
            and content_lengths[e] > 2 * content_lengths[root]
        ]
    return wrappers.union(
        _self_and_ancestors(
            max(candidates, key=content_lengths.__getitem__, default=None)
        )
    )


def _is_layout_container(element: Element) -> bool:
    return bool(
        naming_words(element.tag, element.names) & {"content", "form", "layout"}
    )


def _unlinked_text_lengths(
    elements: list[Element],
    blocks: Iterable[Block],
    boundaries: Container[Element] = (),
) -> Counter:
    """Return the length of non-link text in each element's subtree.

    Elements in ``boundaries`` do not contribute to their ancestors' totals.
    """
    lengths = Counter()
    for block in blocks:
        lengths[block.element] += len(block.text) - block.linked
    for element in reversed(elements):
        if element.parent and element not in boundaries:
            lengths[element.parent] += lengths[element]
    return lengths


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
