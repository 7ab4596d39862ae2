"""Detect comments, teasers and adverts by text or structure when no class name identifies them.

Some are introduced by a *caption*, such as "3 comments". Others have a *byline* (`is_signed`): they
start or end with a label, such as a name or a link, where an article section would have a heading
or a sentence. A single byline is a weak signal, so the site-level tree determines which of these
elements form a thread.
"""

import re
from collections import Counter
from dataclasses import dataclass

from runframe.llm.markup import HEADING, LABEL, MAIN, PARAGRAPH, SUSPECT, Page

# Common thread headings and advert labels in English, German, French and Spanish.
_THREAD_CAPTION = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user |no |one )?(?:comments?|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|read (?:more|next)|you (?:may|might) also like"
    r"|(?:leser)?kommentare?|commentaires?|comentarios?)[\W\d]*"
    r"|\d+ (?:comments?|replies|responses?|thoughts?)(?: (?:on|to) [\"“].*)?",
    re.IGNORECASE,
)
_ADVERT_CAPTION = re.compile(
    r"\W*(?:advertisement|sponsored(?: content| links?)?|anzeige|werbung|publicité|publicidad)\W*",
    re.IGNORECASE,
)
_ADVERT_BLOCKS = 3
_ENTRY_KINDS = ("article.", "div.", "li.", "section.")


@dataclass(slots=True)
class _Subtree:
    """Block index range and content flags for an element and its descendants."""

    first: int
    last: int = -1
    last_own_paragraph: int = -1
    has_heading: bool = False
    has_title: bool = False

    @property
    def n_blocks(self) -> int:
        return max(0, self.last - self.first + 1)


def mark_asides(page: Page) -> Page:
    """Return the page with byline elements flagged and captioned elements marked as suspect."""
    subtrees = _build_subtrees(page)
    _flag_byline_elements(page, subtrees)
    dropped_indices = set()
    for block_idx, ((element_idx, text), form) in enumerate(
        zip(page.blocks, page.forms, strict=True)
    ):
        if form == HEADING and _THREAD_CAPTION.fullmatch(text):
            if container_idx := _find_element_starting_at(block_idx, page, subtrees):
                _mark_suspect(page, container_idx)
            elif block_idx + 1 < len(page.blocks):
                if page.elements[
                    entry_idx := _find_element_starting_at(
                        block_idx + 1, page, subtrees
                    )
                ].is_signed:
                    _mark_suspect(page, entry_idx)
                    page.elements[element_idx].texts.remove(text)
                    dropped_indices.add(block_idx)
        elif form != PARAGRAPH and _ADVERT_CAPTION.fullmatch(text):
            container_idx = _find_element_starting_at(block_idx, page, subtrees)
            if container_idx and subtrees[container_idx].n_blocks <= _ADVERT_BLOCKS:
                _mark_suspect(page, container_idx)
            elif form == LABEL:
                page.elements[element_idx].texts.remove(text)
                dropped_indices.add(block_idx)
    if not dropped_indices:
        return page
    retained_indices = [i for i in range(len(page.blocks)) if i not in dropped_indices]
    return Page(
        page.elements,
        [page.blocks[i] for i in retained_indices],
        [page.forms[i] for i in retained_indices],
    )


def _build_subtrees(page: Page) -> list[_Subtree]:
    subtrees = [
        _Subtree(len(page.blocks), has_title=element.has_title)
        for element in page.elements
    ]
    for block_idx, ((element_idx, _), form) in enumerate(
        zip(page.blocks, page.forms, strict=True)
    ):
        subtree = subtrees[element_idx]
        subtree.first, subtree.last = min(subtree.first, block_idx), block_idx
        subtree.has_heading |= form == HEADING
        if form == PARAGRAPH:
            subtree.last_own_paragraph = block_idx
    for element, subtree in zip(page.elements[:0:-1], subtrees[:0:-1], strict=True):
        parent = subtrees[element.parent]
        parent.first, parent.last = min(parent.first, subtree.first), max(
            parent.last, subtree.last
        )
        parent.has_heading |= subtree.has_heading
        parent.has_title |= subtree.has_title
    return subtrees


def _flag_byline_elements(page: Page, subtrees: list[_Subtree]) -> None:
    """Flag elements that start or end with a byline.

    How-to steps and interview turns are excluded because the parent's text continues after them.
    """
    sibling_counts = Counter()
    for element, subtree in zip(page.elements, subtrees, strict=True):
        element.is_signed = (
            subtree.n_blocks > 1
            and (
                page.forms[subtree.last] == LABEL
                or (page.forms[subtree.first] == LABEL and not subtree.has_heading)
            )
            and not subtree.has_title
            and element.role != MAIN
            and element.kind.startswith(_ENTRY_KINDS)
            and subtrees[element.parent].last_own_paragraph < subtree.first
        )
        if element.is_signed:
            sibling_counts[element.parent, element.kind] += 1
    for (parent_idx, _), count in sibling_counts.items():
        page.elements[parent_idx].n_signed = max(
            page.elements[parent_idx].n_signed, count
        )


def _find_element_starting_at(
    block_idx: int, page: Page, subtrees: list[_Subtree]
) -> int:
    """Return the index of the innermost multi-block element that starts at `block_idx`.

    Falls back to the root (0) if there is no such element or it has the title.
    """
    element_idx = page.blocks[block_idx][0]
    while element_idx and subtrees[element_idx].n_blocks == 1:
        element_idx = page.elements[element_idx].parent
    return (
        element_idx
        if subtrees[element_idx].first == block_idx
        and not page.elements[element_idx].has_title
        else 0
    )


def _mark_suspect(page: Page, element_idx: int) -> None:
    page.elements[element_idx].role = max(page.elements[element_idx].role, SUSPECT)
