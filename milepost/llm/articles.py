"""Extract the article text from a page using its site's wrapper.

The wrapper provides information that a single page can't: which texts are template boilerplate,
which slots usually hold prose or links, and which elements are lists of records such as comments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import sqrt
from typing import NamedTuple

from milepost.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, TEXT_TAG, Node
from milepost.llm.wrappers import Pattern, Wrapper

# A text is boilerplate if its occurrences reach this fraction of a slot's texts or of the pages.
BOILERPLATE_RATIO = 0.9
MIN_OCCURRENCES = 4
SHORT_FIELD_CHARS = 48
RECORD_TAGS = frozenset("article div li section".split())
ARTICLE_TAGS = frozenset(["article", "main"])


class ElementContext(NamedTuple):
    """An ``element`` and the context that its text inherits from it and its ancestors."""

    element: Node
    container: Node
    depth: int = 1
    in_article: bool = False
    in_chrome: bool = False
    record: Node | None = None

    def enter(self, element: Node, is_chrome: bool, is_record: bool) -> ElementContext:
        return ElementContext(
            element,
            element if element.tag in CONTAINER_TAGS else self.container,
            self.depth + 1,
            self.in_article or element.tag in ARTICLE_TAGS,
            self.in_chrome or is_chrome,
            self.record or (element if is_record else None),
        )


class TextBlock(NamedTuple):
    """A run of text with its element context (``place``) and content score (``worth``)."""

    text: str
    place: ElementContext
    worth: float
    times_seen: int
    is_fixed: bool
    is_links: bool

    @property
    def tag(self) -> str:
        return self.place.element.tag


def extract_article_text(page: Node, wrapper: Wrapper) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    The article body is the container whose direct blocks have the highest total content score.
    """
    wrapper.forget_rare_names(page)
    blocks = _iter_blocks(page, wrapper.root)
    blocks = [block for block in blocks if not block.is_links or block.tag == "h1"]
    scores, last_indices = Counter(), {}
    for index, block in enumerate(blocks):
        container = block.place.container
        scores[container] += block.worth
        last_indices[container] = index
    if not blocks:
        return ""
    body = max(scores, key=scores.get)
    title_candidates = reversed(blocks[: last_indices[body] + 1])
    title = next(
        (b for b in title_candidates if b.tag == "h1" and not b.is_fixed), None
    )
    article_nodes = set(_find_article_root(body, title).walk())
    ancestor_labels = {node.label for node in body.lineage()}

    def is_article_block(index: int, block: TextBlock) -> bool:
        record = block.place.record
        is_comment = (
            index > last_indices[body]
            and record
            and record.label not in ancestor_labels
        )
        return block is title or (
            block.place.element in article_nodes and not is_comment
        )

    article_blocks = [
        block for index, block in enumerate(blocks) if is_article_block(index, block)
    ]
    full_text = "\n\n".join(block.text for block in article_blocks)
    filtered_text = "\n\n".join(
        block.text for block in article_blocks if not block.is_fixed
    )
    # If most of an article looks like boilerplate, it is duplicated across the site.
    is_duplicate = 2 * len(filtered_text) <= len(full_text) and not (
        title and title.times_seen < 2
    )
    return full_text if is_duplicate else filtered_text


def _find_article_root(body: Node, title: TextBlock | None) -> Node:
    """Find the element that contains all of the article's sections, and its title if nearby."""
    ancestors = body.lineage()
    for node in ancestors:
        if node.tag == "article":
            return node
    for node in ancestors[:-1][:3]:
        if title and node in title.place.element.lineage():
            return node
    is_section = (
        body.parent
        and sum(child.label == body.label for child in body.parent.parts) > 1
    )
    return body.parent if is_section else body


def _iter_blocks(page: Node, root_pattern: Pattern) -> Iterator[TextBlock]:
    """Yield a page's text blocks using its pattern. Skip page chrome, except article headings."""
    stack = [(page, root_pattern, ElementContext(page, page))]
    while stack:
        node, pattern, context = stack.pop()
        if node.tag != TEXT_TAG:
            stack += reversed(list(_iter_candidate_parts(node, pattern, context, page)))
            continue
        block = _build_block(node, pattern, root_pattern.count, context)
        if not context.in_chrome or _is_article_heading(block):
            yield block


def _iter_candidate_parts(
    node: Node, pattern: Pattern | None, context: ElementContext, page: Node
) -> Iterator[tuple]:
    """Yield the child nodes that may contain article text, with their patterns and contexts."""
    index = 0
    for child in node.parts:
        is_chrome = child.is_chrome and not _wraps_article(child, page)
        if is_chrome and "header" not in child.label:
            continue
        index = pattern.find(child.label, index or 0) if pattern else None
        child_pattern = None if index is None else pattern.parts[index]
        is_record = (
            child.tag in RECORD_TAGS
            and child_pattern is not None
            and _is_record(child_pattern, pattern)
        )
        yield child, child_pattern, (
            context
            if child.tag == TEXT_TAG
            else context.enter(child, is_chrome, is_record)
        )


def _build_block(
    node: Node, slot: Pattern | None, page_count: int, context: ElementContext
) -> TextBlock:
    length = len(node.text)
    slot = slot or Pattern(TEXT_TAG, count=1, chars=length, linked=node.linked)
    occurrences = node.times_seen or slot.times_seen(node.text)
    is_boilerplate = occurrences >= max(
        MIN_OCCURRENCES, BOILERPLATE_RATIO * min(slot.count, page_count)
    )
    is_link_dense = 2 * slot.linked > slot.chars and 2 * node.linked > length
    score = sqrt(
        (length - node.linked) * (slot.chars - slot.linked) / slot.count
    ) / max(occurrences, 1)
    if context.record:
        score /= 4
    elif context.in_article:
        score *= 4
    return TextBlock(
        node.text, context, score, occurrences, is_boilerplate, is_link_dense
    )


def _is_article_heading(block: TextBlock) -> bool:
    """Check whether a block is an article heading rather than the site name.

    A site name appears near the document root or repeats on other pages.
    """
    is_unique = block.times_seen < 2 and block.place.depth > 3
    return block.tag in HEADING_TAGS and (is_unique or block.place.in_article)


def _is_record(pattern: Pattern, parent: Pattern) -> bool:
    """Check for a repeating multi-field pattern with a short first field, like an author or date."""
    if not (
        pattern.repeated and pattern.count > parent.count and len(pattern.parts) > 1
    ):
        return False
    tags = [child.label.partition(".")[0] for child in pattern.parts]
    first_field = pattern.parts[0]
    while first_field.parts:
        first_field = first_field.parts[0]
    is_outline = tags[0] in ("h1", "h2", "h3") or tags[1] in ("ol", "ul")
    return (
        not is_outline
        and 0 < first_field.chars <= SHORT_FIELD_CHARS * first_field.count
    )


def _wraps_article(element: Node, page: Node) -> bool:
    """Check whether apparent chrome, like a form or ``with-sidebar``, wraps the main content."""
    if element.tag in ("aside", "footer", "header", "nav"):
        return False
    if not element.has_title:
        return element.tag == "main"
    return element.tag in ARTICLE_TAGS or 2 * element.length > page.length
