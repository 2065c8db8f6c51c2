"""Lenient HTML parser that builds a tree of block elements and text nodes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

TEXT_TAG = "#text"

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Tags grouped by role. Any other tag is treated as inline, unless its name contains a hyphen.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
BLOCK_TAGS = HEADING_TAGS.union(
    CONTAINER_TAGS,
    """address blockquote caption center dd details dialog dl dt fieldset figcaption figure hgroup
    legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split(),
)
BREAK_TAGS = frozenset("body head hr html".split())
VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])
IGNORED_TAGS = RAW_TEXT_TAGS.union(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and words in class, id or role attributes, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)


class Node:
    """An element with children in ``parts``, or a ``text`` node with ``linked`` link characters.

    ``times_seen`` counts the site's occurrences of the text at this position, for cases where its
    wrapper is inconclusive. ``length`` is the number of non-link characters in the subtree, and
    ``has_title`` is whether the subtree contains text in an h1.
    """

    __slots__ = "tag label is_chrome parent parts text linked times_seen length has_title".split()

    def __init__(
        self, tag: str, label: str, parent: Node | None, is_boilerplate: bool = False
    ) -> None:
        self.tag = tag
        self.label = label
        self.is_chrome = is_boilerplate
        self.parent = parent
        self.parts: list[Node] = []
        self.text, self.linked, self.times_seen = "", 0, 0
        self.length, self.has_title = 0, False
        if parent is not None:
            # Label an unnamed container with the tag of its first child.
            if not parent.parts and parent.label in ("div", "section", "td"):
                parent.label += f">{tag}"
            parent.parts.append(self)

    def lineage(self) -> list[Node]:
        """Return this node and its ancestors, innermost first."""
        nodes = [self]
        while nodes[-1].parent is not None:
            nodes.append(nodes[-1].parent)
        return nodes

    def walk(self) -> list[Node]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.parts
        return nodes

    def named(self) -> Iterator[Node]:
        """Iterate over the elements in this subtree whose label includes a class, id or role."""
        return (node for node in self.walk() if "." in node.label)

    def forget_name(self) -> None:
        """Replace the label's name with a wildcard, keeping only a header or boilerplate marker."""
        role = "header" if "header" in self.label else "chrome"
        self.label = f"{self.tag}.*{role if self.is_chrome else ''}"


def parse(html: str) -> Node:
    """Parse ``html`` and return the body node. Accepts any string and runs in linear time."""
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while markup := MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag not in IGNORED_TAGS:
            builder.open(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _end_tag_pattern(tag).search(html, pos):
                pos = end_match.end()
            elif tag in RAW_TEXT_TAGS:
                pos = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[pos:])
    return builder.finish()


@lru_cache(maxsize=len(IGNORED_TAGS))
def _end_tag_pattern(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\s*>", re.IGNORECASE)


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return ``(label, is_boilerplate)``. The label omits digits, which vary between pages."""
    if not attributes:
        return tag, tag in BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = [
        [word.lower() for word in NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_word = any(BOILERPLATE_WORDS.intersection(name) for name in words)
    label = f"{tag}.{'-'.join(words[0])}"[:64] if words else tag
    return label, tag in BOILERPLATE_TAGS or is_hidden or has_boilerplate_word


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = self.current = Node("body", "body", None)
        self.open_tags: dict[str, int] = defaultdict(int)
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False
        self.muted: list[str] = []

    def add_text(self, raw: str) -> None:
        if self.muted:
            return
        text = unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", raw)) if "&" in raw else raw
        self.pieces.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def end_block(self) -> None:
        self.muted.clear()
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            block = Node(TEXT_TAG, TEXT_TAG, self.current)
            block.text, block.linked = text, min(self.linked, len(text))
            block.length = len(text) - block.linked
            self.current.length += block.length
            self.current.has_title |= self.current.tag == "h1"
        self.pieces, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BREAK_TAGS:
            self.end_block()
        elif tag in BLOCK_TAGS or "-" in tag:
            self.end_block()
            while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            label, is_boilerplate = _classify_element(tag, attributes)
            self.current = Node(tag, label, self.current, is_boilerplate)
            self.open_tags[tag] += 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag not in VOID_TAGS:
            self.in_link |= tag == "a"
            is_plain_link = tag == "a" and attributes.count("=") == 1
            if tag in self.muted[-1:] or (
                not is_plain_link and _classify_element(tag, attributes)[1]
            ):
                self.muted.append(tag)

    def close(self, tag: str) -> None:
        if tag in BREAK_TAGS:
            self.end_block()
        elif tag in BLOCK_TAGS or "-" in tag:
            self.end_block()
            self.in_link = False
            if self.open_tags[tag]:
                while self._leave() != tag:
                    pass
        else:
            self.in_link &= tag != "a"
            if tag in self.muted[-1:]:
                self.muted.pop()

    def finish(self) -> Node:
        self.end_block()
        while self.current is not self.root:
            self._leave()
        return self.root

    def _leave(self) -> str:
        closed_node, self.current = self.current, self.current.parent
        self.current.length += closed_node.length
        self.current.has_title |= closed_node.has_title
        self.open_tags[closed_node.tag] -= 1
        return closed_node.tag
