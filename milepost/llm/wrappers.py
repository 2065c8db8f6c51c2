"""Infer a site's template as a union-free regular expression over tags and text.

A wrapper starts empty and is aligned with each page in turn. On a mismatch it is generalised: tags
present on only one side become optional, a recurrence of an earlier tag closes a repeated group,
and differing strings become a text slot. Two wrappers are merged the same way, so inference for
one site can be distributed across tasks. See Crescenzi, Mecca and Merialdo, "RoadRunner: towards
automatic data extraction from large web sites", VLDB 2001.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate, pairwise

from milepost.llm.html_tree import TEXT_TAG, Node


@dataclass(slots=True)
class Pattern:
    """An element or text node of the template, with statistics aggregated across all pages.

    A repeated group is a run of ``repeated`` parts, in which all but the first are ``joined``.
    ``strings`` maps text checksums to exact occurrence counts.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    count: int = 0
    chars: int = 0
    linked: int = 0
    strings: dict[int, int] = field(default_factory=dict)
    parts: list[Pattern] = field(default_factory=list)

    def find(self, label: str, start: int = 0) -> int | None:
        """Return the index of the child with ``label``, searching circularly from ``start``."""
        for index in range(start - len(self.parts), start):
            if self.parts[index].label == label:
                return index % len(self.parts)
        return None

    def groups(self) -> list[list[Pattern]]:
        """Split the children into lists, keeping each repeated group together."""
        starts = [index for index, child in enumerate(self.parts) if not child.joined]
        return [
            self.parts[start:end] for start, end in pairwise([*starts, len(self.parts)])
        ]

    def times_seen(self, text: str) -> int:
        return self.strings.get(checksum(text), 0) if self.strings else 0

    def __str__(self) -> str:
        """Format the pattern as an expression, such as ``<ul>(<li>#slot</li>)+</ul>``."""
        if self.label == TEXT_TAG:
            return "#fixed" if self.count in self.strings.values() else "#slot"
        fragments = []
        for group in self.groups():
            inner = "".join(
                f"({child})?" if child.optional else str(child) for child in group
            )
            fragments.append(f"({inner})+" if group[0].repeated else inner)
        return f"<{self.label}>{''.join(fragments)}</{self.label}>"


class Wrapper:
    """The template of one site. ``root.count`` is the number of pages it was learned from.

    ``names`` maps tags whose names vary between pages, such as headings named after their text, to
    their recurring labels. All other elements with such a tag share one pattern per position.
    """

    def __init__(
        self,
        root: Pattern | None = None,
        size: int = 1,
        names: dict[str, list[str]] | None = None,
    ) -> None:
        self.root = root or Pattern("body")
        self.size = size
        self.names = {tag: set(labels) for tag, labels in (names or {}).items()}

    def forget_rare_names(self, page: Node) -> None:
        """Strip rare element names from ``page`` in place so its labels match this wrapper's."""
        if not self.names:
            return
        for node in page.named():
            if node.tag in self.names and node.label not in self.names[node.tag]:
                node.forget_name()

    def add_page(self, page: Node, count_texts: bool = True) -> None:
        self.forget_rare_names(page)
        queue = [(self.root, page)]
        for pattern, node in queue:
            if node.text:
                text_counts = {checksum(node.text): 1} if count_texts else {}
                _add_text(pattern, len(node.text), node.linked, text_counts)
            else:
                for index, child in self._align(pattern, node.parts):
                    queue.append((pattern.parts[index], child))
            pattern.count += 1

    def merge(self, other: Wrapper) -> None:
        self.names |= other.names
        queue = [(self.root, other.root)]
        for pair in queue:
            queue += self._add_pattern(*pair)

    def _add_pattern(
        self, pattern: Pattern, other: Pattern
    ) -> list[tuple[Pattern, Pattern]]:
        """Merge one tree level and return the child pairs that still need merging."""
        child_pairs = []
        for index, child in self._align(pattern, other.parts):
            pattern.parts[index].optional |= child.optional
            child_pairs.append((pattern.parts[index], child))
        for group in other.groups():
            indices = {pattern.find(child.label) for child in group} - {None}
            if group[0].repeated and indices:
                _mark_repeated(pattern.parts, min(indices), max(indices))
        pattern.count += other.count
        _add_text(pattern, other.chars, other.linked, other.strings)
        return child_pairs

    def _align(
        self, pattern: Pattern, sample: list[Node] | list[Pattern]
    ) -> Iterator[tuple]:
        """Generalise ``pattern`` to accept ``sample``, yielding (child index, sample node)."""
        children = pattern.parts
        index = -1
        is_first_pass = pattern.count == 0
        labels = {child.label for child in children}
        for node in sample:
            match_index = (
                pattern.find(node.label, max(index, 0))
                if node.label in labels
                else None
            )
            if match_index is None:
                labels.add(node.label)
                match_index = index + 1
                in_group = match_index < len(children) and children[match_index].joined
                children.insert(
                    match_index,
                    Pattern(node.label, not is_first_pass, in_group, in_group),
                )
                self.size += 1
            elif match_index <= index:
                _mark_repeated(children, match_index, index)
                is_first_pass &= match_index == len(children) - 1
            for skipped in children[index + 1 : match_index]:
                skipped.optional = True
            index = match_index
            yield index, node
        for missing in children[index + 1 :]:
            missing.optional = True

    def to_bytes(self) -> bytes:
        """Serialise the wrapper, listing patterns breadth-first with their child counts."""
        patterns, rows = [self.root], []
        for pattern in patterns:
            *fields, children = (getattr(pattern, name) for name in Pattern.__slots__)
            rows.append([*fields, len(children)])
            patterns += children
        names = {tag: sorted(self.names[tag]) for tag in sorted(self.names)}
        return zlib.compress(json.dumps([rows, names]).encode(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> Wrapper:
        rows, names = json.loads(zlib.decompress(data))
        patterns = [
            Pattern(
                *fields,
                {int(text_hash): count for text_hash, count in text_counts.items()},
            )
            for *fields, text_counts, _ in rows
        ]
        offsets = accumulate((row[-1] for row in rows), initial=1)
        for pattern, (start, end) in zip(patterns, pairwise(offsets)):
            pattern.parts = patterns[start:end]
        return cls(patterns[0], len(patterns), names)


def _mark_repeated(patterns: list[Pattern], first: int, last: int) -> None:
    """Mark ``patterns[first:last + 1]`` as a repeated group.

    Overlapping groups are merged into one group whose members are all optional.
    """
    start, end = first, last + 1
    while patterns[start].joined:
        start -= 1
    while end < len(patterns) and patterns[end].joined:
        end += 1
    group = patterns[start:end]
    is_same_group = (start, end) == (first, last + 1) and all(
        pattern.joined for pattern in group[1:]
    )
    overlaps = not is_same_group and any(pattern.repeated for pattern in group)
    for pattern in group:
        pattern.repeated, pattern.joined = True, pattern is not group[0]
        pattern.optional |= overlaps


def _add_text(
    pattern: Pattern, chars: int, linked: int, text_counts: dict[int, int]
) -> None:
    pattern.chars += chars
    pattern.linked += linked
    for text_hash, count in text_counts.items():
        pattern.strings[text_hash] = pattern.strings.get(text_hash, 0) + count


def slots(root: Node | Pattern) -> list[tuple[int, Node | Pattern]]:
    """Return (label path hash, node) for each text node of a page or template."""
    nodes = [(0, root)]
    for path, node in nodes:
        nodes += [(_extend_path_hash(path, child.label), child) for child in node.parts]
    return [(path, node) for path, node in nodes if node.label == TEXT_TAG]


@lru_cache(maxsize=2**14)
def _extend_path_hash(path: int, label: str) -> int:
    return checksum(f"{path} {label}")


def checksum(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)
