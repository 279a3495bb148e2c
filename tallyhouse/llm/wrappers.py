"""Wrapper induction: infer union-free regular expressions over the tags and text of a site's pages.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A wrapper is initialised from one page and aligned
with each subsequent page, level by level. Elements present on only one side become optional, repeated tags form
repeated groups, and text nodes become slots. Two wrappers are merged the same way, so a site's pages can be
distributed across tasks.

Labels are unique within a sequence. This keeps matching linear and makes slot statistics independent of page
order.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

from tallyhouse.llm.html_tokens import TEXT, Node

# A text counts as recurring once it appears in the same slot on this many pages.
PAGES_PER_VARIANT = 3
# A text is a template literal if it appears on more than this fraction of its slot's pages.
MIN_LITERAL_RATIO = 0.8


class Recurrence(NamedTuple):
    """A slot's distinct text count and its recurring and literal character totals across all pages."""

    variants: int
    recurring_chars: int
    literal_chars: int

    @classmethod
    def of(
        cls, histogram: Iterable[tuple[int, int, int]], slot_pages: int
    ) -> "Recurrence":
        """Build from ``histogram`` entries of (page count, number of texts with that count, their total length)."""
        variants = recurring_chars = literal_chars = 0
        for page_count, text_count, char_count in histogram:
            variants += text_count
            recurring_chars += (
                page_count * char_count if page_count >= PAGES_PER_VARIANT else 0
            )
            literal_chars += (
                page_count * char_count
                if page_count > MIN_LITERAL_RATIO * slot_pages
                else 0
            )
        return cls(variants, recurring_chars, literal_chars)


@dataclass(slots=True, eq=False)
class Group:
    """A single pattern or, if ``repeated``, any sequence of its ``members``: ``(a? b?)+``."""

    members: dict[str, "Pattern"]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        if len(self.members) > 1:
            body = (
                "("
                + " ".join(f"{member}?" for _, member in sorted(self.members.items()))
                + ")"
            )
        else:
            body = str(*self.members.values())
        return body + (("", "?"), ("+", "*"))[self.repeated][self.optional]

    def absorb(self, other: "Group", same_page: bool) -> None:
        self.repeated |= other.repeated
        for label, pattern in other.members.items():
            if self.members.setdefault(label, pattern) is not pattern:
                self.members[label].absorb(pattern, same_page)


@dataclass(slots=True, eq=False)
class Pattern:
    """An element containing a sequence of ``groups``, or a text slot, with its match statistics.

    ``texts`` maps the (hash, length) of each text in a slot to its page count. It is left empty when the pages do
    not fit in one process: the texts are then counted in a table, and only their ``summary`` is stored here.
    """

    label: str
    groups: list[Group] = field(default_factory=list)
    occurrences: int = 1
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    texts: dict[tuple[int, int], int] = field(default_factory=dict)
    summary: Recurrence | None = None

    @classmethod
    def of(cls, node: Node, with_texts: bool = True) -> "Pattern":
        """Build a wrapper from a single page or element."""
        if node.text:
            texts = {fingerprint_text(node.text): 1} if with_texts else {}
            return cls(
                TEXT, chars=len(node.text), link_chars=node.link_chars, texts=texts
            )
        groups = [
            Group({child.label: cls.of(child, with_texts)}) for child in node.children
        ]
        return cls(node.label, _collapse_repeats(groups, same_page=True))

    @staticmethod
    def from_json(text: str) -> "Pattern":
        return _deserialize_pattern(*json.loads(text))

    def to_json(self) -> str:
        """Serialize the pattern to plain JSON, which is safe to store and to load from external sources."""
        return json.dumps(_serialize_pattern(self), separators=(",", ":"))

    def __str__(self) -> str:
        return (
            TEXT
            if self.label == TEXT
            else f"<{self.label}>({' '.join(map(str, self.groups))})"
        )

    def children(self) -> Iterator["Pattern"]:
        for group in self.groups:
            yield from group.members.values()

    def recurrence(self) -> Recurrence:
        if self.summary is None:
            self.summary = Recurrence.of(
                ((pages, 1, chars) for (_, chars), pages in self.texts.items()),
                self.pages,
            )
        return self.summary

    def pages_with(self, block: Node) -> int:
        """Return the number of pages on which this slot contained the text of ``block``."""
        return block.pages or self.texts.get(fingerprint_text(block.text), 1)

    def absorb(self, other: "Pattern", same_page: bool = False) -> None:
        """Merge ``other`` in place, generalising this pattern to cover both. ``other`` must not be reused."""
        self.occurrences += other.occurrences
        self.chars += other.chars
        self.link_chars += other.link_chars
        if same_page:
            self.texts |= other.texts
        else:
            for fingerprint, page_count in other.texts.items():
                self.texts[fingerprint] = self.texts.get(fingerprint, 0) + page_count
            self.pages += other.pages
        self.summary = None
        if self.groups or other.groups:
            self.groups = _collapse_repeats(
                _align(self.groups, other.groups, same_page), same_page
            )

    def match(self, node: Node, bindings: dict[Node, "Pattern"]) -> bool:
        """Return whether ``node`` matches, recording the pattern for each element and text node in ``bindings``."""
        bindings[node], position = self, 0
        for group in self.groups:
            start = position
            end = (
                len(node.children)
                if group.repeated
                else min(start + 1, len(node.children))
            )
            while position < end and (
                member := group.members.get(node.children[position].label)
            ):
                if not member.match(node.children[position], bindings):
                    return False
                position += 1
            if position == start and not group.optional:
                return False
        return position == len(node.children)


def fingerprint_text(text: str) -> tuple[int, int]:
    return xxhash.xxh3_64_intdigest(text.encode()), len(text)


def iter_keyed_slots(host: str, wrapper: Pattern) -> Iterator[tuple[int, Pattern]]:
    """Yield (key, slot) pairs, where the key is a hash of the host and the slot's label path."""
    stack = [(_hash_key(host, 0), wrapper)]
    while stack:
        key, pattern = stack.pop()
        if pattern.label == TEXT:
            yield key, pattern
        stack += [(_hash_key(child.label, key), child) for child in pattern.children()]


def iter_keyed_blocks(host: str, page: Node) -> Iterator[tuple[int, int, Node]]:
    """Yield (slot key, text key, block) for each text block. The text key is scoped to the slot."""
    stack = [(_hash_key(host, 0), page)]
    while stack:
        key, node = stack.pop()
        if node.text:
            yield key, _hash_key(node.text, key), node
        else:
            stack += [(_hash_key(child.label, key), child) for child in node.children]


def _hash_key(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _serialize_pattern(pattern: Pattern) -> list:
    groups = [
        [
            [*map(_serialize_pattern, group.members.values())],
            group.optional,
            group.repeated,
        ]
        for group in pattern.groups
    ]
    counts = [pattern.occurrences, pattern.pages, pattern.chars, pattern.link_chars]
    return [
        pattern.label,
        groups,
        counts,
        sorted(pattern.texts.items()),
        pattern.summary,
    ]


def _deserialize_pattern(
    label: str, groups: list, counts: list[int], texts: list, summary: list[int] | None
) -> Pattern:
    def build_group(members: list, optional: bool, repeated: bool) -> Group:
        return Group(
            {member[0]: _deserialize_pattern(*member) for member in members},
            optional,
            repeated,
        )

    page_counts = {tuple(fingerprint): count for fingerprint, count in texts}
    return Pattern(
        label,
        [build_group(*fields) for fields in groups],
        *counts,
        page_counts,
        summary and Recurrence(*summary),
    )


def _align(left: list[Group], right: list[Group], same_page: bool) -> list[Group]:
    """Align two sequences. On a mismatch, look ahead for a common label and mark skipped groups as optional."""
    label_index = {
        label: index for index, group in enumerate(right) for label in group.members
    }
    aligned, position = [], 0

    def append_optional(groups: list[Group]) -> None:
        for group in groups:
            group.optional = True
        aligned.extend(groups)

    for group in left:
        index = min(
            (
                label_index[label]
                for label in group.members
                if label_index.get(label, -1) >= position
            ),
            default=None,
        )
        if index is None:
            append_optional([group])
            continue
        append_optional(right[position:index])
        group.optional |= right[index].optional
        group.absorb(right[index], same_page)
        aligned.append(group)
        position = index + 1
    append_optional(right[position:])
    return aligned


def _collapse_repeats(groups: list[Group], same_page: bool) -> list[Group]:
    """When a label repeats, merge all groups from its previous occurrence into one repeated group."""
    if len(groups) < 2:
        return groups
    collapsed, label_index = [], {}
    for group in groups:
        first_index = min(
            label_index.get(label, len(collapsed)) for label in group.members
        )
        collapsed.append(group)
        label_index.update(dict.fromkeys(group.members, first_index))
        while len(collapsed) > first_index + 1:
            head = collapsed[first_index]
            tail = collapsed.pop()
            head.absorb(tail, same_page)
            head.repeated, head.optional = True, head.optional and tail.optional
            label_index.update(dict.fromkeys(tail.members, first_index))
    return collapsed
