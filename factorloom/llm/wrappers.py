"""Infer a site's template as a union-free regular expression over its pages' tokens.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001). The first page is the initial wrapper,
and each subsequent page is aligned with it. On a mismatch the wrapper is generalized: with a
repeated group if either side repeats the terms just matched, and with an optional group otherwise.
Text that differs between pages becomes a slot. The token streams are well nested, so alignment
proceeds one nesting level at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from factorloom.llm.html_tokens import PROSE_TAGS, TEXT, Node, Page

_MAX_REPEAT_LENGTH = 4
_SERIAL_NUMBER = re.compile("[0-9]{2,}")


@dataclass(eq=False)
class Term:
    """An element or text node of the template. ``members`` holds the page nodes it matches."""

    label: str
    members: list[Node]
    optional: bool = False
    repeated: bool = False
    content: list[Group] = field(default_factory=list)

    @cached_property
    def constant(self) -> str | None:
        """The text shared by all members, or None for an element or a slot."""
        text = self.members[0].text
        return (
            text
            if text and all(member.text == text for member in self.members)
            else None
        )

    def terms(self) -> Iterator[Term]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += [child for group in term.content for child in group.terms][::-1]

    def __str__(self) -> str:
        fragments, stack = [], [self]
        while stack:
            part = stack.pop()
            if isinstance(part, str):
                fragments.append(part)
                continue
            quantifier = (
                ("*" if part.optional else "+")
                if part.repeated
                else "?" * part.optional
            )
            stack += reversed(
                ["(", *part.body(), f"){quantifier}"] if quantifier else part.body()
            )
        return "".join(fragments)

    def body(self) -> list[str | Group]:
        """Return the parts used to render the term, without its quantifier."""
        if self.label == TEXT:
            return [repr(self.constant) if self.constant else TEXT]
        return [f"<{self.label}>", *self.content, "</>"]


@dataclass(eq=False)
class Group:
    """A single term, or a sequence of terms with distinct labels that repeats as a unit."""

    terms: list[Term]
    optional: bool = False
    repeated: bool = False

    def labels(self) -> list[str]:
        """Return the term labels in order."""
        return [term.label for term in self.terms]

    def body(self) -> list[Term]:
        """Return the parts used to render the group, without its quantifier."""
        return self.terms


def infer_wrapper(pages: Sequence[Page]) -> Term:
    """Infer a wrapper that matches all pages, assigning each node to exactly one term."""
    _label_nodes(pages)
    root = Term("body", [page.nodes[0] for page in pages])
    stack = [root]
    while stack:
        term = stack.pop()
        first, *rest = term.members
        term.content = [Group([Term(node.label, [node])]) for node in first.children]
        for member in rest:
            term.content = _Alignment(term.content, member.children).generalized()
        stack += [
            child
            for group in term.content
            for child in group.terms
            if child.label != TEXT
        ]
    return root


def _label_nodes(pages: Sequence[Page]) -> None:
    """Label nodes by tag, qualifying layout elements by first cross-page name or first child tag."""
    page_counts = Counter(
        name
        for page in pages
        for name in {n for node in page.nodes for n in node.names}
    )
    for node in (node for page in pages for node in page.nodes):
        names = [
            name for name in node.names if page_counts[name] > 1 or len(pages) == 1
        ]
        if names and node.tag not in PROSE_TAGS:
            node.label = f"{node.tag}.{_SERIAL_NUMBER.sub('', names[0])}"
        elif node.children and node.tag in ("div", "section"):
            node.label = f"{node.tag}:{node.children[0].tag}"
        else:
            node.label = node.tag


class _Alignment:
    """Left-to-right alignment of a wrapper's groups with a page's sibling nodes."""

    def __init__(self, wrapper: list[Group], nodes: list[Node]):
        self.done: list[Group] = []
        # Both are stacks, with the next item on top.
        self.ahead = wrapper[::-1]
        self.nodes = [(node.label, node) for node in reversed(nodes)]
        self.last_place: dict[str, int] = {}
        for idx, group in enumerate(self.ahead):
            for term in group.terms:
                self.last_place.setdefault(term.label, idx)

    def generalized(self) -> list[Group]:
        while self.nodes or self.ahead:
            if (
                self.nodes
                and self.ahead
                and self.nodes[-1][0] in self.ahead[-1].labels()
            ):
                self._match(self.ahead.pop())
            elif not any(self._fold(size) for size in range(1, _MAX_REPEAT_LENGTH + 1)):
                self._make_optional()
        return self.done

    def _match(self, group: Group) -> None:
        """Assign the next matching node to a group, continuing greedily if the group repeats."""
        labels, prev_idx = group.labels(), None
        while (
            self.nodes
            and self.nodes[-1][0] in labels
            and (group.repeated or prev_idx is None)
        ):
            label, node = self.nodes.pop()
            idx = labels.index(label)
            group.terms[idx].members.append(node)
            if len(labels) > 1:
                self._step(group, prev_idx, idx)
            prev_idx = idx
        if prev_idx is not None:
            for term in group.terms[prev_idx + 1 :]:
                term.optional = True
        self.done.append(group)

    @staticmethod
    def _step(group: Group, prev_idx: int | None, idx: int) -> None:
        """Relax a repeated group's quantifiers so term ``idx`` can directly follow ``prev_idx``."""
        if idx == prev_idx:
            group.terms[idx].repeated = True
            return
        next_idx = 0 if prev_idx is None else prev_idx + 1
        for offset in range((idx - next_idx) % len(group.terms)):
            group.terms[(next_idx + offset) % len(group.terms)].optional = True

    def _fold(self, size: int) -> bool:
        """If either side repeats the last ``size`` terms, merge all copies into a repeated group."""
        pattern = _get_single_term_labels(self.done[-size:])
        lookahead = [label for label, _ in self.nodes[: -size - 1 : -1]]
        is_repeated = pattern in (
            lookahead,
            _get_single_term_labels(self.ahead[: -size - 1 : -1]),
        )
        if len(set(pattern)) != size or not is_repeated:
            return False
        copies = []
        while _get_single_term_labels(self.done[-size:]) == pattern:
            copies.append([self.done.pop() for _ in pattern][::-1])
        while _get_single_term_labels(self.ahead[: -size - 1 : -1]) == pattern:
            copies.append([self.ahead.pop() for _ in pattern])

        merged = Group(
            [], all(group.optional for copy in copies for group in copy), repeated=True
        )
        for label, label_groups in zip(pattern, zip(*copies)):
            term = Term(
                label,
                [member for group in label_groups for member in group.terms[0].members],
            )
            term.optional = size > 1 and any(group.optional for group in label_groups)
            term.repeated = size > 1 and any(group.repeated for group in label_groups)
            merged.terms.append(term)
        self._match(merged)
        return True

    def _make_optional(self) -> None:
        """Mark groups missing from the page optional, or add an optional group for a new node."""
        label = self.nodes[-1][0] if self.nodes else None
        if label is None or self.last_place.get(label, len(self.ahead)) < len(
            self.ahead
        ):
            while self.ahead and label not in self.ahead[-1].labels():
                self.ahead[-1].optional = True
                self.done.append(self.ahead.pop())
        else:
            self._match(Group([Term(label, [])], optional=True))


def _get_single_term_labels(groups: list[Group]) -> list[str]:
    """Return the labels of single-term groups, or an empty list if any group has several terms."""
    labels = [term.label for group in groups for term in group.terms]
    return labels if len(labels) == len(groups) else []
