"""The subset of the CSS cascade that controls text visibility and layout.

Supports tag, class, id and attribute (presence or equality) selectors, joined by the descendant and child
combinators. Other selectors, and rules inside at-rules, are ignored.

All selectors are stored in one trie, which is traversed alongside the DOM. A rule therefore adds no cost outside
the elements that match its selector prefix.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from bankmart.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style-type)\s*+:\s*+([a-z-]+)[^;!]*+(!\s*+important)?"
)
_SIMPLE_SELECTOR = re.compile(
    r"""([.#]?[\w-]++|\*)|\[\s*+([\w-]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\]"""
)
_COMPOUND = re.compile(rf"\s*+(>?)\s*+((?:{_SIMPLE_SELECTOR.pattern})++)")
_SELECTOR = re.compile(r"(?:[^,(\[]++|\([^)]*+\)?|\[[^\]]*+\]?)++")
_ANY = "*"


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence: for each property, the greatest one applies."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    order: tuple[int, int]
    name: str
    value: str


@dataclass(eq=False)
class _SelectorIndex:
    """Outgoing trie edges. Each is a compound selector, indexed by one of its simple selectors."""

    by_test: dict[str, dict[frozenset[str], _SelectorNode]] = field(
        default_factory=dict
    )

    def step(self, compound: frozenset[str]) -> _SelectorNode:
        return self.by_test.setdefault(min(compound, default=_ANY), {}).setdefault(
            compound, _SelectorNode()
        )

    def matching(self, matched_selectors: set[str]) -> list[_SelectorNode]:
        buckets = (
            self.by_test[selector]
            for selector in matched_selectors
            if selector in self.by_test
        )
        return [
            node
            for bucket in buckets
            for compound, node in bucket.items()
            if compound <= matched_selectors
        ]


@dataclass(eq=False)
class _SelectorNode:
    """Trie node for a selector prefix, with the declarations of selectors that end here and edges to longer ones."""

    declared: dict[str, _Declaration] = field(default_factory=dict)
    descendants: _SelectorIndex = field(default_factory=_SelectorIndex)
    children: _SelectorIndex = field(default_factory=_SelectorIndex)


class Cascade(NamedTuple):
    """Selectors that can still match an element's descendants (``below``) or only its children (``right_below``)."""

    below: frozenset[_SelectorIndex] = frozenset()
    right_below: frozenset[_SelectorIndex] = frozenset()

    @classmethod
    def of(cls, stylesheets: Iterable[str], body: Element) -> Cascade:
        """Build the cascade that applies to ``body`` as a child of the implicit ``html`` element."""
        root = _SelectorNode()
        for order, (selector, block) in enumerate(
            rule for sheet in stylesheets for rule in _parse_rules(sheet)
        ):
            if not (compounds := _parse_compound_selectors(selector)):
                continue
            node = root
            for is_child, compound in compounds:
                node = (node.children if is_child else node.descendants).step(compound)
            for decl in _parse_declarations(
                block,
                _compute_specificity(
                    simple for _, compound in compounds for simple in compound
                ),
                order,
            ):
                node.declared[decl.name] = max(decl, node.declared.get(decl.name, decl))
        return cls(_filter_nonempty_indexes([root.descendants])).enter(
            Element("html", body.attributes)
        )[1]

    def enter(self, element: Element) -> tuple[dict[str, str], Cascade]:
        """Return the cascaded property values for ``element`` and the cascade for its children."""
        declarations, child_cascade = [], self
        if self.below or self.right_below:
            matched_selectors = _get_matching_simple_selectors(element)
            nodes = [
                node
                for index in (*self.below, *self.right_below)
                for node in index.matching(matched_selectors)
            ]
            if nodes or self.right_below:
                declarations = [
                    decl for node in nodes for decl in node.declared.values()
                ]
                descendant_indexes = self.below | _filter_nonempty_indexes(
                    node.descendants for node in nodes
                )
                child_cascade = Cascade(
                    descendant_indexes,
                    _filter_nonempty_indexes(node.children for node in nodes),
                )
        if "style" in element.attributes:
            declarations += _parse_declarations(element.attributes["style"].lower())
        return {decl.name: decl.value for decl in sorted(declarations)}, child_cascade


def _filter_nonempty_indexes(
    indexes: Iterable[_SelectorIndex],
) -> frozenset[_SelectorIndex]:
    return frozenset(index for index in indexes if index.by_test)


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selector, declaration block) pairs for rules outside at-rules that set a supported property."""
    tokens, depth, selectors = re.split(r"([{}])", _COMMENT.sub("", stylesheet)), 0, ""
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            depth, selectors = depth + 1, text.rpartition(";")[2]
            continue
        depth = max(depth - 1, 0)
        if not depth and _DECLARATION.search(block := text.lower()):
            yield from (
                (selector.strip(), block) for selector in _SELECTOR.findall(selectors)
            )
        selectors = ""


def _parse_declarations(
    block: str, specificity: tuple[int, ...] = (), order: int = 0
) -> Iterator[_Declaration]:
    """Parse a declaration block. Without a ``specificity``, it is treated as an inline ``style`` attribute."""
    for position, (name, value, important) in enumerate(_DECLARATION.findall(block)):
        yield _Declaration(
            bool(important),
            not specificity,
            specificity,
            (order, position),
            name,
            value,
        )


def _parse_compound_selectors(selector: str) -> list[tuple[bool, frozenset[str]]]:
    """Return a (child combinator flag, simple selectors) pair per compound, or an empty list if unsupported."""
    compounds, position = [], 0
    while match := _COMPOUND.match(selector, position):
        compound = frozenset(
            _normalize_simple_selector(*groups)
            for groups in _SIMPLE_SELECTOR.findall(match[2])
        ) - {_ANY}
        compounds.append((bool(match[1]), compound))
        position = match.end()
    return compounds if position == len(selector) else []


def _normalize_simple_selector(name: str, attribute: str, value: str) -> str:
    """Normalize a simple selector to the format used by ``_get_matching_simple_selectors``."""
    if name:
        return name if name[0] in ".#" else name.lower()
    unquoted = value[1:-1] if value.startswith(("'", '"')) else value
    return f"[{attribute.lower()}={unquoted}]" if value else f"[{attribute.lower()}]"


def _get_matching_simple_selectors(element: Element) -> set[str]:
    selectors = {_ANY, element.tag}
    for name, value in element.attributes.items():
        selectors.update((f"[{name}]", f"[{name}={value}]"))
        if name == "id":
            selectors.add(f"#{value}")
        elif name == "class":
            selectors.update(f".{class_name}" for class_name in value.split())
    return selectors


def _compute_specificity(simple_selectors: Iterable[str]) -> tuple[int, ...]:
    """Return the CSS specificity as counts of (ids, classes and attributes, tags)."""
    prefixes = [selector[0] for selector in simple_selectors]
    id_count, class_count = prefixes.count("#"), prefixes.count(".") + prefixes.count(
        "["
    )
    return id_count, class_count, len(prefixes) - id_count - class_count
