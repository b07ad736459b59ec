"""Extract the visible text of web pages, laid out as a browser would render it.

There is no boilerplate removal: menus and footers are kept, and only hidden content is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from bankmart.llm.batches import map_values
from bankmart.llm.expressions import to_valid_text
from bankmart.llm.html_layout import Cell, TextFlow, render_table_lines
from bankmart.llm.html_styles import Cascade
from bankmart.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse

# Default browser styles: elements that are hidden, have a blank-line margin, or preserve whitespace.
INVISIBLE_TAGS = set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
MARGIN_TAGS = HEADING_TAGS | set(
    "blockquote dl figure hr listing menu ol p pre table ul xmp".split()
)
PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
INDENTS = {"blockquote": "    ", "dd": "    "}
BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
BULLET = "* "
# Maps CSS ``list-style-type`` values to the equivalent HTML ``type`` attribute.
LIST_TYPES = {
    "decimal": "1",
    "lower-alpha": "a",
    "upper-alpha": "A",
    "lower-roman": "i",
    "upper-roman": "I",
}
LIST_TYPES |= {"lower-latin": "a", "upper-latin": "A"}
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_NUMBER = re.compile(r"\s*+(-?[0-9]{1,9})")


def extract_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Extract each page's visible text into ``output``, replacing any column of that name. Does not shuffle.

    Returns one row per input row, including duplicates. Null or empty HTML produces an empty string, malformed
    markup is repaired as in a browser, and pages are never truncated.
    """
    return pages.withColumn(
        output,
        map_values(pages.sparkSession, to_valid_text(html), _render_batch, "string"),
    )


def _render_batch(pages: pa.Array) -> pa.Array:
    return pa.array([render(html) for html in pages.to_pylist()], pa.string())


def render(html: str) -> str:
    """Render a page as text, with blocks on separate lines, paragraph spacing, list markers and aligned tables.

    Omits scripts, metadata, fallback content, closed dialogs and details, and anything hidden by the ``hidden``
    attribute, ``display`` or ``visibility``. Styles come from ``style`` attributes and from the page's
    embedded stylesheets, to the extent that ``html_styles`` supports them.
    """
    body, stylesheets = parse(html)
    flow = TextFlow()
    _render_element(body, flow, _InheritedState(Cascade.of(stylesheets, body)))
    return "\n".join(flow.lines())


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_child_elements(parent: Element, tag: str | None = None) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and tag in (None, child.tag)
    ]


def _format_list_number(number: int, list_type: str) -> str:
    """Format a list item number as letters or Roman numerals, or as digits if the type cannot represent it."""
    text = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += numeral * count
    return (text.upper() if list_type.isupper() else text) or str(number)


def _get_list_type(element: Element, style: dict[str, str], default: str) -> str:
    return LIST_TYPES.get(
        style.get("list-style-type"), element.attributes.get("type", default)
    )


@dataclass
class _ListCounter:
    """Item counter for an ordered list."""

    number: int
    step: int
    list_type: str

    @classmethod
    def of(cls, element: Element, style: dict[str, str]) -> _ListCounter:
        start, step = (
            (len(_get_child_elements(element, "li")), -1)
            if "reversed" in element.attributes
            else (1, 1)
        )
        return cls(
            _parse_int_attribute(element, "start", start),
            step,
            _get_list_type(element, style, "1"),
        )

    def marker(self, item: Element, style: dict[str, str]) -> str:
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{_format_list_number(number, _get_list_type(item, style, self.list_type))}. "


class _InheritedState(NamedTuple):
    """Rendering state that children inherit from their parent element."""

    cascade: Cascade
    visible: bool = True
    verbatim: bool = False
    in_list: bool = False
    numbering: _ListCounter | None = None

    def enter(self, element: Element) -> tuple[dict[str, str], _InheritedState] | None:
        """Return the style of ``element`` and the state its children inherit, or None if it is not displayed."""
        tag, attributes, (cascade, visible, verbatim, in_list, numbering) = (
            element.tag,
            element.attributes,
            self,
        )
        style, cascade = cascade.enter(element)
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        if (
            tag in INVISIBLE_TAGS
            or style.get("display", "none" if is_hidden else "") == "none"
        ):
            return None
        verbatim = verbatim or tag in PREFORMATTED_TAGS
        if style:
            visible = {"visible": True, "hidden": False, "collapse": False}.get(
                style.get("visibility"), visible
            )
            verbatim = (
                style["white-space"].startswith(("pre", "break"))
                if "white-space" in style
                else verbatim
            )
        if tag in LIST_TAGS:
            in_list = True
            numbering = _ListCounter.of(element, style) if tag == "ol" else None
        return style, _InheritedState(cascade, visible, verbatim, in_list, numbering)


def _render_element(
    element: Element, flow: TextFlow, parent_state: _InheritedState
) -> None:
    if not (resolved := parent_state.enter(element)):
        return
    tag, (style, child_state) = element.tag, resolved
    if tag == "br":
        flow.break_line()
        return
    is_block = (
        style["display"] in BLOCK_DISPLAYS
        if "display" in style
        else tag in BLOCK_TAGS or tag == "option"
    )
    if not is_block and tag != "table":
        _render_children(element, flow, child_state)
        return
    margin = int(tag in MARGIN_TAGS and not (tag in LIST_TAGS and parent_state.in_list))
    marker = INDENTS.get(tag, "")
    if tag == "li":
        marker = (
            parent_state.numbering.marker(element, style)
            if parent_state.numbering
            else BULLET
        )
    flow.end_block(margin)
    flow.hang(marker)
    (_render_table if tag == "table" else _render_children)(element, flow, child_state)
    flow.end_block(margin)
    flow.unhang(marker)


def _render_children(element: Element, flow: TextFlow, state: _InheritedState) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = _get_child_elements(element, "summary")[:1]
    elif element.tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    for child in children:
        if isinstance(child, Element):
            _render_element(child, flow, state)
        elif state.visible:
            (flow.write_verbatim if state.verbatim else flow.write)(child)


def _render_table(table: Element, flow: TextFlow, state: _InheritedState) -> None:
    sections: dict[str, list[list[Cell]]] = {"thead": [], "tbody": [], "tfoot": []}
    for section, _, section_state in _iter_displayed_children(table, state):
        if section.tag not in sections:
            _render_children(section, flow, section_state)
            flow.end_block()
            continue
        for row, _, row_state in _iter_displayed_children(section, section_state):
            sections[section.tag].append(
                [
                    _render_cell(*args)
                    for args in _iter_displayed_children(row, row_state)
                ]
            )
    flow.write_verbatim(
        "\n".join(
            render_table_lines([row for rows in sections.values() for row in rows])
        )
    )


def _render_cell(cell: Element, style: dict[str, str], state: _InheritedState) -> Cell:
    content = TextFlow()
    _render_children(cell, content, state)
    colspan, rowspan = (
        max(_parse_int_attribute(cell, attribute, 1), 1)
        for attribute in ("colspan", "rowspan")
    )
    return Cell(
        content.lines(),
        colspan,
        rowspan,
        style.get("text-align", cell.attributes.get("align", "").lower()),
    )


def _iter_displayed_children(
    parent: Element, state: _InheritedState
) -> Iterator[tuple[Element, dict[str, str], _InheritedState]]:
    for child in _get_child_elements(parent):
        if resolved := state.enter(child):
            yield child, *resolved
