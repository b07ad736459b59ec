"""An HTML tree builder that inserts omitted optional tags, as browsers do.

Parsing never fails and runs in linear time, even on malformed markup.
"""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements nested beyond this depth are flattened into siblings. No text is lost.
MAX_DEPTH = 200

# Element categories from the HTML standard's parsing rules.
VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp""".split()
)
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
CELL_TAGS = {"td", "th"}
TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
FOREIGN_TAGS = {"math", "svg"}
DEFAULT_SCOPE = CELL_TAGS | {"caption", "object", "table", "template"}

_ITEM_SCOPE = DEFAULT_SCOPE | BLOCK_TAGS - {"address", "div", "p"}
_INLINE_SCOPE = DEFAULT_SCOPE | BLOCK_TAGS
_PARAGRAPH_SCOPE = DEFAULT_SCOPE | {"button"}
_TABLE_SCOPE = {"table", "template"}
# Maps a start tag to (open elements it implicitly closes, scope elements that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "button": ({"button"}, DEFAULT_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    "optgroup": ({"optgroup"}, _INLINE_SCOPE),
    "option": ({"option"}, _INLINE_SCOPE),
    "rp": ({"rp", "rt"}, _INLINE_SCOPE),
    "rt": ({"rp", "rt"}, _INLINE_SCOPE),
    "table": ({"table"}, DEFAULT_SCOPE),
}

# Matches a tag, comment or declaration. An unclosed one consumes the remaining input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> tuple[Element, list[str]]:
    """Parse a page and return its body element and the contents of its screen stylesheets."""
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(html, position):
        builder.add_text(_unescape(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, raw_attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        attributes = _parse_attributes(raw_attributes)
        builder.start(tag, attributes, raw_attributes.endswith("/"))
        if tag in RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            end = _RAW_TEXT_END[tag].search(html, position).start()
            content, position = html[position:end], end
            builder.add_text(_unescape(content) if tag == "textarea" else content)
            if tag == "style" and attributes.get("media", "all").lower() in (
                "",
                "all",
                "screen",
            ):
                stylesheets.append(content)
    builder.add_text(_unescape(html[position:]))
    return builder.open[0], stylesheets


def _unescape(text: str) -> str:
    """Decode character references. Numbers too long for ``int`` are truncated first and remain out of range."""
    if "&" not in text:
        return text
    return unescape(
        _OVERLONG_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE.findall(source)) if source else ()
    return {
        name.lower(): _unescape(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


class _TreeBuilder:
    """Builds the tree using a stack of ``open`` elements rooted at an implied body.

    No head is created: head content is invisible wherever it appears, and any other content would start the body.
    """

    def __init__(self) -> None:
        self.open = [Element("body")]

    def add_text(self, text: str) -> None:
        if text and not (self.open[-1].tag in TABLE_CONTAINER_TAGS and text.isspace()):
            self._attach(text)

    def start(self, tag: str, attributes: dict[str, str], self_closing: bool) -> None:
        if tag in ("html", "body"):
            self.open[0].attributes.update(attributes)
        elif tag in TABLE_PART_TAGS:
            self._start_table_part(Element(tag, attributes))
        elif tag not in ("head", "colgroup"):
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if tag in BLOCK_TAGS:
                self._close(("p",), _PARAGRAPH_SCOPE)
            if len(self.open) >= MAX_DEPTH:
                del self.open[MAX_DEPTH - 1 :]
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self.open.pop()
            self._attach(element := Element(tag, attributes))
            if tag not in VOID_TAGS and not (
                self_closing and (tag in FOREIGN_TAGS or self._find(FOREIGN_TAGS, ()))
            ):
                self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self._attach(Element(tag))
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag == "p":
            if not self._close((tag,), _PARAGRAPH_SCOPE):
                self._attach(Element(tag))
        elif tag in _INLINE_SCOPE or tag == "button":
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                () if tag == "template" else DEFAULT_SCOPE,
            )
        elif not self._close((tag,), _INLINE_SCOPE) and (
            depth := self._find((tag,), DEFAULT_SCOPE)
        ):
            # An inline element that ends inside a block leaves that block open.
            del self.open[depth]

    def _start_table_part(self, element: Element) -> None:
        """Close the open cell or row and insert any missing row group or row. Ignore the tag outside a table."""
        depth = self._find(("table",), ("template",))
        if not depth:
            return
        ancestors = [(ROW_GROUP_TAGS, "tbody"), ({"tr"}, "tr")][
            : 2 if element.tag in CELL_TAGS else element.tag == "tr"
        ]
        for allowed_tags, implied_tag in ancestors:
            if (
                depth + 1 == len(self.open)
                or self.open[depth + 1].tag not in allowed_tags
            ):
                self._open_under(depth, Element(implied_tag))
            depth += 1
        self._open_under(depth, element)

    def _open_under(self, depth: int, element: Element) -> None:
        self.open[depth].children.append(element)
        self.open[depth + 1 :] = [element]

    def _attach(self, node: Element | str) -> None:
        """Append to the current element. Content between table cells is moved before the table (foster parenting)."""
        if self.open[-1].tag in TABLE_CONTAINER_TAGS:
            self.open[self._find(("table",), ()) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _find(self, tags: Container[str], scope: Container[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0. The search stops at a ``scope`` element."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                return depth
            if tag in scope:
                break
        return 0

    def _close(self, tags: Container[str], scope: Container[str]) -> bool:
        if depth := self._find(tags, scope):
            del self.open[depth:]
        return bool(depth)
