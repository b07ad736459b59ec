"""Plain-text layout of lines, blocks and aligned table columns."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

COLUMN_GAP = 2
# A wider cell or row indicates page layout, not data, so the row's cells are stacked to avoid padding other rows.
MAX_CELL_WIDTH = 120
MAX_ROW_WIDTH = 1_000

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


class TextFlow:
    """Line buffer for rendered text. Margins between blocks collapse; leading and trailing margins are dropped."""

    def __init__(self) -> None:
        self.indent = 0
        self._lines: list[str] = []
        self._line: list[str] = []
        self._markers = ""
        self._margin = 0
        self._after_space = True

    def write(self, text: str) -> None:
        """Append inline text, collapsing each run of whitespace to a single space."""
        text = _WHITE_SPACE.sub(" ", text)
        if text := text.removeprefix(" ") if self._after_space else text:
            self._line.append(text)
            self._after_space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._line.append(line)
                self._after_space = False

    def break_line(self) -> None:
        text = "".join(self._line).replace("\xa0", " ").rstrip(" ")
        if text:
            self._lines += [""] * self._margin if self._lines else []
            self._lines.append(self._markers.ljust(self.indent) + text)
            self._markers, self._margin = "", 0
        elif self._lines:
            self._lines.append("")
        self._line, self._after_space = [], True

    def end_block(self, margin: int = 0) -> None:
        """End the current line and require at least ``margin`` blank lines before the next one."""
        if self._line:
            self.break_line()
        self._margin = max(self._margin, margin)

    def hang(self, marker: str) -> None:
        """Start a hanging indent as wide as ``marker``, and place the marker in the next line's indent."""
        self._markers = self._markers.ljust(self.indent) + marker
        self.indent += len(marker)

    def unhang(self, marker: str) -> None:
        self.indent -= len(marker)
        self._markers = self._markers[: self.indent]

    def lines(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class Cell(NamedTuple):
    lines: list[str]
    columns: int = 1
    rows: int = 1
    align: str = "left"

    @property
    def width(self) -> int:
        return max(map(display_width, self.lines), default=0)


def display_width(text: str) -> int:
    """Return the monospace width, counting East Asian wide characters as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in text
    )


def render_table_lines(rows: list[list[Cell]]) -> Iterator[str]:
    """Yield the lines of a table with its columns aligned."""
    indexed_rows = list(_assign_cell_columns(rows))
    wide_flags = [any(cell.width > MAX_CELL_WIDTH for cell in row) for row in rows]
    offsets = _compute_column_offsets(
        [
            entry
            for row, is_wide in zip(indexed_rows, wide_flags)
            if not is_wide
            for entry in row
        ]
    )
    for cells, is_wide in zip(indexed_rows, wide_flags):
        row = [(column, cell) for column, cell in cells if cell.lines]
        if is_wide or any(
            offsets[column + cell.columns] > MAX_ROW_WIDTH for column, cell in row
        ):
            yield from (line for _, cell in row for line in cell.lines)
            continue
        for texts in zip_longest(*(cell.lines for _, cell in row), fillvalue=""):
            segments, end = [], 0
            for (column, cell), text in zip(row, texts):
                width = display_width(text)
                padding = (
                    offsets[column + cell.columns]
                    - COLUMN_GAP
                    - offsets[column]
                    - width
                )
                start = offsets[column] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(cell.align, 0)
                if text:
                    segments.append(" " * (start - end) + text)
                    end = start + width
            yield "".join(segments)


def _assign_cell_columns(rows: list[list[Cell]]) -> Iterator[list[tuple[int, Cell]]]:
    """Pair each cell with its starting column, skipping columns occupied by rowspans from earlier rows."""
    span_ends: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        column, indexed_cells = 0, []
        for cell in row:
            while column in span_ends and span_ends[column][0] > row_index:
                column = span_ends[column][1]
            indexed_cells.append((column, cell))
            span_ends[column] = row_index + cell.rows, column + cell.columns
            column += cell.columns
        yield indexed_cells


def _compute_column_offsets(cells: list[tuple[int, Cell]]) -> dict[int, int]:
    """Compute the minimum offset of each column boundary such that every cell fits within its column span."""
    cells_by_end: dict[int, list[tuple[int, Cell]]] = {
        column: [] for column, _ in cells
    }
    for column, cell in cells:
        cells_by_end.setdefault(column + cell.columns, []).append((column, cell))
    offsets, offset = {}, 0
    for boundary in sorted(cells_by_end):
        min_offsets = [
            offsets[column] + cell.width + COLUMN_GAP
            for column, cell in cells_by_end[boundary]
            if cell.lines
        ]
        offsets[boundary] = offset = max([offset, *min_offsets])
    return offsets
