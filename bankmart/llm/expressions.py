"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, make_valid_utf8, transform


def to_valid_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def to_utf8_bytes(column: str | Column) -> Column:
    """Convert text to UTF-8 bytes, treating null as an empty string."""
    return coalesce(column, lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), body)[0]
