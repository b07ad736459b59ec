"""Spark SQL expressions for strict parsing and lossless serialization of CSV fields.

Spark's CSV reader repairs malformed quoting, cannot distinguish a quoted empty field from a missing one
and accepts numbers such as ``1e3``. Delivery validation must detect these cases, so fields are split
and cast here. Each function takes and returns SQL text, which keeps plans for wide tables fast to build.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Strings treated as null in files whose columns are mapped by name.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
_INTEGER = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL = r"\A *[+-]?[0-9]++(?:\.[0-9]++)? *\z"
_ISO_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_DOTTED_DATE = r"\A *([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4}) *\z"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_field_pattern(separator: str) -> str:
    return f'{_QUOTED_FIELD}|[^"{re.escape(separator)}]*+'


def is_well_quoted(line: str, separator: str) -> str:
    """Check that every quote in a record belongs to a quoted field."""
    field_pattern = _build_field_pattern(separator)
    record_pattern = (
        rf"\A(?:{field_pattern})(?:{re.escape(separator)}(?:{field_pattern}))*+\z"
    )
    return f"({line}) RLIKE {literal(record_pattern)}"


def split_fields(line: str, separator: str) -> str:
    """Split a record into fields, preserving quotes. The result is null if quoting or encoding is invalid."""
    separator_pattern = re.escape(separator)
    return f"""CASE
        WHEN NOT is_valid_utf8({line}) THEN NULL
        WHEN NOT contains({line}, '"') THEN split({line}, {literal(separator_pattern)}, -1)
        WHEN {is_well_quoted(line, separator)}
            THEN regexp_extract_all({line} || {literal(separator)}, {literal(f"({_build_field_pattern(separator)}){separator_pattern}")}, 1)
    END"""


def unquote(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def lower_ascii(name: str) -> str:
    """Lowercase ASCII letters only, which is sufficient for column names.

    SQL's ``lower`` spends seconds loading Unicode tables on first use on each executor.
    """
    return f"translate({name}, '{ascii_uppercase}', '{ascii_lowercase}')"


def field_text(field: str, null_tokens: bool) -> str:
    """Extract a field's text, treating an unquoted empty field as null.

    With ``null_tokens``, any value in ``NULL_TOKENS`` is also null, whether quoted or not.
    """
    null_values = (
        [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
        if null_tokens
        else [""]
    )
    return f"IF({field} IN ({', '.join(map(literal, null_values))}), NULL, {unquote(field)})"


def parse_value(text: str, data_type: DataType) -> str:
    """Parse a field's text as ``data_type``. The result is null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return f"""try_cast(CASE
            WHEN {text} RLIKE {literal(_ISO_DATE)} THEN {text}
            WHEN {text} RLIKE {literal(_DOTTED_DATE)} THEN regexp_replace({text}, {literal(_DOTTED_DATE)}, '$3-$2-$1')
        END AS DATE)"""
    if isinstance(data_type, (IntegralType, DecimalType)):
        pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
        return f"IF({text} RLIKE {literal(pattern)}, try_cast({text} AS {data_type.simpleString()}), NULL)"
    raise TypeError(f"CSV files cannot carry {data_type.simpleString()} columns")


def format_value(value: str, data_type: DataType, separator: str) -> str:
    """Serialize a value as a CSV field that round-trips unchanged.

    Null becomes an empty field, decimals keep their full scale and never use scientific notation, and
    strings are quoted only if they are empty or contain the separator, a quote or a line break.
    """
    if isinstance(data_type, StringType):
        needs_quotes_pattern = literal(rf'\A\z|["\r\n{re.escape(separator)}]')
        text = f"""IF({value} RLIKE {needs_quotes_pattern}, '"' || replace({value}, '"', '""') || '"', {value})"""
    else:
        # Unlike CAST, try_cast avoids scientific notation for decimals even when ANSI mode is off.
        text = f"try_cast({value} AS STRING)"
    return f"coalesce({text}, '')"
