"""Column expressions for decoding and parsing feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the feeds write it: '.' as decimal mark, optional sign
# and exponent, or the words NaN / Infinity.  Commas, units and other words
# never parse.
DECIMAL_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\z"

# ASCII whitespace characters (space, tab, newline, vertical tab, form feed,
# carriage return).
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def decode_utf8(col: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(col)


def first_field(text: Column, sep: str = ";") -> Column:
    """Text before the first separator (all of it when there is none)."""
    return F.substring_index(text, sep, 1)


def drop_chars(text: Column, n: int) -> Column:
    """Text without its first ``n`` characters."""
    return F.substring(text, n + 1, 2147483647)


def split_fields(text: Column, sep: str = ";") -> Column:
    """Split on ``sep`` after trailing separators are removed, so trailing empty
    fields do not count."""
    return F.split(F.regexp_replace(text, rf"{sep}+\z", ""), sep)


def field(fields: Column, i: int) -> Column:
    """0-based field ``i``, null when absent."""
    return F.get(fields, i)


def parse_decimal(text: Column, to: str = "double") -> Column:
    """Number in ``text`` (surrounding spaces trimmed) as ``to``; null unless it
    is a decimal number."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(to))


def optional_decimal(text: Column, to: str = "float") -> tuple[Column, Column]:
    """(value, ok) for an optional numeric field: empty or absent is null and ok;
    non-empty text that is not a decimal number is null and not ok."""
    value = parse_decimal(text, to)
    ok = text.isNull() | (text == "") | value.isNotNull()
    return F.when(text != "", value), ok
