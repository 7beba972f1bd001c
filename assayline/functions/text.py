"""String predicates and cleaning helpers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_sql_string(text: str) -> str:
    """Quote a config value, such as a source name or reason code, as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text, including any trailing newline, matches the regex."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return F.regexp_like(text, F.lit(r"\S"))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(whitespace))


def replace_literal(text: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of one literal string with another."""
    return F.replace(text, F.lit(old), F.lit(new))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def decode_utf8(column: str) -> Column:
    """Decode the named binary column, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col(column).cast("string"))
