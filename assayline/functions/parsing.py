"""Strict parsers for raw text. Malformed values become null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.text import matches, replace_literal

_MANTISSA = r" *[+-]?(?:\d+(?:[.,]\d*)?|[.,]\d+)"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_MINUTE = rf"{_ISO_DATE}[T ]\d\d:\d\d"
_ISO_SECOND = rf"{_ISO_MINUTE}:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_date(text: Column | str, *formats: str) -> Column:
    """Parse a valid, zero-padded date using the first matching numeric format, such as ``dd/MM/yyyy``."""
    candidates = []
    for date_format in formats:
        pattern = re.sub(
            "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
        )
        candidates.append(
            F.when(matches(text, pattern), F.try_to_date(text, date_format))
        )
    return F.coalesce(*candidates)


def parse_rate(text: Column | str) -> Column:
    """Parse a number with a decimal comma or point to six decimal places. Thousands separators are not supported."""
    mantissa, exponent = (
        F.regexp_extract(text, r"\A([^eE]*)[eE](\S*)", group) for group in (1, 2)
    )
    # Clamp the exponent, as Spark's cast raises on extreme ones. Past this limit the value is 0 or overflows anyway.
    max_exponent = F.length(text) + 20
    clamped_exponent = F.greatest(
        F.least(exponent.try_cast("double"), max_exponent), -max_exponent
    ).cast("int")
    scientific = F.when(
        mantissa.rlike("[1-9]"), F.concat_ws("e", mantissa, clamped_exponent)
    ).otherwise("0")
    fixed_point = F.when(matches(text, f"{_MANTISSA} *"), F.trim(text))
    return digits_to_rate(
        fixed_point.when(matches(text, rf"{_MANTISSA}[eE][+-]?\d+ *"), scientific)
    )


def digits_to_rate(text: Column | str) -> Column:
    """Like :func:`parse_rate`, for text already known to contain only digits, commas and decimal points."""
    return replace_literal(text, ",", ".").try_cast("decimal(18,6)")


def parse_timestamp(column: str) -> Column:
    """Parse the named column as an ISO date or timestamp, assuming UTC if it has no offset."""
    normalizers = {
        _ISO_SECOND: f"{column} || 'Z'",
        _ISO_SECOND + _ISO_OFFSET: column,
        _ISO_MINUTE: f"{column} || ':00Z'",
        _ISO_MINUTE + _ISO_OFFSET: f"overlay({column}, ':00', 17, 0)",
        _ISO_DATE: f"{column} || 'T00:00:00Z'",
    }
    cases = " ".join(
        rf"WHEN {column} RLIKE r'\A{pattern}\z' THEN {expr}"
        for pattern, expr in normalizers.items()
    )
    return F.expr(f"try_cast(CASE {cases} END AS timestamp)")


def parse_percent(text: Column | str) -> Column:
    """Extract the first unsigned number in the text, e.g. 8.25 from ``8,25 % p.a.``."""
    return replace_literal(
        F.regexp_substr(text, F.lit(r"\d+(?:[.,]\d+)?")), ",", "."
    ).try_cast("double")


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse a single JSON value, returning null if it is malformed, truncated or has trailing text.

    ``from_json`` alone returns partial results for malformed input. The value is therefore wrapped in an
    object with a trailing sentinel field, which is parsed only if everything before it is well formed.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    parsed = F.from_json(wrapped, f"value {schema}, complete boolean", _STRICT_JSON)
    return F.get(
        F.transform(
            F.array(parsed),
            lambda wrapper: F.when(wrapper["complete"], wrapper["value"]),
        ),
        0,
    )
