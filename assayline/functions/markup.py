"""Extract tables and text from the simple HTML in term sheets and document parser output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.text import strip, replace_literal

# Matches from an opening tag to the next closing tag of the same name. %s is the alternation of tag names.
_ELEMENT = r"(?is)<(%s)(?:\s[^>]*)?>(.*?)</\1\s*>"
_WHOLE, _INSIDE = 0, 2

# A NUL after the "<" masks an opening tag from the regex. The mask is removed from the results.
_MASKED_TAG_START = "<\x00"

_NON_RENDERED_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_CELL_START = r"(?i)<t[dh](?=[\s>])"
_LINE_START = r"(?i)</?(?:p|div|br|hr|h[1-6]|li|dt|tr|table|title|section)(?=[\s/>])"


def find_elements(markup: Column | str, *tags: str, with_tags: bool = False) -> Column:
    """Return non-overlapping elements matching any of the tags, in document order, skipping unclosed ones.

    Unclosed tags are masked first, since each would trigger a failed scan to the end of the input. Every
    other scan ends in a match and is not repeated, so the search runs in linear time.
    """
    masked = F.array(
        replace_literal(
            markup, _MASKED_TAG_START, _MASKED_TAG_START + _MASKED_TAG_START[1]
        )
    )
    for tag in tags:
        masked = F.transform(masked, partial(_mask_unclosed_tags, tag))
    elements = F.regexp_extract_all(
        masked[0], F.lit(_ELEMENT % "|".join(tags)), _WHOLE if with_tags else _INSIDE
    )
    return F.transform(
        elements, lambda element: replace_literal(element, _MASKED_TAG_START, "<")
    )


def extract_table_rows(table: Column | str) -> Column:
    """Return the rows of an HTML table, each as an array of its cells' inner HTML."""
    return F.transform(
        find_elements(table, "tr"), lambda row: find_elements(row, "td", "th")
    )


def remove_tags(markup: Column | str, replacement: str = "") -> Column:
    """Remove all tags, preserving the text between them and any text after an unterminated ``<``."""
    return F.regexp_replace(markup, "<[^>]*+>|(<[^>]*+)", f"$1{replacement}")


def html_to_text(markup: Column | str) -> Column:
    """Extract the visible text, with one line per block and tab-separated cells. Tolerates malformed HTML."""
    normalized = F.regexp_replace(
        F.regexp_replace(markup, _NON_RENDERED_MARKUP, ""), r"\s+", " "
    )
    delimited = F.regexp_replace(
        F.regexp_replace(normalized, _CELL_START, "\t$0"), _LINE_START, "\n$0"
    )
    return F.regexp_replace(extract_inner_text(delimited), r"\n\s+", "\n")


def extract_inner_text(markup: Column | str) -> Column:
    """Remove tags, unescape ``&lt;``, ``&gt;`` and ``&amp;`` once, and strip surrounding whitespace."""
    text = remove_tags(markup)
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = replace_literal(text, entity, character)
    return strip(text)


def _mask_unclosed_tags(tag: str, markup: Column) -> Column:
    closed_prefix = F.regexp_extract(markup, rf"(?is)\A.*>(?=[^>]*</{tag}\s*>)", 0)

    def append_masked_suffix(prefix: Column) -> Column:
        return F.concat(
            prefix,
            F.regexp_replace(
                F.substr(markup, F.length(prefix) + 1),
                rf"(?i)<(?={tag}[\s>])",
                _MASKED_TAG_START,
            ),
        )

    return F.transform(F.array(closed_prefix), append_masked_suffix)[0]
