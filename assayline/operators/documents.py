"""Extraction of ids, elements and text from term sheet documents.

Each document's elements are stored in an array column, so parsing, extraction and validation need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.markup import find_elements, html_to_text
from assayline.functions.parsing import parse_json
from assayline.functions.text import decode_utf8, has_content

# Parse elements as raw strings first, so that one malformed element does not invalidate the whole document.
_PARSER_RESPONSE_SCHEMA = "struct<document: struct<elements: array<string>>>"
_PARSED_ELEMENT_SCHEMA = "type string, page_id int, content string"


def document_id() -> Column:
    """Extract the upper-cased ``ts_id`` from a ``ts<number>_`` name prefix in ``file_path``; empty if absent."""
    return F.upper(F.regexp_extract("file_path", r"/(ts\d+)_", 1)).alias("ts_id")


def read_elements(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``ts_id`` and the ``elements`` of an HTML or plain-text file, in reading order.

    HTML files yield headings, paragraphs and whole tables; other files yield lines. Blank elements are dropped,
    and ``elements`` is null if the file is not valid UTF-8.
    """
    spans = find_elements("text", "h1", "h2", "p", "table", with_tags=True)
    lines = F.transform(F.split("text", r"\r?\n"), lambda line: _element("text", line))
    elements = F.when(
        F.endswith("file_path", F.lit(".html")), F.transform(spans, _html_element)
    ).otherwise(lines)
    non_blank_elements = F.filter(
        elements, lambda element: has_content(element["content"])
    )
    decoded = files.withColumn("text", decode_utf8("file_bytes"))
    return decoded.withColumns(
        {"ts_id": document_id(), "elements": non_blank_elements}
    ).drop("file_bytes", "text")


def read_full_texts(files: DataFrame) -> DataFrame:
    """Return ``file_path, ts_id, ts_text, failure`` with all the visible text of each HTML or plain-text file.

    Decoding falls back from UTF-8 to Latin-1. If the fallback yields control characters, ``failure`` is set and
    the text is null.
    """
    latin1_text = F.decode("file_bytes", "ISO-8859-1")
    text = F.coalesce(
        decode_utf8("file_bytes"),
        F.when(~latin1_text.rlike(r"[\x00-\x08\x0E-\x1F]"), latin1_text),
    )
    visible_text = F.when(
        F.col("file_path").rlike(r"(?i)\.html?\z"), html_to_text("text")
    ).otherwise(F.col("text"))
    failure = F.when(F.isnull("text"), "the file is neither UTF-8 nor Latin-1 text")
    decoded = files.withColumn("text", text)
    return decoded.select(
        "file_path",
        document_id(),
        visible_text.alias("ts_text"),
        failure.alias("failure"),
    )


def extract_parsed_elements(responses: DataFrame) -> DataFrame:
    """Replace a document parser's ``response_json`` with ``ts_id`` and ``elements`` (null if unparseable)."""
    raw_elements = parse_json("response_json", _PARSER_RESPONSE_SCHEMA)["document"][
        "elements"
    ]
    elements = F.transform(
        raw_elements, lambda element: F.from_json(element, _PARSED_ELEMENT_SCHEMA)
    )
    return responses.withColumns({"ts_id": document_id(), "elements": elements}).drop(
        "response_json"
    )


def with_text(documents: DataFrame) -> DataFrame:
    """Add ``ts_text``: the contents of all elements joined by newlines, with markup preserved."""
    return documents.withColumn("ts_text", F.array_join("elements.content", "\n"))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select each document's path, id and the text built from its ``elements``."""
    return with_text(documents).select("file_path", "ts_id", "ts_text")


def explode_elements(documents: DataFrame) -> DataFrame:
    """Return one row per element, numbered from 1 within its document."""
    elements = documents.select(
        "file_path", F.posexplode_outer("elements").alias("position", "element")
    )
    numbered = elements.filter("position IS NOT NULL").selectExpr(
        "file_path", "position + 1 AS element_no", "element.*"
    )
    return numbered.withColumnRenamed("type", "element_type")


def _element(element_type: str, content: Column) -> Column:
    return F.struct(F.lit(element_type).alias("type"), content.alias("content"))


def _html_element(span: Column) -> Column:
    inner_html = F.regexp_extract(span, r"(?s)\A<[^>]*>(.*)</", 1)
    return F.when(span.rlike(r"(?i)\A<table"), _element("table", span)).otherwise(
        _element("text", inner_html)
    )
