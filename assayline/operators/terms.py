"""Extract, parse and validate the ten key terms of a structured product, and route its term sheet."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.config import RECORD_RULES
from assayline.functions.markup import extract_table_rows, extract_inner_text
from assayline.functions.parsing import parse_date, parse_percent
from assayline.operators.documents import document_id
from assayline.operators.rules import apply_rules, passed


class Term(NamedTuple):
    """A term's typed column name, field name in the extracted struct, document label and value type."""

    name: str
    extracted_as: str
    label: str
    kind: Literal["text", "currency", "percent", "date"]


# Term definitions and supported date formats.
TERMS = (
    Term("isin", "isin", "ISIN", "text"),
    Term("issuer", "issuer", "Issuer", "text"),
    Term("sspa_code", "sspa_code", "Product type", "text"),
    Term("currency", "currency", "Currency", "currency"),
    Term("coupon_pct", "coupon_pct_pa", "Coupon", "percent"),
    Term("strike_pct", "strike_pct", "Strike", "percent"),
    Term("barrier_pct", "barrier_pct", "Barrier", "percent"),
    Term("initial_fixing", "initial_fixing_date", "Initial fixing", "date"),
    Term("final_fixing", "final_fixing_date", "Final fixing", "date"),
    Term("redemption", "redemption_date", "Redemption", "date"),
)
DATE_FORMATS = ("dd.MM.yyyy", "yyyy-MM-dd")

# Reason codes and their failure conditions, in reporting order. Missing values fail validation.
TERM_RULES = {
    "ISIN_INVALID": RECORD_RULES["ISIN_INVALID"],
    "CCY_INVALID": RECORD_RULES["CCY_INVALID"],
    "COUPON_IMPLAUSIBLE": "(0 < coupon_pct AND coupon_pct <= 30) IS NOT TRUE",
    "BARRIER_NOT_BELOW_STRIKE": "(barrier_pct < strike_pct) IS NOT TRUE",
    "DATES_MISSING_OR_ORDER": "(initial_fixing < final_fixing AND final_fixing <= redemption) IS NOT TRUE",
}

ACCEPTED, REVIEW = "AUTO_ACCEPT", "REVIEW"

_PARSERS = {
    "text": F.col,
    "currency": F.upper,
    "percent": parse_percent,
    "date": lambda text: parse_date(text, *DATE_FORMATS),
}


def extract_by_label(documents_df: DataFrame) -> DataFrame:
    """Replace ``elements`` with a ``terms`` struct extracted from table rows and ``Label: value`` lines.

    Each term uses the first pair whose label starts with the term's label, ignoring case. Free text is not parsed.
    """
    pairs = F.flatten(F.transform("elements", _extract_label_value_pairs))
    pairs_df = documents_df.withColumn(
        "pairs", F.filter(pairs, lambda cells: F.size(cells) >= 2)
    )
    labelled_df = pairs_df.withColumn(
        "labels",
        F.transform(
            "pairs", lambda cells: F.lower(extract_inner_text(F.get(cells, 0)))
        ),
    )
    terms = F.struct(
        *(_get_value_by_label(term.label).alias(term.extracted_as) for term in TERMS)
    )
    return labelled_df.withColumn("terms", terms).drop("elements", "pairs", "labels")


def attach_extractions(documents_df: DataFrame, extractions_df: DataFrame) -> DataFrame:
    """Join each document's path and ID to its model-extracted ``terms``, which are null if there is no response."""
    return documents_df.select("file_path", document_id()).join(
        extractions_df, "file_path", "left"
    )


def parse_terms(extracted_df: DataFrame) -> DataFrame:
    """Replace the ``terms`` struct with ten typed columns. Unparseable values become null."""
    typed_cols = {
        term.name: _PARSERS[term.kind](f"terms.{term.extracted_as}") for term in TERMS
    }
    return extracted_df.withColumns(typed_cols).drop("terms")


def route_terms(
    extracted_df: DataFrame, rules: Mapping[str, str] = TERM_RULES
) -> DataFrame:
    """Parse and validate extracted terms and add ``route``. Only documents without ``errors`` are auto-accepted."""
    return apply_rules(parse_terms(extracted_df), rules).withColumn(
        "route", F.when(passed(), ACCEPTED).otherwise(REVIEW)
    )


def _extract_label_value_pairs(element: Column) -> Column:
    content = element["content"]
    return F.when(element["type"] == "table", extract_table_rows(content)).otherwise(
        F.array(F.split(content, ":", 2))
    )


def _get_value_by_label(label: str) -> Column:
    position = F.array_position(
        F.transform(
            "labels", lambda candidate: F.startswith(candidate, F.lit(label.lower()))
        ),
        True,
    )
    cells = F.get("pairs", position.cast("int") - 1)
    return F.regexp_substr(extract_inner_text(F.get(cells, 1)), F.lit("(?s).+"))
