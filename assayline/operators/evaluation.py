"""Evaluate extracted terms against the source document text and analyst labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.text import ascii_lower, replace_literal
from assayline.operators.terms import TERMS, route_terms

_OUTCOMES = ("correct", "missed", "spurious", "wrong")


def find_ungrounded_terms(extractions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return extracted values that do not appear in their document's text, along with the document's route.

    All ten values are checked before exploding, so the document text is never duplicated across rows.
    """
    fields = (term.extracted_as for term in TERMS)
    values = F.array(
        *(
            F.expr(f"struct('{field}' AS field, terms.{field} AS extracted_value)")
            for field in fields
        )
    )
    routed = route_terms(extractions.withColumn("values", values)).select(
        "file_path", "values", "route"
    )

    normalised_text = F.coalesce(
        ascii_lower(replace_literal("ts_text", "&amp;", "&")), F.lit("")
    )
    joined = routed.join(
        texts.select("file_path", normalised_text.alias("text")), "file_path", "left"
    )
    route = F.expr("IF(text IS NULL, NULL, route)").alias(
        "route"
    )  # Null if the extraction has no matching document.
    return joined.select(
        "file_path", F.inline(F.filter("values", _is_ungrounded)), route
    )


def accuracy_by_field(
    predictions: DataFrame,
    labels: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare predictions with labels per field, counting ``correct``, ``missed``, ``spurious`` and ``wrong``."""
    ground_truth = labels.select("file_path", F.struct(*fields).alias("keyed"))
    outcomes_sql = ", ".join(
        f"""'{field}', CASE WHEN {field} <=> keyed.{field} THEN 'correct' WHEN {field} IS NULL THEN 'missed'
                            WHEN keyed.{field} IS NULL THEN 'spurious' ELSE 'wrong' END"""
        for field in fields
    )
    outcomes = predictions.join(ground_truth, "file_path").selectExpr(
        *by, f"stack({len(fields)}, {outcomes_sql}) AS (field, outcome)"
    )
    counts = outcomes.groupBy(*by, "field").agg(
        F.count("*").alias("documents"),
        *(F.expr(f"count_if(outcome = '{name}')").alias(name) for name in _OUTCOMES),
    )
    return counts.withColumn("accuracy", F.expr("correct / documents"))


def extraction_accuracy(routed: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute accuracy per route and term, exposing errors in automatically accepted extractions."""
    sspa_code = F.nullif(F.regexp_replace("sspa_code", r"\D", ""), F.lit(""))
    return accuracy_by_field(
        routed.withColumn("sspa_code", sspa_code),
        labels,
        [term.name for term in TERMS],
        by=["route"],
    )


def _is_ungrounded(value: Column) -> Column:
    """Check whether the extracted value is missing from the text; false if the value is blank, null if it is null."""
    return ~F.contains(
        F.coalesce("text", F.lit("")), ascii_lower(F.trim(value["extracted_value"]))
    )
