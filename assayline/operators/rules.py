"""Named validation rules. Failing rows are kept and tagged with reason codes that identify what to fix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import matching_condition_names
from assayline.functions.text import quote_sql_string


def apply_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add an ``errors`` array of the codes whose SQL condition is true, in rule order. Null counts as false."""
    return df.withColumn("errors", matching_condition_names(rules))


def passed() -> Column:
    """Return a boolean column that is true when a checked row has no errors."""
    return F.expr("size(errors) = 0")


def filter_valid(checked_df: DataFrame) -> DataFrame:
    """Return the rows with no validation errors."""
    return _filter_without_pushdown(checked_df, "size(errors) = 0")


def filter_invalid(checked_df: DataFrame, code: str | None = None) -> DataFrame:
    """Return the rows with validation errors, optionally limited to one reason code."""
    return _filter_without_pushdown(
        checked_df,
        (
            f"array_contains(errors, {quote_sql_string(code)})"
            if code
            else "size(errors) > 0"
        ),
    )


def failures_by_rule(checked_df: DataFrame) -> DataFrame:
    """Count the rows that fail each rule, most frequent first."""
    # A plain explode makes the optimiser add a filter for empty arrays, which would evaluate every rule twice.
    failures_df = checked_df.select(F.explode_outer("errors").alias("rule"))
    counts_df = failures_df.groupBy("rule").agg(F.count("rule").alias("records"))
    return counts_df.filter("records > 0").orderBy(F.desc("records"), "rule")


def _filter_without_pushdown(checked_df: DataFrame, condition: str) -> DataFrame:
    """Filter on a validation result while preventing predicate pushdown.

    The optimiser would push a plain ``where`` below the projections, inlining a column's parsing expression into
    every rule that references it, and no scan can use the resulting predicate. A generator is not pushed down.
    """
    return checked_df.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")
