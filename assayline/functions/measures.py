"""Column expressions for validation checks and data quality metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.text import quote_sql_string


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` for two counts, or null if the denominator is 0.

    The result is rounded half up to two decimal places using exact arithmetic.
    """
    return F.expr(
        f"(CAST({numerator} AS DECIMAL(20)) * 20000 + {denominator}) DIV nullif(2 * {denominator}, 0) / 100D"
    )


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the names whose SQL condition is true, in input order, or an empty array if none match.

    Unlike ``array_compact``, which Spark rewrites to a higher-order function, this preserves whole-stage codegen.
    """
    items_sql = "".join(
        f"IF({condition}, {quote_sql_string(name)}, ''), "
        for name, condition in conditions.items()
    )
    return F.expr(f"array_remove(array({items_sql}''), '')")


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the names of the fields that differ between two struct columns, using null-safe equality."""
    return matching_condition_names(
        {field: f"NOT ({left}.`{field}` <=> {right}.`{field}`)" for field in fields}
    )
