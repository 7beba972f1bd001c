"""Validators for security and currency identifiers, written as SQL so that rule sets can embed them."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def valid_isin_sql(expr: str) -> str:
    """Build a SQL predicate that validates an ISO 6166 identifier and its check digit; never null.

    Letters map to the numbers 10 to 35, and the resulting digits must pass the Luhn check. Most ISINs
    have letters only in the country code. For the rest, nested ``replace`` calls stay within whole-stage codegen
    and take half the time of a higher-order function over the characters.
    """
    country_digits = ", ".join(
        f"string(ascii(substr({expr}, {pos})) - ascii('A') + 10)" for pos in (1, 2)
    )
    digits = expr
    for number, letter in enumerate(ascii_uppercase, start=10):
        digits = f"replace({digits}, '{letter}', '{number}')"
    return rf"""CASE WHEN {expr} RLIKE r'\A[A-Z]{{2}}\d{{10}}\z' THEN luhn_check(concat({country_digits}, substr({expr}, 3)))
                     WHEN {expr} RLIKE r'\A[A-Z]{{2}}[A-Z\d]{{9}}\d\z' THEN luhn_check({digits})
                     ELSE false END"""


def valid_currency_sql(expr: str) -> str:
    """Build a SQL predicate for exactly three uppercase letters; never null. Does not check a currency list."""
    return rf"coalesce({expr} RLIKE r'\A[A-Z]{{3}}\z', false)"


def is_valid_isin(column: str) -> Column:
    """Return whether the named column holds a valid ISIN, without normalizing it first; never null."""
    return F.expr(valid_isin_sql(column))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``is_valid_isin(value)`` for use in SQL statements and custom rules in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_valid_isin(value STRING) "
        f"RETURNS BOOLEAN RETURN {valid_isin_sql('value')}"
    )
