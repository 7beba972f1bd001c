"""DataFrame steps that several corpus operators share. All are built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# As a hash table, a million rows of two or three numbers take about 64 MB.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a row's ``doc_id``, written as text, leaves this remainder. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row even where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def broadcast_if_small(table: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of a few numeric columns for broadcast if it has at most ``limit`` rows.

    Joining it to the corpus then moves no text. A longer table is joined by a shuffle, with the same result.
    """
    return F.broadcast(table) if table.count() <= limit else table


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """The documents with another text; ``n_chars``, where there is such a column, follows a text that changed."""
    pair = documents.select(F.struct("*").alias("before"), text.alias("after"))
    replaced = {"text": F.col("after")}
    if "n_chars" in documents.columns:
        length = F.length("after").cast(documents.schema["n_chars"].dataType)
        replaced["n_chars"] = F.when(
            F.expr("after <=> before.text"), F.col("before.n_chars")
        ).otherwise(length)
    return pair.select(
        *(
            replaced.get(name, F.col("before")[name]).alias(name)
            for name in documents.columns
        )
    )
