"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.support import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a a a a a a a",
    "Ünï \U0001f600\x00 no\xa0break\x0bnext",
    "x" * 70_000,
]


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words. About a third are stop words, as in natural text; the rest rarely repeat."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
    return [
        (
            rng.choice("the of and to a in".split())
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 5)))
        )
        for _ in range(count)
    ]


def generate_prose(
    rng: random.Random, n_sentences: int, words_per_sentence: int = 9
) -> str:
    return " ".join(
        " ".join(generate_words(rng, words_per_sentence)).capitalize() + "."
        for _ in range(n_sentences)
    )


def documents(spark: SparkSession, texts: list, **overrides: list) -> DataFrame:
    """Build a three-partition documents DataFrame with IDs from 0. Override any column with a list of values."""
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": text and len(text) or 0,
        }
        | {name: values[i] for name, values in overrides.items()}
        for i, text in enumerate(texts)
    ]
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def labels(spark: SparkSession, pairs) -> DataFrame:
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return make_dataframe(spark, rows, "doc_id long, quality int")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns({name: F.lit("clash") for name in column_names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
