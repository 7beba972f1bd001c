"""Document quality classifier using gradient-boosted trees on full-text statistics.

The model is trained on features from a bounded sample of labelled documents and serialised to tasks as a few
kilobytes of arrays. Neither training nor scoring shuffles any text.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.boosting import BoostingParams, Forest, fit_forest
from assayline.llm.ragged import (
    HASH_STEP,
    lengths_to_bounds,
    from_lists,
    parent_indices,
    ranges,
    segment_sums,
    segment_value_counts,
    to_lists,
)
from assayline.llm.words import Words, make_text_udf

MAX_TRAINING_ROWS = 200_000

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()[]{}-",
    b"#*$%&|<>@^~=+_/\\`",
    b" \t",
    b"\n",
    bytes(range(0x80, 0x100)),
)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier on text features to predict ``labels (doc_id, quality)``, where 1 is good and 0 is bad.

    Samples at most ``max_training_rows`` labelled documents, taking the lowest id hashes for reproducibility.
    Null labels and labels with no matching document are ignored. Duplicate ids count once and are treated as good
    if any of their labels is 1. With no labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    training_docs = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with_features = training_docs.withColumn(
        "statistics", make_text_udf(_statistics_as_lists, "array<float>")("text")
    )
    table = (
        with_features.groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
    )

    table = table.sort_by("doc_id")
    features = from_lists(table["statistics"])[0].reshape(
        len(table), -1 if len(table) else 0
    )
    return fit_forest(features, table["quality"].to_numpy(), params)


def quality_score(model: Forest, text: Column | str = "text") -> Column:
    """Return the predicted probability that a text is good quality. Null text is scored as an empty string."""
    return make_text_udf(
        lambda texts: pa.array(model.probabilities(text_statistics(texts))), "double"
    )(text)


def classify_quality(
    documents: DataFrame, model: Forest, cutoff: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= cutoff``), overwriting existing columns with those names."""
    scored = documents.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of finite features per text: length, character distribution, word shape and repetition."""
    words = Words.of(texts)
    columns = [
        *_character_statistics(words),
        *_word_statistics(words),
        *_repetition_statistics(words),
    ]
    return np.column_stack(columns).astype(np.float32)


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    features = text_statistics(texts)
    return to_lists(features.ravel(), np.arange(len(features) + 1) * features.shape[1])


def _character_statistics(words: Words) -> list[np.ndarray]:
    sizes = np.diff(words.offsets)
    bin_indices = np.repeat(256 * np.arange(len(sizes)), sizes) + words.data
    byte_freqs = (
        np.bincount(bin_indices, minlength=256 * len(sizes)).reshape(-1, 256)
        / sizes[:, None]
    )
    entropy = -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
        axis=1
    )
    return [
        sizes,
        entropy,
        *(byte_freqs[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES),
    ]


def _word_statistics(words: Words) -> list[np.ndarray]:
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    is_capitalised = (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
    starts_with_letter = (
        is_capitalised
        | ((first_bytes >= ord("a")) & (first_bytes <= ord("z")))
        | (first_bytes >= 0x80)
    )
    word_features = (
        lengths,
        lengths**2,
        lengths == 1,
        (lengths == 2) | (lengths == 3),
        lengths > 15,
        is_capitalised,
        starts_with_letter,
    )
    return [
        words.counts,
        *(
            segment_sums(values, words.bounds) / np.maximum(words.counts, 1)
            for values in word_features
        ),
    ]


def _repetition_statistics(words: Words) -> list[np.ndarray]:
    """Compute the fraction of word n-grams (n = 1, 2, 3) that are repeats, overall and of the most frequent n-gram."""
    columns, word_hashes = [], words.hashes()
    ngram_hashes = np.zeros_like(word_hashes)
    for n in (1, 2, 3):
        ngram_hashes = ngram_hashes * HASH_STEP + np.roll(word_hashes, 1 - n)
        totals = np.maximum(words.counts - n + 1, 0)
        _, counts, bounds = segment_value_counts(
            ngram_hashes[ranges(words.bounds[:-1], totals)], lengths_to_bounds(totals)
        )
        max_repeats = np.zeros(len(totals), np.int64)
        np.maximum.at(max_repeats, parent_indices(np.diff(bounds)), counts - 1)
        columns += [
            (totals - np.diff(bounds)) / np.maximum(totals, 1),
            max_repeats / np.maximum(totals, 1),
        ]
    return columns
