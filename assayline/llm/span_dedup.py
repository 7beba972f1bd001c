"""Span-level deduplication of a corpus, using hashed sliding windows of sentences and words.

Every span gets a 64-bit hash. An aggregation finds the minimum document id per hash, and a join marks the span
as a duplicate in every other document. These steps shuffle only hashes and ids. Skew from a passage shared by
millions of documents is handled by partial aggregation and, in the join, by adaptive query execution.

There is about one span per word, so the far fewer *seeds* are compared first as a prefilter. Equal spans have
equal seeds, so a span whose seed occurs in no other document need not be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.ragged import (
    HASH_STEP,
    lengths_to_bounds,
    from_lists,
    parent_indices,
    sequence_hashes,
    segment_sums,
)
from assayline.llm.words import Words, limit_arrow_batches, slice_batches, make_text_udf
from assayline.operators.skew import look_up
from assayline.sources.folders import materialise

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
# Affects performance only. Shorter seeds give fewer distinct values, but more false-positive candidates.
_SEED_WORDS = 8


@dataclass(frozen=True)
class SpanConfig:
    """Thresholds that define which spans of consecutive sentences or words are compared.

    A span is a window of ``sentences`` sentences. One shorter than ``min_words`` words may be a stock phrase or
    match by chance, so it is extended, forwards and also backwards, to that length. A window of fewer sentences
    also qualifies if it has ``long_words`` words. Sentences end at a line break or at a word ending in ``.``, ``!``
    or ``?``, optionally followed by a closing quote or bracket. They are compared word by word, ASCII-lowercased.

    A duplicate may also start and end mid-sentence. Any ``min_words`` consecutive words therefore form a span if
    they contain ``sentences`` complete sentences, and any ``long_words`` consecutive words always do.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25


def remove_repeated_spans(
    documents: DataFrame, spans: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove each word covered by a span that occurs in a document with a smaller id, or earlier in the same text.

    Returns ``doc_id, text, n_sentences, n_removed_sentences, n_removed_words`` for every row. A removed passage
    between remaining words is replaced by a line feed if it contained one, and by a space otherwise. A text with no
    duplicates is unchanged, null included; a fully removed text becomes empty. Rows that share an id are not
    deduplicated against each other, a row with a null id is compared only with itself, and other columns are
    ignored. A sentence counts as removed if all its words are removed.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    limit_arrow_batches(documents.sparkSession)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    seeds = materialise(
        texts_with_id.mapInArrow(
            partial(_distinct_seeds, spans), "doc_id long, seed long"
        ),
        "seeds",
    )
    shared_seeds = (
        seeds.groupBy("seed")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
        .select("seed")
    )
    shared_seeds_by_doc = (
        look_up(seeds, shared_seeds, ["seed"], "inner")
        .groupBy("doc_id")
        .agg(F.collect_set("seed").alias("shared"))
    )

    candidates = texts_with_id.join(
        materialise(shared_seeds_by_doc, "shared-seeds"), "doc_id"
    )
    span_hashes = candidates.mapInArrow(
        partial(_distinct_spans, spans), "doc_id long, span long"
    )
    occurrences = materialise(span_hashes, "spans")
    span_stats = occurrences.groupBy("span").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("holders")
    )
    duplicates = look_up(
        occurrences, span_stats.filter("holders > 1"), ["span"], "inner"
    ).filter("doc_id > first")
    duplicates_by_doc = materialise(
        duplicates.groupBy("doc_id").agg(F.collect_set("span").alias("earlier")),
        "repeats",
    )

    fields = (
        "text:string,n_sentences:long,n_removed_sentences:long,n_removed_words:long"
    )
    deduplicated = make_text_udf(
        partial(_remove_spans_batch, spans), f"struct<{fields}>"
    )("text", "earlier")
    return (
        texts.join(duplicates_by_doc, "doc_id", "left")
        .select("doc_id", deduplicated.alias("cut"))
        .select("doc_id", "cut.*")
    )


class _SpanIndex(NamedTuple):
    """Sentence boundaries and hashed spans for a batch of texts.

    Sentence ``s`` covers the words ``word_bounds[s]:word_bounds[s + 1]``, and text ``i`` the sentences
    ``bounds[i]:bounds[i + 1]``. Each span has a row index, a start word index, an exclusive end index and a hash.
    """

    word_bounds: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def first_in_text(self) -> np.ndarray:
        return _first_occurrences_per_row(self.hashes, self.rows)


def _sentence_word_bounds(words: Words) -> np.ndarray:
    last_byte = words.data[words.ends - 1]
    penultimate_byte = words.data[words.ends - 2]
    is_boundary = np.append(
        True,
        np.isin(
            np.where(
                np.isin(last_byte, _CLOSING_PUNCTUATION), penultimate_byte, last_byte
            ),
            _SENTENCE_TERMINATORS,
        ),
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _build_span_index(
    words: Words, word_hashes: np.ndarray, spans: SpanConfig
) -> _SpanIndex:
    word_bounds = _sentence_word_bounds(words)
    word_rows = parent_indices(words.counts)
    long_hashes = _window_hashes(word_hashes, spans.long_words)
    window_starts = np.arange(len(long_hashes))
    span_groups = [
        (window_starts, window_starts + spans.long_words, long_hashes),
        _find_sentence_spans(word_bounds, word_hashes, spans),
    ]
    if spans.min_words < spans.long_words:
        short_hashes = _window_hashes(word_hashes, spans.min_words)
        cumulative_bounds = lengths_to_bounds(np.bincount(word_bounds))
        bounds_per_window = (
            cumulative_bounds[spans.min_words + 1 :]
            - cumulative_bounds[: len(short_hashes)]
        )
        window_starts = np.flatnonzero(bounds_per_window > spans.sentences)
        span_groups.append(
            (
                window_starts,
                window_starts + spans.min_words,
                short_hashes[window_starts],
            )
        )

    starts, ends, span_hashes = map(np.concatenate, zip(*span_groups))
    in_same_row = word_rows[starts] == word_rows[ends - 1]
    starts = starts[in_same_row]
    ends = ends[in_same_row]
    span_hashes = span_hashes[in_same_row]
    return _SpanIndex(
        word_bounds,
        np.searchsorted(word_bounds, words.bounds),
        word_rows[starts],
        starts,
        ends,
        span_hashes,
    )


def _find_sentence_spans(
    word_bounds: np.ndarray, word_hashes: np.ndarray, spans: SpanConfig
) -> tuple[np.ndarray, ...]:
    """Return the start and end word indices and the hash of each sentence-aligned span shorter than ``long_words``."""
    n_sentences = len(word_bounds) - 1
    starts = np.arange(n_sentences - spans.sentences + 1)
    ends = starts + spans.sentences
    extended_ends = np.searchsorted(word_bounds, word_bounds[starts] + spans.min_words)
    extended_starts = (
        np.searchsorted(word_bounds, word_bounds[ends] - spans.min_words, side="right")
        - 1
    )
    candidate_starts = [starts, np.minimum(starts, extended_starts)]
    candidate_ends = [np.maximum(ends, extended_ends), ends]

    starts = np.concatenate(candidate_starts)
    ends = np.concatenate(candidate_ends)
    starts, ends = np.divmod(
        np.unique(
            (starts * (n_sentences + 1) + ends)[(starts >= 0) & (ends <= n_sentences)]
        ),
        n_sentences + 1,
    )
    is_short = word_bounds[ends] - word_bounds[starts] < spans.long_words
    starts, ends = starts[is_short], ends[is_short]
    sentence_hashes = sequence_hashes(
        word_hashes, word_bounds[:-1], np.diff(word_bounds)
    )
    return (
        word_bounds[starts],
        word_bounds[ends],
        sequence_hashes(sentence_hashes, starts, ends - starts),
    )


def _window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` words."""
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= HASH_STEP
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _compute_seeds(
    word_hashes: np.ndarray, span_starts: np.ndarray, spans: SpanConfig
) -> np.ndarray:
    """Return each span's seed: the minimum word n-gram hash within a prefix of the minimum span length."""
    prefix_length = min(spans.min_words, spans.long_words)
    ngram_size = min(_SEED_WORDS, prefix_length)
    ngram_hashes = _window_hashes(word_hashes, ngram_size)
    min_hashes = ngram_hashes[: max(len(word_hashes) - prefix_length + 1, 0)].copy()
    for offset in range(1, prefix_length - ngram_size + 1):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    return min_hashes[span_starts]


def _row_scoped_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Combine each hash with its row index, so keys match only for equal hashes in the same row."""
    return hashes.view(np.uint64) + rows.view(np.uint64) * HASH_STEP


def _first_occurrences_per_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.sort(np.unique(_row_scoped_keys(hashes, rows), return_index=True)[1])


def _is_in_row_list(
    hashes: np.ndarray, rows: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Return whether each hash appears in its row's list."""
    flat_hashes, bounds = from_lists(hash_lists)
    lookup_keys = pa.array(
        _row_scoped_keys(flat_hashes, parent_indices(np.diff(bounds)))
    )
    return pc.is_in(pa.array(_row_scoped_keys(hashes, rows)), lookup_keys).to_numpy(
        zero_copy_only=False
    )


def _distinct_seeds(
    spans: SpanConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        span_index, seeds = _build_seeded_spans(batch["text"], spans)
        run_starts = np.flatnonzero(
            np.diff(seeds, prepend=seeds[:1]).astype(bool)
            | (np.diff(span_index.rows, prepend=-1) != 0)
        )
        unique_indices = run_starts[
            _first_occurrences_per_row(seeds[run_starts], span_index.rows[run_starts])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(span_index.rows[unique_indices]),
                "seed": seeds[unique_indices].view(np.int64),
            }
        )


def _distinct_spans(
    spans: SpanConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        span_index, seeds = _build_seeded_spans(batch["text"], spans)
        candidates = np.flatnonzero(
            _is_in_row_list(seeds, span_index.rows, batch["shared"])
        )
        unique_indices = candidates[
            _first_occurrences_per_row(
                span_index.hashes[candidates], span_index.rows[candidates]
            )
        ]
        doc_ids = batch["doc_id"].take(span_index.rows[unique_indices])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "span": span_index.hashes[unique_indices].view(np.int64),
            }
        )


def _build_seeded_spans(
    texts: pa.Array, spans: SpanConfig
) -> tuple[_SpanIndex, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    span_index = _build_span_index(words, word_hashes, spans)
    return span_index, _compute_seeds(word_hashes, span_index.firsts, spans)


def _remove_spans_batch(
    spans: SpanConfig, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    span_index = _build_span_index(words, words.hashes(), spans)
    is_duplicate = np.ones(len(span_index.hashes), bool)
    is_duplicate[span_index.first_in_text()] = False
    is_duplicate |= _is_in_row_list(span_index.hashes, span_index.rows, earlier)
    start_counts, end_counts = (
        np.bincount(positions[is_duplicate], minlength=len(words.starts) + 1)
        for positions in (span_index.firsts, span_index.ends)
    )
    is_word_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    is_sentence_removed = segment_sums(~is_word_removed, span_index.word_bounds) == 0
    n_removed_words = segment_sums(is_word_removed, words.bounds)
    cleaned = texts.cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(n_removed_words):
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        offset = words.offsets[row]
        cleaned[row] = _remove_words(
            cleaned[row],
            words.starts[word_slice] - offset,
            words.ends[word_slice] - offset,
            is_word_removed[word_slice],
        )
    fields = {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_sentences": np.diff(span_index.bounds),
        "n_removed_sentences": segment_sums(is_sentence_removed, span_index.bounds),
        "n_removed_words": n_removed_words,
    }
    return pa.record_batch(fields).to_struct_array()


def _remove_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray, is_removed: np.ndarray
) -> bytes:
    """Return the text without the words flagged in ``is_removed``."""
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=True, append=True))
    parts, previous_end = [], 0
    for start, end in zip(
        starts[boundaries[0::2]].tolist(), ends[boundaries[1::2] - 1].tolist()
    ):
        parts += b"\n" if b"\n" in text[previous_end:start] else b" ", text[start:end]
        previous_end = end
    return b"".join(parts[1:])
