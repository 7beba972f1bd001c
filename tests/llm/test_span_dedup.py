"""Tests for span deduplication against a sequential reference implementation."""

import random
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise

import pyarrow.parquet as pq

from assayline.llm.queries import repeated_spans
from assayline.llm.span_dedup import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import collect_sorted_values


def reference_sentences(text):
    sentences = []
    for line in (text or "").split("\n"):
        sentences.append([])
        for word in split_into_words(line):
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?\Z""", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def reference_sentence_spans(sentences):
    def count_words(span):
        return sum(map(len, sentences[span[0] : span[1]]))

    n_sentences = len(sentences)
    short_spans = (
        (first, first + size)
        for size in (1, 2)
        for first in range(n_sentences - size + 1)
    )
    spans = {span for span in short_spans if count_words(span) >= 25}
    for first in range(n_sentences - 2):
        forward_spans = ((first, end) for end in range(first + 3, n_sentences + 1))
        backward_spans = ((start, first + 3) for start in range(first, -1, -1))
        spans |= {
            next((span for span in candidates if count_words(span) >= 20), None)
            for candidates in (forward_spans, backward_spans)
        }
    return sorted(spans - {None})


def reference_word_spans(boundaries):
    three_sentence_starts = (
        start
        for start in range(boundaries[-1] - 19)
        if bisect_right(boundaries, start + 20) - bisect_left(boundaries, start) > 3
    )
    return [(start, start + 20) for start in three_sentence_starts] + [
        (start, start + 25) for start in range(boundaries[-1] - 24)
    ]


def assert_equals_sequential_pass(result_df, texts_by_id: dict):
    seen = set()
    results_by_id = collect_by_id(result_df)
    assert results_by_id.keys() == texts_by_id.keys()
    for doc_id, text in sorted(texts_by_id.items()):
        sentences, removed_positions = reference_sentences(text), set()
        boundaries, lowercase_words = [
            0,
            *accumulate(map(len, sentences)),
        ], split_into_words(lower_ascii(text))
        for start, end in reference_sentence_spans(sentences):
            key = tuple(
                lower_ascii(" ".join(sentence)) for sentence in sentences[start:end]
            )
            removed_positions.update(
                range(boundaries[start], boundaries[end]) if key in seen else ()
            )
            seen.add(key)
        for start, end in reference_word_spans(boundaries):
            key = " ".join(lowercase_words[start:end])
            removed_positions.update(range(start, end) if key in seen else ())
            seen.add(key)
        expected_words = [
            word
            for position, word in enumerate(split_into_words(text))
            if position not in removed_positions
        ]
        n_removed_sentences = sum(
            removed_positions.issuperset(range(*sentence_span))
            for sentence_span in pairwise(boundaries)
        )
        row = results_by_id[doc_id]
        assert split_into_words(row["text"]) == expected_words
        assert (row["n_sentences"], row["n_removed_sentences"]) == (
            len(sentences),
            n_removed_sentences,
        )
        assert row["n_removed_words"] == len(split_into_words(text)) - len(
            expected_words
        )
        assert removed_positions or row["text"] == text
    assert any(row["n_removed_words"] for row in results_by_id.values())


def test_span_removal_matches_sequential_reference(spark):
    rng = random.Random(1)
    sentence_pool = [
        generate_prose(rng, 1, n_words) for n_words in (1, 1, 2, 5, 9, 14, 30)
    ] + ['He said "no!"', "no stop\n"]
    texts = [
        " ".join(rng.choices(sentence_pool, k=rng.randint(1, 12))) for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        "Again and again. " * 5_000,
        generate_prose(rng, 3_000),
    ]
    result_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, texts), "span earlier first cut")
    )
    assert_equals_sequential_pass(result_df, dict(enumerate(texts)))


def test_removes_duplicate_spans_that_start_and_end_mid_sentence(spark):
    def make_passage(prefix, *sentence_lengths):
        return ". ".join(
            " ".join(f"{prefix}{sentence_idx}w{word_idx}" for word_idx in range(length))
            for sentence_idx, length in enumerate(sentence_lengths)
        )

    long_passages = [
        make_passage("a", 17, 9, 3, 6, 16),
        make_passage("b", 20, 13, 20),
        make_passage("c", 25),
    ]
    long_passages.append(make_passage("d", 1, 9, 3, 6, 1))
    short_passages = [make_passage("e", 24), make_passage("f", 1, 8, 3, 6, 1)]
    originals, duplicates = (
        [f"{word} {text} {word}." for text in long_passages + short_passages]
        for word in ("one", "two")
    )
    result_df = remove_repeated_spans(documents(spark, originals + duplicates))
    assert [
        text for _, text in collect_sorted_values(result_df, "doc_id", "text")
    ] == originals + ["two two."] * 4 + duplicates[4:]


def test_preserves_line_breaks_and_rows_with_null_or_duplicate_ids(spark):
    passage = generate_prose(random.Random(2), 1, 60)
    texts = [
        passage,
        passage,
        f"Before. {passage} After.",
        f"Above. {passage}\nBelow.",
        f" {passage}\n",
        passage,
    ]
    result_df = remove_repeated_spans(
        documents(spark, texts, doc_id=[1, 1, 2, 3, 4, None])
    )
    expected = [passage] * 3 + ["Before. After.", "Above.\nBelow.", ""]
    assert [
        text for _, text in collect_sorted_values(result_df, "doc_id", "text")
    ] == expected


def test_handles_input_without_sentences(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
    assert collect_sorted_values(
        remove_repeated_spans(documents(spark, [None, ""])), "text", "n_sentences"
    ) == [(None, 0), ("", 0)]


def test_query_matches_sequential_reference(spark, data_root):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    }
    assert_equals_sequential_pass(
        repeated_spans(spark, str(data_root / "sf0.001")), texts_by_id
    )
