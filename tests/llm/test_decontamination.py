"""Test contamination detection against a dynamic-programming edit distance. Benchmark items are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm.cgk import find_best_match
from assayline.llm.decontamination import decontaminate, find_contamination
from assayline.llm.queries import benchmark_contamination
from tests.builders import make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_values


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def benchmark(spark, items):
    return make_dataframe(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["other"], ["extra", words[index]]])
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
@settings(deadline=None)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [10**6, 2000])
def test_fuzzy_matching_meets_target_recall_without_false_positives(spark, block_bytes):
    rng = random.Random(1)
    items = [
        generate_words(rng, length)
        for length in (5, 8, 14, 20, 29, 37, 47, 60, 61, 150)
    ]
    cases = [
        (item_id, edit_percent)
        for item_id in range(len(items))
        for edit_percent in (0, 10, 40, *[20] * 25)
    ]
    texts = [
        generate_words(rng, rng.choice([0, 30]))
        + apply_random_edits(
            rng, items[item_id], len(items[item_id]) * edit_percent // 100
        )
        + generate_words(rng, rng.choice([0, 30]))
        for item_id, edit_percent in cases
    ]
    best_matches = (
        (doc_id, item_id, *reference_edit_distance(items[item_id], texts[doc_id]))
        for doc_id, (item_id, _) in enumerate(cases)
    )
    expected = {match for match in best_matches if 5 * match[2] <= len(items[match[1]])}

    docs_df = documents(spark, list(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    matches_df = find_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    actual = collect_sorted_values(matches_df, "doc_id", "item_id", "edits", "end_word")
    assert {match for match in expected if match[2] == 0} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    item = "Große Wörter, die keiner sonst so schreibt, stehen hier."
    long_text = " ".join(generate_words(random.Random(2), 200_000))
    halves = ["Große Wörter, die keiner", "sonst so schreibt, stehen hier."]
    texts = [item.upper().replace(" ", "!!\n"), f"{long_text} {item}", *halves]
    sorted_df = (
        documents(spark, texts + EDGE_CASE_TEXTS)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    docs_df = with_conflicting_columns(sorted_df, "item_id edits")
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one")]
    )
    decontaminated_df = decontaminate(docs_df.union(docs_df), benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(decontaminated_df, "doc_id") == sorted(
        list(range(2, 4 + len(EDGE_CASE_TEXTS))) * 2
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(documents(spark, ["a b c d e f"]), benchmark(spark, [])).count()
        == 1
    )
    assert decontaminate(
        documents(spark, []), benchmark(spark, [(1, "a b c d e f")])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    benchmark_texts = pq.read_table(data_root / "sf0.01/benchmark.parquet")[
        "text"
    ].to_pylist()
    items = [" ".join(text.casefold().split()) for text in benchmark_texts]
    results = collect_by_id(benchmark_contamination(spark, str(data_root / "sf0.01")))
    for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        text = " ".join(row["text"].casefold().split())
        assert results[row["doc_id"]]["n_items"] == sum(item in text for item in items)
    assert any(row["contaminated"] for row in results.values())
