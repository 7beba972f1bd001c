"""Tests for document quality metrics against a Python reference, and for the guarantees of calibrated cutoffs."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayline.llm.quality_rules import (
    Rule,
    apply_quality_rules,
    binomial_tail,
    calibrate_cutoffs,
    upper_confidence_bound,
)
from assayline.llm.queries import quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    labels,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import collect_rows, collect_sorted_values


def reference_text_stats(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def exact_binomial_cdf(successes, trials, rate):
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(successes + 1)
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\na b\n \n \na b\r\n<#>",
        "a b c a b c d",
        "x y z " * 40_000,
        generate_prose(random.Random(1), 9),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "stratum words lines kept n_words cutoffs quality"
    )
    results_by_id = collect_by_id(apply_quality_rules(docs_df, labels(spark, [])))
    for doc_id, text in enumerate(texts):
        assert reference_text_stats(text).items() <= results_by_id[doc_id].items()
        assert results_by_id[doc_id]["kept"] == (
            not results_by_id[doc_id]["base_failed"]
        )


def test_calibrated_rules_reject_only_in_strata_with_enough_labels(spark):
    rng = random.Random(2)
    texts = [
        (
            generate_prose(rng, 7)
            if doc_id % 10
            else generate_prose(rng, 7).replace(" ", "## ")
        )
        for doc_id in range(330)
    ]
    docs_df = documents(spark, texts, lang=[None] * 300 + ["rare"] * 30)
    label_rows = [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(330)]
    result_df = apply_quality_rules(
        docs_df.union(docs_df),
        labels(spark, label_rows * 9 + [(None, 1), (1, None), (999, 0)]),
    )
    assert collect_sorted_values(result_df.filter("NOT kept"), "doc_id") == sorted(
        list(range(0, 300, 10)) * 2
    )
    assert set(
        collect_sorted_values(
            result_df.filter("stratum = 'rare'"), "false_rejection_bound"
        )
    ) == {0}


def test_cutoffs_respect_max_false_rejection_in_every_stratum(spark):
    # Good documents are uniform on [0, 1], so a cutoff c has a true false rejection rate of 1 - c.
    # Bad documents all score above 0.8, so exceeding the limit would catch more of them.
    labels_df = spark.range(90_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "id % 30 AS stratum",
        "int(id < 60000) AS quality",
        "false AS base_failed",
    )
    metrics_df = labels_df.selectExpr(
        "doc_id", "stratum", "base_failed", "1 - rand(7) * IF(quality = 1, 1, 0.2) AS x"
    )
    rule = Rule("x", "x", tuple(1 - step / 200 for step in range(1, 41)))
    cutoff_rows = collect_rows(
        calibrate_cutoffs(metrics_df, labels_df, [rule], max_false_rejection=0.1)
    )
    assert len(cutoff_rows) == 30
    for row in cutoff_rows:
        assert 0.04 < 1 - row["cutoffs"]["x"] <= row["false_rejection_bound"] <= 0.1


@pytest.mark.parametrize(("successes", "trials"), [(0, 59), (3, 40), (45, 1000)])
def test_binomial_bounds_are_exact(spark, successes, trials):
    count_cols = F.lit(successes), F.lit(trials)
    stat_cols = binomial_tail(*count_cols, F.lit(0.05)), upper_confidence_bound(
        *count_cols, F.lit(0.01)
    )
    tail, bound = spark.range(1).select(*stat_cols).first()
    assert tail == pytest.approx(exact_binomial_cdf(successes, trials, 0.05))
    assert exact_binomial_cdf(successes, trials, bound) == pytest.approx(0.01, rel=1e-5)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()


def test_query_matches_reference_and_filters_low_quality_documents(spark, data_root):
    results_by_id = collect_by_id(quality_rules(spark, str(data_root / "sf0.01")))
    for document in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        assert (
            reference_text_stats(document["text"]).items()
            <= results_by_id[document["doc_id"]].items()
        )
    label_rows = pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    labelled_results = (
        (row["quality"], results_by_id[row["doc_id"]]) for row in label_rows
    )
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labelled_results
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 0
