"""Test mixing targets against an iterative redistribution reference, and check Pareto sampling properties."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayline.llm.mixing import build_mixed_corpus, plan_mix
from assayline.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import to_multiset, collect_rows, collect_sorted_values


def reference_mixing_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in source_sizes if source not in capped
        )
        budget_per_weight = (
            sum(source_sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {
            source: capped.get(source, budget_per_weight * weights[source])
            for source in source_sizes
        }
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in source_sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def assert_meets_targets(plan: list[dict]) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert abs(row["copies"] - row["expected_copies"]) < 1
    targets = reference_mixing_targets(source_sizes)
    for row in plan:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in plan if row["source"] == source) / 2 + 1e-6
        )


def test_targets_are_capped_redistributed_and_met_regardless_of_row_order(spark):
    rng = random.Random(1)
    sources = (
        ["Z", "a", "a", "\U0001f600", "￮", "￮", None] * 3
        + ["hot"] * 200
        + ["empty", "empty", "empty"]
    )
    texts = ["w " * rng.randint(1, 300) for _ in sources[:-7]] + EDGE_CASE_TEXTS[::-1]
    docs_df = documents(
        spark, texts, source=sources, doc_id=[None, None, 5, *range(3, len(texts))]
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 9")),
        "size rank bucket target copies weight uniform",
    )
    plan = collect_rows(plan_mix(docs_df, (5, 2, 1)))
    assert sorted(row["size"] for row in plan) == sorted(
        len(split_into_words(text)) for text in [*texts, texts[9]]
    )
    assert any(row["target"] == 3 * row["source_size"] > 0 for row in plan)
    assert_meets_targets(plan)
    assert to_multiset(
        plan_mix(docs_df.repartition(2, "text"), (5, 2, 1))
    ) == to_multiset(plan)


def test_sample_has_fixed_size_and_expected_inclusion_probabilities(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id < 9000, 'a', 'b') AS source"
    )
    plan_df = plan_mix(
        docs_df,
        {"a": 1.0},
        budget_share=0.375,
        size=F.lit(1),
        preference="doc_id % 3 / 2",
    )
    counts_df = plan_df.groupBy("source").agg(F.sum("copies").alias("copies"))
    assert collect_sorted_values(counts_df, "source", "copies") == [
        ("a", 4500),
        ("b", 0),
    ]
    inclusion_rates_df = (
        plan_df.filter("source = 'a'")
        .groupBy("expected_copies")
        .agg(F.avg("copies").alias("share"))
    )
    expected = [
        (probability, pytest.approx(probability, abs=0.025))
        for probability in (0.25, 0.5, 0.75)
    ]
    assert (
        collect_sorted_values(inclusion_rates_df, "expected_copies", "share")
        == expected
    )


def test_mixed_corpus_repeats_documents_as_planned(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a b"] * 4, source=list("abbb")), "copy copies row id"
    )
    mixed_df = build_mixed_corpus(docs_df, plan_mix(docs_df, {"a": 1}))
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_values(mixed_df, "doc_id", "copy", "row") == [
        (0, 1, "clash"),
        (0, 2, "clash"),
        (0, 3, "clash"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_empty_or_blank_corpus(spark, texts):
    assert collect_sorted_values(
        plan_mix(documents(spark, texts), (5, 2, 1)), "target", "taken"
    ) == [(0.0, 0)] * len(texts)


def test_query_meets_mixing_targets(spark, data_root):
    assert_meets_targets(collect_rows(source_mix(spark, str(data_root / "sf0.01"))))
