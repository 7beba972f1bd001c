"""Test the PartEnum similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from assayline.llm import jaccard_join as join_module
from assayline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from assayline.llm.partenum import PartEnum
from assayline.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    lower_ascii,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import collect_sorted_values

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(texts: dict, shingle_size=5, threshold_percent=80):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_into_words(lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = dict.fromkeys(shingle_sets, 0)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            link_counts[left_id], link_counts[right_id] = (
                link_counts[left_id] + 1,
                link_counts[right_id] + 1,
            )
            if right_id not in components[left_id]:
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in shingle_sets
    )


def build_edge_case_texts():
    """Build a shuffled corpus of similarity join edge cases.

    Covers pairs at the threshold, near-duplicates, shared-prefix variants above and below the threshold,
    a long transitive chain and a passage common to many documents.
    """
    rng, texts = random.Random(1), []
    for n_shingles in (1, 4, 8, 12, 28, 64, 200):
        words = generate_words(rng, 400)
        texts += [
            words[: 4 + size]
            for size in (n_shingles, n_shingles * 5 // 4, n_shingles * 5 // 4 + 1)
        ]
    base_words, chain, passage = (
        generate_words(rng, count) for count in (120, 500, 30)
    )
    texts += [
        [word if rng.random() > 0.012 else f"x{rng.random()}" for word in base_words]
        for _ in range(120)
    ]
    texts += [base_words + [f"serial{i}"] for i in range(9)] * 2
    for prefix, suffix_lengths in (
        (generate_words(rng, 84), (0, 15, 15, 15)),
        (generate_words(rng, 84), (15, 15, 15)),
    ):
        texts += [
            prefix + [f"x{rng.random()}" for _ in range(count)]
            for count in suffix_lengths
        ]
    texts += [chain[start : start + 100] for start in range(0, 400, 9)]
    texts += [passage + generate_words(rng, rng.randint(0, 25)) for _ in range(80)]
    texts += [long_doc := generate_words(rng, 30_000), long_doc[2000:]]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "one two", "two one", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "scheme", "block"),
    [(5, PartEnum(), 512), (5, PartEnum(), 16), (2, PartEnum(55, 4, 1), 512)],
)
def test_components_and_link_counts_match_brute_force(spark, width, scheme, block):
    texts = build_edge_case_texts()
    joined_df = jaccard_join(
        with_conflicting_columns(documents(spark, texts), "n_shingles digest copies"),
        width,
        scheme,
        block,
    )
    assert collect_sorted_values(joined_df, *COLUMNS) == brute_force_jaccard_join(
        dict(enumerate(texts)), width, scheme.percent
    )


@pytest.mark.parametrize("block", [2, 16])
def test_components_without_link_counts_match_brute_force(spark, block):
    texts = build_edge_case_texts()
    joined_df = jaccard_join(
        documents(spark, texts), sets_per_block=block, count_links=False
    )
    assert collect_sorted_values(joined_df, *joined_df.columns) == [
        row[:3] for row in brute_force_jaccard_join(dict(enumerate(texts)))
    ]


def test_sets_at_threshold_share_signature_and_disjoint_sets_do_not():
    rng, scheme = np.random.default_rng(1), PartEnum()
    for union_size in [*range(1, 300), 5000]:
        overlap = -(-union_size * 4 // 5)
        values = rng.integers(2**64, size=2 * union_size, dtype=np.uint64)
        n_left_only = rng.integers(union_size - overlap + 1)
        sets = [
            values[: n_left_only + overlap],
            values[n_left_only:union_size],
            values[union_size:],
        ]
        signatures = scheme.signatures(
            np.concatenate(sets), np.cumsum([0, *map(len, sets)])
        )
        left_hashes, right_hashes = (
            set(signatures.hashes[signatures.sets == set_id]) for set_id in (0, 1)
        )
        assert left_hashes & right_hashes and not left_hashes & set(
            signatures.hashes[(signatures.sets == 2) & ~signatures.empty]
        )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    base_text = " ".join(generate_words(random.Random(2), 30))
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", f"concat('{base_text} ', id) AS text"
    )
    counts_df = jaccard_join(docs_df).groupBy(*COLUMNS[1:]).count()
    assert collect_sorted_values(counts_df, *COLUMNS[1:], "count") == [
        (27, 0, 39_999, 40_000)
    ]


def test_clusters_randomly_edited_copies_with_linear_work(spark, monkeypatch):
    rng = random.Random(3)
    original_compare = join_module._compare_blocks
    workloads = []

    def compare_blocks_spy(candidates_df, block_assignments_df, threshold_percent):
        workloads.append(
            block_assignments_df.selectExpr(
                "count(*) AS members", "coalesce(sum(partners), 0) AS tile_rows"
            ).first()
        )
        return original_compare(candidates_df, block_assignments_df, threshold_percent)

    monkeypatch.setattr(join_module, "_compare_blocks", compare_blocks_spy)
    base_words = generate_words(rng, 250)
    texts = [
        " ".join(base_words[i] for i in sorted(rng.sample(range(250), 248)))
        for _ in range(1500)
    ]
    components_df = jaccard_join(
        documents(spark, texts), sets_per_block=32, count_links=False
    )
    assert collect_sorted_values(
        components_df.groupBy("component_id").count(), "component_id", "count"
    ) == [(0, 1500)]
    assert (
        sum(workload.tile_rows for workload in workloads) < 2.5 * workloads[0].members
    )


def test_deduplication_keeps_one_document_per_component(spark):
    texts = ["a b c", "A  b c", "d e f", "d e f", "d", None, "", "", "a b c"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[7, 3, 4, 4, 4, 5, 6, 8, None]),
        "row rows stays component_id",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (None, "a b c"),
        (3, "A  b c"),
        (4, "d e f"),
        (5, None),
        (6, ""),
        (8, ""),
    ]
    assert collect_sorted_values(deduplicated_df, "doc_id", "text") == expected


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_has_no_links(spark, texts):
    assert collect_sorted_values(
        jaccard_join(documents(spark, texts)), *COLUMNS
    ) == brute_force_jaccard_join(dict(enumerate(texts)))


def test_query_matches_brute_force(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    }
    assert collect_sorted_values(
        near_duplicates(spark, str(data_root / "sf0.001")), *COLUMNS
    ) == brute_force_jaccard_join(texts)
