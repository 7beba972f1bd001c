"""Test the boosted forest against a reference tree traversal, and check the classifier's held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayline.llm.boosting import BoostingParams, fit_forest
from assayline.llm.quality_classifier import (
    classify_quality,
    fit_quality_classifier,
    text_statistics,
)
from assayline.llm.queries import quality_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    labels,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_values


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    samples = np.random.default_rng(0).random((4000, 3), np.float32)
    y_true = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6)).astype(int)
    forest = fit_forest(
        samples[:3000], y_true[:3000], BoostingParams(trees=30, depth=3)
    )
    scores = forest.probabilities(samples[3000:])
    assert ((scores >= 0.5) == y_true[3000:]).mean() > 0.97

    for sample, score in zip(samples[3000:3020], scores):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_are_finite_and_independent_of_batching():
    batch_stats = text_statistics(pa.array(EDGE_CASE_TEXTS))
    assert np.isfinite(batch_stats).all()
    assert (
        batch_stats
        == np.vstack(
            [text_statistics(pa.array([text], pa.string())) for text in EDGE_CASE_TEXTS]
        )
    ).all()


def test_edge_cases_are_scored_and_training_sample_is_independent_of_row_order(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 5) if doc_id % 2 else generate_prose(rng, 5).upper()
        for doc_id in range(80)
    ] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[*range(85), None, 1]),
        "score predicted quality statistics",
    )
    labels_df = labels(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(60)]
        + [(1, 0), (None, 1), (80, None), (999, 1)],
    )
    model, refitted_model = (
        fit_quality_classifier(df, labels_df, 40)
        for df in (docs_df, docs_df.repartition(2, "text"))
    )
    assert (model.leaves == refitted_model.leaves).all()
    scored = collect_rows(classify_quality(docs_df, model))
    assert len(scored) == len(texts) and all(0 <= row["score"] <= 1 for row in scored)
    assert all(
        row["predicted"] == row["doc_id"] % 2
        for row in scored
        if row["doc_id"] in range(60, 80)
    )


@pytest.mark.parametrize("texts", [[], ["no label", None]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    docs_df = documents(spark, texts)
    scored_df = classify_quality(
        docs_df, fit_quality_classifier(docs_df, labels(spark, []))
    )
    assert collect_sorted_values(scored_df, "score", "predicted") == [(0.5, 1)] * len(
        texts
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    label_rows = pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    held_out = [
        row for row in label_rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    scored = collect_by_id(quality_classifier(spark, str(data_root / "sf0.01")))
    assert all(
        scored[row["doc_id"]]["held_out"] == (row in held_out) for row in label_rows
    )
    assert (
        np.mean(
            [scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        >= 0.97
    )

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row in held_out else row
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(data_root / "sf0.01/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert collect_by_id(quality_classifier(spark, str(tmp_path))) == scored
