"""Test the attention model's numerics and training, and check the unigram baseline against a Python reference."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayline.llm.attention import Architecture, AttentionModel
from assayline.llm.lm_scoring import average_replicas, score_with_language_model
from assayline.llm.queries import language_model_scores
from assayline.llm.subwords import SubwordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import collect_rows

SMALL_ARCHITECTURE = Architecture(
    window=4, stride=2, width=3, hidden=5, symbols=3, classes=2
)


@pytest.fixture(
    params=[SMALL_ARCHITECTURE, replace(SMALL_ARCHITECTURE, width=4)],
    ids=["odd width", "even width"],
)
def model_and_weights(request):
    model = AttentionModel(np.array([9, 0, 4, 7, 1]), request.param)
    rng = np.random.default_rng(1)
    return model, {
        name: rng.normal(size=values.shape)
        for name, values in model.initial_weights().items()
    }


def assert_baseline(scored: dict, texts: dict, is_held_out):
    tokens = {
        doc_id: [*split_into_words(lower_ascii(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts if not is_held_out(doc_id) for token in tokens[doc_id]
    )
    total = counts.total()
    for doc_id, row in scored.items():
        n_known = sum(token in counts for token in tokens[doc_id])
        expected = (is_held_out(doc_id), len(tokens[doc_id]), n_known, total)
        assert (
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        ) == expected
        log_probs = (
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens[doc_id]
        )
        assert row["base_score"] == pytest.approx(sum(log_probs))
        assert -math.inf < row["score"] < 0
    assert scored.keys() == texts.keys()


def test_probabilities_of_all_sequences_sum_to_one(model_and_weights):
    # Fails if a token is skipped, scored twice or attends to future tokens or another text, or a rare ID is mishandled.
    model, weights = model_and_weights
    sequences = np.array(list(product(range(5), repeat=7)))
    scores = model.log_probabilities(
        weights, sequences.ravel(), 7 * np.arange(len(sequences) + 1)
    )
    assert np.exp(scores).sum() == pytest.approx(1)


def test_first_token_in_window_uses_context_from_previous_window(model_and_weights):
    model, weights = model_and_weights
    windows, _ = model.windows(
        np.array([0, 0, 0, 0, 2, 0, 3, 0, 0, 2]), np.array([0, 5, 10])
    )
    scores = model.predict(weights, windows)
    assert scores[2, 0] != scores[5, 0] and scores[2, 1] == 0


def test_context_distinguishes_rarest_subwords_in_large_vocabulary():
    model = AttentionModel(np.append(np.arange(5000, 0, -1), [0, 0]))
    rng = np.random.default_rng(7)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in model.initial_weights().items()
    }
    windows, _ = model.windows(np.array([4998, 0, 4999, 0]), np.array([0, 2, 4]))
    first_score, second_score = model.predict(weights, windows)[:, 1]
    assert first_score != pytest.approx(second_score)
    assert len(set(model.symbol_of[:5001])) == 5001


def test_gradients_match_finite_differences(model_and_weights):
    model, weights = model_and_weights
    windows, _ = model.windows(
        np.random.default_rng(2).integers(5, size=30), np.array([0, 1, 12, 30])
    )
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    score = model.predict(weights, windows, gradients).sum()
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            perturbed = values.copy()
            perturbed[index] += 1e-6
            numerical_gradient = (
                score - model.predict(weights | {name: perturbed}, windows).sum()
            ) / 1e-6
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, rel=1e-3, abs=1e-3
            ), name


def test_full_batch_scores_and_gradients_match_mini_batches(model_and_weights):
    model, weights = model_and_weights
    windows, _ = model.windows(
        np.random.default_rng(3).integers(5, size=3000), np.array([0, 1, 1200, 3000])
    )
    full_gradients, accumulated_gradients = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    batch_scores = [
        model.predict(weights, batch, accumulated_gradients)
        for batch in np.array_split(windows, 50)
    ]
    assert model.predict(weights, windows, full_gradients) == pytest.approx(
        np.vstack(batch_scores)
    )
    for name in weights:
        assert full_gradients[name] == pytest.approx(accumulated_gradients[name]), name


def test_scores_remain_finite_with_large_weights(model_and_weights):
    model, weights = model_and_weights
    large_weights = {
        name: (1000 * values).astype(np.float32) for name, values in weights.items()
    }
    scores = model.log_probabilities(
        large_weights,
        np.random.default_rng(4).integers(5, size=99),
        np.array([0, 40, 99]),
    )
    assert np.isfinite(scores).all()


@pytest.mark.parametrize("remembered_ids", [0, 500, 10**6])
def test_cached_and_uncached_words_encode_identically(remembered_ids):
    rng = random.Random(5)
    encoder = SubwordEncoder(remembered_ids=remembered_ids)
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(rng, 8) for _ in range(10))] * 2
    ids_per_text = [encoder.encode(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(
        np.concatenate(ids_per_text), SubwordEncoder().encode(pa.array(texts))[0]
    )


def test_subwords_decode_to_lowercased_words():
    encoder = SubwordEncoder()
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  12,345\n<|endoftext|> É \xa0",
        generate_prose(random.Random(1), 20),
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    for text, (*subword_ids, last_id) in zip(texts, np.split(ids, offsets[1:-1])):
        assert encoder.decode(subword_ids) == "".join(
            f" {word}" for word in split_into_words(lower_ascii(text))
        )
        assert last_id == encoder.end_id


@pytest.mark.parametrize("tasks", [1, 7], ids=["one level", "three levels"])
def test_replica_average_is_weighted_by_token_count(spark, tasks):
    vectors = np.random.default_rng(6).normal(size=(7, 6))
    token_counts = [3, 1, 4, 1, 5, 9, 10**10]
    rows = [
        (shard, count, vector[2 * shard : 2 * shard + 2])
        for count, vector in zip(token_counts, vectors.tolist())
        for shard in (2, 0, 1)
    ]
    replicas_df = spark.createDataFrame(
        rows, "piece long, tokens long, weights array<float>"
    ).repartition(7)
    for n_replicas in (6, 7):
        mean = average_replicas(
            replicas_df.filter(F.col("tokens") <= token_counts[n_replicas - 1]),
            tasks,
            copies_per_sum=2,
        )
        assert mean == pytest.approx(
            np.average(vectors[:n_replicas], axis=0, weights=token_counts[:n_replicas]),
            abs=1e-6,
        )
    assert len(average_replicas(replicas_df.limit(0), tasks)) == 0


def test_model_learns_to_use_context_without_training_on_held_out_texts(spark):
    # The last word of each phrase repeats the first, a dependency that only attention can capture.
    rng = random.Random(3)
    colours = "red green blue black white brown".split()
    texts = [
        " ".join(f"{colour} or not {colour} ." for colour in rng.choices(colours, k=40))
        for _ in range(300)
    ]
    matched_text = " ".join(f"{colour} or not {colour} ." for colour in colours)
    mismatched_text = " ".join(
        f"{colour} or not {next_colour} ."
        for colour, next_colour in zip(colours, colours[1:] + colours[:1])
    )

    def train_and_score(*held_out):
        docs_df = (
            documents(spark, [*texts, *held_out])
            .repartition(2, "doc_id")
            .sortWithinPartitions("doc_id")
        )
        return collect_by_id(
            score_with_language_model(
                docs_df, F.col("doc_id") >= 300, shape=Architecture(batch_windows=16)
            )
        )

    first_run = train_and_score(matched_text, mismatched_text)
    second_run = train_and_score(matched_text, "never seen " * 2000)
    assert first_run[300]["base_score"] == pytest.approx(first_run[301]["base_score"])
    assert first_run[300]["score"] > first_run[301]["score"] + len(colours)
    assert first_run[300]["score"] > first_run[300]["base_score"]
    assert second_run[300] == pytest.approx(first_run[300], rel=1e-4)


@pytest.mark.parametrize("common_words", [1, 40])
def test_baseline_matches_reference_for_lookup_and_join_paths(spark, common_words):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 6) for _ in range(60)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "held_out row score subwords word count"
    )
    scored = collect_by_id(
        score_with_language_model(
            docs_df, F.col("doc_id") % 4 == 0, common_words=common_words
        )
    )
    assert_baseline(scored, dict(enumerate(texts)), lambda doc_id: doc_id % 4 == 0)


def test_subword_distribution_is_uniform_without_training_data(spark):
    docs_df = documents(spark, ["a b", "a b", None], doc_id=[1, 1, None])
    scored = collect_rows(score_with_language_model(docs_df, F.lit(True)))
    assert [
        (row["n_known"], row["train_tokens"], row["base_score"]) for row in scored
    ] == [(0, 0, 0.0)] * 3
    assert all(
        row["score"]
        == pytest.approx(-row["n_subwords"] * math.log10(SubwordEncoder().size))
        for row in scored
    )
    assert score_with_language_model(documents(spark, []), F.lit(False)).isEmpty()


def test_query_holds_out_one_seventh_of_documents(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    }
    scored = collect_by_id(language_model_scores(spark, str(data_root / "sf0.001")))
    assert_baseline(
        scored, texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
