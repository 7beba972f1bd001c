"""Train a self-attention language model on a corpus and score texts with it and with a unigram baseline.

Training uses local SGD with weight averaging. Documents are hash-partitioned across a few rounds. In each round,
every task trains a model replica on its own documents, and the replicas are averaged, weighted by token count.
Every token of every training document is used; nothing is sampled. A failed task is simply retried from the
round's initial weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.attention import (
    Adam,
    Architecture,
    AttentionModel,
    Weights,
    flatten_weights,
    unflatten_weights,
)
from assayline.llm.ragged import lengths_to_bounds, from_lists, to_lists
from assayline.llm.subwords import SubwordEncoder
from assayline.llm.word_counts import MAX_COMMON_WORDS, CommonWords, WordCounts
from assayline.llm.words import (
    SLICE_BYTES,
    Words,
    limit_arrow_batches,
    slices_by_size,
    make_text_udf,
)
from assayline.sources.folders import materialise

_TOKENS_PER_SLICE = 2**20
_SHARDS_PER_REPLICA = 32
_REPLICAS_PER_SUM = 256
_WEIGHT_SHARD_SCHEMA = "piece long, tokens long, weights array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: one round per learning rate, with up to ``max_passes`` epochs below ``min_tokens`` tokens."""

    rates: tuple[float, ...] = (0.02, 0.012, 0.006, 0.002)
    min_tokens: int = 2_000_000
    max_passes: int = 4
    seed: int = 0


def score_with_language_model(
    documents: DataFrame,
    held_out: Column,
    vocabulary_path: str | None = None,
    shape: Architecture = Architecture(),
    config: TrainingConfig = TrainingConfig(),
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Each text is tokenised into ASCII-lowercased words plus an end token. Returns ``doc_id, held_out`` and:

    - ``score``: the model's log10 probability of the text's ``n_subwords`` subwords, including the end token;
    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` words and end tokens of the training rows;
    - ``base_score``: the log10 probability of those tokens under a unigram baseline with add-one smoothing.

    A null or empty text is just the end token. Rows with duplicate or null ids are trained on and returned
    individually. A null ``held_out`` is treated as false, and other columns are ignored. Without training rows, all
    subwords are equally likely. The weights, and therefore ``score``, depend slightly on the input partitioning.
    """
    texts = documents.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    encoder = SubwordEncoder(vocabulary_path)
    limit_arrow_batches(documents.sparkSession)
    baseline = WordCounts(texts.filter("NOT held_out"), common_words)
    encoded = materialise(_encode_texts(texts, encoder, baseline.common), "subwords")

    examples = encoded.filter("NOT held_out").select("doc_id", "subwords")
    counts = _count_subwords(examples, encoder.size)
    model = AttentionModel(counts, shape)
    weights = fit_weights(examples, model, config, int(counts.sum()))
    score = model_score(model, weights, "subwords").alias("score")
    n_subwords = (
        (F.octet_length("subwords") / encoder.id_type.itemsize)
        .cast("long")
        .alias("n_subwords")
    )
    scored = materialise(
        encoded.select("row", "doc_id", "held_out", score, n_subwords), "scores"
    )

    with_baseline = scored.join(baseline.score(encoded), "row")
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return with_baseline.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "n_subwords"
    )


def fit_weights(
    examples: DataFrame, model: AttentionModel, config: TrainingConfig, n_tokens: int
) -> Weights:
    """Train on all ``examples (doc_id, subwords)``, which contain ``n_tokens`` tokens in total."""
    weights = model.initial_weights(config.seed)
    epochs = min(-(-config.min_tokens // max(n_tokens, 1)), config.max_passes) or 1
    for round_id, rate in enumerate(config.rates):
        subset = examples.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(len(config.rates))) == round_id
        ).select("subwords")
        replicas = subset.mapInArrow(
            partial(_train_replica, model, weights, rate, epochs), _WEIGHT_SHARD_SCHEMA
        )
        if len(mean := average_replicas(replicas, tasks=len(examples.inputFiles()))):
            weights = unflatten_weights(weights, mean)
    return weights


def average_replicas(
    copies: DataFrame, tasks: int, copies_per_sum: int = _REPLICAS_PER_SUM
) -> np.ndarray:
    """Return the token-weighted mean of the replicas' vectors, given as ``piece, tokens, weights`` shards.

    ``tasks`` is the approximate number of replicas. Each shard is averaged separately, using tree aggregation to
    keep every group small. Empty input returns an empty vector.
    """
    means = copies.withColumn("group", F.spark_partition_id())
    n_groups = max(tasks, 2)
    while n_groups > 1:
        n_groups = -(-n_groups // copies_per_sum)
        regrouped = means.withColumn("group", F.col("group") % n_groups)
        means = regrouped.groupBy("piece", "group").applyInArrow(
            _weighted_mean, regrouped.schema
        )
    return from_lists(means.toArrow().sort_by("piece")["weights"])[0]


def model_score(
    model: AttentionModel, weights: Weights, subwords: Column | str
) -> Column:
    """Return the log10 probability of a text's packed subword ids."""

    def score_batch(packed: pa.Array) -> pa.Array:
        slices = _token_slices(packed, model.vocabulary_size)
        scores = [
            model.log_probabilities(weights, ids, bounds) for ids, bounds in slices
        ]
        return pa.array(np.concatenate(scores) / np.log(10))

    return F.arrow_udf(score_batch, "double")(subwords)


def _encode_texts(
    texts: DataFrame, encoder: SubwordEncoder, common_words: CommonWords
) -> DataFrame:
    """Replace each text with a unique ``row`` id, its packed ``subwords`` and the baseline's ``words``.

    Both lookup tables are bounded in size. Broadcasting the encoder lets it reuse its word cache across tasks.
    """
    lookup_tables = texts.sparkSession.sparkContext.broadcast((encoder, common_words))

    def encode(batch: pa.Array) -> pa.Array:
        (local_encoder, word_table), words = lookup_tables.value, Words.of(
            pc.ascii_lower(batch)
        )
        hashes = words.hashes()
        subwords = _pack_token_ids(*local_encoder.encode_words(words, hashes))
        return pa.StructArray.from_arrays(
            [subwords, word_table.look_up(hashes, words.bounds)], ["subwords", "words"]
        )

    # Larger slices have more repeated words, each of which is encoded once.
    encoded = make_text_udf(
        encode, f"struct<subwords:binary,words:{CommonWords.TOTALS}>", 4 * SLICE_BYTES
    )("text")
    with_row_id = texts.withColumns(
        {"text": encoded, "row": F.monotonically_increasing_id()}
    )
    return with_row_id.select("*", "text.*").drop("text")


def _pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each text's ids into one binary value, which Parquet and Arrow handle much faster than a list."""
    offsets = (bounds * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _token_slices(
    packed: pa.Array, vocabulary_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    id_type = np.min_scalar_type(vocabulary_size)
    lengths = pc.binary_length(packed).to_numpy() // id_type.itemsize
    for rows in slices_by_size(lengths, _TOKENS_PER_SLICE):
        yield np.frombuffer(
            b"".join(packed[rows].to_pylist()), id_type
        ), lengths_to_bounds(lengths[rows])


def _count_subwords(examples: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for ids, _ in _token_slices(batch["subwords"], vocabulary_size):
                counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        examples.select("subwords")
        .mapInArrow(count, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _train_replica(
    model: AttentionModel,
    weights: Weights,
    rate: float,
    epochs: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    optimiser = Adam(model, weights, rate)
    rng = np.random.default_rng(0)
    n_tokens = 0
    for batch in batches:
        for ids, bounds in _token_slices(batch["subwords"], model.vocabulary_size):
            windows = model.windows(ids, bounds)[0]
            n_tokens = n_tokens + len(ids)
            for _ in range(epochs):
                for batch_indices in model.batches(rng.permutation(len(windows))):
                    optimiser.step(windows[batch_indices])
    if n_tokens:
        vector = flatten_weights(optimiser.weights)
        edges = np.arange(_SHARDS_PER_REPLICA + 1)
        shards = to_lists(vector, edges * len(vector) // _SHARDS_PER_REPLICA)
        yield pa.record_batch(
            {
                "piece": edges[:-1],
                "tokens": [n_tokens] * _SHARDS_PER_REPLICA,
                "weights": shards,
            }
        )


def _weighted_mean(copies: pa.Table) -> pa.Table:
    token_counts = copies["tokens"].to_numpy()
    vectors = from_lists(copies["weights"])[0].reshape(len(copies), -1)
    mean = np.average(vectors, axis=0, weights=token_counts).astype(np.float32)
    keys = {name: copies[name][:1] for name in ("piece", "group")}
    return pa.table(
        keys
        | {
            "tokens": [token_counts.sum()],
            "weights": to_lists(mean, np.array([0, len(mean)])),
        }
    )
