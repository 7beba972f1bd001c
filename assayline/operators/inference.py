"""Run batch inference on term sheets with a user-supplied document-layout model or language model.

A model is a callable that takes a batch of inputs and returns one text response per input. It is supplied as a
*loader*, called once per task, so weights or client connections are initialised on the executors. Results use
the same schemas as the archive's saved parses and extractions, so all checks and reports apply to them.

A model raises ``ValueError`` for an unreadable input, which fails only that document. Any other
exception, such as a lost connection, fails the task and eventually the run.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.parsing import parse_json
from assayline.operators.terms import TERMS
from assayline.schemas import EXTRACTED_TERMS_SCHEMA

# Pickle this module by value so that executors need only the model's own dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Model = Callable[[list], Sequence[str]]
ModelLoader = Callable[[], Model]

BATCH_SIZE = 16
CHUNK_SIZE = 12_000
CHUNK_OVERLAP = 1_000

EXTRACTION_PROMPT = (
    "Read this part of a structured product's term sheet. Reply with one JSON object that has the keys "
    f"{', '.join(term.extracted_as for term in TERMS)}. Copy each value exactly as written, or give null.\n\n"
)


class NamedModel(NamedTuple):
    """A model's name and loader. Responses are cached by name, so each new model version needs a new name."""

    name: str
    load: ModelLoader


def build_layout_requests(files: DataFrame) -> DataFrame:
    """Build one request per file, containing its raw bytes."""
    return files.selectExpr("file_path", "ingest_ts", "file_bytes AS request")


def build_extraction_requests(
    texts: DataFrame, length: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Build one prompt per chunk, splitting long documents into overlapping chunks that cover the full text."""
    start_positions = F.expr(
        f"sequence(1, greatest(length(ts_text) - {overlap}, 1), {length - overlap})"
    )
    chunks = F.transform(
        start_positions, lambda start: F.substring("ts_text", start, length)
    )
    chunked = texts.filter("ts_text != ''").select(
        "file_path", F.posexplode(chunks).alias("passage_no", "passage")
    )
    return chunked.select(
        "file_path",
        "passage_no",
        F.concat(F.lit(EXTRACTION_PROMPT), "passage").alias("request"),
    )


def run_inference(
    requests: DataFrame,
    model: NamedModel,
    num_partitions: int,
    previous_results: DataFrame | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run the model, replacing each ``request`` with its ``request_key``, ``answer`` or ``failure``, and ``model``.

    At most ``num_partitions`` model instances run. Duplicate requests share one call, and successful responses from
    the same model in ``previous_results`` are reused. Requests are read, hashed, shuffled and sorted once.
    """
    keyed = requests.withColumn("request_key", F.sha2("request", 256)).repartition(
        num_partitions, "request_key"
    )
    if previous_results is None:
        keyed = keyed.withColumn("answer", F.lit(None).cast("string"))
    else:
        reusable = previous_results.filter(
            (F.col("model") == model.name) & F.isnull("failure")
        ).select("request_key", "answer")
        cached_responses = reusable.repartition(
            num_partitions, "request_key"
        ).dropDuplicates(["request_key"])
        keyed = keyed.join(cached_responses, "request_key", "left")
    schema = f"{keyed.drop('request').schema.toDDL()}, failure string"
    predict_fn = partial(_predict_partition, model.load, batch_size)
    responses = keyed.sortWithinPartitions("request_key").mapInArrow(predict_fn, schema)
    return responses.withColumn("model", F.lit(model.name))


def reject_invalid_responses(responses: DataFrame) -> DataFrame:
    """Mark responses without a complete JSON object as failed, so that the next run retries them."""
    return responses.withColumn(
        "failure",
        F.coalesce(
            "failure", F.when(F.isnull(_parse_response_terms()), "unreadable reply")
        ),
    )


def to_parses(responses: DataFrame) -> DataFrame:
    """Convert layout model responses to parse records, one per file."""
    return responses.selectExpr(
        "file_path", "ingest_ts", "answer AS response_json", "failure", "model"
    )


def to_extractions(texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge chunk responses into each document's ``terms``, taking the first non-empty value of each term.

    A document's ``failure`` comes from ``texts`` if set there, and otherwise from one of its chunks.
    """
    first_values = (
        F.expr(
            f"min_by(read.{field}, passage_no) FILTER (WHERE read.{field} != '')"
        ).alias(field)
        for field in (term.extracted_as for term in TERMS)
    )
    merged = (
        responses.withColumn("read", _parse_response_terms())
        .groupBy("file_path")
        .agg(
            F.struct(*first_values).alias("terms"),
            F.min("failure").alias("reply_failure"),
            F.min("model").alias("model"),
        )
    )
    failure = F.coalesce(*({"failure"} & set(texts.columns)), "reply_failure").alias(
        "failure"
    )
    return texts.join(merged, "file_path", "left").select(
        "file_path", "ts_id", "terms", failure, "model"
    )


def _parse_response_terms() -> Column:
    return parse_json(
        F.regexp_extract("answer", r"(?s)\A[^{]*+(\{.*\})", 1), EXTRACTED_TERMS_SCHEMA
    )


def _predict_partition(
    load_model: ModelLoader, batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run inference on one partition, which must be sorted by request key. Load the model on the first cache miss."""
    get_model, results = cache(load_model), {}
    for batch in batches:
        keys = batch["request_key"].to_pylist()
        results = {key: results[key] for key in keys[:1] if key in results}
        results |= {
            key: (cached, None)
            for key, cached in zip(keys, batch["answer"].to_pylist())
            if cached is not None
        }
        pending_indices = list(
            {key: i for i, key in enumerate(keys) if key not in results}.values()
        )
        for start in range(0, len(pending_indices), batch_size):
            indices = pending_indices[start : start + batch_size]
            results.update(
                zip(
                    (keys[i] for i in indices),
                    _predict_batch(
                        get_model(), batch["request"].take(indices).to_pylist()
                    ),
                )
            )
        responses, failures = (
            pa.array([results[key][position] for key in keys], pa.string())
            for position in (0, 1)
        )
        passthrough = batch.drop_columns(["request", "answer"])
        yield passthrough.append_column("answer", responses).append_column(
            "failure", failures
        )


def _predict_batch(model: Model, inputs: list) -> list[tuple[str | None, str | None]]:
    """Return a ``(response, failure)`` pair per input, bisecting the batch on ``ValueError`` to isolate bad inputs."""
    try:
        responses = model(inputs)
    except ValueError as error:
        if len(inputs) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
        return _predict_batch(model, inputs[: len(inputs) // 2]) + _predict_batch(
            model, inputs[len(inputs) // 2 :]
        )
    return [(response, None) for response, _ in zip(responses, inputs, strict=True)]
