"""Inference jobs for user-supplied models. Calls are expensive, so responses are stored and reused."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayline.operators.documents import extract_parsed_elements, with_text
from assayline.operators.inference import (
    NamedModel,
    run_inference,
    build_extraction_requests,
    build_layout_requests,
    reject_invalid_responses,
    to_extractions,
    to_parses,
)
from assayline.operators.terms import route_terms
from assayline.plans.term_sheets import EXTRACTED_TABLE, ROUTED_TABLE, TEXT_TABLE
from assayline.sources.landing import Landing
from assayline.sources.warehouse import Run

LAYOUT_ANSWERS_TABLE = "layout_answers"
EXTRACTION_ANSWERS_TABLE = "extraction_answers"


def route_with_models(
    landing: Landing, layout_model: NamedModel, extraction_model: NamedModel, run: Run
) -> DataFrame:
    """Run the full pipeline for PDFs and scans: parse landed files, then extract, validate and route their terms."""
    with landing.many_small_files():
        parsed_df = parse_with_model(landing.read_documents(), layout_model, run)
    texts_df = run.store(
        TEXT_TABLE,
        with_text(extract_parsed_elements(parsed_df)).select(
            "file_path", "ts_id", "ts_text", "failure"
        ),
    )
    return run.store(
        ROUTED_TABLE, route_terms(extract_with_model(texts_df, extraction_model, run))
    )


def parse_with_model(
    files_df: DataFrame, model: NamedModel, run: Run, tasks: int | None = None
) -> DataFrame:
    """Store a layout model's response for every file: ``file_path, ingest_ts, response_json, failure, model``."""
    responses_df = _ask(
        run, LAYOUT_ANSWERS_TABLE, build_layout_requests(files_df), model, tasks
    )
    return to_parses(run.store(LAYOUT_ANSWERS_TABLE, responses_df))


def extract_with_model(
    texts_df: DataFrame, model: NamedModel, run: Run, tasks: int | None = None
) -> DataFrame:
    """Store the terms a language model extracts from every text: ``file_path, ts_id, terms, failure, model``."""
    responses_df = reject_invalid_responses(
        _ask(
            run,
            EXTRACTION_ANSWERS_TABLE,
            build_extraction_requests(texts_df),
            model,
            tasks,
        )
    )
    return run.store(
        EXTRACTED_TABLE,
        to_extractions(texts_df, run.store(EXTRACTION_ANSWERS_TABLE, responses_df)),
    )


def _ask(
    run: Run,
    table_name: str,
    requests_df: DataFrame,
    model: NamedModel,
    tasks: int | None,
) -> DataFrame:
    """Run inference, reusing this model's successful responses from the previous run's table."""
    table = run.warehouse.table(table_name)
    previous_df = (
        table.read(run.number - 1)
        if any(version < run.number for version in table.versions())
        else None
    )
    return run_inference(
        requests_df,
        model,
        tasks or run.warehouse.spark.sparkContext.defaultParallelism,
        previous_df,
    )
