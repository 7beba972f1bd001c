"""Queries for parsing, validating and reviewing structured product term sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.operators import evaluation, review
from assayline.operators.documents import (
    select_document_texts,
    explode_elements,
    extract_parsed_elements,
    read_elements,
)
from assayline.operators.terms import (
    attach_extractions,
    extract_by_label,
    route_terms,
    parse_terms,
)
from assayline.plans.term_sheets import (
    ROUTED_TABLE,
    TEXT_TABLE,
    route_extractions,
    route_files,
    store_review_report,
    trace_failed_stages,
)
from assayline.queries.context import (
    stream_deliveries,
    new_landing,
    new_run,
    new_warehouse,
)
from assayline.sources.archive import Archive
from assayline.streaming.documents import route_document_stream


def term_sheet_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered text and table elements of each HTML and plain-text term sheet."""
    return explode_elements(_load_file_elements(spark, data_dir))


def term_sheet_label_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten terms per file as raw strings by matching their labels."""
    return extract_by_label(_load_file_elements(spark, data_dir)).select(
        "file_path", "terms.*"
    )


def term_sheet_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files from a landing folder, extract, cast and validate their terms, and route each document."""
    landing = new_landing(spark)
    landing.import_documents(Archive(spark, data_dir))
    return route_files(landing, new_run(spark))


def stream_term_sheet_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a stream of term sheets, processing each exactly once."""
    warehouse = new_warehouse(spark)
    table = "term_sheet_files"
    routed = stream_deliveries(
        spark,
        data_dir,
        [table],
        lambda staging: route_document_stream(staging.stream(table), warehouse),
    )
    return routed.select("file_path", "ts_id", "ingest_ts", "errors", "route")


def term_sheet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each PDF term sheet's ID and text, extracted from the saved parser response."""
    return new_run(spark).store(
        TEXT_TABLE, select_document_texts(_load_parsed_elements(spark, data_dir))
    )


def term_sheet_typed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ten model-extracted strings for each PDF into typed terms."""
    return parse_terms(Archive(spark, data_dir).read("term_extractions"))


def term_sheet_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each PDF's extracted terms and route it to automatic acceptance or review, storing each stage."""
    archive = Archive(spark, data_dir)
    return route_extractions(
        archive.read("term_sheet_parses"),
        archive.read("term_extractions"),
        new_run(spark),
    )


def term_sheet_sql_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stage tables and query them as temp views to find each document's failed stage, if any."""
    run = new_run(spark)
    archive = Archive(spark, data_dir)
    route_extractions(
        archive.read("term_sheet_parses"), archive.read("term_extractions"), run
    )
    return trace_failed_stages(run.warehouse)


def term_sheet_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review report and return each document's product, verdict and failed checks."""
    run = new_run(spark)
    report = store_review_report(
        run.store(ROUTED_TABLE, _load_routed_terms(spark, data_dir)), run
    )
    return report["review_verdicts"].orderBy("ts_id", "file_path")


def term_sheet_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each document's ten terms for display, flagging those that failed validation."""
    return review.build_display_fields(_load_routed_terms(spark, data_dir))


def term_sheet_check_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable result for each of the five validation checks on each document."""
    return review.explain_checks(_load_routed_terms(spark, data_dir))


def term_sheet_evidence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first-page table rows that contain a term, flagging those that failed validation."""
    return review.build_evidence_rows(
        _load_parsed_elements(spark, data_dir), _load_routed_terms(spark, data_dir)
    )


def term_sheet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the term sheets processed, automatically accepted and routed to review."""
    return review.summarise_routing(_load_routed_terms(spark, data_dir))


def term_sheet_failures_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by product type and check."""
    return review.count_failures_by_product(_load_routed_terms(spark, data_dir))


def term_sheet_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracted values absent from their source document, to catch errors that validation can miss."""
    extractions = Archive(spark, data_dir).read("term_extractions")
    return evaluation.find_ungrounded_terms(
        extractions, select_document_texts(_load_parsed_elements(spark, data_dir))
    )


def term_sheet_extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's extraction accuracy against analyst labels, per route and term."""
    return evaluation.extraction_accuracy(
        _load_routed_terms(spark, data_dir),
        Archive(spark, data_dir).read("term_labels"),
    )


def _load_file_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_elements(Archive(spark, data_dir).read("term_sheet_files"))


def _load_parsed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_parsed_elements(Archive(spark, data_dir).read("term_sheet_parses"))


def _load_routed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    return route_terms(
        attach_extractions(
            archive.read("term_sheet_parses"), archive.read("term_extractions")
        )
    )
