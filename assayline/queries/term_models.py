"""Term sheet queries that use models trained on analyst labels or supplied by the user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.models import get_language_model, get_layout_model
from assayline.operators.documents import (
    select_document_texts,
    extract_parsed_elements,
    read_full_texts,
)
from assayline.operators.terms import route_terms
from assayline.plans.inference import extract_with_model, parse_with_model
from assayline.plans.learning import (
    TrainingResult,
    train_and_evaluate_product_classifier,
    train_and_evaluate_term_extractor,
)
from assayline.plans.term_sheets import TEXT_TABLE
from assayline.queries.context import TRAINING_CUTOFF, new_run
from assayline.sources.archive import Archive


def term_sheet_learned_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict eight terms per file with a layout-based extractor trained on labels from before the cutoff."""
    return _train_term_extractor(spark, data_dir).predictions


def term_sheet_learned_terms_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extractor's accuracy per term on holdout labels entered after the training cutoff."""
    return _train_term_extractor(spark, data_dir).accuracy


def term_sheet_learned_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each PDF's product category with a text classifier trained on labels from before the cutoff."""
    return _train_product_classifier(spark, data_dir).predictions


def term_sheet_learned_product_accuracy(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the product classifier's accuracy on holdout labels entered after the training cutoff."""
    return _train_product_classifier(spark, data_dir).accuracy


def term_sheet_pdf_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse files into ordered elements with the configured layout model. A file with no elements yields one row."""
    parses = parse_with_model(
        Archive(spark, data_dir).read("term_sheet_files"),
        get_layout_model(spark),
        new_run(spark),
    )
    elements = extract_parsed_elements(parses).select(
        "*", F.posexplode_outer("elements").alias("position", "element")
    )
    return elements.selectExpr(
        "file_path",
        "position + 1 AS element_no",
        "element.page_id",
        "element.type AS element_type",
        "element.content",
        "failure",
        "model",
    )


def term_sheet_model_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store each file's terms using the configured language model, then validate and route them."""
    run = new_run(spark)
    files = Archive(spark, data_dir).read("term_sheet_files")
    texts = run.store(TEXT_TABLE, read_full_texts(files))
    return route_terms(extract_with_model(texts, get_language_model(spark), run))


def _train_term_extractor(spark: SparkSession, data_dir: str) -> TrainingResult:
    archive = Archive(spark, data_dir)
    files = archive.read("term_sheet_files")
    return train_and_evaluate_term_extractor(
        files, archive.read("term_labels"), TRAINING_CUTOFF, new_run(spark)
    )


def _train_product_classifier(spark: SparkSession, data_dir: str) -> TrainingResult:
    archive = Archive(spark, data_dir)
    texts = select_document_texts(
        extract_parsed_elements(archive.read("term_sheet_parses"))
    )
    return train_and_evaluate_product_classifier(
        texts, archive.read("term_labels"), TRAINING_CUTOFF, new_run(spark)
    )
