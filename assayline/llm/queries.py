"""Queries that run the corpus operators with production parameters on the tables at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.decontamination import find_contamination
from assayline.llm.frames import in_fold
from assayline.llm.html_extraction import extract_main_text
from assayline.llm.jaccard_join import jaccard_join
from assayline.llm.lm_scoring import score_with_language_model
from assayline.llm.mixing import plan_mix
from assayline.llm.quality_classifier import classify_quality, fit_quality_classifier
from assayline.llm.quality_rules import apply_quality_rules
from assayline.llm.sanitisation import IDENTIFIERS, sanitise
from assayline.llm.secret_scan import GENERIC_DETECTORS, find_secrets
from assayline.llm.span_dedup import remove_repeated_spans
from assayline.llm.tables import read_table
from assayline.operators.skew import look_up

# Assigned round-robin to the sources in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, calibrated to at most 5% false rejections per language."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "failed_rules",
        "false_rejection_bound",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with at most three copies of any text."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "expected_copies",
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with at most 20% of its words edited, and list the matches."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("item_id", "edits", "end_word"))).alias(
            "matches"
        )
    )
    return look_up(documents.select("doc_id"), matches_by_doc, ["doc_id"]).selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(array_size(matches), 0) AS n_items",
        "to_json(matches) AS matches",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under self-attention and word-count models, holding out one fold of seven."""
    return score_with_language_model(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the generic detectors' matches."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *_span_report(
            F.col("secrets"), [detector.kind for detector in GENERIC_DETECTORS]
        ),
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of personal identifiers and disclosive terms in each document, with identifier counts."""
    sanitised = sanitise(read_table(spark, data_dir, "documents"))
    return sanitised.select(
        "doc_id",
        *_span_report(F.col("spans"), [identifier.kind for identifier in IDENTIFIERS]),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus and report the amount removed per document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` third."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classify_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a digest of those spans, and all spans as comma-separated ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(selected: Column) -> Column:
        return F.array_join(
            F.transform(
                selected, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
