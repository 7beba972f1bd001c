"""Build a training corpus: filter by quality, deduplicate, decontaminate, redact secrets and mix sources.

Each stage takes ``(spark, docs_df, sf_dir)``, where ``sf_dir`` is the folder containing the corpus tables, and
returns the documents for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.llm.decontamination import decontaminate
from assayline.llm.jaccard_join import drop_near_duplicates
from assayline.llm.mixing import build_mixed_corpus, plan_mix
from assayline.llm.quality_classifier import fit_quality_classifier, quality_score
from assayline.llm.queries import SOURCE_WEIGHTS
from assayline.llm.secret_scan import redact_secrets
from assayline.llm.tables import read_table
from assayline.sources.folders import materialise


def keep_good_quality(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep all documents that score at least 0.5."""
    model = fit_quality_classifier(docs_df, read_table(spark, sf_dir, "labels"))
    return docs_df.filter(quality_score(model) >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs_df)


def keep_uncontaminated(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontaminate(docs_df, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return all documents with credentials redacted."""
    return redact_secrets(docs_df)


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, returning one row per ``copy`` of a document."""
    return build_mixed_corpus(docs_df, plan_mix(docs_df, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to shared storage and read back."""
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialise(stage(spark, docs_df, sf_dir), name)
    return docs_df
