"""Jobs that train on analyst labels entered before a cutoff and evaluate on the later labels."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.text import decode_utf8
from assayline.operators.evaluation import accuracy_by_field
from assayline.operators.learned_products import predict_products, train_product_model
from assayline.operators.learned_terms import (
    LEARNED_TERMS,
    predict_terms,
    train_term_model,
)
from assayline.plans.term_sheets import TEXT_TABLE
from assayline.sources.warehouse import Run


class TrainingResult(NamedTuple):
    """Predictions for all documents, and their accuracy on the readable documents in the test set."""

    predictions: DataFrame
    accuracy: DataFrame


def train_and_evaluate_term_extractor(
    files_df: DataFrame, labels_df: DataFrame, cutoff: datetime, run: Run
) -> TrainingResult:
    """Train the term extractor and store its model, predictions and per-field accuracy."""
    train_df, test_df = _train_test_split(labels_df, cutoff)
    model_df = run.store("term_model", train_term_model(files_df, train_df))
    predictions_df = run.store("learned_terms", predict_terms(files_df, model_df))

    readable_test_df = test_df.join(
        files_df.filter(decode_utf8("file_bytes") != ""), "file_path", "left_semi"
    )
    accuracy_df = accuracy_by_field(
        predictions_df, readable_test_df, list(LEARNED_TERMS)
    )
    return TrainingResult(
        predictions_df, run.store("learned_terms_accuracy", accuracy_df)
    )


def train_and_evaluate_product_classifier(
    texts_df: DataFrame, labels_df: DataFrame, cutoff: datetime, run: Run
) -> TrainingResult:
    """Train the product classifier and store its predictions and accuracy."""
    train_df, test_df = _train_test_split(
        labels_df.filter("sspa_code IS NOT NULL"), cutoff
    )
    texts_df = run.store(TEXT_TABLE, texts_df)
    predictions_df = run.store(
        "learned_products",
        predict_products(texts_df, train_product_model(texts_df, train_df)),
    )

    readable_test_df = test_df.join(
        texts_df.filter("ts_text != ''"), "file_path", "left_semi"
    )
    accuracy_df = accuracy_by_field(
        predictions_df.withColumnRenamed("predicted_code", "sspa_code"),
        readable_test_df,
        ["sspa_code"],
    )
    return TrainingResult(
        predictions_df, run.store("learned_products_accuracy", accuracy_df)
    )


def _train_test_split(
    labels_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("keyed_ts") < F.lit(cutoff)
    return labels_df.filter(is_before_cutoff), labels_df.filter(~is_before_cutoff)
