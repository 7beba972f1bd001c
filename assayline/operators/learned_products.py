"""Train and apply a text classifier that predicts the product category of term sheets with no stated code."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    RegexTokenizer,
    StringIndexer,
    UnivariateFeatureSelector,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.sources.folders import materialise

# Feature hashing bounds the model size regardless of corpus and vocabulary size.
WORD_BUCKETS = 2**14
SIGNIFICANCE = 0.01
SMOOTHING = 0.3

_WORD_PATTERN = r"(?U)(?<![</])\b(?:\p{L}+|\d+)\b"  # Excludes tag names and identifiers that mix letters and digits.


def train_product_model(texts: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on binary bag-of-words features, or return None if there are no labelled examples.

    Term sheets are mostly boilerplate, so a chi-squared test selects the words associated with the category.
    Training only sums integers, so the model is deterministic regardless of row order and partitioning.
    """
    examples = texts.filter("ts_text != ''").join(
        labels.select("file_path", "sspa_code").dropna(), "file_path"
    )
    examples = materialise(examples.select("ts_text", "sspa_code"), "examples")
    if examples.isEmpty():
        return None
    selector = UnivariateFeatureSelector(
        featuresCol="all_words", outputCol="telling_words", selectionMode="fpr"
    )
    stages = [
        StringIndexer(
            inputCol="sspa_code", outputCol="label", stringOrderType="alphabetAsc"
        ),
        RegexTokenizer(
            inputCol="ts_text", outputCol="words", pattern=_WORD_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="all_words",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        selector.setFeatureType("categorical")
        .setLabelType("categorical")
        .setSelectionThreshold(SIGNIFICANCE),
    ]
    feature_pipeline = Pipeline(stages=stages).fit(examples)
    features_col = (
        "telling_words" if feature_pipeline.stages[-1].selectedFeatures else "all_words"
    )
    classifier = NaiveBayes(featuresCol=features_col, smoothing=SMOOTHING).fit(
        feature_pipeline.transform(examples)
    )
    return PipelineModel([*feature_pipeline.stages, classifier])


def predict_products(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each document's ``predicted_code`` and ``confidence``; both are null if there is no text or no model."""
    if model is None:
        return texts.selectExpr(
            "file_path", "string(NULL) AS predicted_code", "double(NULL) AS confidence"
        )
    scored = model.transform(texts.select("file_path", "ts_text").fillna(""))
    codes = F.lit(model.stages[0].labels)
    has_text = F.col("ts_text") != ""
    return scored.select(
        "file_path",
        F.when(has_text, F.get(codes, F.col("prediction").cast("int"))).alias(
            "predicted_code"
        ),
        F.when(has_text, F.array_max(vector_to_array(F.col("probability")))).alias(
            "confidence"
        ),
    )
