"""Tests for model accuracy on a time-based holdout set and for label leakage. Small inputs are synthetic."""

import json
from datetime import date

from pyspark.sql import functions as F

from assayline.operators.documents import select_document_texts, extract_parsed_elements
from assayline.operators.learned_products import predict_products, train_product_model
from assayline.operators.learned_terms import LEARNED_TERMS
from assayline.plans.learning import (
    train_and_evaluate_product_classifier,
    train_and_evaluate_term_extractor,
)
from assayline.queries.context import TRAINING_CUTOFF, new_run
from assayline.queries.term_models import (
    term_sheet_learned_product,
    term_sheet_learned_product_accuracy,
    term_sheet_learned_terms,
    term_sheet_learned_terms_accuracy,
)
from assayline.schemas import TERM_LABELS_SCHEMA, TERM_SHEET_FILES_SCHEMA
from assayline.sources.archive import Archive
from tests.builders import utc_timestamp, document, make_dataframe, isin, write_archive
from tests.support import to_multiset, collect_rows, collect_sorted_values

METRIC_COLUMNS = ("documents", "correct", "missed", "spurious", "wrong", "accuracy")


def split_labels(archive: Archive):
    labels_df = archive.read("term_labels")
    is_train = F.col("keyed_ts") < F.lit(TRAINING_CUTOFF)
    return labels_df.filter(is_train), collect_rows(labels_df.filter(~is_train))


def test_term_extractor_is_accurate_on_holdout_without_label_leakage(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.01"))
    train_labels_df, holdout_labels = split_labels(archive)
    predictions_by_path = {
        row["file_path"]: row
        for row in collect_rows(term_sheet_learned_terms(spark, archive.folder))
    }
    matches = [
        predictions_by_path[label["file_path"]][term] == label[term]
        for label in holdout_labels
        for term in LEARNED_TERMS
        if label["file_path"] in predictions_by_path and label[term] is not None
    ]
    assert sum(matches) / len(matches) >= 0.9

    train_only_result = train_and_evaluate_term_extractor(
        archive.read("term_sheet_files").repartition(3),
        train_labels_df,
        TRAINING_CUTOFF,
        new_run(spark),
    )
    assert to_multiset(train_only_result.predictions) == to_multiset(
        list(predictions_by_path.values())
    )


def test_product_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, data_root
):
    archive = Archive(spark, str(data_root / "sf0.1"))
    train_labels_df, holdout_labels = split_labels(archive)
    predictions = collect_rows(term_sheet_learned_product(spark, archive.folder))
    codes_by_path = {
        row["file_path"]: row["predicted_code"]
        for row in predictions
        if row["predicted_code"]
    }
    matches = [
        codes_by_path[label["file_path"]] == label["sspa_code"]
        for label in holdout_labels
        if label["file_path"] in codes_by_path
    ]
    assert sum(matches) / len(matches) >= 0.9
    assert all(
        0 <= row["confidence"] <= 1 for row in predictions if row["predicted_code"]
    )

    texts_df = select_document_texts(
        extract_parsed_elements(archive.read("term_sheet_parses").repartition(3))
    )
    assert to_multiset(
        train_and_evaluate_product_classifier(
            texts_df, train_labels_df, TRAINING_CUTOFF, new_run(spark)
        ).predictions
    ) == to_multiset(predictions)


def test_term_extractor_learns_new_wording_and_returns_nulls_for_unreadable_files(
    spark,
):
    def make_text(number: int, redemption_date: str) -> str:
        return f"Frais de 9,5%. Le titre {isin(number)} rapporte {number},25% en chf.\nRemboursé le {redemption_date}."

    files = [
        document(f"{number}.txt", make_text(number, f"0{number}.03.2027"))
        for number in range(1, 5)
    ]
    labels = [
        {
            "file_path": file["file_path"],
            "keyed_ts": utc_timestamp("2026-01-01"),
            "isin": isin(number),
            "currency": "CHF",
        }
        | {"coupon_pct": number + 0.25, "redemption": date(2027, 3, number)}
        for number, file in enumerate(files, start=1)
    ]
    files += [document("new.txt", make_text(7, "9 May 2028"))]
    files += [document("odd-empty", b""), document("odd-bytes", b"\xff 5%")]
    files, labels = make_dataframe(
        spark, files, TERM_SHEET_FILES_SCHEMA
    ), make_dataframe(spark, labels, TERM_LABELS_SCHEMA)
    result = train_and_evaluate_term_extractor(
        files, labels, TRAINING_CUTOFF, new_run(spark)
    )
    assert [
        row[1:]
        for row in collect_sorted_values(
            result.predictions, "file_path", *LEARNED_TERMS
        )[4:]
    ] == [
        (isin(7), "CHF", 7.25, None, None, None, None, date(2028, 5, 9)),
        (None,) * 8,
        (None,) * 8,
    ]


def test_single_training_class_is_predicted_for_every_document_with_text(spark):
    texts = [
        {"file_path": path, "ts_text": text}
        for path, text in zip("abcd", ["a warrant", "?!", "", None])
    ]
    texts = make_dataframe(spark, texts, "file_path string, ts_text string")
    labels = [
        {"file_path": "a", "sspa_code": "2100"},
        {"file_path": "c", "sspa_code": "1300"},
    ]
    predictions_df = predict_products(
        texts,
        train_product_model(texts, make_dataframe(spark, labels, TERM_LABELS_SCHEMA)),
    )
    assert [
        code
        for _, code in collect_sorted_values(
            predictions_df, "file_path", "predicted_code"
        )
    ] == ["2100", "2100", None, None]


def test_term_accuracy_matches_manual_calculation(spark, tmp_path):
    train_examples = [(f"Coupon {number}%", number) for number in range(1, 7)]
    holdout_examples = [
        ("Coupon 7%", 7),
        ("Coupon 8%", 8),
        ("No terms", 9),
        ("Coupon 7%", None),
        ("Coupon 7%", 1),
        ("", 1),
    ]
    files = [
        document(f"{index}.txt", text)
        for index, (text, _) in enumerate(train_examples + holdout_examples)
    ]
    labels = [
        {"file_path": files[index]["file_path"], "coupon_pct": coupon}
        | {
            "keyed_ts": utc_timestamp(
                "2026-01-01" if index < len(train_examples) else "2026-10-01"
            )
        }
        for index, (_, coupon) in enumerate(train_examples + holdout_examples)
    ]
    data_dir = write_archive(
        tmp_path, {"term_sheet_files": files, "term_labels": labels}
    )
    accuracy_df = term_sheet_learned_terms_accuracy(spark, data_dir)
    assert collect_sorted_values(
        accuracy_df.filter("field = 'coupon_pct'"), *METRIC_COLUMNS
    ) == [(5, 2, 1, 1, 1, 0.4)]


def test_product_accuracy_matches_manual_calculation(spark, tmp_path):
    train_examples = [
        ("leveraged call warrant", "2100"),
        ("index tracker certificate", "1300"),
    ] * 12
    holdout_examples = [
        *train_examples[:3],
        ("index tracker certificate", "2100"),
        ("", "2100"),
        ("leveraged call warrant", None),
    ]
    tables = {"term_sheet_parses": [], "term_labels": []}
    for index, (text, code) in enumerate(train_examples + holdout_examples):
        keyed_ts = utc_timestamp(
            "2026-01-01" if index < len(train_examples) else "2026-10-01"
        )
        response_json = json.dumps(
            {"document": {"elements": [{"type": "text", "content": text}]}}
        )
        tables["term_sheet_parses"].append(
            {
                "file_path": str(index),
                "ingest_ts": keyed_ts,
                "response_json": response_json,
            }
        )
        tables["term_labels"].append(
            {"file_path": str(index), "keyed_ts": keyed_ts, "sspa_code": code}
        )
    accuracy_df = term_sheet_learned_product_accuracy(
        spark, write_archive(tmp_path, tables)
    )
    assert collect_sorted_values(accuracy_df, *METRIC_COLUMNS) == [
        (4, 3, 0, 0, 1, 0.75)
    ]
