"""Tests for inference with user-supplied models. The models, responses and documents are synthetic."""

import json
import re

import pytest
from pyspark.errors import PythonException

from assayline.models import get_language_model, load_stand_in_layout
from assayline.operators.inference import (
    EXTRACTION_PROMPT,
    NamedModel,
    run_inference,
    build_extraction_requests,
    build_layout_requests,
)
from assayline.plans.inference import extract_with_model, parse_with_model
from assayline.queries.term_models import (
    term_sheet_model_extraction,
    term_sheet_pdf_parsing,
)
from assayline.schemas import TERM_SHEET_FILES_SCHEMA
from assayline.session import scoped_settings
from tests.builders import (
    utc_timestamp,
    document,
    make_dataframe,
    terms_table,
    write_archive,
)
from tests.support import get_executed_plan, collect_sorted_values

TEXTS_SCHEMA = "file_path string, ts_id string, ts_text string"


def test_inference_deduplicates_documents_and_retries_failures(
    spark, warehouse, tmp_path
):
    call_log_path = tmp_path / "calls"

    def make_model(fail_on: bytes):
        def model(batch):
            if fail_on in batch:
                raise ValueError("cannot read this")
            with call_log_path.open("ab") as log:
                log.write(b"".join(batch))
            return [json.dumps({"read": content.decode()}) for content in batch]

        return NamedModel("reader", lambda: model)

    files_df = make_dataframe(
        spark,
        [document(name, content) for name, content in zip("1234", "aabc")],
        TERM_SHEET_FILES_SCHEMA,
    )
    first_run_df = parse_with_model(
        files_df,
        make_model(fail_on=b"c"),
        warehouse.begin_run(utc_timestamp("2026-01-01")),
        tasks=1,
    )
    assert collect_sorted_values(first_run_df, "failure") == [
        None,
        None,
        None,
        "ValueError: cannot read this",
    ]

    second_run_df = parse_with_model(
        files_df,
        make_model(fail_on=b""),
        warehouse.begin_run(utc_timestamp("2026-01-02")),
        tasks=1,
    )
    assert collect_sorted_values(second_run_df, "response_json") == [
        json.dumps({"read": content}) for content in "aabc"
    ]
    assert sorted(call_log_path.read_text()) == ["a", "b", "c"]


def test_inference_reruns_after_model_change_or_unparseable_response(spark, warehouse):
    def extract(day: int, model_name: str, response: str) -> tuple:
        model = NamedModel(
            model_name, lambda: lambda prompts: [response] * len(prompts)
        )
        texts_df = make_dataframe(
            spark, [{"file_path": "a", "ts_text": "Currency: see below"}], TEXTS_SCHEMA
        )
        extracted_df = extract_with_model(
            texts_df, model, warehouse.begin_run(utc_timestamp(f"2026-01-0{day}"))
        )
        return tuple(extracted_df.select("terms.currency", "failure", "model").first())

    assert extract(1, "old", '{"currency": "EUR", "isin": {}') == (
        None,
        "unreadable reply",
        "old",
    )
    assert extract(2, "old", '{"currency": "EUR"}') == ("EUR", None, "old")
    assert extract(3, "old", '{"currency": "not asked"}') == ("EUR", None, "old")
    assert extract(4, "new", '{"currency": "CHF"}') == ("CHF", None, "new")


def test_model_outage_fails_run_without_writing_tables(spark, warehouse):
    def model(_batch):
        raise ConnectionError("the model is down")

    files_df = make_dataframe(spark, [document("a", "text")], TERM_SHEET_FILES_SCHEMA)
    with pytest.raises(PythonException, match="the model is down"):
        parse_with_model(
            files_df,
            NamedModel("reader", lambda: model),
            warehouse.begin_run(utc_timestamp("2026-01-01")),
        )
    assert warehouse.table_names() == []


def test_file_content_is_scanned_hashed_shuffled_and_sorted_once(spark, data_root):
    requests_df = build_layout_requests(
        spark.read.parquet(str(data_root / "sf0.001/term_sheet_files.parquet"))
    )
    cached_response = {"request_key": "other", "answer": "{}", "model": "reader"}
    cached_responses_df = make_dataframe(
        spark,
        [cached_response],
        "request_key string, answer string, failure string, model string",
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            run_inference(
                requests_df,
                NamedModel("reader", load_stand_in_layout),
                3,
                cached_responses_df,
            )
        )
    plan_above_scan = plan.partition("FileScan")[0]
    assert [
        plan_above_scan.count(step) for step in ("sha2(", "Exchange", "Sort [")
    ] == [1, 1, 1]
    assert plan.count("FileScan") == 1


def test_model_receives_all_visible_text(spark, tmp_path):
    contents = {
        "a.html": "<script>Currency: XXX</script><ul><li>Strike: 1<li>Currency: <b>CHF</b></ul>",
        "b.html": "<div>Strike: 1</div><div>Currency:\n CHF</div>",
        "c.html": "<table><tr><th>Currency</th><td>CHF",
        "d.txt": "Währung\nCurrency: CHF".encode("latin-1"),
        "e.txt": b"\xff\x00\x01",
    }
    files = [document(name, content) for name, content in contents.items()]
    extracted_df = term_sheet_model_extraction(
        spark, write_archive(tmp_path, {"term_sheet_files": files})
    )
    assert [
        row[1:]
        for row in collect_sorted_values(
            extracted_df, "file_path", "currency", "failure", "model"
        )
    ] == [
        *[("CHF", None, "stand-in")] * 4,
        (None, "the file is neither UTF-8 nor Latin-1 text", None),
    ]


@pytest.mark.parametrize("size", [1, 10, 11, 17, 18, 26])
def test_chunks_cover_entire_text(spark, size):
    text = "abcdefghijklmnopqrstuvwxyz"[:size]
    requests_df = build_extraction_requests(
        make_dataframe(spark, [{"file_path": "a", "ts_text": text}], TEXTS_SCHEMA),
        length=10,
        overlap=3,
    )
    first_chunk, *other_chunks = (
        prompt.removeprefix(EXTRACTION_PROMPT)
        for _, prompt in collect_sorted_values(requests_df, "passage_no", "request")
    )
    assert first_chunk + "".join(chunk[3:] for chunk in other_chunks) == text


def test_chunk_responses_are_merged_per_document(spark, warehouse):
    def model(prompts):
        terms_per_prompt = (
            dict(re.findall(r"(\w+)=(\w+);", prompt)) for prompt in prompts
        )
        return [
            f"Here you are:\n```json\n{json.dumps(terms)}\n```" if terms else "No idea."
            for terms in terms_per_prompt
        ]

    long_text = f"currency=CHF;{' filler' * 9_000} currency=USD; strike_pct=95;"
    texts_df = make_dataframe(
        spark,
        [{"file_path": "long", "ts_text": long_text}, {"file_path": "none"}],
        TEXTS_SCHEMA,
    )
    extracted_df = extract_with_model(
        texts_df,
        NamedModel("reader", lambda: model),
        warehouse.begin_run(utc_timestamp("2026-01-01")),
    )
    assert collect_sorted_values(
        extracted_df.select("file_path", "terms.*"),
        "file_path",
        "currency",
        "strike_pct",
    ) == [
        ("long", "CHF", "95"),
        ("none", None, None),
    ]


def test_model_is_resolved_from_spark_config(spark):
    with scoped_settings(
        spark,
        {"spark.assayline.languageModel": "assayline.models:load_stand_in_layout@2"},
    ):
        assert get_language_model(spark) == (
            "assayline.models:load_stand_in_layout@2",
            load_stand_in_layout,
        )


def test_pdf_without_layout_model_is_reported_as_failure(spark, tmp_path):
    contents = {
        "a.html": f"<h1>Terms</h1>{terms_table()}",
        "b.pdf": b"%PDF-1.7",
        "c.txt": b"",
    }
    files = [document(name, content) for name, content in contents.items()]
    elements_df = term_sheet_pdf_parsing(
        spark, write_archive(tmp_path, {"term_sheet_files": files})
    )
    assert [
        row[1:]
        for row in collect_sorted_values(
            elements_df, "file_path", "element_no", "content", "failure"
        )
    ] == [
        (1, "Terms", None),
        (2, terms_table(), None),
        (
            None,
            None,
            "ValueError: reading a PDF needs a model in spark.assayline.layoutModel",
        ),
        (None, None, None),
    ]
