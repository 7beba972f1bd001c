"""Tests for exactly-once stream processing with late-arriving data and restarts."""

import os

import pytest
from assayline.schemas import BRONZE_CSV_SCHEMA, TERM_SHEET_FILES_SCHEMA
from assayline.sources.archive import Archive
from assayline.streaming.documents import route_document_stream
from tests.builders import document, make_dataframe, terms_table
from tests.support import collect_sorted_values


@pytest.fixture
def inbox(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "inbox"))


def test_documents_are_processed_once_and_partitioned_by_route(spark, inbox, warehouse):
    for batch in (
        [document("ts1_a.html", terms_table())],
        [document("ts1_b.html", b"")],
        [],
    ):
        inbox.append(
            "term_sheet_files", make_dataframe(spark, batch, TERM_SHEET_FILES_SCHEMA)
        )
        routed_df = route_document_stream(inbox.stream("term_sheet_files"), warehouse)
    assert collect_sorted_values(routed_df, "route", "ts_id", "coupon_pct") == [
        ("AUTO_ACCEPT", "TS1", 8.125),
        ("REVIEW", "TS1", None),
    ]
    assert {path.split("/")[-2] for path in routed_df.inputFiles()} == {
        "route=AUTO_ACCEPT",
        "route=REVIEW",
    }
