"""Tests for term sheet validation and check explanations. The documents are synthetic."""

import random
import re
import time

import pytest

from assayline.cli import main
from assayline.functions.markup import find_elements
from assayline.operators.documents import read_elements
from assayline.operators.review import build_display_fields, explain_checks
from assayline.operators.terms import extract_by_label, route_terms
from assayline.queries.term_sheets import term_sheet_check_explanations
from assayline.schemas import TERM_SHEET_FILES_SCHEMA
from tests.builders import document, write_landing_file, make_dataframe, terms_table
from tests.support import collect_sorted_values


def route(spark, *contents: str):
    files = [
        document(f"ts{index}_terms.html", content)
        for index, content in enumerate(contents)
    ]
    return route_terms(
        extract_by_label(
            read_elements(make_dataframe(spark, files, TERM_SHEET_FILES_SCHEMA))
        )
    )


def test_validation_checks_at_boundary_values(spark):
    cases = [
        ({"Coupon": "30%", "Redemption": "05.03.2027", "Currency": "chf"}, []),
        ({"Coupon": "30.01%"}, ["COUPON_IMPLAUSIBLE"]),
        ({"Coupon": "0%"}, ["COUPON_IMPLAUSIBLE"]),
        ({"Barrier": "100%"}, ["BARRIER_NOT_BELOW_STRIKE"]),
        ({"Barrier": None}, ["BARRIER_NOT_BELOW_STRIKE"]),
        ({"Final fixing": "2026-03-05"}, ["DATES_MISSING_OR_ORDER"]),
        ({"ISIN": None, "Currency": "CHF (quanto)"}, ["ISIN_INVALID", "CCY_INVALID"]),
    ]
    routed_df = route(spark, *(terms_table(**overrides) for overrides, _ in cases))
    assert [
        errors for _, errors in collect_sorted_values(routed_df, "ts_id", "errors")
    ] == [errors for _, errors in cases]


def test_extracts_terms_at_end_of_long_document(spark):
    preamble = f"<p>{'Risk. ' * 200_000}</p>" + "<p>Note: none</p>" * 20_000
    assert collect_sorted_values(route(spark, preamble + terms_table()), "route") == [
        "AUTO_ACCEPT"
    ]


def test_parses_long_document_with_unclosed_paragraph_and_row_tags(spark):
    malformed_html = (
        "<p>A risk worth noting." * 100_000
        + f"<table>{'<tr><td>Scenario' * 100_000}</table>"
    )
    assert collect_sorted_values(
        route(spark, malformed_html + terms_table()), "route"
    ) == ["AUTO_ACCEPT"]


def test_closed_tag_followed_by_many_unclosed_tags_does_not_stall_parsing(spark):
    malformed_prefixes = [
        "<p>x</p>" + "<p>A risk worth noting." * 100_000,
        f"<table><tr><td>a</td></tr>{'<tr><td>Scenario' * 100_000}</table>",
        f"<table><tr><td>a</td>{'<td>Scenario' * 100_000}</tr></table>",
        "<p " * 100_000 + "</p>",
        f"<p>{'<' * 300_000}: x</p>",
    ]
    start_time = time.monotonic()
    assert (
        collect_sorted_values(
            route(spark, *(prefix + terms_table() for prefix in malformed_prefixes)),
            "route",
        )
        == ["AUTO_ACCEPT"] * 5
    )
    assert time.monotonic() - start_time < 60


def test_find_elements_matches_reference_regex(spark):
    rng = random.Random(1)
    fragments = ["<p>", "<P a=1>", "<p ", "</p>", "</P >", "<h1>", "</h1>", "<pre>"]
    fragments += ["<\x00", "<", ">", "é\U0001f600", "\n"]
    texts = sorted({"".join(rng.choices(fragments, k=12)) for _ in range(2000)})
    texts_df = make_dataframe(spark, [{"text": text} for text in texts], "text string")
    actual = collect_sorted_values(
        texts_df.withColumn("found", find_elements("text", "p", "h1")), "text", "found"
    )
    reference_regex = re.compile(r"(?is)<(p|h1)(?:\s[^>]*)?>(.*?)</\1\s*>")
    assert actual == [
        (text, [match[2] for match in reference_regex.finditer(text)]) for text in texts
    ]


def test_display_values_round_half_up_and_drop_trailing_zeros(spark):
    fields_df = build_display_fields(
        route(
            spark,
            terms_table(Coupon="1.005", Strike="1200", Barrier="62.50005", Issuer=None),
        )
    )
    display_values = dict(collect_sorted_values(fields_df, "label", "display_value"))
    assert [
        display_values[label]
        for label in ("Coupon", "Strike", "Barrier", "Issuer", "Final fixing")
    ] == [
        "1.01% p.a.",
        "1200%",
        "62.5001%",
        "not found",
        "05 Mar 2027",
    ]


def test_check_messages_include_field_values(spark):
    messages = dict(
        collect_sorted_values(
            explain_checks(route(spark, terms_table(Barrier="160%"))),
            "check_no",
            "message",
        )
    )
    assert "CHF" in messages[2]
    assert "8.13%" in messages[3]
    assert (
        messages[4]
        == "The barrier (160%) fails, as it must lie under the strike (100%)."
    )


@pytest.mark.parametrize("reader", ["", "--models"])
def test_landed_files_are_routed_and_reported(spark, warehouse, tmp_path, reader):
    write_landing_file(tmp_path, "term_sheets/ts1_terms.html", terms_table())
    write_landing_file(
        tmp_path,
        "term_sheets/ts2_terms.html",
        terms_table(**{"Barrier": "160%", "Product type": "SSPA 1260"}),
    )
    folder_args = f"--landing {tmp_path}/landing --warehouse {tmp_path}/warehouse"
    main(
        f"term-sheets {folder_args} --run-time 2026-02-03 --database default {reader}".split(),
        spark,
    )
    assert collect_sorted_values(
        warehouse.table("review_verdicts").read(), "ts_id", "title", "detail"
    ) == [
        ("TS1", "Barrier Reverse Convertible", "All 5 checks passed"),
        ("TS2", "Express Certificate", "1 of 5 checks failed"),
    ]
    assert collect_sorted_values(
        warehouse.table("review_totals").read(), "documents", "accepted", "review"
    ) == [(2, 1, 1)]
    assert spark.table("default.term_sheet_extracted").count() == 2

    from_clause = "term_sheet_checked JOIN term_sheet_texts USING (file_path)"
    statement = f"SELECT route FROM {from_clause} WHERE ts_text LIKE '%160%'"
    main(
        [
            "sql",
            statement,
            "--warehouse",
            f"{tmp_path}/warehouse",
            "--output",
            f"{tmp_path}/answer",
        ],
        spark,
    )
    assert collect_sorted_values(spark.read.parquet(f"{tmp_path}/answer"), "route") == [
        "REVIEW"
    ]
