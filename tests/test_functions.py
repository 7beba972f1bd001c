"""Boundary-case tests for column functions. The malformed values are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.functions.dates import to_utc_date, weekday_number
from assayline.functions.identifiers import is_valid_isin, register_sql_functions
from assayline.functions.markup import extract_table_rows, extract_inner_text
from assayline.functions.measures import percentage
from assayline.functions.parsing import (
    parse_date,
    parse_timestamp,
    parse_json,
    parse_percent,
    parse_rate,
)
from tests.builders import utc_timestamp, check_digit, make_dataframe, isin
from tests.support import collect_rows


def assert_maps(spark, expression, cases: dict, value_type: str = "string") -> None:
    """Assert that an expression over the ``value`` column maps each key of ``cases`` to its expected value."""
    input_df = make_dataframe(
        spark, [{"value": value} for value in cases], f"value {value_type}"
    )
    assert {
        row["value"]: row["result"]
        for row in collect_rows(input_df.withColumn("result", expression))
    } == cases


@settings(max_examples=5, deadline=None, database=None)
@given(
    bodies=st.lists(
        st.from_regex(r"[A-Z]{2}([0-9]{9}|[A-Z0-9]{9})", fullmatch=True),
        min_size=20,
        max_size=40,
    )
)
def test_is_valid_isin_accepts_exactly_one_check_digit(spark, bodies):
    cases = {
        f"{body}{digit}": digit == check_digit(body)
        for body in bodies
        for digit in range(10)
    }
    assert_maps(spark, is_valid_isin("value"), cases)


def test_is_valid_isin_rejects_malformed_input_without_normalizing(spark):
    valid = isin(1)
    fullwidth_isin = re.sub(r"\d", lambda match: chr(0xFF10 + int(match[0])), valid)
    invalid = [
        None,
        "",
        valid[:-1],
        valid + "0",
        valid.lower(),
        valid + "\n",
        " " + valid,
        valid[:-1] + "A",
    ]
    invalid += [fullwidth_isin, "0" * 12]
    assert_maps(
        spark, is_valid_isin("value"), {valid: True} | dict.fromkeys(invalid, False)
    )


def test_is_valid_isin_is_available_in_sql(spark):
    register_sql_functions(spark)
    result = spark.sql(
        "SELECT is_valid_isin(:good), is_valid_isin(NULL)", args={"good": isin(1)}
    ).first()
    assert tuple(result) == (True, False)


def test_parse_date_requires_valid_date_in_exact_format(spark):
    invalid = [
        "29/02/2026",
        "1/02/2026",
        "01/02/26",
        " 01/02/2026",
        "01/02/2026\n",
        "01/02/+12026",
        "01/02/0000",
        "",
        None,
    ]
    assert_maps(
        spark,
        parse_date("value", "dd/MM/yyyy"),
        {"29/02/2024": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_rate_rounds_half_away_from_zero_and_never_raises(spark):
    valid = {"12,": "12", " -,5 ": "-0.5", "1E2": "100", "1e-900": "0"}
    valid |= {
        "0,0000005": "0.000001",
        "-0.0000005": "-0.000001",
        f"1{'0' * 50}e-49": "10",
    }
    valid |= dict.fromkeys(
        ["1e-10000", "0e10000", "0,0E50", "1e-999999999", f"1e-{'9' * 400}"], "0"
    )
    invalid = [
        "1.234,56",
        "1234567890123",
        "999999999999.9999995",
        "1e999999999",
        "NaN",
        "١٢",
        "1 2",
        ",",
        "",
        None,
    ]
    cases = {text: Decimal(number) for text, number in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, parse_rate("value"), cases)


def test_parse_timestamp_defaults_to_utc(spark):
    equivalent = [
        f"2026-03-01{time}"
        for time in ("T10:00:00", " 10:00", "T12:00+02", "T08:30:00-0130", "T10:00Z")
    ]
    invalid = [
        "2026",
        "10:00:00",
        "now",
        "2026-03-01T25:00:00",
        "2026-02-30",
        "2026-03-01T10:00:00+99:00",
        None,
    ]
    cases = (
        dict.fromkeys(equivalent, utc_timestamp("2026-03-01T10:00"))
        | {"2026-03-01": utc_timestamp("2026-03-01")}
        | dict.fromkeys(invalid)
    )
    assert_maps(spark, parse_timestamp("value"), cases)


def test_parse_percent_ignores_signs_and_words(spark):
    cases = {
        "-5%": 5.0,
        "ca. 8,25 % p.a.": 8.25,
        "1.000,5": 1.0,
        "7.": 7.0,
        "n/a": None,
    }
    assert_maps(spark, parse_percent("value"), cases)


def test_parse_json_returns_null_for_malformed_input(spark):
    invalid = [
        '{"a":1',
        '{"a":1,"b":',
        '{"a":1} x',
        '{"a":1}}',
        "{'a':1}",
        '{"a":1,"b":NaN}',
        "",
        None,
    ]
    assert_maps(
        spark,
        parse_json("value", "struct<a: int>"),
        {' {"a":1,"b":[]}\n': {"a": 1}} | dict.fromkeys(invalid),
    )


def test_percentage_rounds_exact_quotient_half_up(spark):
    denominators = [1, 3, 8, 13, 160, 800, 20_000, 20_001, 10**18]
    cases = {
        denominator: float(
            (Decimal(100) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for denominator in denominators
    }
    assert_maps(spark, percentage("1", "value"), cases | {0: None}, "bigint")


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        utc_timestamp("2026-03-01T23:59:59.999999"),
        utc_timestamp("2026-03-02"),
        utc_timestamp("1969-12-31T23:59:59.5"),
    ]
    assert_maps(
        spark, to_utc_date("value"), {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_weekday_number_skips_weekends(spark):
    cases = {date(1970, 1, 2): -1, date(1970, 1, 5): 0, date(1970, 1, 12): 5}
    assert_maps(spark, weekday_number("value"), cases, "date")


def test_extract_inner_text_decodes_html_entities_once(spark):
    assert_maps(
        spark,
        extract_inner_text("value"),
        {"\t<b>A &amp;lt; B</b> &lt;i&gt;\r\n": "A &lt; B <i>"},
    )


def test_extract_table_rows_does_not_parse_section_tags_as_cells(spark):
    table = '<table><thead><TR class="x"><TH>a</TH></TR></thead><tr><td>b</td>\n<td><i>c</i></td></tr></table>'
    assert_maps(spark, extract_table_rows("value"), {table: [["a"], ["b", "<i>c</i>"]]})
