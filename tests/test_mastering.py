"""Tests for record versioning, validation rules and golden record selection."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assayline.config import CASH_EVENTS, RECORD_RULES
from assayline.operators.mastering import (
    validate_latest_records,
    validate_records,
    get_latest_versions,
    master,
)
from assayline.operators.reconciliation import event_agreement
from assayline.operators.rules import filter_valid
from assayline.plans.lookups import (
    EVENT_MAP_TABLE,
    PRIORITY_TABLE,
    get_or_create_lookups,
)
from assayline.schemas import EVENT_KEY, SILVER_SCHEMA, VERSION_ORDER
from tests.builders import utc_timestamp, make_dataframe, isin, silver_record
from tests.support import collect_rows, collect_sorted_values

LATER = utc_timestamp("2026-02-09")


def test_validation_rules_at_boundary_values(spark):
    monday = date(2026, 3, 2)
    cases = [
        (
            {
                "record_date": monday,
                "pay_date": monday,
                "currency": "ZZZ",
                "gross_rate": Decimal("0.000001"),
            },
            [],
        ),
        ({"isin": isin(1, wrong_by=1)}, ["ISIN_INVALID"]),
        ({"event_code": "DVCA", "gross_rate": None}, ["UNMAPPED_EVENT"]),
        ({"record_date": None, "pay_date": date(2020, 1, 1)}, ["DATE_MISSING"]),
        ({"ex_date": None, "pay_date": monday}, ["DATE_MISSING", "DATE_ORDER"]),
        ({"ex_date": date(2026, 2, 28)}, ["EX_DATE_WEEKEND"]),
        (
            {"gross_rate": Decimal(0), "currency": "EUR\n", "isin": None},
            ["ISIN_INVALID", "RATE_INVALID", "CCY_INVALID"],
        ),
    ]
    silver_df = make_dataframe(
        spark, [silver_record(**overrides) for overrides, _ in cases], SILVER_SCHEMA
    )
    assert [row["errors"] for row in collect_rows(validate_records(silver_df))] == [
        errors for _, errors in cases
    ]


def test_invalid_resend_falls_back_to_next_priority_source(spark):
    resend = silver_record("DEPOSITARY", currency=None, received_ts=LATER)
    rows = [
        silver_record("DEPOSITARY"),
        resend,
        silver_record("EXCHANGE"),
        silver_record("ISSUER"),
    ]
    assert collect_sorted_values(
        master(make_dataframe(spark, rows, SILVER_SCHEMA)), "golden_source"
    ) == ["ISSUER"]


def test_same_source_ties_break_by_latest_timestamp_then_smallest_source_ref(spark):
    timestamps_by_ref = {
        "A": None,
        "B": utc_timestamp("2026-02-01"),
        "D": LATER,
        "C": LATER,
    }
    rows = [
        silver_record(source_ref=source_ref, received_ts=ts)
        for source_ref, ts in timestamps_by_ref.items()
    ]
    assert collect_sorted_values(
        master(make_dataframe(spark, rows, SILVER_SCHEMA)), "source_ref"
    ) == ["C"]


def test_source_without_priority_ranks_last(spark):
    family = replace(CASH_EVENTS, priorities={"EXCHANGE": 9})
    silver_df = make_dataframe(
        spark, [silver_record("DEPOSITARY"), silver_record("EXCHANGE")], SILVER_SCHEMA
    )
    assert collect_sorted_values(master(silver_df, family), "golden_source") == [
        "EXCHANGE"
    ]


def test_sequence_number_can_take_precedence_over_timestamp(spark):
    rows = [
        silver_record(currency="USD", sequence=2),
        silver_record(received_ts=LATER, sequence=1),
    ]
    latest_df = get_latest_versions(
        make_dataframe(spark, rows, f"{SILVER_SCHEMA}, sequence int"),
        order=("sequence", *VERSION_ORDER),
    )
    assert collect_sorted_values(latest_df, "currency") == ["USD"]


def test_unkeyed_rows_are_deduplicated_unless_keep_unkeyed_is_set(spark):
    source_refs = [None, None, "", "", "A", "A"]
    rows = [
        silver_record(source_ref=source_ref, isin=isin(index))
        for index, source_ref in enumerate(source_refs)
    ]
    silver_df = make_dataframe(spark, rows, SILVER_SCHEMA)
    assert collect_sorted_values(master(silver_df), "source_ref") == [None, "", "A"]
    assert collect_sorted_values(
        master(silver_df, replace(CASH_EVENTS, keep_unkeyed=True)), "source_ref"
    ) == [None, None, "", "", "A"]


def test_rules_and_event_key_are_configurable(spark):
    rules = RECORD_RULES | {"TOO_HIGH": "gross_rate > 100"}
    family = replace(CASH_EVENTS, rules=rules, event_key=(*EVENT_KEY, "currency"))
    rows = [
        silver_record(),
        silver_record("EXCHANGE", currency="USD"),
        silver_record("DEPOSITARY", gross_rate=Decimal(101)),
    ]
    golden_df = master(make_dataframe(spark, rows, SILVER_SCHEMA), family)
    assert collect_sorted_values(golden_df, "currency", "golden_source") == [
        ("EUR", "ISSUER"),
        ("USD", "EXCHANGE"),
    ]


def test_conflict_detection_uses_only_compared_columns(spark):
    valid_df = filter_valid(
        validate_latest_records(
            make_dataframe(
                spark,
                [silver_record(), silver_record("EXCHANGE", currency="USD")],
                SILVER_SCHEMA,
            )
        )
    )
    assert collect_sorted_values(event_agreement(valid_df), "in_conflict") == [False]
    strict_family = replace(CASH_EVENTS, compared=("gross_rate", "currency"))
    assert collect_sorted_values(
        event_agreement(valid_df, strict_family), "in_conflict"
    ) == [True]


def test_lookups_are_seeded_once_then_read_from_warehouse(spark, warehouse):
    initial_lookups = get_or_create_lookups(warehouse)
    expected_codes = sorted(
        (source, *pair)
        for source, code_map in CASH_EVENTS.event_codes.items()
        for pair in code_map.items()
    )
    assert (
        collect_sorted_values(
            initial_lookups.event_codes, "source", "event_code", "caev"
        )
        == expected_codes
    )
    assert (
        dict(collect_sorted_values(initial_lookups.priorities, "source", "priority"))
        == CASH_EVENTS.priorities
    )
    new_mapping_df = spark.sql("SELECT 'EXCHANGE', '90', 'LIQU'")
    warehouse.table(EVENT_MAP_TABLE).write(
        warehouse.table(EVENT_MAP_TABLE).read().union(new_mapping_df)
    )

    exchange_codes_df = get_or_create_lookups(warehouse).event_codes.filter(
        "source = 'EXCHANGE'"
    )
    assert collect_sorted_values(exchange_codes_df, "event_code", "caev") == [
        ("10", "DVCA"),
        ("90", "LIQU"),
    ]
    assert warehouse.table(PRIORITY_TABLE).versions() == [1]


def test_lookup_with_conflicting_values_raises(spark, warehouse):
    priorities_df = spark.range(2).select(
        F.lit("ISSUER").alias("source"), F.col("id").cast("int").alias("priority")
    )
    warehouse.table(PRIORITY_TABLE).write(priorities_df)
    with pytest.raises(PySparkException, match="several values"):
        get_or_create_lookups(warehouse).priorities.collect()
