"""End-to-end CLI tests for the daily job, from landing files to dashboards, including failure recovery."""

import logging
import os

import pytest

from assayline.cli import ALERT_EXIT_CODE, main
from assayline.config import ISSUER
from assayline.plans.backfill import split_deliveries
from tests.builders import (
    utc_timestamp,
    csv_text,
    write_landing_file,
    exchange_line,
    isin,
    issuer_line,
    message,
    lei_response,
    write_archive,
)
from tests.support import collect_sorted_values

DISPUTED, RESENT, LONELY, UNSEEN, LIQUIDATED, UNMAPPED = (isin(i) for i in range(1, 7))


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    """Run the daily job on synthetic data and return its root directory.

    The input has 14 records for five events, including one rate conflict, one resend and three invalid records.
    """
    root = tmp_path_factory.mktemp("day")
    depositary_messages = [
        message("D1", DISPUTED),
        message("D2", RESENT),
        message("D3", LONELY),
        message("D4", LIQUIDATED, "LIQU"),
    ]
    issuer_rows = [
        issuer_line("I1", isin=DISPUTED + " ", gross_rate="1,45", currency="eur"),
        issuer_line("I2", isin=RESENT, pay_date="06/03/2026"),
        issuer_line("I2", isin=RESENT, received_ts="2026-02-02T09:00:00"),
        issuer_line("I3", isin=UNSEEN),
        issuer_line("I4", isin=LIQUIDATED, event_code="LIQUIDATION"),
        issuer_line("I5", isin=isin(1, wrong_by=1)),
    ]
    exchange_rows = [
        exchange_line("E1", isin=DISPUTED),
        exchange_line("E2", isin=LONELY, pay_date="20260302"),
        exchange_line("E3", isin=UNSEEN),
        exchange_line(
            "E4", isin=UNMAPPED, event_code="90", ex_date="20260301", gross_rate=None
        ),
    ]
    write_landing_file(root, "depositary/day.mt564", "\n".join(depositary_messages))
    write_landing_file(root, "issuer/day.csv", csv_text(";", *issuer_rows))
    write_landing_file(root, "exchange/day.csv", csv_text(",", *exchange_rows))
    write_archive(
        root / "archive",
        {"lei_responses": [lei_response(n, isin(n), f"LEI-{n}") for n in range(1, 5)]},
    )
    assert run_daily(spark, root) == 0
    return root


def run_daily(spark, root) -> int:
    path_args = f"--landing {root}/landing --warehouse {root}/warehouse --responses {root}/archive/lei_responses.parquet"
    return main(
        f"daily {path_args} --run-time 2026-02-03 --database default".split(), spark
    )


def test_monitor_alerts_without_modifying_warehouse(spark, day):
    paths_before = sorted((day / "warehouse").rglob("*"))
    command = f"monitor --warehouse {day}/warehouse --dashboards {day}/dashboards --database default".split()
    assert main(command, spark) == ALERT_EXIT_CODE
    assert (
        collect_sorted_values(spark.table("default.source_conflicts"), "isin")
        == [DISPUTED] * 3
    )
    assert collect_sorted_values(
        spark.table("default.single_source_events"), "isin"
    ) == [LONELY]
    assert main([*command, "--threshold", "75"], spark) == 0
    assert sorted((day / "warehouse").rglob("*")) == paths_before


def test_sql_command_queries_warehouse_tables(spark, day):
    statement = "SELECT source_file FROM silver_records WHERE NOT is_valid_isin(isin)"
    main(
        [
            "sql",
            statement,
            "--warehouse",
            f"{day}/warehouse",
            "--output",
            f"{day}/answer",
        ],
        spark,
    )
    assert collect_sorted_values(
        spark.read.parquet(f"{day}/answer"), "source_file"
    ) == ["issuer/day.csv"]


def test_sql_command_returns_reported_values_per_source(spark, day):
    statement = "SELECT inline(reported_values) FROM reconciliation WHERE in_conflict"
    main(
        [
            "sql",
            statement,
            "--warehouse",
            f"{day}/warehouse",
            "--output",
            f"{day}/reports",
        ],
        spark,
    )
    assert collect_sorted_values(spark.read.parquet(f"{day}/reports"), "source") == [
        "DEPOSITARY",
        "EXCHANGE",
        "ISSUER",
    ]


def test_landing_files_can_be_traced_and_replayed_without_archive(spark, tmp_path):
    for file_date, rate in (("2026-02-01", "1"), ("2026-02-02", "2")):
        row = issuer_line("R1", gross_rate=rate, received_ts=file_date)
        path = write_landing_file(
            tmp_path, f"issuer/{file_date}.csv", csv_text(";", row)
        )
        os.utime(path, (0, utc_timestamp(file_date).timestamp()))
    write_archive(
        tmp_path / "archive", {"lei_responses": [lei_response(7, isin(1), "LEI-1")]}
    )
    run_daily(spark, tmp_path)

    main(
        f"trace --warehouse {tmp_path}/warehouse --isin {isin(1)} --output {tmp_path}/trace".split(),
        spark,
    )
    lineage_df = spark.read.parquet(f"{tmp_path}/trace")
    assert collect_sorted_values(
        lineage_df, "gross_rate", "source_file", "lei_request_id"
    ) == [(2, "issuer/2026-02-02.csv", 7)]

    path_args = f"--landing {tmp_path}/landing --warehouse {tmp_path}/earlier --output {tmp_path}/replayed"
    main(f"replay {path_args} --run-time 2026-02-02".split(), spark)
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/replayed"), "gross_rate"
    ) == [1]
