"""Tests that deleting superseded folders limits a warehouse's stored copies without losing history."""

import shutil
from assayline.schemas import LEI_RESPONSES_SCHEMA, SILVER_SCHEMA
from tests.builders import utc_timestamp


def test_run_numbering_continues_after_old_runs_expire(warehouse, tmp_path):
    for day in range(1, 11):
        warehouse.begin_run(utc_timestamp(f"2026-02-{day:02}"))
    next((tmp_path / "warehouse/runs").glob("1-*")).rmdir()
    assert warehouse.begin_run(utc_timestamp("2026-02-11")).number == 11
