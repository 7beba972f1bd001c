"""Tests for the landing folder and the warehouse."""

import os
from pathlib import Path

import pytest
from assayline.session import scoped_settings
from assayline.sources.folders import create_scratch_folder
from assayline.sources.warehouse import Warehouse
from tests.builders import utc_timestamp
from tests.support import collect_sorted_values


def test_version_that_fails_audit_is_not_published(spark, warehouse):
    def require_non_empty(table_name, df):
        if df.isEmpty():
            raise ValueError(f"{table_name} is empty")

    table = Warehouse(spark, warehouse.folder.path, audit=require_non_empty).table(
        "numbers"
    )
    table.write(spark.range(1))
    with pytest.raises(ValueError, match="numbers is empty"):
        table.write(spark.range(0))
    assert (table.versions(), table.read().count()) == ([1], 1)

    table.write(spark.range(2))
    assert collect_sorted_values(table.history(), "version", "id") == [
        (1, 0),
        (2, 0),
        (2, 1),
    ]
    assert table.read(as_of=1).count() == 1
    with pytest.raises(LookupError):
        table.read(as_of=0)


def test_empty_partitioned_table_preserves_schema(spark, warehouse):
    warehouse.table("nothing").write(
        spark.range(0).selectExpr("id", "'x' AS part"), partition_by=["part"]
    )
    assert warehouse.table("nothing").read().dtypes == [
        ("id", "bigint"),
        ("part", "string"),
    ]


def test_only_latest_run_can_be_resumed(warehouse):
    run_numbers = [
        warehouse.begin_run(utc_timestamp(day)).number
        for day in ("2026-01-01", "2026-01-02", "2026-01-02")
    ]
    assert run_numbers == [1, 2, 2]
    with pytest.raises(ValueError, match="cannot follow"):
        warehouse.begin_run(utc_timestamp("2026-01-01"))


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            folders = {
                Path(create_scratch_folder(spark, "test").removeprefix("file:"))
                for _ in range(2)
            }
    assert [folder.parent for folder in folders] == [tmp_path, tmp_path]
