"""Shared helpers for the named queries: run schedule, scratch storage and common inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from assayline.config import FEEDS
from assayline.operators.mastering import validate_latest_records
from assayline.operators.rules import filter_valid
from assayline.operators.standardise import to_silver
from assayline.plans.backfill import (
    Delivery,
    build_silver_from_archive,
    split_deliveries,
    run_delivery,
)
from assayline.session import run_concurrently
from assayline.sources.archive import Archive
from assayline.sources.folders import create_scratch_folder
from assayline.sources.landing import Landing
from assayline.sources.warehouse import Run, Warehouse
from assayline.streaming.ingestion import follow_archive

T = TypeVar("T")

# Use fixed timestamps instead of the system clock so that query results are reproducible.
RUN_TIME = datetime(2027, 1, 1, tzinfo=timezone.utc)
RUN_TIMES = (
    datetime(2026, 5, 1, tzinfo=timezone.utc),
    datetime(2026, 9, 1, tzinfo=timezone.utc),
    RUN_TIME,
)
MID_YEAR = datetime(2026, 7, 1, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2026, 9, 1, tzinfo=timezone.utc)


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def new_landing(spark: SparkSession) -> Landing:
    return Landing(spark, create_scratch_folder(spark, "landing"))


def new_run(spark: SparkSession) -> Run:
    return new_warehouse(spark).begin_run(RUN_TIME)


def get_scheduled_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    return split_deliveries(Archive(spark, data_dir), RUN_TIMES)


def run_scheduled_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[Landing, Warehouse]:
    """Run the full daily job for each scheduled delivery and return the new landing folder and warehouse."""
    landing = new_landing(spark)
    warehouse = new_warehouse(spark)
    for delivery in get_scheduled_deliveries(spark, data_dir):
        run_delivery(delivery, landing, warehouse)
    return landing, warehouse


def load_silver_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver_from_archive(Archive(spark, data_dir))


def load_checked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_latest_records(load_silver_records(spark, data_dir))


def load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(load_checked_records(spark, data_dir))


def stream_deliveries(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    consume: Callable[[Archive], T],
) -> T:
    """Append the scheduled deliveries to a staging archive, newest first, calling ``consume`` after each.

    The streaming job stops after each delivery and resumes from its checkpoint. Returns its last result.
    """
    staging, tables = Archive(spark, create_scratch_folder(spark, "inbox")), list(
        tables
    )
    for delivery in reversed(get_scheduled_deliveries(spark, data_dir)):
        run_concurrently(
            spark,
            [
                partial(staging.append, table, delivery.new.read(table))
                for table in tables
            ],
        )
        result = consume(staging)
    return result


def build_streamed_warehouse(
    spark: SparkSession, data_dir: str, refresh: Callable[[DataFrame, Warehouse], None]
) -> Warehouse:
    """Build a new warehouse incrementally by streaming all three feeds through ``refresh``."""
    warehouse = new_warehouse(spark)
    tables = [feed.archive_table for feed in FEEDS]
    stream_deliveries(
        spark,
        data_dir,
        tables,
        lambda staging: refresh(to_silver(follow_archive(staging)), warehouse),
    )
    return warehouse
