"""Queries that run the daily job over successive deliveries and inspect versions of the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.operators import merging
from assayline.operators.reports import row_counts
from assayline.plans.backfill import backfill_published, split_deliveries
from assayline.plans.daily import stored_tables
from assayline.plans.mastering import ENRICHED_TABLE, GOLDEN_TABLE
from assayline.plans.publishing import (
    CHANGE_LOG_TABLE,
    PUBLISHED_TABLE,
    PublishedEvents,
)
from assayline.plans.recovery import drill_daily_job
from assayline.queries.context import (
    RUN_TIMES,
    run_scheduled_deliveries,
    new_landing,
    new_warehouse,
    get_scheduled_deliveries,
)
from assayline.sources.archive import Archive

_COUNTED_TABLES = (
    "bronze_depositary",
    "bronze_issuer",
    "bronze_exchange",
    "silver_records",
    "checked_records",
    "quarantine_queue",
    "golden_records",
    "reconciliation",
    "instrument_lei",
    "golden_with_lei",
    "kpi_history",
    "publish_change_log",
    "published",
)


def daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end for each scheduled delivery and return the published table."""
    _, warehouse = run_scheduled_deliveries(spark, data_dir)
    return PublishedEvents(warehouse).read()


def daily_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail run 2 before the golden write and run 3 during publishing, restart both, and count rows per table."""
    warehouse = new_warehouse(spark)
    failure_points = {2: GOLDEN_TABLE, 3: PUBLISHED_TABLE}
    drill_daily_job(
        get_scheduled_deliveries(spark, data_dir),
        new_landing(spark),
        warehouse,
        failure_points,
    )
    tables = stored_tables(warehouse)
    return row_counts({name: tables[name] for name in _COUNTED_TABLES}, "table_name")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the final golden records into the previous run's published table and return each event's merge action."""
    warehouse = new_warehouse(spark)
    published = backfill_published(
        split_deliveries(Archive(spark, data_dir), RUN_TIMES[-2:]), warehouse
    )
    merged, buckets = published.read_bucketed()
    changes, source = (
        warehouse.table(name).read_bucketed()[0]
        for name in (CHANGE_LOG_TABLE, ENRICHED_TABLE)
    )
    return merging.merge_actions(merged, changes, source, buckets=buckets)


def publish_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates published by each scheduled run."""
    return backfill_published(
        get_scheduled_deliveries(spark, data_dir), new_warehouse(spark)
    ).change_log()


def published_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete all scheduled runs, then read the published table as of run 2 (time travel)."""
    return backfill_published(
        get_scheduled_deliveries(spark, data_dir), new_warehouse(spark)
    ).read_with_versions(as_of=2)


def publish_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore version 1 of the published table as a new version and return the outcome for each event."""
    published = backfill_published(
        get_scheduled_deliveries(spark, data_dir), new_warehouse(spark)
    )
    before_restore = published.read()
    published.restore(1)
    return merging.restore_outcome(before_restore, published.read())


def publish_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published rows that no longer match the golden table after the scheduled runs."""
    warehouse = new_warehouse(spark)
    published, buckets = backfill_published(
        get_scheduled_deliveries(spark, data_dir), warehouse
    ).read_bucketed()
    golden, _ = warehouse.table(ENRICHED_TABLE).read_bucketed()
    return merging.publish_drift(published, golden, buckets=buckets)
