"""Queries that validate records and select the golden record for each event."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from assayline.config import CASH_EVENTS, INTEREST_PAYMENTS, STOCK_SPLITS, EventFamily
from assayline.operators import mastering, reports
from assayline.plans.daily import master_files, replay
from assayline.plans.lookups import get_or_create_lookups
from assayline.plans.mastering import (
    GOLDEN_TABLE,
    QUARANTINE_TABLE,
    read_golden_with_agreement,
    store_checked,
    store_master_tables,
)
from assayline.queries.context import (
    MID_YEAR,
    RUN_TIME,
    load_checked_records,
    new_landing,
    new_run,
    new_warehouse,
    build_streamed_warehouse,
    load_silver_records,
)
from assayline.sources.archive import Archive
from assayline.streaming.ingestion import append_silver, follow_archive
from assayline.streaming.refresh import refresh_golden

# The exchange reports liquidations under code 90, which is unmapped, so those records are quarantined.
PROPOSED_MAPPING = replace(
    CASH_EVENTS,
    event_codes={**CASH_EVENTS.event_codes, "EXCHANGE": {"10": "DVCA", "90": "LIQU"}},
)


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per event from raw files, writing the bronze, silver, checked and quarantine tables."""
    landing = new_landing(spark)
    landing.import_feeds(Archive(spark, data_dir))
    return master_files(landing, new_warehouse(spark), RUN_TIME).read(GOLDEN_TABLE)


def replay_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the golden records as of mid-year by replaying the files loaded before then."""
    landing = new_landing(spark)
    landing.import_feeds(Archive(spark, data_dir, before=MID_YEAR))
    return replay(landing, new_warehouse(spark), MID_YEAR).read(GOLDEN_TABLE)


def event_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event code and priority lookup tables, and return each source's code usage and mappings."""
    return mastering.count_event_code_usage(
        latest_versions(spark, data_dir), get_or_create_lookups(new_warehouse(spark))
    )


def mapping_change_impact(
    spark: SparkSession, data_dir: str, proposed: EventFamily = PROPOSED_MAPPING
) -> DataFrame:
    """Preview how the proposed settings would change the golden records before deploying them."""
    return mastering.compute_settings_impact(
        load_silver_records(spark, data_dir), proposed
    )


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record, including invalid records."""
    return mastering.get_latest_versions(load_silver_records(spark, data_dir))


def checked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record versions with event type, priority and failed rules, stored by validation result."""
    return store_checked(new_run(spark), load_silver_records(spark, data_dir)).records


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the records that pass all validation rules. Golden records are selected from these."""
    return store_checked(new_run(spark), load_silver_records(spark, data_dir)).valid


def quarantine_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and return its records with failure reasons as the analyst work queue."""
    quarantined = mastering.get_quarantined_records(
        load_checked_records(spark, data_dir), RUN_TIME
    )
    return reports.quarantine_queue(new_run(spark).store(QUARANTINE_TABLE, quarantined))


def configured_event_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mastering job with the interest payment settings and return golden records with conflict flags."""
    run = new_run(spark)
    store_master_tables(run, load_silver_records(spark, data_dir), INTEREST_PAYMENTS)
    return read_golden_with_agreement(run.warehouse).drop("valid_records")


def event_family_own_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mastering job for stock splits and return golden records with two family-specific message fields."""
    run = new_run(spark)
    silver = append_silver(
        follow_archive(Archive(spark, data_dir)), run.warehouse, STOCK_SPLITS
    )
    store_master_tables(run, silver, STOCK_SPLITS)
    return read_golden_with_agreement(run.warehouse).drop("valid_records")


def stream_golden_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh golden records and conflict flags from a stream of out-of-order deliveries."""
    return read_golden_with_agreement(
        build_streamed_warehouse(spark, data_dir, refresh_golden)
    )
