"""Cross-source reconciliation queries: matches, conflicts and missing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.config import DEPOSITARY, EXCHANGE, ISSUER
from assayline.operators import messages
from assayline.operators import reconciliation as reconciling
from assayline.operators.standardise import split_messages
from assayline.plans.backfill import build_silver_from_archive
from assayline.plans.mastering import (
    AGREEMENT_TABLE,
    REPORT_COUNTS_TABLE,
    read_reconciliation,
)
from assayline.plans.official_events import master_official_events
from assayline.queries.context import new_run, load_valid_records
from assayline.sources.archive import Archive


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reconciliation tables and return what each source reported per event, flagging rate conflicts."""
    run = new_run(spark)
    report_counts = run.store(
        REPORT_COUNTS_TABLE,
        reconciling.count_reports(load_valid_records(spark, data_dir)),
    )
    run.store(AGREEMENT_TABLE, reconciling.event_agreement(report_counts))
    return read_reconciliation(run.warehouse)


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid reports for events with conflicting rates."""
    return reconciling.source_conflicts(load_valid_records(spark, data_dir))


def single_source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with valid reports from only one source, for analysts to confirm."""
    return reconciling.single_source_events(
        reconciling.event_agreement(load_valid_records(spark, data_dir))
    )


def silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources with no valid report for each event."""
    return reconciling.find_missing_sources(load_valid_records(spark, data_dir))


def field_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field mismatches between valid reports and the golden record, with the sources that differ."""
    return reconciling.find_field_mismatches(load_valid_records(spark, data_dir))


def merged_official_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that merge multiple official events, such as a regular and a special dividend."""
    return messages.find_merged_official_events(_read_messages(spark, data_dir))


def official_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master depositary events by official event reference instead of ISIN, type and ex-date."""
    return messages.select_official_event_records(_read_messages(spark, data_dir))


def official_event_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master all three sources by official event reference so that same-day dividends are not merged."""
    other_silver = build_silver_from_archive(
        Archive(spark, data_dir), [ISSUER, EXCHANGE]
    )
    return master_official_events(
        new_run(spark), _read_messages(spark, data_dir), other_silver
    )


def cancelled_golden_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return golden records sourced from a depositary cancellation message."""
    other_silver = build_silver_from_archive(
        Archive(spark, data_dir), [ISSUER, EXCHANGE]
    )
    return messages.find_cancelled_golden_events(
        _read_messages(spark, data_dir), other_silver
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_messages(Archive(spark, data_dir).read(DEPOSITARY.archive_table))
