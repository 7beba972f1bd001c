"""Queries for data quality metrics, alerting and dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.config import FEEDS, STP_THRESHOLD
from assayline.operators import deliveries, quality, rules
from assayline.operators.mastering import golden_records
from assayline.operators.reports import row_counts
from assayline.plans.backfill import backfill_kpi_history
from assayline.plans.mastering import (
    GOLDEN_TABLE,
    measure_and_enrich,
    store_checked,
    store_master_tables,
    store_quality,
)
from assayline.plans.monitoring import refresh_monitoring
from assayline.queries.context import (
    load_checked_records,
    new_run,
    new_warehouse,
    build_streamed_warehouse,
    get_scheduled_deliveries,
    load_silver_records,
)
from assayline.sources.archive import Archive
from assayline.streaming.refresh import FILE_QUALITY_TABLE, refresh_file_quality

STRICT_THRESHOLD = 95


def quality_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run's straight-through rate, append it to the KPI history and write its failure counts by rule."""
    run = new_run(spark)
    run.store(
        GOLDEN_TABLE,
        golden_records(store_checked(run, load_silver_records(spark, data_dir)).valid),
    )
    return store_quality(run)


def failures_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each validation rule, ordered by count descending."""
    return rules.failures_by_rule(load_checked_records(spark, data_dir))


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPI history with one row of cumulative metrics per scheduled run."""
    return backfill_kpi_history(
        get_scheduled_deliveries(spark, data_dir), new_warehouse(spark)
    )


def latest_kpi_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert on the latest stored KPI row at the default and strict thresholds."""
    return quality.stp_alert(
        kpi_history(spark, data_dir), (STP_THRESHOLD, STRICT_THRESHOLD)
    )


def kpi_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI and alert status as of the end of each load date."""
    return quality.daily_kpis(load_silver_records(spark, data_dir))


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source on data quality, event coverage and agreement with the golden records."""
    return quality.source_scorecard(load_checked_records(spark, data_dir))


def load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ingested rows by outcome to verify that none are silently dropped."""
    return quality.load_balance(load_silver_records(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive weekdays on which a source delivered no files."""
    archive = Archive(spark, data_dir)
    return deliveries.find_delivery_gaps(
        {feed.source: archive.read(feed.archive_table) for feed in FEEDS}
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of instruments and records per source, by month and overall."""
    return deliveries.feed_coverage(load_silver_records(spark, data_dir))


def approx_notice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the days between an event's first delivery and its ex-date, per source."""
    return deliveries.notice_quantiles(load_silver_records(spark, data_dir))


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed file against the validation rules on arrival to detect malformed deliveries immediately."""
    return (
        build_streamed_warehouse(spark, data_dir, refresh_file_quality)
        .table(FILE_QUALITY_TABLE)
        .read()
    )


def monitoring_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run mastering, refresh the seven monitoring datasets and return the row count of each."""
    run = new_run(spark)
    store_master_tables(run, load_silver_records(spark, data_dir))
    measure_and_enrich(run, Archive(spark, data_dir).read("lei_responses"))
    return row_counts(
        refresh_monitoring(run.warehouse, new_warehouse(spark)), "dataset"
    )
