"""Backfill past runs from the archive, using only the data available as of each run time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.config import CASH_EVENTS, FEEDS, EventFamily, Feed
from assayline.functions.identifiers import valid_isin_sql
from assayline.operators.entities import get_latest_responses, with_lei
from assayline.operators.mastering import (
    validate_latest_records,
    validate_records,
    golden_records,
    get_latest_versions_by_run,
    filter_versions_as_of_run,
    master,
)
from assayline.operators.quality import quality_kpi
from assayline.operators.rules import filter_valid
from assayline.operators.standardise import to_bronze, to_silver
from assayline.plans.daily import publish_run, run_daily_job
from assayline.plans.mastering import (
    ENRICHED_TABLE,
    KPI_TABLE,
    choose_event_buckets,
    read_kpi_history,
)
from assayline.plans.publishing import PublishedEvents
from assayline.schemas import EVENT_KEY, RECORD_KEY
from assayline.session import run_concurrently
from assayline.sources.archive import Archive
from assayline.sources.buckets import BucketSpec, estimate_bucket_count
from assayline.sources.folders import materialise
from assayline.sources.landing import Landing
from assayline.sources.warehouse import Run, Warehouse


class Delivery(NamedTuple):
    """The input to one run: the incremental (``new``) and cumulative (``seen``) views of the archive."""

    run_time: datetime
    new: Archive
    seen: Archive


def split_deliveries(archive: Archive, run_times: Sequence[datetime]) -> list[Delivery]:
    """Split the archive at ascending run times. The last run has no upper bound, so no data is dropped."""
    boundaries = [None, *run_times[:-1], None]
    return [
        Delivery(
            run_time, archive.between(since, before), archive.between(before=before)
        )
        for run_time, since, before in zip(run_times, boundaries, boundaries[1:])
    ]


def build_silver_from_archive(
    archive: Archive, feeds: Sequence[Feed] = FEEDS, family: EventFamily = CASH_EVENTS
) -> DataFrame:
    """Build silver records directly from the archive without writing any tables."""
    return to_silver(
        {feed: to_bronze(feed, archive.read(feed.archive_table)) for feed in feeds},
        family,
    )


def build_enriched_golden_from_archive(archive: Archive) -> DataFrame:
    """Build enriched golden records directly from the archive without writing any tables."""
    return with_lei(
        master(build_silver_from_archive(archive)),
        get_latest_responses(archive.read("lei_responses")),
    )


def run_delivery(delivery: Delivery, landing: Landing, warehouse: Warehouse) -> Run:
    """Import one delivery's files and run the full daily job on them."""
    landing.import_feeds(delivery.new)
    return run_daily_job(
        landing, delivery.seen.read("lei_responses"), warehouse, delivery.run_time
    )


def backfill_kpi_history(
    deliveries: Sequence[Delivery], warehouse: Warehouse
) -> DataFrame:
    """Write only the KPI row for each run and return the KPI history."""
    silver_df, record_buckets = _materialise_silver(deliveries)
    if record_buckets.suit(silver_df):
        silver_df = record_buckets.materialise(silver_df, "records")

    def store_kpi(run: Run, snapshot: Archive) -> None:
        checked_df = validate_latest_records(
            silver_df.filter(_is_ingested_in(snapshot))
        )
        run.store(
            KPI_TABLE,
            quality_kpi(
                checked_df,
                filter_valid(checked_df).select(*EVENT_KEY).distinct(),
                run.time,
            ),
        )

    run_concurrently(
        warehouse.spark,
        [
            partial(store_kpi, run, snapshot)
            for run, snapshot in _begin_runs(deliveries, warehouse)
        ],
    )
    return read_kpi_history(warehouse)


def backfill_published(
    deliveries: Sequence[Delivery], warehouse: Warehouse
) -> PublishedEvents:
    """Publish the same versions as the daily job, skipping its files and intermediate tables.

    Each record version is shuffled once by record key and once into the event buckets, however many runs use it.
    Each run's golden records are independent and computed concurrently; the merges must run sequentially.
    """
    silver_df, record_buckets = _materialise_silver(deliveries)
    event_buckets = choose_event_buckets(
        silver_df.filter(valid_isin_sql("isin")), record_buckets.count
    )
    runs = _begin_runs(deliveries, warehouse)
    versions_df = silver_df.withColumn(
        "first_run",
        F.coalesce(
            *(F.when(_is_ingested_in(snapshot), run.number) for run, snapshot in runs)
        ),
    )
    # If a record key is skewed, deduplicate its versions within each partition before the shuffle.
    valid_df = filter_valid(
        validate_records(
            get_latest_versions_by_run(
                record_buckets.deal(versions_df)
                if record_buckets.suit(silver_df)
                else versions_df
            )
        )
    )
    valid_df = (
        event_buckets.materialise(valid_df, "reports")
        if event_buckets
        else materialise(valid_df, "reports")
    )

    def store_enriched_golden(run: Run, snapshot: Archive) -> None:
        golden_df = golden_records(filter_versions_as_of_run(valid_df, run.number))
        responses_df = get_latest_responses(
            snapshot.read("lei_responses"), event_buckets
        )
        run.store(
            ENRICHED_TABLE,
            with_lei(golden_df, responses_df, event_buckets),
            buckets=event_buckets,
        )

    run_concurrently(
        warehouse.spark,
        [partial(store_enriched_golden, run, snapshot) for run, snapshot in runs],
    )
    for run, _ in runs:
        publish_run(run)
    return PublishedEvents(warehouse)


def _materialise_silver(deliveries: Sequence[Delivery]) -> tuple[DataFrame, BucketSpec]:
    """Materialise all silver rows and return them with a record-key bucket spec sized to the data."""
    silver_df = materialise(
        build_silver_from_archive(deliveries[-1].seen).drop("source_file"), "silver"
    )
    return silver_df, BucketSpec(RECORD_KEY, estimate_bucket_count(silver_df))


def _begin_runs(
    deliveries: Sequence[Delivery], warehouse: Warehouse
) -> list[tuple[Run, Archive]]:
    """Begin a run for each delivery and pair it with its archive snapshot."""
    return [
        (warehouse.begin_run(delivery.run_time), delivery.seen)
        for delivery in deliveries
    ]


def _is_ingested_in(snapshot: Archive) -> Column:
    return (
        F.col("ingest_ts") < F.lit(snapshot.before) if snapshot.before else F.lit(True)
    )
