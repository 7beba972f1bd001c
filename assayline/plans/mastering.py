"""Pipeline steps between the silver table and publishing. Each step reads the previous step's stored output."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.config import CASH_EVENTS, EventFamily
from assayline.operators.entities import instrument_lei, with_lei
from assayline.operators.mastering import (
    validate_records,
    merge_latest_versions,
    golden_records,
    get_latest_versions,
    get_quarantined_records,
)
from assayline.operators.quality import quality_kpi
from assayline.operators.reconciliation import (
    event_agreement,
    list_reports,
    count_reports,
    with_agreement,
)
from assayline.operators.rules import failures_by_rule, passed
from assayline.operators.skew import symmetric_difference
from assayline.plans.lookups import get_or_create_lookups
from assayline.schemas import RECORD_COLUMNS, RECORD_KEY
from assayline.session import run_concurrently
from assayline.sources.buckets import BucketSpec, estimate_bucket_count
from assayline.sources.folders import materialise
from assayline.sources.registry import Registry
from assayline.sources.warehouse import Run, Warehouse

CHECKED_TABLE = "checked_records"
REPORTS_TABLE = "valid_reports"
QUARANTINE_TABLE = "quarantine_queue"
GOLDEN_TABLE = "golden_records"
AGREEMENT_TABLE = "event_agreement"
REPORT_COUNTS_TABLE = "report_tallies"
RECONCILIATION_VIEW = "reconciliation"
KPI_TABLE = "kpi_history"
FAILURES_TABLE = "failures_by_rule"
LEI_TABLE = "instrument_lei"
ENRICHED_TABLE = "golden_with_lei"


class CheckedTable(NamedTuple):
    """The stored latest version of every record, written in one pass and partitioned by ``status``.

    The status is ``valid``, ``quarantined``, or ``skipped`` if the record belongs to another event family.
    """

    stored: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.stored.filter("status != 'skipped'").drop("status")

    @property
    def valid(self) -> DataFrame:
        return self.stored.filter("status = 'valid'").drop("status")

    @property
    def quarantined(self) -> DataFrame:
        return self.stored.filter("status = 'quarantined'").drop("status")


def read_checked(run: Run) -> CheckedTable:
    return CheckedTable(run.read(CHECKED_TABLE))


def get_last_checked_run_number(warehouse: Warehouse, before: int | None = None) -> int:
    """Return the latest run number (below ``before``, if given) with stored checked records, or 0 if there is none."""
    versions = warehouse.table(CHECKED_TABLE).versions()
    return max(
        (number for number in versions if before is None or number < before), default=0
    )


def store_checked(
    run: Run, new_silver_df: DataFrame, family: EventFamily = CASH_EVENTS
) -> CheckedTable:
    """Upsert unprocessed silver rows into the latest record versions, then validate and store the full result.

    A superseded version can never become the latest again, so the previous checked table replaces the full history.
    For that reason it also keeps skipped records, which must supersede any late-arriving older versions. Event
    codes and source priorities come from the warehouse lookup tables.
    """
    if run.has_stored(CHECKED_TABLE):
        return read_checked(run)
    latest_df, buckets = _merge_new_records(
        run, new_silver_df.select(*RECORD_COLUMNS, *family.own_fields), family
    )
    checked_df = validate_records(
        latest_df,
        replace(family, skip_unmapped=False),
        get_or_create_lookups(run.warehouse, family),
    )
    is_skipped = F.isnull("caev") & F.lit(family.skip_unmapped)
    status = (
        F.when(is_skipped, "skipped").when(passed(), "valid").otherwise("quarantined")
    )
    return CheckedTable(
        run.store(
            CHECKED_TABLE, checked_df.withColumn("status", status), ["status"], buckets
        )
    )


def _merge_new_records(
    run: Run, incoming_df: DataFrame, family: EventFamily
) -> tuple[DataFrame, BucketSpec | None]:
    """Merge the incoming rows and return the latest versions with their record-key bucket spec.

    Families that keep all unkeyed rows are not bucketed, because those rows would skew a single bucket.
    """
    previous_run_number = get_last_checked_run_number(run.warehouse, before=run.number)
    previous_df, previous_buckets = (
        run.warehouse.table(CHECKED_TABLE).read_bucketed(previous_run_number)
        if previous_run_number
        else (None, None)
    )
    latest_df = get_latest_versions(
        incoming_df, family.version_order, family.keep_unkeyed
    )
    if family.keep_unkeyed:
        if previous_run_number:
            latest_df = merge_latest_versions(
                previous_df.select(*incoming_df.columns),
                materialise(latest_df, "arrived"),
                family,
            )
        return latest_df, None

    input_dfs = [incoming_df, previous_df] if previous_run_number else [incoming_df]
    num_buckets = estimate_bucket_count(
        *input_dfs,
        current=(
            previous_buckets.count if previous_buckets else run.warehouse.first_buckets
        ),
    )
    buckets = BucketSpec(RECORD_KEY, num_buckets)
    # If a record key is skewed, deduplicate its versions within each partition before the shuffle.
    incoming_df = incoming_df if buckets.suit(incoming_df) else latest_df
    if previous_run_number:
        return (
            merge_latest_versions(
                previous_df.select(*incoming_df.columns), incoming_df, family, buckets
            ),
            buckets,
        )
    return get_latest_versions(buckets.deal(incoming_df), family.version_order), buckets


def choose_event_buckets(
    records_df: DataFrame, num_buckets: int, family: EventFamily = CASH_EVENTS
) -> BucketSpec | None:
    """Return the ISIN bucket spec shared by every step from golden record selection to publishing.

    Return None if the event key excludes the ISIN, or if a skewed ISIN requires reducing rows before each shuffle.
    """
    buckets = BucketSpec(["isin"], num_buckets, family.event_key)
    return buckets if "isin" in family.event_key and buckets.suit(records_df) else None


def store_reports(
    run: Run, family: EventFamily = CASH_EVENTS
) -> tuple[DataFrame, BucketSpec | None]:
    """Return the run's valid records and event bucket spec, storing a bucketed copy if bucketing applies.

    Only rows added or removed since the previous run are shuffled, whether due to a resend or a lookup change.
    """
    checked_df, record_buckets = run.read_bucketed(CHECKED_TABLE)
    valid_df = CheckedTable(checked_df).valid.drop("errors")
    if not run.has_stored(REPORTS_TABLE):
        if not (
            event_buckets := record_buckets
            and choose_event_buckets(valid_df, record_buckets.count, family)
        ):
            return valid_df, None
        previous_run_number = get_last_checked_run_number(
            run.warehouse, before=run.number
        )
        reports_table = run.warehouse.table(REPORTS_TABLE)
        if previous_run_number and previous_run_number in reports_table.versions():
            previous_checked_df, _ = run.warehouse.table(CHECKED_TABLE).read_bucketed(
                previous_run_number
            )
            previous_reports_df, _ = reports_table.read_bucketed(previous_run_number)
            if previous_reports_df.dtypes == valid_df.dtypes:
                changes_df = symmetric_difference(
                    valid_df,
                    CheckedTable(previous_checked_df).valid.drop("errors"),
                    record_buckets,
                )
                valid_df = symmetric_difference(
                    previous_reports_df, changes_df, event_buckets
                )
        run.store(REPORTS_TABLE, valid_df, buckets=event_buckets)
    return run.read_bucketed(REPORTS_TABLE)


def store_master_tables(
    run: Run, new_silver_df: DataFrame, family: EventFamily = CASH_EVENTS
) -> None:
    """Store the checked and valid records, then the derived quarantine, golden and reconciliation tables."""
    checked_table = store_checked(run, new_silver_df, family)
    valid_df, buckets = store_reports(run, family)
    writes = [
        partial(
            run.store,
            QUARANTINE_TABLE,
            get_quarantined_records(checked_table.quarantined, run.time),
        ),
        partial(
            run.store, GOLDEN_TABLE, golden_records(valid_df, family), buckets=buckets
        ),
        partial(run.store, AGREEMENT_TABLE, event_agreement(valid_df, family)),
        partial(run.store, REPORT_COUNTS_TABLE, count_reports(valid_df, family)),
    ]
    run_concurrently(run.warehouse.spark, writes)


def read_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Return each source's reports per event, from the latest run that stored both underlying tables."""
    return list_reports(*warehouse.read_together(REPORT_COUNTS_TABLE, AGREEMENT_TABLE))


def read_golden_with_agreement(warehouse: Warehouse) -> DataFrame:
    """Return the latest golden records with each event's conflict flag and valid record count."""
    return with_agreement(*warehouse.read_together(GOLDEN_TABLE, AGREEMENT_TABLE))


def store_quality(run: Run) -> DataFrame:
    """Add the run's row to the KPI history, store its failures by rule, and return the KPI row."""
    checked_table = read_checked(run)
    kpi_df = quality_kpi(checked_table.records, run.read(GOLDEN_TABLE), run.time)
    return run.store_all(
        {KPI_TABLE: kpi_df, FAILURES_TABLE: failures_by_rule(checked_table.quarantined)}
    )[KPI_TABLE]


def store_enrichment(run: Run, responses: DataFrame | Registry) -> DataFrame:
    """Store the LEI of each golden instrument, then store and return the LEI-enriched golden records."""
    golden_df, buckets = run.read_bucketed(GOLDEN_TABLE)
    if isinstance(responses, Registry):
        responses = responses.responses_for(golden_df)
    run.store(
        LEI_TABLE,
        instrument_lei(golden_df, responses, buckets),
        buckets=buckets and replace(buckets, order=()),
    )
    lei_df, _ = run.read_bucketed(LEI_TABLE)
    return run.store(
        ENRICHED_TABLE, with_lei(golden_df, lei_df, buckets), buckets=buckets
    )


def measure_and_enrich(run: Run, responses: DataFrame | Registry) -> None:
    """Run the quality and enrichment steps concurrently, as both depend only on the master tables."""
    run_concurrently(
        run.warehouse.spark,
        [partial(store_quality, run), partial(store_enrichment, run, responses)],
    )


def read_kpi_history(warehouse: Warehouse) -> DataFrame:
    """Return one row for each run that stored its KPI."""
    return warehouse.table(KPI_TABLE).history().drop("version")
