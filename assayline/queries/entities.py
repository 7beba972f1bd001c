"""Legal entity (LEI) queries for instruments with golden records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.operators import entities, reports
from assayline.plans.backfill import build_enriched_golden_from_archive
from assayline.plans.mastering import ENRICHED_TABLE, LEI_TABLE
from assayline.queries.context import new_run, load_valid_records
from assayline.schemas import EVENT_KEY
from assayline.sources.archive import Archive


def parse_lei_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the LEI, legal name and match count from each successful registry response."""
    return entities.parse_responses(Archive(spark, data_dir).read("lei_responses"))


def instrument_lei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the LEI and legal name of each instrument that has a golden record."""
    lookup = entities.instrument_lei(
        load_valid_records(spark, data_dir), _read_responses(spark, data_dir)
    )
    return new_run(spark).store(LEI_TABLE, lookup).drop("lei_request_id")


def golden_with_lei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich golden records with the issuer's legal name and LEI, and write the source table for publishing."""
    enriched = build_enriched_golden_from_archive(Archive(spark, data_dir))
    return new_run(spark).store(ENRICHED_TABLE, enriched).drop("lei_request_id")


def golden_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manager report of golden records with legal name and LEI, ordered by ex-date."""
    return reports.golden_report(
        build_enriched_golden_from_archive(Archive(spark, data_dir))
    )


def lei_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instruments in the golden records whose LEI is missing or ambiguous, with the reason."""
    return entities.find_lei_gaps(
        load_valid_records(spark, data_dir).select(*EVENT_KEY).distinct(),
        _read_responses(spark, data_dir),
    )


def lei_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when an instrument's LEI was added, removed or changed. Each change republishes its events."""
    return entities.find_lei_changes(parse_lei_responses(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).read("lei_responses")
