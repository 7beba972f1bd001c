"""Queries that ingest raw feeds into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.config import DEPOSITARY, EXCHANGE, FEEDS, ISSUER, Feed
from assayline.operators.deliveries import count_rows_per_file
from assayline.plans.backfill import build_silver_from_archive
from assayline.plans.recovery import drill_ingestion
from assayline.queries.context import MID_YEAR, new_landing, new_warehouse
from assayline.sources.archive import Archive
from assayline.streaming.ingestion import (
    append_silver,
    follow_archive,
    ingest_bronze,
    read_bronze,
    read_silver,
)


def bronze_depositary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the depositary's message files into bronze, one row per MT564 message."""
    return _load_bronze(spark, data_dir, DEPOSITARY)


def bronze_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the issuer's semicolon-separated files into bronze, one row of raw strings per line."""
    return _load_bronze(spark, data_dir, ISSUER)


def bronze_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exchange's comma-separated files into bronze, one row of raw strings per line."""
    return _load_bronze(spark, data_dir, EXCHANGE)


def silver_depositary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise depositary messages into typed silver records."""
    return build_silver_from_archive(Archive(spark, data_dir), [DEPOSITARY])


def silver_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise issuer rows into typed silver records."""
    return build_silver_from_archive(Archive(spark, data_dir), [ISSUER])


def silver_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise exchange rows into typed silver records."""
    return build_silver_from_archive(Archive(spark, data_dir), [EXCHANGE])


def silver_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three feeds into a single silver table of record versions."""
    return append_silver(follow_archive(Archive(spark, data_dir)), new_warehouse(spark))


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume file ingestion, then count the bronze and silver rows per file."""
    warehouse = new_warehouse(spark)
    drill_ingestion(Archive(spark, data_dir), new_landing(spark), warehouse, MID_YEAR)
    return count_rows_per_file(
        {feed.source: read_bronze(warehouse, feed) for feed in FEEDS},
        read_silver(warehouse),
    )


def _load_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing = new_landing(spark)
    warehouse = new_warehouse(spark)
    landing.import_feeds(Archive(spark, data_dir), [feed], plain_csv=True)
    ingest_bronze(landing, warehouse, [feed])
    return read_bronze(warehouse, feed)
