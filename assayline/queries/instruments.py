"""Instrument snapshot queries: validation, change history and cross-checks against events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.operators import instruments
from assayline.operators.mastering import master
from assayline.queries.context import load_checked_records, new_run, load_silver_records
from assayline.sources.archive import Archive


def isin_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and check digit of each ISIN in the snapshots."""
    return instruments.validate_isins(_read_snapshots(spark, data_dir))


def instrument_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instruments added, removed or changed between consecutive snapshots."""
    return instruments.detect_instrument_changes(_read_snapshots(spark, data_dir))


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history, with one validity period per instrument version."""
    return new_run(spark).store(
        "instrument_history",
        instruments.instrument_history(_read_snapshots(spark, data_dir)),
    )


def golden_instrument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join golden events to instruments as of the ex-date, flagging unknown instruments and currency mismatches."""
    history = instruments.instrument_history(_read_snapshots(spark, data_dir))
    return instruments.check_against_instruments(
        master(load_silver_records(spark, data_dir)), history
    )


def isin_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known instruments whose ISIN differs from a quarantined record's ISIN by one character."""
    return instruments.isin_repair_candidates(
        load_checked_records(spark, data_dir), _read_snapshots(spark, data_dir)
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).read("instrument_snapshots")
