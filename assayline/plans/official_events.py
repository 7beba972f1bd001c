"""Mastering keyed on the official event reference instead of ISIN, event type and ex-date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayline.operators.messages import join_official_events, official_golden_records
from assayline.sources.warehouse import Run

MEMBERS_TABLE = "official_event_members"
OFFICIAL_GOLDEN_TABLE = "official_golden_records"


def master_official_events(
    run: Run, messages: DataFrame, other_silver: DataFrame
) -> DataFrame:
    """Write the mapping of valid records to events, then write and return the golden record for each event."""
    event_members = run.store(
        MEMBERS_TABLE, join_official_events(messages, other_silver)
    )
    return run.store(OFFICIAL_GOLDEN_TABLE, official_golden_records(event_members))
