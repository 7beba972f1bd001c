"""Process depositary message fields outside the standard record: cancellations and official event references."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.config import DEPOSITARY
from assayline.operators.mastering import (
    validate_records,
    get_latest_versions,
    survivorship_rank,
    version,
)
from assayline.operators.reconciliation import build_conflict_sql
from assayline.operators.rules import filter_valid
from assayline.operators.skew import first_per_key, hash_prefixed_keys, look_up
from assayline.operators.standardise import message_field, parse_messages
from assayline.schemas import (
    EVENT_FIELDS,
    EVENT_KEY,
    LINEAGE_COLUMNS,
    RECORD_KEY,
    VERSION_ORDER,
)
from assayline.sources.folders import materialise


def find_merged_official_events(messages: DataFrame) -> DataFrame:
    """Find events whose current, valid messages have more than one official event reference.

    These references distinguish a regular from a special dividend with the same ex-date, which the event key cannot.
    """
    records = parse_messages(
        messages, DEPOSITARY, message_field("official_ref").alias("official_ref")
    )
    latest_per_ref = records.groupBy(
        *hash_prefixed_keys([*RECORD_KEY, "official_ref"])
    ).agg(F.max(version()).alias("version"))
    # Rows are already deduplicated, so any that tie at rank 1 differ in their official reference.
    version_window = Window.partitionBy(*hash_prefixed_keys(RECORD_KEY)).orderBy(
        F.desc("version")
    )
    latest = (
        latest_per_ref.drop("_hash")
        .withColumn("place", F.rank().over(version_window))
        .filter("place = 1")
    )

    valid = filter_valid(
        validate_records(latest.select(*RECORD_KEY, "official_ref", "version.*"))
    )
    events = (
        valid.filter("official_ref != ''")
        .groupBy(*EVENT_KEY)
        .agg(
            F.sort_array(F.collect_set("official_ref")).alias("official_refs"),
            F.min("gross_rate").alias("min_rate"),
            F.max("gross_rate").alias("max_rate"),
        )
    )
    return events.filter("size(official_refs) > 1")


def select_official_event_records(messages: DataFrame) -> DataFrame:
    """Select the top-ranked record per official event reference from the valid messages that have one.

    Unlike the event key, the reference distinguishes same-day dividends and is stable when the ex-date changes.
    """
    records = parse_messages(
        messages, DEPOSITARY, message_field("official_ref").alias("official_ref")
    )
    valid = filter_valid(
        validate_records(
            get_latest_versions(records, order=(*VERSION_ORDER, "official_ref"))
        )
    )
    winners = first_per_key(
        valid.filter("official_ref != ''"), ["official_ref"], [survivorship_rank()]
    )
    return winners.select("official_ref", *EVENT_KEY, *EVENT_FIELDS, "source_ref")


def join_official_events(messages: DataFrame, other_silver: DataFrame) -> DataFrame:
    """Match valid records from all sources to official events, adding ``official_ref`` and ``match_status``.

    A depositary record uses the smallest reference in its latest messages. Any other record uses the reference for
    its ISIN, event type and ex-date if unique, or else the only one that also matches its rate and currency. Both
    cases are OFFICIAL. An unmatched record is AMBIGUOUS if it had multiple candidates, otherwise UNREFERENCED.
    """
    official_ref = F.nullif(message_field("official_ref"), F.lit("")).alias(
        "official_ref"
    )
    depositary_records = parse_messages(messages, DEPOSITARY, official_ref)
    silver = depositary_records.unionByName(
        other_silver, allowMissingColumns=True
    ).drop(*LINEAGE_COLUMNS)
    latest = first_per_key(
        silver,
        RECORD_KEY,
        [*map(F.desc, VERSION_ORDER), F.asc_nulls_last("official_ref")],
    )
    valid = materialise(filter_valid(validate_records(latest)).drop("errors"), "valid")

    def build_ref_lookup(keys: Sequence[str], output_col: str) -> DataFrame:
        unique_ref = F.expr(
            "struct(IF(min(official_ref) = max(official_ref), min(official_ref), NULL) AS sole)"
        )
        return (
            valid.filter("official_ref IS NOT NULL")
            .groupBy(*keys)
            .agg(unique_ref.alias(output_col))
        )

    payout_key = [*EVENT_KEY, "gross_rate", "currency"]
    with_candidates = look_up(valid, build_ref_lookup(EVENT_KEY, "by_day"), EVENT_KEY)
    with_candidates = look_up(
        with_candidates, build_ref_lookup(payout_key, "by_rate"), payout_key
    )
    joined = with_candidates.withColumn(
        "official_ref", F.coalesce("official_ref", "by_day.sole", "by_rate.sole")
    )
    status = F.when(F.isnotnull("official_ref"), "OFFICIAL").when(
        F.isnull("by_day"), "UNREFERENCED"
    )
    return joined.withColumn("match_status", status.otherwise("AMBIGUOUS")).drop(
        "by_day", "by_rate"
    )


def official_golden_records(records: DataFrame) -> DataFrame:
    """Build one golden record per official event from :func:`join_official_events`, or per event key if unmatched."""
    fallback_key = (
        F.when(F.isnull("official_ref"), F.col(column))
        for column in ("caev", "ex_date")
    )
    provenance_cols = (
        F.col("source").alias("golden_source"),
        "source_ref",
        "match_status",
    )
    winner = F.struct("caev", "ex_date", *EVENT_FIELDS, *provenance_cols)
    events = records.groupBy(
        *hash_prefixed_keys(["official_ref", "isin"]), *fallback_key
    ).agg(
        F.min_by(winner, survivorship_rank()).alias("winner"),
        F.count("*").alias("valid_records"),
        F.expr(build_conflict_sql("gross_rate")).alias("in_conflict"),
    )
    return events.select(
        "official_ref", "isin", "winner.*", "valid_records", "in_conflict"
    )


def find_cancelled_golden_events(
    messages: DataFrame, other_silver: DataFrame
) -> DataFrame:
    """Find golden events whose winning record is a cancellation, which mastering treats as an announcement.

    ``other_silver`` holds the other sources' records, which count towards an event's ``other_valid_records``.
    """
    is_cancellation = message_field("function").startswith("CANC").alias("cancels")
    silver = parse_messages(messages, DEPOSITARY, is_cancellation).unionByName(
        other_silver, allowMissingColumns=True
    )

    # Use the flag as the final tiebreaker, so it is kept if any duplicate of the latest version has it set.
    valid = filter_valid(
        validate_records(get_latest_versions(silver, order=(*VERSION_ORDER, "cancels")))
    )
    winner = F.expr(
        "struct(cancels, source_ref, gross_rate, received_ts AS cancelled_at)"
    )
    events = valid.groupBy(*hash_prefixed_keys(EVENT_KEY)).agg(
        F.min_by(winner, survivorship_rank()).alias("winner"),
        F.expr("count(*) - 1").alias("other_valid_records"),
    )
    return (
        events.filter("winner.cancels")
        .select(*EVENT_KEY, "winner.*", "other_valid_records")
        .drop("cancels")
    )
