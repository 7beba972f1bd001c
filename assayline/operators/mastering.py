"""Deduplicate and validate record versions, then select one golden record per event."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.config import CASH_EVENTS, EventFamily
from assayline.operators.merging import changes_between
from assayline.operators.rules import apply_rules, filter_invalid, passed, filter_valid
from assayline.operators.skew import (
    first_per_key,
    flag_members,
    hash_prefixed_keys,
    look_up,
    look_up_bucketed,
)
from assayline.schemas import EVENT_FIELDS, LINEAGE_COLUMNS, RECORD_KEY, VERSION_ORDER
from assayline.sources.buckets import BucketSpec


class Lookups(NamedTuple):
    """Lookup tables that override a family's event code mapping and source priorities, with one row per key.

    ``event_codes`` has ``source, event_code, caev`` and ``priorities`` has ``source, priority``.
    """

    event_codes: DataFrame
    priorities: DataFrame


def has_reference() -> Column:
    """Check whether a row has the non-empty source reference needed for a resend to replace it; never null."""
    return F.expr("coalesce(source_ref != '', false)")


def version() -> Column:
    """Return the row's content as a struct that sorts highest for a record's latest version."""
    return F.struct(*VERSION_ORDER)


def get_latest_versions(
    silver: DataFrame,
    order: Sequence[str] = VERSION_ORDER,
    keep_unkeyed: bool = False,
    keys: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """Deduplicate resends by keeping the latest version of each record, even if that version is invalid.

    Within a source, null references count as one record and empty references as another, unless ``keep_unkeyed``
    is set to retain all such rows. For a source with sequence numbers, put that column first in ``order``.
    """
    versions = silver.drop(*LINEAGE_COLUMNS)
    newest_first = [F.desc(column) for column in order]
    if not keep_unkeyed:
        return first_per_key(versions, keys, newest_first)
    keyed = first_per_key(versions.filter(has_reference()), keys, newest_first)
    return keyed.unionByName(versions.filter(~has_reference()))


def get_latest_versions_by_run(
    silver: DataFrame, order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Compute :func:`get_latest_versions` for many runs at once, using the ``first_run`` in which each row was seen.

    A version is the latest from ``first_run`` until ``replaced_in``, which is null if it was never superseded.
    """
    candidates = get_latest_versions(silver, order, keys=[*RECORD_KEY, "first_run"])
    version_window = Window.partitionBy(*hash_prefixed_keys(RECORD_KEY)).orderBy(
        *map(F.desc, order), "first_run"
    )
    replaced_in = F.min("first_run").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return candidates.withColumn("replaced_in", replaced_in).filter(
        "replaced_in IS NULL OR first_run < replaced_in"
    )


def filter_versions_as_of_run(versions: DataFrame, run_number: int) -> DataFrame:
    """Filter the output of :func:`get_latest_versions_by_run` to the latest versions as of the given run."""
    is_current = (F.col("first_run") <= run_number) & (
        F.isnull("replaced_in") | (F.col("replaced_in") > run_number)
    )
    return versions.filter(is_current).drop("first_run", "replaced_in")


def merge_latest_versions(
    latest: DataFrame,
    incoming: DataFrame,
    family: EventFamily = CASH_EVENTS,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Merge incoming versions into ``latest``, keeping the latest version of each record.

    When ``latest`` is stored in ``buckets`` by record key, only ``incoming`` is shuffled, regardless of its size.
    Without buckets, only the affected records are re-ranked: when ``incoming`` is a small stored table, Spark
    broadcasts its keys and the other records are not shuffled.
    """
    if buckets and not family.keep_unkeyed:
        versions, key_renames = buckets.stack(latest, incoming, RECORD_KEY)
        return get_latest_versions(
            versions, family.version_order, keys=list(key_renames)
        ).withColumnsRenamed(key_renames)
    affected, unaffected = (
        look_up(latest, incoming, RECORD_KEY, how) for how in ("left_semi", "left_anti")
    )
    updated = get_latest_versions(
        affected.unionByName(incoming), family.version_order, family.keep_unkeyed
    )
    return unaffected.unionByName(updated)


def classify(
    records: DataFrame,
    family: EventFamily = CASH_EVENTS,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Add the standard event type ``caev`` and the source's ``priority``; each is null if unmapped.

    Join ``lookups``, which can be any size, if provided. Otherwise inline the family's small mappings as literals.
    """
    if lookups:
        return look_up(
            look_up(records, lookups.event_codes, ["source", "event_code"]),
            lookups.priorities,
            ["source"],
        )

    # Use a flat map: Spark never treats nested map literals as equal, which would prevent downstream shuffle reuse.
    event_types = {
        f"{source}:{code}": caev
        for source, codes in family.event_codes.items()
        for code, caev in codes.items()
    }
    return records.withColumns(
        {
            "caev": F.try_element_at(
                _literal_map(event_types, "string"),
                F.expr("source || ':' || event_code"),
            ),
            "priority": F.try_element_at(
                _literal_map(family.priorities, "int"), "source"
            ),
        }
    )


def validate_records(
    records: DataFrame,
    family: EventFamily = CASH_EVENTS,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Classify each row and apply the family's validation rules, listing failures in ``errors``."""
    classified = classify(records, family, lookups)
    if family.skip_unmapped:
        classified = classified.filter("caev IS NOT NULL")
    return apply_rules(classified, family.rules)


def validate_latest_records(
    silver: DataFrame, family: EventFamily = CASH_EVENTS
) -> DataFrame:
    """Validate the latest version of each record."""
    return validate_records(
        get_latest_versions(silver, family.version_order, family.keep_unkeyed), family
    )


def get_quarantined_records(validated: DataFrame, refreshed_at: datetime) -> DataFrame:
    """Return the records that failed validation, with ``quarantined_at`` set to the refresh time."""
    return filter_invalid(validated).withColumn("quarantined_at", F.lit(refreshed_at))


def survivorship_rank() -> Column:
    """Return a sort key that puts an event's winner first: by source priority, recency, then smallest reference."""
    return F.expr(
        """struct(priority IS NULL AS unranked, priority, received_ts IS NULL AS undated,
                  -unix_micros(received_ts) AS age, source, source_ref)"""
    )


def select_winning_records(
    valid: DataFrame, family: EventFamily = CASH_EVENTS
) -> DataFrame:
    """Select the full top-ranked row for each event. Only unkeyed rows can tie; ties are broken by content."""
    tiebreakers = (*EVENT_FIELDS, *family.own_fields) if family.keep_unkeyed else ()
    return first_per_key(valid, family.event_key, [survivorship_rank(), *tiebreakers])


def golden_records(valid: DataFrame, family: EventFamily = CASH_EVENTS) -> DataFrame:
    """Build one golden record per event using record-level survivorship: all values come from the winning record."""
    fields = [
        field
        for field in (*family.golden_fields, *family.own_fields)
        if field not in family.event_key
    ]
    winners = select_winning_records(valid, family)
    return winners.selectExpr(
        *family.event_key, *fields, "source AS golden_source", "source_ref"
    )


def master(
    silver: DataFrame,
    family: EventFamily = CASH_EVENTS,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Build golden records from silver in one lazy plan, shuffling once by record and once by event or event bucket."""
    valid = filter_valid(validate_latest_records(silver, family))
    return golden_records(buckets.deal(valid) if buckets else valid, family)


def compute_settings_impact(
    silver: DataFrame, proposed: EventFamily, current: EventFamily = CASH_EVENTS
) -> DataFrame:
    """Return the golden records that the proposed codes, priorities or rules would INSERT, UPDATE or DELETE."""
    return changes_between(
        master(silver, current), master(silver, proposed), current.event_key
    )


def count_event_code_usage(
    latest: DataFrame, lookups: Lookups | None = None
) -> DataFrame:
    """Count the records per source and event code; a null ``caev`` marks a code without a mapping."""
    counts = latest.groupBy("source", "event_code").agg(F.count("*").alias("records"))
    return classify(counts, lookups=lookups).select(
        "source", "event_code", "caev", "priority", "records"
    )


def with_record_outcomes(
    validated: DataFrame, golden: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Add each record's ``outcome``: QUARANTINED if invalid, GOLDEN if selected for its event, otherwise OUTRANKED."""
    flagged = flag_members(
        validated,
        golden.withColumnRenamed("golden_source", "source"),
        RECORD_KEY,
        "won",
        buckets,
    )
    outcome = (
        F.when(~passed(), "QUARANTINED")
        .when(F.col("won"), "GOLDEN")
        .otherwise("OUTRANKED")
    )
    return flagged.withColumn("outcome", outcome).drop("won")


def compare_outcomes(
    previous: DataFrame, current: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Return each current record with its previous and current outcome and errors, and its ``change_type``.

    The change type is NEW, RESENT (content changed), RERANKED (outcome changed due to other records) or UNCHANGED.
    """
    state = F.struct("outcome", "errors", version().alias("version"))
    previous_states = previous.select(*RECORD_KEY, state.alias("old"))
    joined = look_up_bucketed(
        current.select(*RECORD_KEY, state.alias("new")),
        previous_states,
        RECORD_KEY,
        buckets,
    )
    return joined.selectExpr(
        *RECORD_KEY,
        "old.outcome AS outcome_then",
        "old.errors AS errors_then",
        "new.outcome AS outcome_now",
        "new.errors AS errors_now",
        """CASE WHEN old IS NULL THEN 'NEW' WHEN NOT (old.version <=> new.version) THEN 'RESENT'
                WHEN old.outcome != new.outcome THEN 'RERANKED' ELSE 'UNCHANGED' END AS change_type""",
    )


def _literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map column that the optimiser constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(dict(entries))), f"map<string, {value_type}>")
