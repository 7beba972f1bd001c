"""Validate instrument ISINs, build instrument history, check events against it and suggest ISIN corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.identifiers import is_valid_isin
from assayline.operators.rules import filter_invalid
from assayline.operators.skew import look_up
from assayline.schemas import EVENT_KEY, RECORD_KEY

ISIN_LENGTH = 12

# Maps each instrument attribute to the suffix of its old_* and new_* columns.
_ATTRIBUTES = {
    "instrument_name": "name",
    "currency": "currency",
    "instrument_type": "type",
}


def validate_isins(snapshots: DataFrame) -> DataFrame:
    """Validate each distinct ISIN as delivered, without normalising it."""
    counts = snapshots.groupBy("isin").agg(F.count("*").alias("occurrences"))
    return counts.select("isin", is_valid_isin("isin").alias("is_valid"), "occurrences")


def detect_instrument_changes(snapshots: DataFrame) -> DataFrame:
    """Return the instruments ADDED, REMOVED or CHANGED between consecutive snapshots."""
    return (
        _find_state_transitions(snapshots)
        .filter("NOT in_first_snapshot")
        .selectExpr(
            "snapshot_date",
            "isin",
            "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type",
            *(
                f"{side}.{column} AS {side}_{suffix}"
                for column, suffix in _ATTRIBUTES.items()
                for side in ("old", "new")
            ),
        )
    )


def instrument_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with ``[valid_from, valid_to)`` periods; current rows have a null ``valid_to``."""
    valid_to = F.lead("snapshot_date").over(
        Window.partitionBy("isin").orderBy("snapshot_date")
    )
    periods = (
        _find_state_transitions(snapshots)
        .withColumn("valid_to", valid_to)
        .filter("new IS NOT NULL")
    )
    return periods.selectExpr(
        "isin", "snapshot_date AS valid_from", "valid_to", "new.*"
    )


def check_against_instruments(golden: DataFrame, history: DataFrame) -> DataFrame:
    """Join each event to its instrument as of the ex-date, flagging unknown instruments and currency mismatches.

    An instrument has at most one event per type and day and one period per snapshot, so join skew is bounded
    by the number of dates, regardless of the instrument's raw row count.
    """
    periods = history.withColumnsRenamed(
        {"isin": "listed_isin", "currency": "instrument_currency"}
    )
    join_condition = "isin = listed_isin AND valid_from <= ex_date AND (valid_to IS NULL OR ex_date < valid_to)"
    return golden.join(periods, F.expr(join_condition), "left").selectExpr(
        *EVENT_KEY,
        "currency",
        "instrument_name",
        "instrument_type",
        "instrument_currency",
        """CASE WHEN listed_isin IS NULL THEN 'UNKNOWN_INSTRUMENT'
                WHEN instrument_currency != currency THEN 'CURRENCY_DIFFERS'
                ELSE 'OK' END AS check_result""",
    )


def isin_repair_candidates(validated: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each record with an invalid ISIN, find the known ISINs that differ from it in one position.

    Two distinct ISINs differ only at position n if and only if they match once that position is deleted, which
    makes the search an equi-join. At most 36 known ISINs can share a join key.
    """
    known_isins = snapshots.select(
        F.upper(F.trim("isin")).alias("candidate_isin")
    ).distinct()
    known_isins = known_isins.filter(is_valid_isin("candidate_isin"))
    invalid = (
        filter_invalid(validated, "ISIN_INVALID")
        .filter(f"length(isin) = {ISIN_LENGTH}")
        .select(*RECORD_KEY, "isin")
    )
    # The invalid records are used twice. Both branches reuse this small shuffle, so the rules are evaluated once.
    invalid = invalid.repartition(*RECORD_KEY)

    near_matches = _single_deletion_variants(
        invalid.select("isin").distinct(), "isin"
    ).join(
        _single_deletion_variants(known_isins, "candidate_isin"),
        ["remainder", "differing_position"],
    )
    repair = F.struct("candidate_isin", "differing_position")
    repairs = near_matches.groupBy("isin").agg(F.collect_list(repair).alias("repairs"))
    return look_up(invalid, repairs, ["isin"], "inner").selectExpr(
        *RECORD_KEY, "isin", "inline(repairs)", "bigint(size(repairs)) AS candidates"
    )


def _single_deletion_variants(identifiers: DataFrame, column: str) -> DataFrame:
    positions = identifiers.withColumn(
        "differing_position", F.explode(F.sequence(F.lit(1), F.lit(ISIN_LENGTH)))
    )
    return positions.withColumn(
        "remainder", F.overlay(column, F.lit(""), "differing_position", 1)
    )


def _find_state_transitions(snapshots: DataFrame) -> DataFrame:
    """Return each instrument's state changes from ``old`` to ``new`` by snapshot; a null state means absent.

    Rows are deduplicated first, so each window partition has at most one row per snapshot date.
    """
    date_window = Window.orderBy("snapshot_date")
    calendar = (
        snapshots.select("snapshot_date")
        .distinct()
        .withColumns(
            {
                "date_before": F.lag("snapshot_date").over(date_window),
                "date_after": F.lead("snapshot_date").over(date_window),
            }
        )
    )
    normalised = snapshots.withColumn("isin", F.upper(F.trim("isin"))).filter(
        "isin != ''"
    )
    states = normalised.groupBy("isin", "snapshot_date").agg(
        F.max(F.struct(*_ATTRIBUTES)).alias("state")
    )

    isin_window = Window.partitionBy("isin").orderBy("snapshot_date")
    in_previous_snapshot = F.lag("snapshot_date").over(isin_window) == F.col(
        "date_before"
    )
    remains_present = (
        F.lead("snapshot_date").over(isin_window).eqNullSafe(F.col("date_after"))
    )
    # The calendar has one row per day at most, so it is safe to broadcast.
    states = states.join(F.broadcast(calendar), "snapshot_date").withColumns(
        {
            "state_before": F.when(
                in_previous_snapshot, F.lag("state").over(isin_window)
            ),
            "is_removed": ~remains_present,
        }
    )
    transitions = states.selectExpr(
        "isin",
        """stack(2, snapshot_date, state_before, state, date_before IS NULL,
                    date_after, state, IF(is_removed, NULL, state), false
           ) AS (snapshot_date, old, new, in_first_snapshot)""",
    )
    return transitions.filter("NOT (old <=> new)")
