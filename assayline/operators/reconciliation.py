"""Reconcile valid records for the same event across sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.config import CASH_EVENTS, SOURCES, EventFamily
from assayline.functions.measures import matching_condition_names
from assayline.functions.text import quote_sql_string
from assayline.operators.mastering import survivorship_rank
from assayline.operators.skew import hash_prefixed_keys, look_up
from assayline.schemas import EVENT_FIELDS, EVENT_KEY

REPORT_COLUMNS = ("source", "gross_rate", "currency")
AGREEMENT_COLUMNS = ("in_conflict", "valid_records", "sources")


def build_conflict_sql(*columns: str) -> str:
    """Build a SQL aggregate that is true if any column has more than one value, avoiding a distinct count."""
    return " OR ".join(
        f"NOT (min(`{column}`) <=> max(`{column}`))" for column in columns
    )


def reporting_sources(sources: Sequence[str] = SOURCES) -> Column:
    """Build an aggregate that lists which of ``sources`` occur in the group, using a fixed-size buffer."""
    return matching_condition_names(
        {source: f"bool_or(source = {quote_sql_string(source)})" for source in sources}
    )


def count_reports(valid: DataFrame, family: EventFamily = CASH_EVENTS) -> DataFrame:
    """Count the valid ``records`` for each distinct combination of event, source and reported values."""
    group_cols = dict.fromkeys([*family.event_key, *REPORT_COLUMNS, *family.compared])
    return valid.groupBy(*group_cols).agg(F.count("*").alias("records"))


def event_agreement(
    reports: DataFrame,
    family: EventFamily = CASH_EVENTS,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Summarise each event in a fixed-size row with ``in_conflict``, ``valid_records`` and ``sources``.

    ``reports`` can be valid records or the output of :func:`count_reports`.
    """
    record_count = F.sum("records") if "records" in reports.columns else F.count("*")
    return reports.groupBy(*family.event_key).agg(
        F.expr(build_conflict_sql(*family.compared)).alias("in_conflict"),
        record_count.alias("valid_records"),
        reporting_sources(sources).alias("sources"),
    )


def get_event_key(agreement: DataFrame) -> list[str]:
    """Return the event key columns of an :func:`event_agreement` result."""
    return [column for column in agreement.columns if column not in AGREEMENT_COLUMNS]


def list_reports(report_counts: DataFrame, agreement: DataFrame) -> DataFrame:
    """Return each event's sorted ``reported_values``, one item per valid record, and its ``in_conflict`` flag.

    This view is for inspection only: it collects an entire event into one row, so no job depends on it.
    """
    keys = get_event_key(agreement)
    report_with_count = F.struct(F.struct(*REPORT_COLUMNS).alias("report"), "records")
    reports_by_event = report_counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(report_with_count)).alias("tallies")
    )
    values_sql = "flatten(transform(tallies, tally -> array_repeat(tally.report, int(tally.records))))"
    return agreement.join(reports_by_event, keys, "left").selectExpr(
        *keys, f"{values_sql} AS reported_values", "in_conflict"
    )


def with_agreement(golden: DataFrame, agreement: DataFrame) -> DataFrame:
    """Add the event's ``in_conflict`` flag and ``valid_records`` count to each golden record."""
    return golden.join(agreement.drop("sources"), get_event_key(agreement))


def filter_conflicting_reports(reports: DataFrame, agreement: DataFrame) -> DataFrame:
    """Keep only the reports whose event is in conflict."""
    return look_up(
        reports, agreement.filter("in_conflict"), get_event_key(agreement), "left_semi"
    )


def source_conflicts(valid: DataFrame, family: EventFamily = CASH_EVENTS) -> DataFrame:
    """Return all valid reports for events with conflicting values."""
    reports = valid.select(
        *dict.fromkeys([*family.event_key, *REPORT_COLUMNS, *family.compared])
    )
    return filter_conflicting_reports(reports, event_agreement(valid, family))


def single_source_events(agreement: DataFrame) -> DataFrame:
    """Return the events that have valid records from only one source."""
    return agreement.filter("size(sources) = 1").select(
        *get_event_key(agreement), "sources"
    )


def find_missing_sources(
    valid: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return one row per event and expected source that has no valid record for that event."""
    events = valid.groupBy(*EVENT_KEY).agg(reporting_sources(sources).alias("sources"))
    return events.select(
        *EVENT_KEY,
        F.explode(F.array_except(F.lit(list(sources)), "sources")).alias("source"),
    )


def find_field_mismatches(
    valid: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return one row per event and field where at least one valid record differs from the golden record."""
    events = valid.groupBy(*hash_prefixed_keys(EVENT_KEY)).agg(
        F.min_by(F.struct(*fields), survivorship_rank()).alias("winner"),
        matching_condition_names(
            {field: build_conflict_sql(field) for field in fields}
        ).alias("fields"),
    )
    conflicts = events.filter("size(fields) > 0").select(
        *EVENT_KEY, "fields", "winner.*"
    )
    conflicts = conflicts.select(
        *EVENT_KEY, "fields", _to_string_map(fields).alias("golden")
    )

    reports = look_up(
        valid.select(*EVENT_KEY, "source", *fields), conflicts, EVENT_KEY, "inner"
    )
    values = reports.select(
        "*",
        _to_string_map(fields).alias("reported"),
        F.explode("fields").alias("field"),
    ).selectExpr(
        *EVENT_KEY,
        "field",
        "source",
        "reported[field] AS value",
        "reported[field] <=> golden[field] AS agrees",
    )
    return values.groupBy(*EVENT_KEY, "field").agg(
        F.count_distinct("value").alias("distinct_values"),
        F.expr("count_if(agrees)").alias("agreeing_records"),
        F.expr("count_if(NOT agrees)").alias("differing_records"),
        F.expr("sort_array(collect_set(IF(agrees, NULL, source)))").alias(
            "differing_sources"
        ),
    )


def _to_string_map(fields: Sequence[str]) -> Column:
    """Map field names to their values cast to string. The cast preserves equality of dates and fixed-scale decimals."""
    return F.map_from_arrays(
        F.lit(list(fields)), F.array(*(F.col(field).cast("string") for field in fields))
    )
