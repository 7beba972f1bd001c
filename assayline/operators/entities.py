"""Enrichment with legal entity identifiers (LEI) and legal names from stored LEI registry responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.parsing import parse_json
from assayline.operators.skew import first_per_key, look_up_bucketed, with_previous_row
from assayline.sources.buckets import BucketSpec
from assayline.sources.folders import materialise

_SUCCESS_CONDITION = "http_status = 200"
_MATCH_SCHEMA = (
    "attributes struct<lei: string, entity: struct<legalName: struct<name: string>>>"
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Extract the first match and match count from each successful response. An unparseable body has no matches."""
    # Parse matches as raw strings first, so that a malformed match is still counted.
    matches = parse_json("response_body", "struct<data: array<string>>")["data"]
    successful = responses.filter(_SUCCESS_CONDITION).withColumn("matches", matches)
    return successful.withColumn(
        "best", F.from_json(F.get("matches", 0), _MATCH_SCHEMA)
    ).selectExpr(
        "request_id",
        "isin",
        "fetched_ts",
        "best.attributes.lei AS lei",
        "best.attributes.entity.legalName.name AS entity_name",
        "bigint(coalesce(array_size(matches), 0)) AS match_count",
    )


def get_latest_responses(
    responses: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Return each instrument's latest successful response, parsed. A failed request never overwrites a result.

    Response bodies are parsed map-side and never shuffled. If ``buckets`` (keyed by instrument) is given, parsed
    rows are repartitioned directly into them, unless a hot key needs to be pre-aggregated first.
    """
    parsed = parse_responses(responses)
    if buckets and buckets.suit(responses):
        parsed = buckets.deal(parsed)
    latest = first_per_key(
        parsed, ["isin"], [F.desc("fetched_ts"), F.desc("request_id")]
    )
    return latest.selectExpr(
        "isin", "lei", "entity_name", "match_count", "request_id AS lei_request_id"
    )


def instrument_lei(
    events: DataFrame, responses: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Return one row per instrument in ``events``, with its LEI, legal name, match count and request id."""
    instruments = events.select("isin").distinct()
    return instruments.join(
        get_latest_responses(responses, buckets), "isin", "left"
    ).fillna(0, ["match_count"])


def with_lei(
    golden: DataFrame, lei_lookup: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Left join ``entity_name``, ``lei`` and ``lei_request_id`` from a lookup table with one row per instrument."""
    return look_up_bucketed(
        golden,
        lei_lookup.select("isin", "entity_name", "lei", "lei_request_id"),
        ["isin"],
        buckets,
    )


def find_lei_gaps(golden: DataFrame, responses: DataFrame) -> DataFrame:
    """Return golden instruments with a missing or ambiguous LEI, and the reason, as input for the next lookup."""
    instruments = golden.groupBy("isin").agg(F.count("*").alias("golden_events"))
    request_stats = responses.groupBy("isin").agg(
        F.count("*").alias("requests"), F.max("fetched_ts").alias("last_request_ts")
    )
    enriched = instruments.join(request_stats, "isin", "left").join(
        get_latest_responses(responses), "isin", "left"
    )
    gaps = enriched.filter("lei IS NULL OR match_count > 1").withColumn(
        "reason", _gap_reason()
    )
    return gaps.select(
        "isin", "reason", "requests", "last_request_ts", "golden_events"
    ).fillna(0, ["requests"])


def find_lei_changes(parsed: DataFrame) -> DataFrame:
    """Return parsed responses whose LEI differs from the previous response for the same instrument."""
    # Range partitioning scans its input twice, so materialise it to avoid parsing the JSON twice.
    lei_history = materialise(
        parsed.select("request_id", "isin", "fetched_ts", "lei"), "answers"
    )
    with_previous = with_previous_row(
        lei_history, ["isin"], ["fetched_ts", "request_id", "lei"]
    )
    return with_previous.filter(
        "position > 1 AND NOT (lei <=> previous.lei)"
    ).selectExpr(
        "request_id",
        "isin",
        "fetched_ts",
        "previous.lei AS old_lei",
        "lei AS new_lei",
        "CASE WHEN previous.lei IS NULL THEN 'GAINED' WHEN lei IS NULL THEN 'LOST' ELSE 'REPLACED' END AS change_type",
    )


def _gap_reason() -> Column:
    return (
        F.when(F.isnull("requests"), "NEVER_ASKED")
        .when(F.isnull("match_count"), "LOOKUP_FAILED")
        .when(F.isnull("lei"), "NO_MATCH")
        .otherwise("AMBIGUOUS")
    )
