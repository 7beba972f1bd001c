"""Tests for instrument registry lookups. Registries and responses are stubbed, so no test uses the network."""

from datetime import timedelta

from assayline.operators.entities import instrument_lei
from assayline.sources.registry import NO_RESPONSE_STATUS, Registry, make_http_fetcher
from tests.builders import (
    utc_timestamp,
    csv_text,
    write_landing_file,
    make_dataframe,
    isin,
    issuer_line,
    lei_response,
)
from tests.support import collect_sorted_values


def test_retries_failures_and_reuses_fresh_cached_responses(spark, tmp_path):
    body = lei_response(0, "", "LEI-1")["response_body"]
    rate_limit_marker = tmp_path / "refused"

    def fetch(instrument):
        if instrument == "busy" and not rate_limit_marker.exists():
            rate_limit_marker.touch()
            return 429, None
        return (503, "down") if instrument == "down" else (200, body)

    events_df = make_dataframe(
        spark,
        [{"isin": name} for name in ("busy", "down", "fine", "fine")],
        "isin string",
    )
    registry = Registry(str(tmp_path / "responses"), fetch, pauses=(0, 0))
    responses_df = registry.responses_for(events_df)
    assert collect_sorted_values(responses_df, "isin") == [
        "busy",
        "busy",
        "down",
        "down",
        "fine",
    ]
    assert collect_sorted_values(
        instrument_lei(events_df, responses_df).filter("lei IS NULL"), "isin"
    ) == ["down"]

    assert registry.responses_for(events_df).count() == 5 + 2
    assert (
        Registry(registry.path, fetch, fresh_for=timedelta(0), pauses=(0,))
        .responses_for(events_df)
        .count()
        == 7 + 3
    )
