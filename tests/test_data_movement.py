"""Tests that stored tables keep their bucketing, so that jobs shuffle only new rows."""

from datetime import date
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest

from assayline.config import DEPOSITARY
from assayline.operators.entities import get_latest_responses
from assayline.operators.mastering import (
    compare_outcomes,
    merge_latest_versions,
    get_latest_versions_by_run,
    filter_versions_as_of_run,
    get_latest_versions,
    with_record_outcomes,
)
from assayline.plans.backfill import backfill_published, split_deliveries
from assayline.plans.mastering import (
    AGREEMENT_TABLE,
    CHECKED_TABLE,
    GOLDEN_TABLE,
    LEI_TABLE,
    REPORT_COUNTS_TABLE,
    store_enrichment,
    store_master_tables,
)
from assayline.schemas import (
    LEI_RESPONSES_SCHEMA,
    RECORD_COLUMNS,
    RECORD_KEY,
    SILVER_SCHEMA,
)
from assayline.session import scoped_settings
from assayline.sources.archive import Archive
from assayline.sources.buckets import BucketSpec
from assayline.sources.folders import PARQUET_COMPRESSION_OPTIONS
from assayline.sources.warehouse import VersionedTable, Warehouse
from assayline.streaming.refresh import refresh_golden
from tests.builders import (
    utc_timestamp,
    make_dataframe,
    isin,
    issuer_line,
    silver_record,
    lei_response,
    write_archive,
)
from tests.support import to_multiset, collect_sorted_values

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_planned_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def track_write_shuffles(monkeypatch) -> dict[str, int]:
    """Patch VersionedTable.write and return a dict that tracks the shuffle count of each table's latest write."""
    shuffle_counts = {}
    original_write = VersionedTable.write

    def counting_write(table, df, *args, **kwargs):
        shuffle_counts[table.name] = count_planned_shuffles(df)
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "write", counting_write)
    return shuffle_counts


def run_mastering(day: int, warehouse: Warehouse, *records: dict):
    run = warehouse.begin_run(utc_timestamp(f"2026-02-{day:02}"))
    store_master_tables(
        run,
        make_dataframe(
            warehouse.spark,
            [row | {"received_ts": run.time} for row in records],
            SILVER_SCHEMA,
        ),
    )
    return run


def test_comparing_runs_shuffles_only_golden_record_keys(warehouse):
    def read_outcomes(run):
        checked_df, buckets = run.read_bucketed(CHECKED_TABLE)
        return (
            with_record_outcomes(checked_df, run.read(GOLDEN_TABLE), buckets),
            buckets,
        )

    previous_df, _ = read_outcomes(
        run_mastering(
            1,
            warehouse,
            silver_record(source_ref=None),
            silver_record(source_ref="", isin=isin(2)),
        )
    )
    current_df, buckets = read_outcomes(
        run_mastering(
            2,
            warehouse,
            silver_record("DEPOSITARY"),
            silver_record(source_ref="", isin=isin(3)),
        )
    )
    changes_df = compare_outcomes(previous_df, current_df, buckets)
    assert count_planned_shuffles(changes_df) == 2
    assert collect_sorted_values(changes_df, "source_ref", "change_type") == [
        (None, "RERANKED"),
        ("", "RESENT"),
        ("R1", "NEW"),
    ]


def test_merges_versions_across_two_bucketed_tables(spark):
    buckets = BucketSpec(RECORD_KEY, 3)
    existing_df, incoming_df = (
        buckets.materialise(
            make_dataframe(
                spark, [silver_record(currency=currency)], SILVER_SCHEMA
            ).select(*RECORD_COLUMNS),
            "versions",
        )
        for currency in ("EUR", "USD")
    )
    assert [
        row.currency
        for row in merge_latest_versions(
            existing_df, incoming_df, buckets=buckets
        ).collect()
    ] == ["USD"]


def test_hot_keys_are_aggregated_map_side_to_avoid_bucket_skew(warehouse, monkeypatch):
    monkeypatch.setattr("assayline.sources.buckets.CROWDED_ROWS", 5)
    resends = [
        silver_record(source_ref=None, gross_rate=Decimal(rate))
        for rate in range(1, 100)
    ]
    run = run_mastering(
        1, warehouse, *resends, *(silver_record(source_ref=f"R{i}") for i in range(9))
    )
    golden_df, buckets = run.read_bucketed(GOLDEN_TABLE)
    assert (collect_sorted_values(golden_df, "gross_rate"), buckets) == ([99], None)


def test_overlapping_scopes_do_not_leak_settings(spark):
    first_scope, second_scope = (
        scoped_settings(spark, {"assayline.example": "on"}) for _ in range(2)
    )
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get("assayline.example", None) == "on"
    assert spark.conf.get("assayline.example", None) is None


def test_run_resumes_without_shuffle_after_golden_table_failure(
    spark, warehouse, monkeypatch
):
    def fail_on_golden(table_name, _df):
        if table_name == GOLDEN_TABLE:
            raise OSError("storage is away")

    with pytest.raises(OSError):
        run_mastering(
            1,
            Warehouse(spark, warehouse.folder.path, audit=fail_on_golden),
            silver_record(),
        )
    shuffle_counts = track_write_shuffles(monkeypatch)
    assert collect_sorted_values(
        run_mastering(1, warehouse, silver_record()).read(GOLDEN_TABLE), "source_ref"
    ) == ["R1"]
    assert shuffle_counts == {GOLDEN_TABLE: 0}


@pytest.fixture(scope="module")
def backfilled(spark, tmp_path_factory):
    """Return a backfilled warehouse whose second run changed a record's ISIN, along with that run's shuffle counts."""
    root = tmp_path_factory.mktemp("backfilled")
    issuer_rows = [
        issuer_line("R1"),
        issuer_line("R1", isin=isin(2), ingest_ts=utc_timestamp("2026-04-01")),
    ]
    archive = Archive(
        spark, write_archive(root / "archive", {"issuer_feed": issuer_rows})
    )
    warehouse = Warehouse(spark, str(root / "warehouse"))
    with pytest.MonkeyPatch.context() as monkeypatch, scoped_settings(
        spark, NO_BROADCAST
    ):
        shuffle_counts = track_write_shuffles(monkeypatch)
        backfill_published(
            split_deliveries(
                archive, [utc_timestamp("2026-03-01"), utc_timestamp("2026-05-01")]
            ),
            warehouse,
        )
    return warehouse, shuffle_counts


def test_stream_shuffles_valid_records_once_for_all_event_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    source_archive = Archive(spark, str(tmp_path / "inbox"))
    shuffle_counts = track_write_shuffles(monkeypatch)
    source_archive.append(
        "silver",
        make_dataframe(
            spark, [silver_record(), silver_record("EXCHANGE")], SILVER_SCHEMA
        ),
    )
    refresh_golden(
        spark.readStream.schema(SILVER_SCHEMA).parquet(source_archive.path("silver")),
        warehouse,
    )
    assert [
        shuffle_counts[table_name]
        for table_name in (GOLDEN_TABLE, AGREEMENT_TABLE, REPORT_COUNTS_TABLE)
    ] == [0, 0, 0]
    assert collect_sorted_values(
        warehouse.table(AGREEMENT_TABLE).read(), "valid_records"
    ) == [2]
    parquet_metadata = [
        pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in parquet_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_bucketed_write_of_sorted_data_is_smaller_than_dictionary_encoding(
    spark, tmp_path
):
    def get_parquet_size(folder: str) -> int:
        return sum(
            path.stat().st_size for path in (tmp_path / folder).glob("*.parquet")
        )

    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "string(100000 + id DIV 3) AS key", "decimal(id DIV 3) AS amount"
    )
    df.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(
        str(tmp_path / "dictionary")
    )
    BucketSpec(["key"], 1).write(df, str(tmp_path / "buckets"))
    assert get_parquet_size("buckets") < 0.6 * get_parquet_size("dictionary")
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "buckets")), *df.columns
    ) == collect_sorted_values(df, *df.columns)


def test_lei_responses_are_shuffled_once_without_response_body(
    spark, warehouse, monkeypatch
):
    later_fetch = {"fetched_ts": utc_timestamp("2026-02-04")}
    rows = [
        lei_response(1, isin(1), "B", **later_fetch),
        lei_response(2, isin(1), "A"),
        lei_response(3, isin(1), http_status=500, **later_fetch),
    ]
    responses_df = make_dataframe(spark, rows, LEI_RESPONSES_SCHEMA)
    shuffle_counts = track_write_shuffles(monkeypatch)
    with scoped_settings(spark, NO_BROADCAST):
        enriched_df = store_enrichment(
            run_mastering(5, warehouse, silver_record()), responses_df
        )
    assert (
        collect_sorted_values(enriched_df, "lei", "lei_request_id"),
        shuffle_counts[LEI_TABLE],
    ) == ([("B", 1)], 1)
    plan = (
        get_latest_responses(responses_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "response_body" not in plan.partition("Exchange hashpartitioning")[0]


def test_latest_versions_by_run_handles_late_arrivals_with_one_shuffle(spark):
    histories = list(
        product(
            [None, utc_timestamp("2026-02-01"), utc_timestamp("2026-02-02")], repeat=4
        )
    )
    rows = [
        silver_record(
            source_ref=source_ref, received_ts=received_ts, first_run=run_number
        )
        for source_ref, timestamps in zip(
            [None, "", *map(str, range(len(histories)))], histories
        )
        for run_number, received_ts in zip((1, 2, 2, 3), timestamps)
    ]
    silver_df = make_dataframe(
        spark,
        [*rows, silver_record(source_ref="new", first_run=3)],
        f"{SILVER_SCHEMA}, first_run int",
    )
    versions_df = get_latest_versions_by_run(BucketSpec(RECORD_KEY, 3).deal(silver_df))
    assert count_planned_shuffles(versions_df) == 1
    for run_number in (1, 2, 3):
        assert to_multiset(
            filter_versions_as_of_run(versions_df, run_number)
        ) == to_multiset(
            get_latest_versions(
                silver_df.filter(f"first_run <= {run_number}").drop("first_run")
            )
        )
