"""Tests for operator correctness and query plan parallelism under data skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assayline.operators.components import connected_components
from assayline.operators.mastering import merge_latest_versions
from assayline.operators.skew import look_up, with_previous_row
from assayline.plans.mastering import AGREEMENT_TABLE, store_master_tables
from assayline.queries import catalog
from assayline.queries.context import MID_YEAR
from assayline.schemas import RECORD_COLUMNS, SILVER_SCHEMA
from assayline.session import scoped_settings
from assayline.sources.archive import Archive
from tests.builders import make_dataframe, silver_record
from tests.support import to_multiset, get_executed_plan, collect_sorted_values


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_with_previous_row_matches_window_lag(spark, slices):
    rng = random.Random(slices)
    keys = ["hot"] * 12 + [None] * 4 + list("abcdefghxyz")
    rows = [
        {"key": rng.choice(keys), "time": rng.choice([None, 1, 2]), "id": index}
        for index in range(300)
    ]
    events_df = make_dataframe(spark, rows, "key string, time int, id int")
    window = Window.partitionBy("key").orderBy("time", "id")
    previous = F.lag(F.struct("time", "id")).over(window)
    expected_df = events_df.withColumns(
        {"position": F.row_number().over(window), "previous": previous}
    )
    assert to_multiset(
        with_previous_row(events_df, ["key"], ["time", "id"], slices)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("edges_per_task", [25, 10_000])
def test_connected_components_matches_in_memory_reference(spark, edges_per_task):
    rng = random.Random(3)
    nodes = [f"n{number:03}" for number in rng.sample(range(400), 400)]
    chain_edges = list(zip(nodes[:80], nodes[1:81]))
    star_edges = [(nodes[100], leaf) for leaf in nodes[100:200]]
    edges = (
        chain_edges
        + star_edges
        + star_edges
        + [tuple(rng.sample(nodes[200:], 2)) for _ in range(90)]
    )

    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = make_dataframe(
        spark,
        [{"node": src, "neighbour": dst} for src, dst in edges],
        "node string, neighbour string",
    )
    components_df = connected_components(edges_df, edges_per_task)
    assert collect_sorted_values(components_df, "node", "root") == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key",
        "IF(id % 2 = 0, sha2(string(id), 512), '') AS load",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with scoped_settings(spark, settings):
        joined_df = look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.filter("count = 30000").count() == 30_000


def test_event_with_many_distinct_rates_does_not_create_unbounded_arrays(
    spark, warehouse
):
    records_df = make_dataframe(spark, [silver_record()], SILVER_SCHEMA).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(300_000)))
    )
    overrides = {
        "source_ref": F.expr("string(number)"),
        "gross_rate": F.col("number").cast("decimal(18,6)"),
    }
    store_master_tables(
        warehouse.begin_run(MID_YEAR), records_df.withColumns(overrides)
    )
    assert collect_sorted_values(
        warehouse.table(AGREEMENT_TABLE).read(), "in_conflict", "valid_records"
    ) == [(True, 300_000)]
    columns = (
        column
        for name in warehouse.table_names()
        for column in warehouse.table(name).read().dtypes
    )
    assert {name for name, dtype in columns if dtype.startswith("array")} == {
        "errors",
        "sources",
    }


def test_small_upsert_does_not_shuffle_unchanged_records(spark, warehouse):
    existing_df = make_dataframe(
        spark,
        [silver_record(source_ref=f"R{index}") for index in range(50)],
        SILVER_SCHEMA,
    ).select(*RECORD_COLUMNS)
    updates_df = make_dataframe(
        spark, [silver_record(currency="USD")], SILVER_SCHEMA
    ).select(*RECORD_COLUMNS)
    merged_df = merge_latest_versions(
        warehouse.table("earlier").write(existing_df),
        warehouse.table("arrived").write(updates_df),
    )
    assert get_executed_plan(merged_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_values(merged_df, "currency") == ["EUR"] * 49 + ["USD"]


def test_repair_candidates_evaluate_rules_once(spark, data_root):
    plan = get_executed_plan(
        catalog()["isin_repair_candidates"](spark, str(data_root / "sf0.001"))
    )
    assert plan.count("EX_DATE_WEEKEND") == 1


def test_golden_report_applies_window_group_limits_before_shuffles(spark, data_root):
    plan = get_executed_plan(
        catalog()["golden_report"](spark, str(data_root / "sf0.001"))
    )
    assert (
        plan.count("row_number(), 1, Partial")
        == plan.count("row_number(), 1, Final")
        == 3
    )


def test_time_filter_is_pushed_down_to_scan(spark, data_root):
    feed_df = (
        Archive(spark, str(data_root / "sf0.001"), before=MID_YEAR)
        .read("issuer_feed")
        .select("isin")
    )
    plan = get_executed_plan(feed_df)
    assert "LessThan(ingest_ts" in plan
    assert "ReadSchema: struct<isin:string,ingest_ts:timestamp>" in plan
