"""Tests that the batch job, streams and dashboards share the same stored settings."""

import pytest
from pyspark.errors import PySparkException

from assayline.config import EXCHANGE, INTEREST_PAYMENTS
from assayline.plans.lookups import EVENT_MAP_TABLE
from assayline.plans.mastering import (
    measure_and_enrich,
    store_checked,
    store_master_tables,
)
from assayline.plans.monitoring import refresh_monitoring
from assayline.schemas import LEI_RESPONSES_SCHEMA, SILVER_SCHEMA
from assayline.sources.warehouse import Warehouse
from tests.builders import utc_timestamp, make_dataframe, isin, silver_record
from tests.support import collect_sorted_values


def test_conflicting_event_code_mapping_fails_job(spark, warehouse):
    event_map_df = spark.sql(
        "SELECT 'ISSUER' AS source, 'CASH_DIV' AS source_code, explode(array('DVCA', 'LIQU')) AS caev"
    )
    warehouse.table(EVENT_MAP_TABLE).write(event_map_df)
    with pytest.raises(PySparkException, match="gives one key several values"):
        store_checked(
            warehouse.begin_run(utc_timestamp("2026-03-01")),
            make_dataframe(spark, [silver_record()], SILVER_SCHEMA),
        )


def test_dashboards_show_conflicts_for_mastered_event_family(
    spark, warehouse, tmp_path
):
    records = [
        silver_record(event_code="INTEREST"),
        silver_record(
            "EXCHANGE", event_code="20", pay_date=utc_timestamp("2026-03-09").date()
        ),
    ]
    run = warehouse.begin_run(utc_timestamp("2026-03-01"))
    store_master_tables(
        run, make_dataframe(spark, records, SILVER_SCHEMA), INTEREST_PAYMENTS
    )
    measure_and_enrich(run, make_dataframe(spark, [], LEI_RESPONSES_SCHEMA))
    conflicts_df = refresh_monitoring(
        warehouse, Warehouse(spark, str(tmp_path / "dashboards"))
    )["source_conflicts"]
    assert collect_sorted_values(conflicts_df, "pay_date") == [
        record["pay_date"] for record in records
    ]
