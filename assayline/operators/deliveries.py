"""Completeness and timeliness metrics for source deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.dates import is_weekday, to_utc_date, weekday_number
from assayline.operators.mastering import validate_records
from assayline.operators.reconciliation import reporting_sources
from assayline.operators.rules import filter_valid
from assayline.schemas import EVENT_KEY

SKETCH_BITS = 14  # 16,384 registers, for a standard error of 0.8%
QUANTILE_ACCURACY = 2_000  # a rank error of at most 0.05%


def find_delivery_gaps(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of consecutive weekdays without a delivery, given each source's rows with an ``ingest_ts``.

    A delivery is expected every weekday between the first and last delivery across all sources. Everything after
    the first aggregation works on one row per calendar day.
    """
    sources = list(deliveries)
    loads = _union_with_source(
        {source: df.select("ingest_ts") for source, df in deliveries.items()}
    )
    sources_by_day = loads.groupBy(to_utc_date("ingest_ts").alias("day")).agg(
        reporting_sources(sources).alias("sources")
    )
    date_range = sources_by_day.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    )
    expected_days = date_range.select(F.explode("days").alias("day")).filter(
        is_weekday("day")
    )

    missing_sources = F.coalesce(
        F.array_except(F.lit(sources), "sources"), F.lit(sources)
    )
    missed_deliveries = expected_days.join(sources_by_day, "day", "left").select(
        "day", F.explode(missing_sources).alias("source")
    )
    gap_id = weekday_number("day") - F.row_number().over(
        Window.partitionBy("source").orderBy("day")
    )
    gaps = (
        missed_deliveries.withColumn("stretch", gap_id)
        .groupBy("source", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("missed_days"),
        )
    )
    return gaps.drop("stretch")


def feed_coverage(silver: DataFrame) -> DataFrame:
    """Estimate distinct instruments and records per source and load month, with totals under month ``ALL``.

    The totals merge the monthly HyperLogLog sketches, so the rows are read and hashed only once.
    """
    month = F.trunc(to_utc_date("ingest_ts"), "month").alias("month")
    sketches = silver.groupBy("source", month).agg(
        F.count("*").alias("rows_in"),
        F.hll_sketch_agg(F.nullif("isin", F.lit("")), SKETCH_BITS).alias("instruments"),
        F.hll_sketch_agg(F.nullif("source_ref", F.lit("")), SKETCH_BITS).alias(
            "records"
        ),
    )
    periods = sketches.withColumn(
        "load_month",
        F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("ALL"))),
    )
    return periods.groupBy("source", "load_month").agg(
        F.sum("rows_in").alias("rows_in"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("instruments", "records")
        ),
    )


def notice_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate notice period quantiles: days from a source's first valid delivery of an event to its ex-date."""
    valid_records = filter_valid(validate_records(silver))
    first_reports = valid_records.groupBy("source", *EVENT_KEY).agg(
        F.min("ingest_ts").alias("first_loaded")
    )
    notice_periods = first_reports.withColumn(
        "notice", F.datediff("ex_date", to_utc_date("first_loaded"))
    )
    summary = notice_periods.groupBy("source", "caev").agg(
        F.count("*").alias("events"),
        F.expr("count_if(notice < 0)").alias("late_events"),
        F.percentile_approx("notice", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
            "days"
        ),
    )
    return summary.selectExpr(
        "* EXCEPT (days)", "days[0] AS p05", "days[1] AS p50", "days[2] AS p95"
    )


def count_rows_per_file(
    bronze: Mapping[str, DataFrame], silver: DataFrame
) -> DataFrame:
    """Count each file's rows in its source's bronze table and in silver. The counts should match."""
    bronze_rows = _union_with_source(
        {source: df.select("source_file") for source, df in bronze.items()}
    )
    combined = bronze_rows.withColumn("is_silver", F.lit(False)).unionByName(
        silver.selectExpr("source", "source_file", "true AS is_silver")
    )
    return combined.groupBy("source", "source_file").agg(
        F.expr("count_if(NOT is_silver)").alias("bronze_rows"),
        F.count_if("is_silver").alias("silver_rows"),
    )


def _union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("source", F.lit(source)) for source, df in tables.items()),
    )
