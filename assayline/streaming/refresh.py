"""Incremental table refreshes from a stream of standardised records.

Corrections can arrive arbitrarily late, so a watermark could never safely evict state. State is therefore kept in
a versioned table: each micro-batch is merged into the previous version and written as version ``batch_id + 1``.
Retries are idempotent: a replayed micro-batch reuses or rebuilds the same version, so no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.config import CASH_EVENTS, EventFamily
from assayline.operators.quality import score_files, tally_files
from assayline.plans.lookups import get_or_create_lookups
from assayline.plans.mastering import GOLDEN_TABLE, store_master_tables
from assayline.schemas import LINEAGE_COLUMNS
from assayline.sources.folders import materialise
from assayline.sources.warehouse import Run, Warehouse

FILE_COUNTS_TABLE = "file_tallies"
FILE_QUALITY_TABLE = "file_quality"


def refresh_golden(
    silver: DataFrame, warehouse: Warehouse, family: EventFamily = CASH_EVENTS
) -> None:
    """Refresh the checked, quarantine, golden and reconciliation tables after each micro-batch."""

    def refresh(run: Run, batch_df: DataFrame) -> None:
        # The micro-batch is sized before it is bucketed, so materialise it to avoid parsing it twice.
        store_master_tables(
            run, materialise(batch_df.drop(*LINEAGE_COLUMNS), "arrived"), family
        )

    _for_each_micro_batch(silver, warehouse, GOLDEN_TABLE, refresh)


def refresh_file_quality(
    silver: DataFrame, warehouse: Warehouse, family: EventFamily = CASH_EVENTS
) -> None:
    """Maintain one quality row per feed file, even when a file spans several micro-batches."""

    def refresh(run: Run, batch_df: DataFrame) -> None:
        counts_df = tally_files(
            batch_df, family, get_or_create_lookups(warehouse, family)
        )
        if run.number > 1:
            counts_df = counts_df.unionByName(
                warehouse.table(FILE_COUNTS_TABLE).read(as_of=run.number - 1)
            )
        totals_df = counts_df.groupBy("source", "source_file", "errors").agg(
            F.sum("rows").alias("rows")
        )
        run.store(
            FILE_QUALITY_TABLE,
            score_files(run.store(FILE_COUNTS_TABLE, totals_df), family),
        )

    _for_each_micro_batch(silver, warehouse, FILE_QUALITY_TABLE, refresh)


def _for_each_micro_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    refresh: Callable[[Run, DataFrame], None],
) -> None:
    """Process each micro-batch as a run, numbered from 1. If the table still has no version, write an empty version 0."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh(Run(warehouse, batch_id + 1, datetime.now(timezone.utc)), batch_df)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=warehouse.checkpoint(table_name)).awaitTermination()
    if not warehouse.table(table_name).versions():
        process_batch(
            warehouse.spark.createDataFrame([], stream_df.schema), batch_id=-1
        )
