"""Lookup tables for event codes and source priorities, stored so that a data steward can replace them."""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.config import CASH_EVENTS, EventFamily
from assayline.operators.mastering import Lookups
from assayline.session import run_concurrently
from assayline.sources.warehouse import Warehouse

EVENT_MAP_TABLE = "event_code_map"
PRIORITY_TABLE = "source_priority"


def get_or_create_lookups(
    warehouse: Warehouse, family: EventFamily = CASH_EVENTS
) -> Lookups:
    """Return the event code and priority lookups, seeding them with the family's defaults on first use.

    A job fails if it reads a lookup table with conflicting values for a key.
    """
    mapping_rows = [
        (source, *pair)
        for source, codes in family.event_codes.items()
        for pair in codes.items()
    ]
    priority_rows = list(family.priorities.items())
    loaders = [
        partial(
            _get_or_create_lookup_table,
            warehouse,
            EVENT_MAP_TABLE,
            "source string, source_code string, caev string",
            mapping_rows,
        ),
        partial(
            _get_or_create_lookup_table,
            warehouse,
            PRIORITY_TABLE,
            "source string, priority int",
            priority_rows,
        ),
    ]
    event_codes_df, priorities_df = run_concurrently(warehouse.spark, loaders)
    return Lookups(
        event_codes_df.withColumnRenamed("source_code", "event_code"), priorities_df
    )


def _get_or_create_lookup_table(
    warehouse: Warehouse, name: str, schema: str, initial: list[tuple]
) -> DataFrame:
    """Read a lookup table or create it from ``initial``. The last column is the value; the others form the key."""
    table = warehouse.table(name)
    if not table.versions():
        return table.write(
            warehouse.spark.createDataFrame(pd.DataFrame(initial), schema).coalesce(1)
        )
    lookup_df = table.read()
    *keys, value = lookup_df.columns
    unique_value_sql = f"IF(min({value}) <=> max({value}), min({value}), raise_error('{name} gives one key several values'))"
    return lookup_df.groupBy(*keys).agg(F.expr(unique_value_sql).alias(value))
