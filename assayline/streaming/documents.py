"""Streaming job that routes incoming term sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayline.operators.documents import read_elements
from assayline.operators.terms import extract_by_label, route_terms
from assayline.sources.warehouse import Warehouse

ROUTED_STREAM_TABLE = "routed_term_sheets"


def route_document_stream(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Route each new document exactly once, and return all documents routed so far with their extracted terms.

    Documents are appended to the ``route=AUTO_ACCEPT`` or ``route=REVIEW`` partition. Both partitions are
    written in a single commit, so a failure cannot leave them inconsistent.
    """
    routed_df = route_terms(extract_by_label(read_elements(files_df)))
    warehouse.append(ROUTED_STREAM_TABLE, routed_df, partition_by=["route"])
    return warehouse.read_appended(ROUTED_STREAM_TABLE, routed_df.schema.toDDL())
