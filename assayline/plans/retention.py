"""Retention policy for superseded versions of warehouse tables.

Jobs never delete data written by earlier runs. They only list the folders eligible for deletion, leaving
removal to the storage system's cleanup tools and approval rules.
"""

from __future__ import annotations

from assayline.plans.lookups import EVENT_MAP_TABLE, PRIORITY_TABLE
from assayline.plans.mastering import ENRICHED_TABLE, FAILURES_TABLE, KPI_TABLE
from assayline.plans.publishing import CHANGE_LOG_TABLE
from assayline.sources.warehouse import Warehouse

# Each version of these tables is a history entry, not a snapshot that supersedes the previous version.
HISTORY_TABLES = frozenset(
    {KPI_TABLE, CHANGE_LOG_TABLE, EVENT_MAP_TABLE, PRIORITY_TABLE}
)


def list_superseded_folders(
    warehouse: Warehouse, versions_to_keep: int = 2
) -> list[str]:
    """List the folders that are safe to delete at any time, including during a run.

    Retains all history tables (and therefore every published version), the latest ``versions_to_keep``
    versions of every other table (for in-flight queries and incremental reruns), and everything written by
    the latest finished run, which the dashboards read.
    """
    if versions_to_keep < 2:
        raise ValueError(
            "keep at least two versions: a repeated run reads the one before its own"
        )
    finished_version = warehouse.newest_common_version(
        KPI_TABLE, FAILURES_TABLE, ENRICHED_TABLE
    )
    folders = []
    for name in sorted(set(warehouse.table_names()) - HISTORY_TABLES):
        table = warehouse.table(name)
        cutoff = table.versions()[-versions_to_keep:][0]
        folders += table.folders_before(
            cutoff if finished_version is None else min(cutoff, finished_version)
        )
    return folders
