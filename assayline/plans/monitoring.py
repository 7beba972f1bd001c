"""Build the datasets for the manager dashboard, the analyst dashboard and the STP rate alert."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Row

from assayline.config import STP_THRESHOLD
from assayline.operators.quality import stp_alert
from assayline.operators.reconciliation import (
    filter_conflicting_reports,
    single_source_events,
)
from assayline.operators.reports import golden_report, quarantine_queue
from assayline.plans.mastering import (
    AGREEMENT_TABLE,
    ENRICHED_TABLE,
    FAILURES_TABLE,
    KPI_TABLE,
    QUARANTINE_TABLE,
    REPORT_COUNTS_TABLE,
    read_checked,
)
from assayline.sources.warehouse import Run, Warehouse

logger = logging.getLogger(__name__)


def log_alert(alert: Row) -> None:
    logger.warning(
        "straight-through rate %.2f%% is below %s%%", alert.stp_pct, alert.threshold
    )


def refresh_monitoring(
    warehouse: Warehouse,
    dashboard_warehouse: Warehouse,
    threshold: float = STP_THRESHOLD,
    notify: Callable[[Row], None] = log_alert,
) -> dict[str, DataFrame]:
    """Write the seven monitoring datasets and call ``notify`` if the straight-through rate is below ``threshold``.

    All datasets are built from the latest finished run and written to ``dashboard_warehouse`` with its run
    number as their version, even while the next run is in progress. ``warehouse`` is not modified, and
    conflicts come from that run's stored reconciliation results.
    """
    run = get_latest_finished_run(warehouse)
    kpi = run.read(KPI_TABLE)
    agreement = run.read(AGREEMENT_TABLE)
    reports = read_checked(run).valid.select(
        *run.read(REPORT_COUNTS_TABLE).drop("records").columns
    )
    datasets = replace(run, warehouse=dashboard_warehouse).store_all(
        {
            "kpi": kpi,
            "failures_by_rule": run.read(FAILURES_TABLE),
            "source_conflicts": filter_conflicting_reports(reports, agreement),
            "golden_report": golden_report(run.read(ENRICHED_TABLE)),
            "quarantine_queue": quarantine_queue(run.read(QUARANTINE_TABLE)),
            "single_source_events": single_source_events(agreement),
        }
    )
    # The alert also depends on the threshold, so rewrite it even if this run has already been refreshed.
    alert_df = stp_alert(kpi, (threshold,)).select(
        "run_ts", "stp_pct", "threshold", "fired"
    )
    datasets["alert"] = dashboard_warehouse.table("alert").write(alert_df, run.number)
    alert = datasets["alert"].first()
    if alert.fired:
        notify(alert)
    return datasets


def get_latest_finished_run(warehouse: Warehouse) -> Run:
    """Return the latest run that has written all tables required by the dashboards."""
    run_number = warehouse.newest_common_version(
        KPI_TABLE, FAILURES_TABLE, ENRICHED_TABLE
    )
    if run_number is None:
        raise LookupError(f"no run in {warehouse.folder.path} has finished")
    return next(run for run in warehouse.runs() if run.number == run_number)
