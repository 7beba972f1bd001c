"""Run the jobs and queries from a shell or a scheduler."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from assayline import schemas
from assayline.config import (
    CASH_EVENTS,
    INTEREST_PAYMENTS,
    STOCK_SPLITS,
    STP_THRESHOLD,
    EventFamily,
)
from assayline.functions.identifiers import register_sql_functions
from assayline.models import get_language_model, get_layout_model
from assayline.plans.audit import compare_with_replay, published_audit_trail
from assayline.plans.daily import replay, run_daily_job, stored_tables
from assayline.plans.inference import route_with_models
from assayline.plans.mastering import GOLDEN_TABLE, KPI_TABLE
from assayline.plans.monitoring import refresh_monitoring
from assayline.plans.publishing import PUBLISHED_TABLE, PublishedEvents
from assayline.plans.retention import list_superseded_folders
from assayline.plans.term_sheets import STAGE_TABLES, route_files, store_review_report
from assayline.queries import catalog
from assayline.session import build_session
from assayline.sources.archive import Archive
from assayline.sources.landing import Landing
from assayline.sources.registry import Registry, make_http_fetcher
from assayline.sources.warehouse import Warehouse

EVENT_FAMILIES = {
    "cash": CASH_EVENTS,
    "interest": INTEREST_PAYMENTS,
    "splits": STOCK_SPLITS,
}
ALERT_EXIT_CODE = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assayline").setLevel(logging.INFO)
    spark = spark or build_session()
    register_sql_functions(spark)
    return args.command(spark, args) or 0


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """Restore archived deliveries as files in a landing folder."""
    landing = Landing(spark, args.landing)
    archive = Archive(spark, args.archive, args.since, args.before)
    if args.documents:
        landing.import_documents(archive)
    else:
        landing.import_feeds(archive)


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files, master all records and publish. Rerun with the same run time to resume a failed run."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.registry_url:
        responses = Registry(args.responses, make_http_fetcher(args.registry_url))
    else:
        responses = spark.read.schema(schemas.LEI_RESPONSES_SCHEMA).parquet(
            args.responses
        )
    run = run_daily_job(
        Landing(spark, args.landing), responses, warehouse, args.run_time, args.family
    )
    _register_tables(warehouse, [PUBLISHED_TABLE], args)
    run.read(KPI_TABLE).show()


def _run_monitor(spark: SparkSession, args: Namespace) -> int:
    """Refresh the dashboard datasets. Exit with status 3 if the alert fires."""
    dashboards = Warehouse(spark, args.dashboards)
    datasets = refresh_monitoring(
        Warehouse(spark, args.warehouse), dashboards, args.threshold
    )
    _register_tables(dashboards, datasets, args)
    return ALERT_EXIT_CODE if datasets["alert"].first().fired else 0


def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Roll back the published table to an earlier version."""
    warehouse = Warehouse(spark, args.warehouse)
    PublishedEvents(warehouse, args.family.event_key).restore(args.version)
    _register_tables(warehouse, [PUBLISHED_TABLE], args)


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the landed files into a new warehouse to reproduce the results as of an earlier run time."""
    landing = Landing(spark, args.landing)
    replay_warehouse = Warehouse(spark, args.warehouse)
    if args.compare_with:
        live_warehouse = Warehouse(spark, args.compare_with)
        _write_or_show(
            compare_with_replay(
                landing, live_warehouse, replay_warehouse, args.run_time, args.family
            ),
            args,
        )
    else:
        _write_or_show(
            replay(landing, replay_warehouse, args.run_time, args.family).read(
                GOLDEN_TABLE
            ),
            args,
        )


def _run_trace(spark: SparkSession, args: Namespace) -> None:
    """Trace the lineage of published events to their source run, feed files and registry response."""
    _write_or_show(
        published_audit_trail(Warehouse(spark, args.warehouse), args.family, args.isin),
        args,
    )


def _run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded warehouse folders, one per line, without deleting them."""
    for folder in list_superseded_folders(Warehouse(spark, args.warehouse)):
        print(folder)


def _run_term_sheets(spark: SparkSession, args: Namespace) -> None:
    """Route the landed term sheets and store the review report."""
    run = Warehouse(spark, args.warehouse).begin_run(args.run_time)
    landing = Landing(spark, args.landing)
    if args.models:
        routed = route_with_models(
            landing, get_layout_model(spark), get_language_model(spark), run
        )
    else:
        routed = route_files(landing, run)
    report = store_review_report(routed, run)
    _register_tables(run.warehouse, [*STAGE_TABLES, *report], args)
    report["review_totals"].show()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on an archive, then show a preview or write the full result."""
    _write_or_show(catalog()[args.name](spark, args.archive), args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the current tables of any job's warehouse, then show a preview or write the full result."""
    for name, df in stored_tables(
        Warehouse(spark, args.warehouse), args.family
    ).items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _register_tables(
    warehouse: Warehouse, table_names: Iterable[str], args: Namespace
) -> None:
    if args.database:
        for name in table_names:
            warehouse.table(name).expose(args.database)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _load_event_family(name: str) -> EventFamily:
    return EVENT_FAMILIES.get(name) or EventFamily(
        **json.loads(Path(name).read_text(encoding="utf-8"))
    )


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "name": {
            "choices": sorted(catalog()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "statement": {"help": "a SELECT statement"},
        "--archive": {
            "required": True,
            "help": "folder of the archive's Parquet tables",
        },
        "--landing": {"required": True, "help": "folder in which raw files arrive"},
        "--warehouse": {"required": True, "help": "folder of the job's tables"},
        "--dashboards": {"required": True, "help": "folder of the monitoring datasets"},
        "--responses": {
            "required": True,
            "help": "Parquet table of saved LEI registry responses",
        },
        "--run-time": {
            "required": True,
            "type": _parse_timestamp,
            "help": "ISO time of the run, UTC unless stated",
        },
        "--version": {"required": True, "type": int, "help": "version to go back to"},
        "--since": {
            "type": _parse_timestamp,
            "help": "take what arrived at or after this time",
        },
        "--before": {
            "type": _parse_timestamp,
            "help": "take what arrived before this time",
        },
        "--documents": {
            "action": "store_true",
            "help": "take the term sheets instead of the feeds",
        },
        "--models": {
            "action": "store_true",
            "help": "read with the configured models instead of by label",
        },
        "--registry-url": {
            "help": "address to ask for missing LEIs, with {isin} for the instrument"
        },
        "--family": {
            "type": _load_event_family,
            "default": "cash",
            "help": "cash, interest, splits, or a JSON file of settings",
        },
        "--threshold": {
            "type": float,
            "default": STP_THRESHOLD,
            "help": "lowest acceptable straight-through rate",
        },
        "--database": {
            "help": "catalog database in which views point to the current tables"
        },
        "--compare-with": {
            "help": "live warehouse whose present outcomes to set against the replay's"
        },
        "--isin": {"help": "trace only this instrument"},
        "--output": {"help": "new folder for the result, as Parquet"},
    }
    commands: dict[str, tuple[Callable, str]] = {
        "import": (_run_import, "--archive --landing --since --before --documents"),
        "daily": (
            _run_daily,
            "--landing --warehouse --responses --registry-url --run-time --family --database",
        ),
        "monitor": (_run_monitor, "--warehouse --dashboards --threshold --database"),
        "restore": (_run_restore, "--warehouse --version --family --database"),
        "replay": (
            _run_replay,
            "--landing --warehouse --run-time --family --compare-with --output",
        ),
        "trace": (_run_trace, "--warehouse --isin --family --output"),
        "superseded": (_run_superseded, "--warehouse"),
        "term-sheets": (
            _run_term_sheets,
            "--landing --warehouse --run-time --models --database",
        ),
        "query": (_run_query, "name --archive --output"),
        "sql": (_run_sql, "statement --warehouse --family --output"),
    }
    parser = ArgumentParser(prog="assayline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags.split():
            subparser.add_argument(flag, **argument_specs[flag])
    return parser
