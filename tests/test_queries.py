"""Test each named query against its SQL equivalent on the smallest dataset plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from assayline.queries import catalog, sql
from assayline.sources.archive import TABLES
from tests.builders import write_archive
from tests.odd_rows import build_lossy_csv_rows, build_edge_case_tables
from tests.support import to_multiset, collect_rows, run_statement

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in sql.list_statement_names() if name in QUERIES]


@pytest.fixture(scope="module")
def odd_dir(spark, data_root, tmp_path_factory):
    edge_case_tables = build_edge_case_tables()
    edge_case_tables["issuer_feed"] += build_lossy_csv_rows()
    base_tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        for name in TABLES
    }
    combined_tables = {
        name: rows + edge_case_tables.get(name, [])
        for name, rows in base_tables.items()
    }
    return write_archive(tmp_path_factory.mktemp("odd"), combined_tables)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, empty_dir):
    """Yield a future per selected comparison. They run concurrently because jobs this small are mostly idle."""

    def run_comparison(name: str, tables: str):
        data_dir = empty_dir if tables == "empty" else odd_dir
        return to_multiset(QUERIES[name](spark, data_dir)), to_multiset(
            run_statement(name, data_dir) if name in QUERIES_WITH_SQL else []
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "sort_key"),
    [
        (
            "quarantine_queue",
            lambda row: (
                row["source"],
                row["source_ref"] is not None,
                row["source_ref"],
            ),
        ),
        ("failures_by_rule", lambda row: (-row["records"], row["rule"])),
        ("golden_report", lambda row: row["ex_date"]),
        ("term_sheet_review", lambda row: (row["ts_id"], row["file_path"])),
    ],
)
def test_reports_are_sorted(spark, odd_dir, name, sort_key):
    keys = [sort_key(row) for row in collect_rows(QUERIES[name](spark, odd_dir))]
    assert keys == sorted(keys)
