"""Test helpers for collecting, comparing and inspecting query results."""

from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from assayline.queries import sql
from assayline.sources.archive import TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns, with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(rows: DataFrame | list[dict]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore row order but respect column order and duplicates."""
    return Counter(
        map(_to_hashable, collect_rows(rows) if isinstance(rows, DataFrame) else rows)
    )


def run_statement(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return the rows as dictionaries."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    relation = connection.sql(sql.statement(name))
    columns = relation.columns
    return [dict(zip(columns, row)) for row in relation.fetchall()]


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
