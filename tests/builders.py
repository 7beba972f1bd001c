"""Builders for test input rows. All identifiers, names and amounts are synthetic."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline.schemas import CSV_COLUMNS
from assayline.sources.archive import TABLES


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def check_digit(body: str) -> int:
    digits = [int(digit) for char in body for digit in str(int(char, 36))]
    return (
        -(
            sum(sum(divmod(2 * digit, 10)) for digit in digits[::-2])
            + sum(digits[-2::-2])
        )
        % 10
    )


def isin(number: int, wrong_by: int = 0) -> str:
    body = f"QZ{number:09d}"
    return f"{body}{(check_digit(body) + wrong_by) % 10}"


def issuer_line(source_ref, **overrides) -> dict:
    return {
        "source_ref": source_ref,
        "isin": isin(1),
        "event_code": "CASH_DIV",
        "ex_date": "02/03/2026",
        "record_date": "03/03/2026",
        "pay_date": "05/03/2026",
        "gross_rate": "1,5",
        "currency": "EUR",
        "received_ts": "2026-02-02T08:00:00",
        "source_file": "issuer/a.csv",
        "ingest_ts": utc_timestamp("2026-02-02T18:00"),
    } | overrides


def exchange_line(source_ref, **overrides) -> dict:
    dates = {"ex_date": "20260302", "record_date": "20260303", "pay_date": "20260305"}
    return (
        issuer_line(
            source_ref,
            event_code="10",
            gross_rate="1.5",
            source_file="exchange/a.csv",
            **dates,
        )
        | overrides
    )


def message(
    source_ref,
    instrument=isin(1),
    event_code="DVCA",
    amount="EUR1,5",
    ex_date="20260302",
    extra="",
) -> str:
    return (
        f":20C::CORP//{source_ref}\n{extra}:22F::CAEV//{event_code}\n:35B:ISIN {instrument}\n:98A::XDTE//{ex_date}\n"
        f":98A::RDTE//20260303\n:98A::PAYD//20260305\n:92F::GRSS//{amount}\n-\n"
    )


def message_file(
    file_name: str, *messages: str, loaded: str = "2026-02-02T18:00"
) -> dict:
    return {
        "source_file": f"depositary/{file_name}",
        "ingest_ts": utc_timestamp(loaded),
        "file_text": "".join(messages),
    }


def silver_record(source="ISSUER", source_ref="R1", **overrides) -> dict:
    """Build a valid silver row, with optional column overrides."""
    return {
        "source": source,
        "source_ref": source_ref,
        "isin": isin(1),
        "event_code": {"DEPOSITARY": "DVCA", "EXCHANGE": "10"}.get(source, "CASH_DIV"),
        "ex_date": date(2026, 3, 2),
        "record_date": date(2026, 3, 3),
        "pay_date": date(2026, 3, 5),
        "gross_rate": Decimal("1.5"),
        "currency": "EUR",
        "received_ts": utc_timestamp("2026-02-02T08:00"),
        "source_file": "a",
        "ingest_ts": utc_timestamp("2026-02-02T18:00"),
    } | overrides


def lei_response(request_id: int, instrument: str, *leis: str, **overrides) -> dict:
    matches = [
        {
            "attributes": {
                "lei": lei,
                "entity": {"legalName": {"name": f"Holder of {lei}"}},
            }
        }
        for lei in leis
    ]
    return {
        "request_id": request_id,
        "isin": instrument,
        "fetched_ts": utc_timestamp("2026-02-03"),
        "http_status": 200,
        "response_body": json.dumps({"data": matches}),
    } | overrides


def terms_table(**overrides: str | None) -> str:
    """Build an HTML table of product terms whose defaults pass validation. Terms set to None are omitted."""
    terms = {
        "Issuer": "Test Bank &amp; Co",
        "ISIN": isin(9),
        "Product type": "Barrier Reverse Convertible (1230)",
        "Currency": "CHF",
        "Coupon": "8,125% p.a.",
        "Strike": "100%",
        "Barrier": "62.50%",
        "Initial fixing": "05.03.2026",
        "Final fixing": "2027-03-05",
        "Redemption": "12.03.2027",
    } | overrides
    rows = (
        f"<tr><td>{label}</td><td>{value}</td></tr>"
        for label, value in terms.items()
        if value is not None
    )
    return f"<table>{''.join(rows)}</table>"


def document(file_name: str, content: str | bytes, loaded: str = "2026-02-02") -> dict:
    content = content.encode() if isinstance(content, str) else content
    return {
        "file_path": f"term_sheets/{file_name}",
        "ingest_ts": utc_timestamp(loaded),
        "file_bytes": content,
    }


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_archive(archive_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write a Parquet archive with the given rows. Unspecified tables are written empty."""
    archive_dir.mkdir(exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), table.schema),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def write_landing_file(root: Path, relative_path: str, content: str | bytes) -> Path:
    """Write a file under ``root/landing`` to simulate a delivery from a source."""
    path = root / "landing" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def csv_text(separator: str, *records: dict) -> str:
    rows = [
        CSV_COLUMNS,
        *([record[column] or "" for column in CSV_COLUMNS] for record in records),
    ]
    return "".join(separator.join(row) + "\r\n" for row in rows)
