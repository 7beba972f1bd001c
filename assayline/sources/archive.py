"""Raw data archive: one Parquet table per input type, holding its full ingestion history."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline import schemas
from assayline.sources.folders import PARQUET_COMPRESSION_OPTIONS

# By default a file stream silently skips files a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class ArchiveTable(NamedTuple):
    """A table's schema and its arrival timestamp column, if any."""

    schema: str
    arrival_time: str | None


TABLES = {
    "depositary_files": ArchiveTable(schemas.MESSAGE_FILES_SCHEMA, "ingest_ts"),
    "issuer_feed": ArchiveTable(schemas.BRONZE_CSV_SCHEMA, "ingest_ts"),
    "exchange_feed": ArchiveTable(schemas.BRONZE_CSV_SCHEMA, "ingest_ts"),
    "lei_responses": ArchiveTable(schemas.LEI_RESPONSES_SCHEMA, "fetched_ts"),
    "instrument_snapshots": ArchiveTable(schemas.INSTRUMENT_SNAPSHOTS_SCHEMA, None),
    "term_sheet_files": ArchiveTable(schemas.TERM_SHEET_FILES_SCHEMA, "ingest_ts"),
    "term_sheet_parses": ArchiveTable(schemas.TERM_SHEET_PARSES_SCHEMA, "ingest_ts"),
    "term_extractions": ArchiveTable(schemas.TERM_EXTRACTIONS_SCHEMA, None),
    "term_labels": ArchiveTable(schemas.TERM_LABELS_SCHEMA, "keyed_ts"),
}


@dataclass(frozen=True)
class Archive:
    """The tables at ``<folder>/<name>.parquet``, optionally filtered to arrival times in ``[since, before)``."""

    spark: SparkSession
    folder: str
    since: datetime | None = None
    before: datetime | None = None

    def between(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Archive:
        """Return a view of this archive with a different arrival time range."""
        return replace(self, since=since, before=before)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table, pushing the arrival time filter down to the Parquet scan."""
        return self._in_period(
            name, self.spark.read.schema(TABLES[name].schema).parquet(self.path(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that picks up files appended to it."""
        # A file stream accepts only a directory or a glob. The braces make a glob that also matches a single file.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(TABLES[name].schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return self._in_period(name, reader.parquet(pattern))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        df.write.options(**PARQUET_COMPRESSION_OPTIONS).mode("append").parquet(
            self.path(name)
        )

    def _in_period(self, name: str, df: DataFrame) -> DataFrame:
        arrival_col = TABLES[name].arrival_time
        if arrival_col and self.since:
            df = df.filter(F.col(arrival_col) >= F.lit(self.since))
        if arrival_col and self.before:
            df = df.filter(F.col(arrival_col) < F.lit(self.before))
        return df
