"""The warehouse: a folder of Parquet tables that jobs append to or replace.

Data is never overwritten or deleted. A replacement is written to a new folder and becomes visible only once its
commit marker exists, so readers see either the old version or the new one, and failed attempts are ignored::

    <table>/version=<n>/attempt=<m>/part-*.parquet
    <table>/version=<n>/attempt=<m>/_buckets        bucket spec, if the table is bucketed
    <table>/version=<n>/attempt=<m>/_committed      commit marker containing the schema, written last
    runs/<number>-<time>/

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayline.session import run_concurrently
from assayline.sources.archive import UNLIMITED_FILE_AGE_OPTIONS
from assayline.sources.buckets import BucketSpec
from assayline.sources.folders import PARQUET_COMPRESSION_OPTIONS, Folder

logger = logging.getLogger(__name__)

Audit = Callable[[str, DataFrame], None]

_COMMIT_MARKER = "_committed"
_BUCKET_SPEC_FILE = "_buckets"
_RUN_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%fZ"


class Warehouse:
    """The tables, stream checkpoints and run log of one job.

    ``audit`` is a write-audit-publish hook, called with the table name and written data before each new version
    is committed. Raising an exception aborts the commit and fails the job.

    ``first_buckets`` is the initial bucket count for a new warehouse; by default it is estimated from the data size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        audit: Audit | None = None,
        initial_bucket_count: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.audit = audit
        self.first_buckets = initial_bucket_count

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self, name)

    def table_names(self) -> list[str]:
        """Return the names of the versioned tables that have a committed version."""
        return sorted(
            {
                marker.partition("/")[0]
                for marker in self.folder.glob(
                    f"*/version=*/attempt=*/{_COMMIT_MARKER}"
                )
            }
        )

    def newest_common_version(self, *names: str) -> int | None:
        """Return the latest version committed in all the named tables, or None if there is none."""
        return max(
            set.intersection(*(set(self.table(name).versions()) for name in names)),
            default=None,
        )

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read a consistent snapshot of several tables from the same run, even while the next run is in progress."""
        version = self.newest_common_version(*names)
        return [self.table(name).read(version) for name in names]

    def checkpoint(self, stream_name: str) -> str:
        return self.folder.child(f"checkpoints/{stream_name}")

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a stream's unprocessed rows to a table exactly once, blocking until the query finishes."""
        writer = stream_df.writeStream.format("parquet").options(
            **PARQUET_COMPRESSION_OPTIONS
        )
        writer = writer.partitionBy(*partition_by).trigger(availableNow=True)
        writer.start(
            self.folder.child(name), checkpointLocation=self.checkpoint(name)
        ).awaitTermination()

    def read_appended(self, name: str, schema: str) -> DataFrame:
        """Read all committed micro-batches of an append-only table."""
        return self.spark.read.schema(schema).parquet(self.folder.child(name))

    def follow(self, name: str, schema: str) -> DataFrame:
        """Read an append-only table as a stream."""
        return (
            self.spark.readStream.schema(schema)
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .parquet(self.folder.child(name))
        )

    def runs(self) -> list[Run]:
        """Return all runs started so far, oldest first."""
        entries = (
            entry.removeprefix("runs/").split("-")
            for entry in self.folder.glob("runs/*")
        )
        return [
            Run(
                self,
                number,
                datetime.strptime(timestamp, _RUN_TIMESTAMP_FORMAT).replace(
                    tzinfo=timezone.utc
                ),
            )
            for number, timestamp in sorted(
                (int(number), timestamp) for number, timestamp in entries
            )
        ]

    def begin_run(self, run_time: datetime) -> Run:
        """Start a new run, or resume the latest one if it has the same timestamp."""
        run_time = run_time.astimezone(timezone.utc)
        runs = self.runs()
        if runs and run_time == runs[-1].time:
            return runs[-1]
        if runs and run_time < runs[-1].time:
            raise ValueError(
                f"a run at {run_time} cannot follow the run at {runs[-1].time}"
            )
        number = runs[-1].number + 1 if runs else 1
        self.folder.ensure(f"runs/{number}-{run_time.strftime(_RUN_TIMESTAMP_FORMAT)}")
        return Run(self, number, run_time)


class VersionedTable:
    """A table in which each write creates a full snapshot and earlier versions are retained."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.name = name
        self._warehouse = warehouse
        self._folder = warehouse.folder

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(self._committed())

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest at or before version ``as_of``."""
        return self._scan(self._newest(as_of))

    def read_bucketed(
        self, as_of: int | None = None
    ) -> tuple[DataFrame, BucketSpec | None]:
        """Like :meth:`read`, but return a bucket-aware scan and its bucket spec (None if unbucketed)."""
        attempt_dirs = self._newest(as_of)
        if not attempt_dirs or not self._folder.glob(
            f"{attempt_dirs[0]}/{_BUCKET_SPEC_FILE}"
        ):
            return self._scan(attempt_dirs), None
        layout = json.loads(
            self._folder.read_text(f"{attempt_dirs[0]}/{_BUCKET_SPEC_FILE}")
        )
        buckets = BucketSpec(**layout["buckets"])
        schema = self._folder.read_text(f"{attempt_dirs[0]}/{_COMMIT_MARKER}")
        path = self._folder.child(attempt_dirs[0])
        return (
            buckets.read(self._warehouse.spark, path, schema, layout["partition_by"]),
            buckets,
        )

    def history(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read all committed versions, or only the given ones, with a ``version`` column."""
        committed = self._committed()
        attempt_dirs = [
            committed[version]
            for version in (committed if versions is None else versions)
        ]
        return self._scan(attempt_dirs, basePath=self._folder.child(self.name)).drop(
            "attempt"
        )

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Write and commit a version, by default the next one, and return a scan of the written data."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        version_dir = f"{self.name}/version={version}"
        attempt_dir = f"{version_dir}/attempt={len(self._folder.glob(f'{version_dir}/attempt=*')) + 1}"
        if buckets:
            buckets.write(df, self._folder.child(attempt_dir), partition_by)
            layout = {"buckets": asdict(buckets), "partition_by": partition_by}
            self._folder.create_text(
                f"{attempt_dir}/{_BUCKET_SPEC_FILE}", json.dumps(layout)
            )
        else:
            df.write.options(**PARQUET_COMPRESSION_OPTIONS).partitionBy(
                *partition_by
            ).parquet(self._folder.child(attempt_dir))

        written_df = self._warehouse.spark.read.schema(df.schema).parquet(
            self._folder.child(attempt_dir)
        )
        if self._warehouse.audit:
            self._warehouse.audit(self.name, written_df)
        self._folder.create_text(
            f"{attempt_dir}/{_COMMIT_MARKER}", written_df.schema.toDDL()
        )
        logger.info("committed version %d of %s", version, self.name)
        return written_df

    def folders_before(self, version: int) -> list[str]:
        """Return the folders of all earlier versions, whether committed or not."""
        version_dirs = self._folder.glob(f"{self.name}/version=*")
        return [
            self._folder.child(path)
            for path in version_dirs
            if int(path.rpartition("=")[2]) < version
        ]

    def expose(self, database: str) -> None:
        """Create or replace the catalog view ``<database>.<name>`` over the current version, for SQL access."""
        path = self._folder.child(self._committed()[self.versions()[-1]])
        view = f"`{database}`.`{self.name}`"
        self._warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`"
        )

    def _committed(self) -> dict[int, str]:
        """Map each committed version to the folder of its latest committed attempt."""
        markers = self._folder.glob(f"{self.name}/version=*/attempt=*/{_COMMIT_MARKER}")
        commits = sorted(
            tuple(map(int, re.findall(r"=(\d+)/", marker))) for marker in markers
        )
        return {
            version: f"{self.name}/version={version}/attempt={attempt}"
            for version, attempt in commits
        }

    def _newest(self, as_of: int | None) -> list[str]:
        return [
            path
            for version, path in self._committed().items()
            if as_of is None or version <= as_of
        ][-1:]

    def _scan(self, attempt_dirs: list[str], **options: str) -> DataFrame:
        if not attempt_dirs:
            raise LookupError(
                f"no such version of {self._folder.child(self.name)} is complete"
            )
        schema = self._folder.read_text(f"{attempt_dirs[-1]}/{_COMMIT_MARKER}")
        return (
            self._warehouse.spark.read.schema(schema)
            .options(**options)
            .parquet(*map(self._folder.child, attempt_dirs))
        )


@dataclass(frozen=True)
class Run:
    """A single job run. Every table it writes uses the run number as its version."""

    warehouse: Warehouse
    number: int
    time: datetime

    def has_stored(self, name: str) -> bool:
        return self.number in self.warehouse.table(name).versions()

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Write this run's version of a table. After a restart, an already committed version is reused."""
        table = self.warehouse.table(name)
        if self.has_stored(name):
            return table.read(self.number)
        return table.write(df, self.number, partition_by, buckets)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        writes = (partial(self.store, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.warehouse.spark, writes)))

    def read(self, name: str) -> DataFrame:
        """Read a table as of this run."""
        return self.warehouse.table(name).read(self.number)

    def read_bucketed(self, name: str) -> tuple[DataFrame, BucketSpec | None]:
        """Read a table as of this run and return it with its bucket spec."""
        return self.warehouse.table(name).read_bucketed(self.number)
