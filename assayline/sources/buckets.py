"""Parquet tables bucketed by key, so downstream aggregations and joins on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog. A folder is therefore registered as a temporary external table
while it is written or opened; dropping that table does not delete the files.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.text import quote_sql_string
from assayline.session import scoped_settings
from assayline.sources.folders import PARQUET_COMPRESSION_OPTIONS, create_scratch_folder

BYTES_PER_BUCKET = (
    4 * 2**20
)  # Target compressed input size when a table is first bucketed
MAX_GROWTH_FACTOR = (
    8  # Keep the bucket count until buckets exceed the target size by this factor
)
CROWDED_ROWS = (
    2_000_000  # Smaller buckets do not cause straggler tasks, regardless of skew
)

_OPEN_TABLE_LOCK = threading.Lock()


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout: rows are hash-partitioned by ``keys`` into ``count`` buckets and sorted by ``order``."""

    keys: Sequence[str]
    count: int
    order: Sequence[str] = ()

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, *self.keys)

    def stack(
        self, left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return a bucket-preserving union with ``keys`` aliased, and a mapping from alias to original name.

        The aliases are required. Spark loses the bucketing of a union whose sides qualify a key differently, and
        wrongly assumes it for a union of two bare scans. Columns missing from either side are filled with nulls.
        """
        aliases = {key: f"_stacked_{key}" for key in keys}
        left_df, right_df = (
            self.deal(df).withColumnsRenamed(aliases) for df in (left_df, right_df)
        )
        return left_df.unionByName(right_df, allowMissingColumns=True), {
            new: old for old, new in aliases.items()
        }

    def suit(self, df: DataFrame) -> bool:
        """Return whether the rows can be bucketed without significant skew from hot keys."""
        bucket_sizes_df = df.groupBy(
            F.pmod(F.hash(*self.keys), F.lit(self.count))
        ).count()
        max_rows, total_rows = bucket_sizes_df.agg(
            F.max("count"), F.sum("count")
        ).first()
        return not total_rows or max_rows <= max(
            CROWDED_ROWS, 4 * (total_rows - max_rows) / max(1, self.count - 1)
        )

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to a new folder as bucketed Parquet.

        Dictionary encoding is disabled for sort and decimal columns, because its bit-packed indices would hide
        short runs of repeated values from the compression codec.
        """
        sort_cols = self.order or self.keys
        decimal_cols = [
            column for column, dtype in df.dtypes if dtype.startswith("decimal")
        ]
        encoding_options = {
            f"parquet.enable.dictionary#{column}": "false"
            for column in (*sort_cols, *decimal_cols)
        }
        writer = (
            self.deal(df)
            .write.format("parquet")
            .options(**PARQUET_COMPRESSION_OPTIONS, **encoding_options, path=path)
        )
        writer = (
            writer.partitionBy(*partition_by)
            .bucketBy(self.count, *self.keys)
            .sortBy(*sort_cols)
        )
        with _temporary_table(df.sparkSession) as name:
            writer.saveAsTable(name)

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read a folder written with this spec. Combine bucketed scans with :meth:`stack`, not a plain union."""
        partition_clause = (
            f"PARTITIONED BY ({_format_column_list(partition_by)})"
            if partition_by
            else ""
        )
        layout = f"{partition_clause} CLUSTERED BY ({_format_column_list(self.keys)}) INTO {self.count} BUCKETS"
        # The scan must discover partitions itself, since it outlives the catalog entry.
        settings = (
            {"spark.sql.hive.manageFilesourcePartitions": "false"}
            if partition_by
            else {}
        )
        with _OPEN_TABLE_LOCK, scoped_settings(spark, settings), _temporary_table(
            spark
        ) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {layout} LOCATION {quote_sql_string(path)}"
            )
            return spark.table(name)

    def materialise(self, df: DataFrame, label: str) -> DataFrame:
        """Write bucketed data to shared storage and read it back, so steps using the same key share one shuffle."""
        path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
        self.write(df, path)
        return self.read(df.sparkSession, path, df.schema.toNullable().toDDL())


def estimate_bucket_count(*dfs: DataFrame, current: int | None = None) -> int:
    """Estimate the bucket count from input file sizes. Keep ``current`` unless growth exceeds ``MAX_GROWTH_FACTOR``."""
    spark, total_bytes = dfs[0].sparkSession, 0
    for df in dfs:
        scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        total_bytes += sum(
            int(str(scans.apply(index).stats().sizeInBytes()))
            for index in range(scans.size())
        )
    is_size_known = total_bytes < 2**56
    estimate = (
        total_bytes // BYTES_PER_BUCKET
        if is_size_known
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if current and estimate <= MAX_GROWTH_FACTOR * current:
        return current
    return max(estimate, spark.sparkContext.defaultParallelism)


def allow_partial_key_bucket_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets joins use bucketing on a subset of the join keys."""
    return scoped_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"assayline_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
