"""Folder and checkpoint utilities for the cluster's configured file system."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}


class Folder:
    """A Hadoop FileSystem wrapper for folder listings and small marker files. Table data goes through Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(location).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry under this folder."""
        return f"{self.path}/{name}"

    def ensure(self, name: str) -> str:
        """Create a subfolder if it does not exist, and return its path."""
        self._files.mkdirs(self._hadoop_path(self.child(name)))
        return self.child(name)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        statuses = self._files.globStatus(self._hadoop_path(self.child(pattern))) or []
        return sorted(
            status.getPath().toString().removeprefix(self.child(""))
            for status in statuses
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_path = self._hadoop_path(self.child(f"{name}.{uuid.uuid4().hex}"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path(self.child(name))):
            raise OSError(f"could not create {self.child(name)}")

    def temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self.ensure(f"{prefix}-{uuid.uuid4().hex}")
        self._files.deleteOnExit(self._hadoop_path(path))
        return path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for intermediate tables below ``spark.checkpoint.dir``, which all executors share."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.gettempdir()
    return Folder(spark, checkpoint_dir).temporary(f"assayline-{label}")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, to truncate its lineage and survive executor loss."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints loop state, keeping only the latest. Each iteration must depend only on the previous one."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = Folder(spark, create_scratch_folder(spark, label))
        self._steps = 0

    def advance(self, df: DataFrame) -> DataFrame:
        folder, self._steps = self._folder, self._steps + 1
        df.write.parquet(path := folder.child(f"step-{self._steps}"))
        folder._files.delete(
            folder._hadoop_path(folder.child(f"step-{self._steps - 1}")), True
        )
        return df.sparkSession.read.schema(df.schema).parquet(path)
