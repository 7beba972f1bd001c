"""File operations that Spark's file sources do not support: writing files with exact names and listing empty files.

Both run on executors, using Arrow's file system clients for local, HDFS, S3, GCS and Azure storage.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit task memory when writing files: each Arrow batch holds this many bytes, or one row if that is larger.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20}

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified": pa.timestamp("us", "UTC"),
    }
)


def write_files(
    df: DataFrame, folder: str, header: bytes = b"", shuffle: bool = False
) -> None:
    """Write each row's binary ``content`` to its relative ``path`` under ``folder``. Files start with ``header``.

    Consecutive rows with the same path are streamed to a hidden temporary file, which is then renamed so readers
    never see a partial file. Existing files are skipped; a size mismatch with the new content raises an error.

    Set ``shuffle`` if a file's rows are not consecutive. They are then repartitioned by path as compressed blocks,
    and row order is not preserved.
    """
    df = df.select("path", "content")
    if shuffle:
        blocks_df = df.mapInArrow(
            _compress_batches, "path string, content binary, size long"
        )
        df = blocks_df.repartition("path").sortWithinPartitions("path")
    file_counts_df = df.mapInArrow(
        partial(
            _write_partition,
            folder,
            header,
            _decompress_batch if shuffle else _concat_content_by_path,
        ),
        "files long",
    )
    file_counts_df.write.format("noop").mode("append").save()


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path`` and ``modified`` time of each empty file. Subfolders are listed in parallel."""
    schema = "path string, is_folder boolean, modified timestamp"
    root_df = spark.sql(
        "SELECT '' AS path, true AS is_folder, timestamp(NULL) AS modified"
    )
    top_level_df = root_df.mapInArrow(partial(_expand_folders, folder, False), schema)
    entries_df = top_level_df.repartition(spark.sparkContext.defaultParallelism, "path")
    return (
        entries_df.mapInArrow(partial(_expand_folders, folder, True), schema)
        .filter("NOT is_folder")
        .drop("is_folder")
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _write_partition(
    folder: str, header: bytes, iter_chunks: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    ensure_folder = lru_cache(filesystem.create_dir)

    files_written = 0
    for path, chunks in groupby(
        chain.from_iterable(map(iter_chunks, batches)), itemgetter(0)
    ):
        parent, _, name = f"{root}/{path}".rpartition("/")
        contents = chain([header], map(itemgetter(1), chunks))
        file_info = filesystem.get_file_info(f"{parent}/{name}")
        if file_info.type == fs.FileType.NotFound:
            ensure_folder(parent)
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=2**16
            ) as stream:
                stream.writelines(contents)
            filesystem.move(temp_path, f"{parent}/{name}")
            files_written += 1
        elif file_info.size != sum(map(len, contents)):
            raise ValueError(f"{path} has already landed with other content")
    yield pa.record_batch({"files": [files_written]})


def _concat_content_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Return the path and concatenated content of each run of consecutive rows with the same path."""
    runs = pc.run_end_encode(batch["path"])
    contents = batch["content"]
    content_lists = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], contents)
    return zip(
        runs.values.to_pylist(),
        pc.binary_join(content_lists, pa.scalar(b"", contents.type)).to_pylist(),
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each batch into one block per path, recording its uncompressed size."""
    codec = pa.Codec("zstd", 9)
    for batch in batches:
        content_by_path = dict(_concat_content_by_path(batch.sort_by("path")))
        blocks = [
            codec.compress(content, asbytes=True)
            for content in content_by_path.values()
        ]
        yield pa.record_batch(
            {
                "path": list(content_by_path),
                "content": blocks,
                "size": list(map(len, content_by_path.values())),
            }
        )


def _decompress_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for block in batch.to_pylist():
        yield block["path"], pa.decompress(
            block["content"], block["size"], "zstd", asbytes=True
        )


def _expand_folders(
    folder: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its subfolders and empty files, skipping hidden paths."""
    filesystem, root = _resolve_filesystem(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            results = [] if entry["is_folder"] else [entry]
            if entry["is_folder"]:
                selector = fs.FileSelector(
                    f"{root}/{entry['path']}".rstrip("/"), recursive=recursive
                )
                for info in filesystem.get_file_info(selector):
                    path = info.path.removeprefix(f"{root}/")
                    if not info.size and not any(
                        part.startswith((".", "_")) for part in path.split("/")
                    ):
                        results.append(
                            {
                                "path": path,
                                "is_folder": not info.is_file,
                                "modified": info.mtime,
                            }
                        )
            yield pa.RecordBatch.from_pylist(results, _ENTRY_SCHEMA)
