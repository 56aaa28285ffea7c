"""Distributed file listing and reading on the executors.

Spark's built-in file sources collect all file names on the driver and skip zero-byte files. Here the listing is a
DataFrame throughout: tasks traverse the directory tree breadth-first, so it can hold any number of files.
Each individual directory is listed by a single task.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, substr

from mastwatch.operators.skew import task_count
from mastwatch.session import checkpoint
from mastwatch.sources.folders import HIDDEN_PREFIXES, Folder

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 2**20
_BYTES_PER_TASK = 128 * 2**20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**18


def can_list(spark: SparkSession, folder_path: str) -> bool:
    """Return whether `folder_path` is a directory that Arrow can open without the Hadoop configuration."""
    try:
        fs, root = FileSystem.from_uri(Folder(spark, folder_path).uri)
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def list_files(spark: SparkSession, folder_path: str) -> DataFrame:
    """Recursively list non-hidden files, including empty ones, with `name`, `n_bytes` and `modified_at`.

    `name` is relative to `folder_path`. The listing is computed once and checkpointed to shared storage, so all
    downstream steps see the same files.
    """
    fs, root = FileSystem.from_uri(Folder(spark, folder_path).uri)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry for path in paths for entry in fs.get_file_info(FileSelector(path))
        )
        visible = (
            entry
            for entry in entries
            if not entry.base_name.startswith(HIDDEN_PREFIXES)
        )
        for chunk in batched(visible, _NAMES_PER_BATCH):
            yield pa.record_batch(
                {
                    "path": [entry.path for entry in chunk],
                    "is_folder": [entry.type == FileType.Directory for entry in chunk],
                    "n_bytes": pa.array([entry.size for entry in chunk], pa.int64()),
                    "modified": pa.array(
                        [entry.mtime_ns for entry in chunk], pa.int64()
                    ),
                }
            )

    folders = spark.createDataFrame([(root,)], "path string")
    n_folders = 1
    levels = []
    while n_folders:
        repartitioned = folders.repartition(min(n_folders, task_count(spark)), "path")
        entries = repartitioned.mapInArrow(
            list_folders, "path string, is_folder boolean, n_bytes long, modified long"
        )
        levels.append(checkpoint(entries))
        folders = levels[-1].filter("is_folder").select("path")
        n_folders = folders.count()
    return (
        reduce(DataFrame.union, levels)
        .filter(isnotnull("n_bytes"))
        .select(
            substr("path", lit(len(root.rstrip("/")) + 2)).alias("name"),
            "n_bytes",
            expr("timestamp_millis(modified DIV 1000000)").alias("modified_at"),
        )
    )


def with_bodies(
    listing: DataFrame, folder_path: str, null_if_changed: bool = False
) -> DataFrame:
    """Add each file's contents as `body` to a `list_files` result, scaling the task count with the total size.

    A missing file raises an error. With `null_if_changed`, `body` is instead null for any file that was deleted or
    modified after it was listed.
    """
    spark = listing.sparkSession
    fs, root = FileSystem.from_uri(Folder(spark, folder_path).uri)

    def read_body(path: str, listed_mtime_micros: int) -> bytes | None:
        try:
            with fs.open_input_stream(path, compression=None) as stream:
                body = stream.read()
        except FileNotFoundError:
            if null_if_changed:
                return None
            raise
        is_changed = (
            null_if_changed
            and (fs.get_file_info(path).mtime_ns or 0) // 10**6
            != listed_mtime_micros // 1000
        )
        return None if is_changed else body

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = []
            buffered_bytes = 0
            mtimes = batch["modified_at"].cast(pa.int64()).to_pylist()
            for end, (name, mtime) in enumerate(
                zip(batch["name"].to_pylist(), mtimes), 1
            ):
                bodies.append(read_body(f"{root}/{name}", mtime))
                buffered_bytes += len(bodies[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(bodies) : end].append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    total_cost_bytes = (
        listing.agg(F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_cost_bytes / _BYTES_PER_TASK),
    )
    return listing.repartition(n_tasks, "name").mapInArrow(
        read_batches, f"{listing.schema.toDDL()}, body binary"
    )
