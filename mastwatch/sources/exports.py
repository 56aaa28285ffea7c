"""Batch and streaming readers for export files, plus NDJSON input and output."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    col,
    concat,
    count,
    count_if,
    decode,
    encode,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    substring_index,
    timestamp_millis,
    transform,
    url_encode,
    when,
    xxhash64,
)

from mastwatch.functions.text import parse_line
from mastwatch.functions.values import evaluate_once
from mastwatch.operators.skew import broadcast_limit, estimate_size_bytes
from mastwatch.sources.catalog import BYTES_PER_BATCH
from mastwatch.sources.folders import Folder
from mastwatch.sources.listing import can_list, list_files, with_bodies

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BLANK_LINE_PATTERN = r"\A\p{IsWhite_Space}*+\z"
_BYTES_PER_SPLIT_SUMMARY = 64
_COMPRESSED_SUFFIX_PATTERN = (
    r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)\z"
)
_PARTITIONED_PATH_PATTERN = r"\A(?:[^/=]++=[^/]++/)++[^/]++\z"
# Matches one line and its terminator in bytes decoded as Latin-1, skipping a UTF-8 BOM at the start of the file.
_LINE_PATTERN = r"\G(?:\A\xEF\xBB\xBF)?+(?!\z)([^\r\n]*+)\r?+\n?+"
_URI_ESCAPED_CHARS = r'\p{Z}\p{Cc}"#%<>?\[\\\]^`{|}'
# By default a file stream silently skips files a week older than the newest one, and moving a file preserves its mtime.
_MAX_FILE_AGE = "36500d"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers as readings: row and file IDs, followed by the 68 typed columns mapped by position.

    The first non-blank line of each file is treated as the header regardless of content, and is dropped along with
    any exact duplicates of it. `row_id` is derived from the file and the line number.

    Large files are split across tasks, so there is no size limit, and small files are packed many to a task. Only
    LF and CR terminate lines, and a leading byte order mark is skipped. To validate a file as a whole, use
    `read_files`.
    """
    lines = _read_numbered_lines(spark, path).filter(
        ~col("value").rlike(_BLANK_LINE_PATTERN) & (xxhash64("value") != col("header"))
    )
    parsed = evaluate_once(parse_line(col("value"))).alias("parsed")
    return lines.select("row_id", "batch_id", "received_at", parsed).select(
        "row_id", "batch_id", "received_at", "parsed.*"
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each line's `value` and `row_id`, with its file's `batch_id`, `received_at` and `header` hash.

    Spark's reader holds every file name on the driver and incurs the per-file overhead twice. If a directory has
    mostly small files, those are instead listed on the executors and read once. Both paths return the same rows.
    """
    folder = Folder(spark, path)
    # In a streaming sink's output, only Spark's reader knows which files are committed.
    if not can_list(spark, path) or folder.has("_spark_metadata"):
        return _number_lines_by_split(spark, [path])
    name = col("name")
    conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    is_small = (col("n_bytes") <= min_split_bytes) & ~name.rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    listing = list_files(spark, path).filter(~name.endswith("._COPYING_"))
    # With any other directory layout, Spark's reader skips some of the files.
    is_flat_or_partitioned = bool_and(~name.contains("/")) | bool_and(
        name.rlike(_PARTITIONED_PATH_PATTERN)
    )
    if not listing.agg(
        is_flat_or_partitioned & (count_if(is_small) > count_if(~is_small))
    ).first()[0]:
        return _number_lines_by_split(spark, [path])
    lines = _number_lines_by_file(with_bodies(listing.filter(is_small), path), folder)
    remaining_paths = [
        _escape_glob(f"{folder.path}/{row.name}")
        for row in listing.filter(~is_small).select("name").collect()
    ]
    return (
        _number_lines_by_split(spark, remaining_paths).unionByName(lines)
        if remaining_paths
        else lines
    )


def _number_lines_by_file(files: DataFrame, folder: Folder) -> DataFrame:
    """Implement `_read_numbered_lines` for a listing with bodies, splitting and numbering lines within each file's row."""
    # Latin-1 maps each byte to one character, so invalid UTF-8 bytes are preserved.
    raw_lines = regexp_extract_all(decode("body", "ISO-8859-1"), lit(_LINE_PATTERN))
    path = _path_to_uri(concat(lit(f"{folder.path}/"), "name"))
    file_lines = files.select(
        delivery_id(path, col("modified_at")).alias("batch_id"),
        col("modified_at").alias("received_at"),
        evaluate_once(
            transform(raw_lines, lambda line: encode(line, "ISO-8859-1").cast("string"))
        ).alias("lines"),
    )
    with_header = file_lines.withColumn(
        "header",
        xxhash64(
            get(F.filter("lines", lambda line: ~line.rlike(_BLANK_LINE_PATTERN)), 0)
        ),
    )
    lines = with_header.select(
        "batch_id", "received_at", "header", posexplode("lines").alias("index", "value")
    )
    return lines.withColumn(
        "row_id", xxhash64("batch_id", col("index").cast("long") + 1)
    ).drop("index")


def _number_lines_by_split(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Implement `_read_numbered_lines` with Spark's text reader, which splits large files and handles compression.

    One scan aggregates each split to a single row, which gives the split's line offset and the file's header.
    """
    files = spark.read.text(paths)
    lines = files.select(
        "value",
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "batch_id"
        ),
        col("_metadata.file_modification_time").alias("received_at"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    first_non_blank_hash = min_by(
        xxhash64("value"), when(~col("value").rlike(_BLANK_LINE_PATTERN), col("place"))
    )
    cumulative_window = Window.partitionBy("batch_id").orderBy("split")
    splits = (
        lines.groupBy("batch_id", "split")
        .agg(
            count("*").alias("n"),
            F.max("place").alias("last"),
            first_non_blank_hash.alias("first"),
        )
        .select(
            "batch_id",
            "split",
            (F.sum("n").over(cumulative_window) - col("last")).alias("shift"),
            first("first", ignorenulls=True).over(cumulative_window).alias("header"),
        )
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    max_splits = (
        len(files._jdf.inputFiles())
        + estimate_size_bytes(files) // split_bytes
        + spark.sparkContext.defaultParallelism
    )
    if max_splits * _BYTES_PER_SPLIT_SUMMARY <= broadcast_limit(spark):
        splits = broadcast(splits)
    row_id = xxhash64("batch_id", col("place") + col("shift"))
    return (
        lines.join(splits, ["batch_id", "split"])
        .withColumn("row_id", row_id)
        .drop("split", "place", "shift")
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _path_to_uri(path: Column) -> Column:
    """Percent-encode the path to match Spark's `_metadata.file_path`."""

    def escape_token(token: Column) -> Column:
        encoded = replace(url_encode(token), lit("+"), lit("%20"))
        return when(token.rlike(rf"\A[{_URI_ESCAPED_CHARS}]"), encoded).otherwise(token)

    tokens = regexp_extract_all(
        path, lit(f"([{_URI_ESCAPED_CHARS}]|[^{_URI_ESCAPED_CHARS}]++)")
    )
    return array_join(transform(tokens, escape_token), "")


def read_files(spark: SparkSession, folder_path: str) -> DataFrame:
    """Read each file under `folder_path` as one delivery: `batch_id`, `file_name`, `received_at` and `body`.

    Empty files are included, and each file must fit in one row (2 GB). Files are listed and read on the executors.
    Glob patterns and Hadoop-only file systems fall back to Spark's reader and a driver-side listing, with the same
    result.
    """
    folder = Folder(spark, folder_path)
    if can_list(spark, folder_path):
        contents = with_bodies(list_files(spark, folder_path), folder_path)
        files = contents.select(
            concat(lit(f"{folder.path}/"), "name"), "modified_at", "body"
        )
    else:
        non_empty = (
            spark.read.format("binaryFile")
            .load(folder_path, recursiveFileLookup=True)
            .drop("length")
        )
        empty = spark.createDataFrame(
            folder.empty_files(), "path string, modified long"
        )
        files = non_empty.union(
            empty.select("path", timestamp_millis("modified"), lit(b""))
        )
    return _to_deliveries(files.toDF("path", "modificationTime", "content"))


def stream_files(
    spark: SparkSession, folder_path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the non-empty files that land in `folder_path`, with the same schema as `read_files`.

    Move files in only once they are fully written. Files never age out, so the stream tracks every name it has
    seen. For directories with millions of files, use a `LandingSweep`.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_DDL)
    return _to_deliveries(
        reader.load(
            folder_path, maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
        )
    )


def delivery_id(path: Column, modified_at: Column) -> Column:
    """Compute a file's `batch_id` from its path and mtime. A file redelivered under the same name gets a new ID."""
    return xxhash64(path, modified_at)


def _to_deliveries(files: DataFrame) -> DataFrame:
    return files.select(
        delivery_id(col("path"), col("modificationTime")).alias("batch_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").alias("body"),
    )


def write_ndjson(documents: DataFrame, path: str) -> None:
    """Write the `document` column to the new directory `path`, one JSON object per line."""
    documents.select("document").write.text(path)


def read_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """Read NDJSON lines as pending documents: `document_id`, `received_at` and `document`."""
    return _read_numbered_lines(spark, path).selectExpr(
        "row_id AS document_id", "received_at", "value AS document"
    )
