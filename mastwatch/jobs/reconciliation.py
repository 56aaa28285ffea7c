"""Clean export files and reconcile parsed and written row counts for each file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    isnull,
    struct,
    to_json,
    when,
)

from mastwatch.operators.cleaning import clean, row_to_json
from mastwatch.operators.payloads import parse_files_with_metadata
from mastwatch.session import observe_total
from mastwatch.sources.exports import read_files

_OUTPUT_DDL = (
    "origin struct<batch_id: bigint, geo_filled: boolean, date_lost: boolean>, "
    "file struct<batch_id: bigint, file_name: string, n_bytes: bigint, status: string, error: string, n_parsed: bigint>"
)
_COUNT_COLUMNS = ["n_geo_filled", "n_dates_lost", "n_written"]


class RowCountMismatchError(RuntimeError):
    """Raised when the written row count differs from the parsed row count."""


def reconcile_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Clean the export files in `folder`, write JSON Lines to the new folder `output`, and return a per-file report.

    Documents are written to `cleaned/kind=documents`, with their lineage in `origin`. The report is written to
    `report` and contains `file_name`, `n_bytes`, `status` and `error`; `n_parsed`, the number of data lines before
    cleaning; and `n_written`, `n_geo_filled` and `n_dates_lost`, computed by reading the documents back from disk.

    Each file is read once, and an undecodable file doesn't fail the job. If any row counts differ,
    `RowCountMismatchError` is raised after the report is written.
    """
    n_parsed = write_with_lineage(read_files(spark, folder), f"{output}/cleaned")
    audit_row_counts(spark, f"{output}/cleaned").write.parquet(f"{output}/report")
    report = spark.read.parquet(f"{output}/report")
    n_mismatched, n_written = report.agg(
        count_if(~col("balanced")), F.sum("n_written")
    ).first()
    if n_mismatched or (n_written or 0) != n_parsed:
        raise RowCountMismatchError(
            f"{n_written or 0} of {n_parsed} rows were written; see {n_mismatched} files in {output}/report."
        )
    return report


def write_with_lineage(files: DataFrame, path: str) -> int:
    """Write the documents and one metadata record per file in a single pass, and return the parsed row count."""
    rows, get_parsed_count = observe_total(
        parse_files_with_metadata(files), F.sum("file.n_rows")
    )
    date_lost = isnull("day") & (col("date_text") != "")
    origin = struct(
        "batch_id",
        "line_no",
        col("geo_imputed").alias("geo_filled"),
        date_lost.alias("date_lost"),
    )
    file_metadata = struct(
        "batch_id",
        "file_name",
        "file.n_bytes",
        "file.status",
        "file.error",
        col("file.n_rows").alias("n_parsed"),
    )
    is_reading = isnull("file")
    clean(rows).select(
        when(is_reading, row_to_json(origin.alias("origin"))).otherwise(
            to_json(struct(file_metadata.alias("file")))
        ),
        when(is_reading, "documents").otherwise("files"),
    ).toDF("value", "kind").write.partitionBy("kind").text(path)
    return get_parsed_count()


def audit_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Compare each file's written and parsed row counts under `path`, setting `balanced` where they match.

    The audit can run at any time after the write. Corrupt documents, and documents whose file has no metadata
    record, are counted in rows with a null `file_name`.
    """
    written = spark.read.schema(_OUTPUT_DDL).json(path)
    counts = written.groupBy(
        coalesce("origin.batch_id", "file.batch_id").alias("batch_id")
    ).agg(
        count_if("origin.geo_filled").alias("n_geo_filled"),
        count_if("origin.date_lost").alias("n_dates_lost"),
        count_if(isnull("file")).alias("n_written"),
        first("file", ignorenulls=True).dropFields("batch_id").alias("file"),
    )
    counts_match = col("n_written").eqNullSafe(col("file.n_parsed"))
    return counts.select(
        "batch_id", "file.*", *_COUNT_COLUMNS, counts_match.alias("balanced")
    )
