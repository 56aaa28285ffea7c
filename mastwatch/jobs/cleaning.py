"""Jobs that clean readings and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mastwatch.jobs.reconciliation import RowCountMismatchError
from mastwatch.operators.cleaning import clean, row_to_json, validate_geo
from mastwatch.operators.payloads import file_status, find_malformed_lines, parse_files
from mastwatch.session import observe_total, run_concurrently
from mastwatch.sources.exports import write_ndjson
from mastwatch.sources.table import Table


def build_export_documents(files_df: DataFrame) -> DataFrame:
    """Parse and clean export files, adding a JSON `document` column to each reading."""
    return clean(parse_files(files_df)).withColumn("document", row_to_json())


def convert_exports(
    files_df: DataFrame, output_path: str, documents_df: DataFrame | None = None
) -> int:
    """Write cleaned export files as NDJSON to the new directory `output_path`/documents and return the document count.

    Each file's status, row count and error are written to `output_path`/report. An undecodable file doesn't fail the
    job. Row counts are observed during both writes, and `RowCountMismatchError` is raised if they differ. To avoid
    parsing again, pass a cached result of `build_export_documents(files_df)` as `documents_df`.
    """
    documents_df = (
        build_export_documents(files_df) if documents_df is None else documents_df
    )
    documents_df, get_written_count = observe_total(
        documents_df.select("document"), count("document")
    )
    report_df, get_parsed_count = observe_total(
        file_status(files_df).hint("rebalance"), F.sum("n_rows")
    )
    run_concurrently(
        files_df.sparkSession,
        lambda: write_ndjson(documents_df, f"{output_path}/documents"),
        lambda: report_df.write.parquet(f"{output_path}/report"),
    )
    if get_written_count() != get_parsed_count():
        raise RowCountMismatchError(
            f"{get_written_count()} documents were written to {output_path}, but the files hold {get_parsed_count()} rows."
        )
    return get_written_count()


def write_cleaned_readings(readings_df: DataFrame, output_path: str) -> DataFrame:
    """Clean readings and write them to the table at `output_path`, preserving all other columns."""
    return _write_and_read_back(
        clean(readings_df), Table(readings_df.sparkSession, output_path)
    )


def quarantine_invalid_locations(readings_df: DataFrame, output_path: str) -> DataFrame:
    """Write readings with out-of-range coordinates to `output_path`, and return the validation results for all rows."""
    validated_df = validate_geo(clean(readings_df))
    Table(readings_df.sparkSession, output_path, sparse=True).replace(
        validated_df.filter(~col("geo_valid"))
    )
    return validated_df


def quarantine_malformed_lines(files_df: DataFrame, output_path: str) -> DataFrame:
    """Write malformed lines, with their file name and rejection reason, to the table at `output_path`."""
    return _write_and_read_back(
        find_malformed_lines(files_df),
        Table(files_df.sparkSession, output_path, sparse=True),
    )


def _write_and_read_back(df: DataFrame, table: Table) -> DataFrame:
    table.replace(df)
    return table.read()
