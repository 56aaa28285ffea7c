"""Queries that parse raw files, profile pending documents and clean readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.functions.dates import format_iso
from mastwatch.jobs import cleaning
from mastwatch.operators import documents, payloads
from mastwatch.session import checkpoint, new_output_path
from mastwatch.sources.catalog import read_readings, read_table


def payload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered data lines of every decodable file, excluding blank lines and headers."""
    return payloads.explode_data_lines(read_table(spark, data_dir, "kpi_files")).select(
        "batch_id", "line_no", "line"
    )


def permissive_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line into the 68 typed columns, with nulls for missing or unparseable values."""
    return payloads.parse_files(read_table(spark, data_dir, "kpi_files")).drop(
        "row_id", "file_name", "received_at"
    )


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, row count and size of each input file."""
    return payloads.file_status(read_table(spark, data_dir, "kpi_files")).select(
        "batch_id", "status", "n_rows", "n_bytes"
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the 68 expected column names."""
    return payloads.check_headers(read_table(spark, data_dir, "kpi_files")).drop(
        "file_name", "received_at"
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with the wrong field count or an unparseable number."""
    lines = cleaning.quarantine_malformed_lines(
        read_table(spark, data_dir, "kpi_files"), new_output_path(spark, "malformed")
    )
    return lines.select("batch_id", "line_no", "line", "n_fields", "n_bad", "first_bad")


def csv_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every export file and convert it to NDJSON with a location and an ISO date."""
    files = read_table(spark, data_dir, "kpi_files")
    date_iso = format_iso(col("day")).alias("date_iso")
    output_cols = [
        "batch_id",
        "line_no",
        date_iso,
        "cell_name",
        "location.*",
        "prb_load_dl",
        "document",
    ]
    export_documents = checkpoint(
        cleaning.build_export_documents(files).select(*output_cols)
    )
    cleaning.convert_exports(files, new_output_path(spark, "ndjson"), export_documents)
    return export_documents


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the readings with imputed coordinates, a location and a parsed date."""
    cleaned = cleaning.write_cleaned_readings(
        read_readings(spark, data_dir), new_output_path(spark, "cleaned")
    )
    date_iso = format_iso(col("day")).alias("date_iso")
    return cleaned.select(
        "row_id", "ts", date_iso, "latitude", "longitude", "location", "geo_imputed"
    )


def validate_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every reading's coordinates, and quarantine those that the store would reject."""
    validated = cleaning.quarantine_invalid_locations(
        read_readings(spark, data_dir), new_output_path(spark, "bad-points")
    )
    return validated.select(
        "row_id", "location.*", "geo_imputed", "geo_valid", "reason"
    )


def document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the pending documents and their types."""
    return documents.document_fields(read_table(spark, data_dir, "kpi_documents"))
