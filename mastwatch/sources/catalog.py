"""Input tables of a data directory, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.schema import EXPORT_DDL

# Input size limit per micro-batch, so that a backlog is processed in bounded batches.
BYTES_PER_BATCH = 4 * 2**30

SCHEMAS = {
    "cell_kpis": f"row_id bigint, received_at timestamp, {EXPORT_DDL}",
    "kpi_files": "batch_id bigint, file_name string, received_at timestamp, body binary",
    "kpi_documents": "document_id bigint, received_at timestamp, document string",
    "map_views": (
        "view_id bigint, title string, west double, south double, east double, north double, zoom int, "
        "time_from timestamp, time_to timestamp"
    ),
    "model_runs": (
        "run_id bigint, model string, governorate string, status string, started_at timestamp, "
        "ended_at timestamp, params array<struct<name: string, value: string>>"
    ),
    "run_metrics": "run_id bigint, metric string, step bigint, metric_value double, logged_at timestamp",
    "run_forecasts": "run_id bigint, target_day date, yhat double",
    "run_scores": "run_id bigint, row_id bigint, score double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed but uncleaned readings, the input to most queries."""
    return read_table(spark, data_dir, "cell_kpis")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, ingesting each Parquet file as a unit.

    Each micro-batch reads files up to `bytes_per_batch`, but always at least one; the rest go to later batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
