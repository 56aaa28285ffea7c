"""Streaming ingestion of export files from the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions.values import finite_or_null
from mastwatch.operators.cleaning import clean, row_to_json, with_day
from mastwatch.operators.payloads import parse_files_with_metadata
from mastwatch.session import run_concurrently
from mastwatch.sources.catalog import SCHEMAS
from mastwatch.sources.folders import Folder
from mastwatch.sources.store import REJECTED, ReadingStore
from mastwatch.sources.table import OUTCOME_COLUMN, STORED, RoutedLoad, Step, Table
from mastwatch.streaming.job import StreamJob

# The presence of this table marks a working directory as populated by batch sweeps.
CLAIMS = "claims"

_MISSING_FILE_ERROR = "the file was removed or replaced before it was read"


class LandingIngest(StreamJob):
    """Cleans, stores and archives a stream of export files. The landing directory isn't modified.

    Under `path`, `processed` holds the cleaned rows as JSON lines, `archive` the original files,
    `error/files` the undecodable and missing files, `error/readings` the readings rejected by the store, and
    `receipts` one row per file. The store must be on the same file system.

    Each file body is read and decoded once per batch: a single write routes files and readings by outcome. The JSON
    lines and receipts are derived from that write's staged output, so they reflect what was actually stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store_path: str | None = None,
        store_name: str | None = None,
    ):
        super().__init__(spark, path)
        self.store = ReadingStore(
            spark, store_path or f"{path}/store", store_name, f"{path}/error/readings"
        )
        self.processed = Table(spark, f"{path}/processed", file_format="text").create(
            "document string"
        )
        self.archive = Table(spark, f"{path}/archive").create(SCHEMAS["kpi_files"])
        self.failed_files = Table(spark, f"{path}/error/files").create(
            f"{SCHEMAS['kpi_files']}, reason string"
        )
        self.receipts = Table(spark, f"{path}/receipts").create(
            "batch_id bigint, file_name string, folder string, "
            "n_stored bigint, n_rejected bigint, n_dated bigint, max_load double"
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if Folder(self.spark, self.path).has(CLAIMS):
            raise ValueError(
                f"{self.path} is fed by sweeps, whose files a stream would store again."
            )
        return super().start(stream, every)

    def write(self, batch: DataFrame, load_id: Step) -> None:
        if self.receipts.has_done(load_id):
            return
        destination = when(isnotnull("file.error"), "error").when(
            isnotnull("file"), "archive"
        )
        error_reason = when(
            isnotnull("file") & isnull("file.body"), _MISSING_FILE_ERROR
        ).otherwise(col("file.error"))
        cleaned_df = clean(
            parse_files_with_metadata(batch, keep_bodies=True)
        ).withColumns(
            {
                OUTCOME_COLUMN: destination,
                "reason": error_reason,
                "body": col("file.body"),
            }
        )
        load = self.store.stage(
            cleaned_df, load_id, archive=self.archive, error=self.failed_files
        )
        readings = _union_labelled_parts(
            {STORED: load[STORED].rows(), REJECTED: with_day(load[REJECTED].rows())}
        )
        processed_load, receipts_load = run_concurrently(
            self.spark,
            lambda: self.processed.stage(
                readings.select(row_to_json().alias("document")), load_id
            ),
            lambda: self.receipts.stage(
                _build_ingest_receipts(load, readings), load_id
            ),
        )
        # Receipts act as the batch's commit marker, so they are published last.
        for staged_load in (load, processed_load, receipts_load):
            staged_load.publish()

    def result(self) -> DataFrame:
        """Return each file's destination `folder`, its stored, rejected and dated reading counts, and its max load."""
        return self.receipts.read()


def _union_labelled_parts(dfs_by_outcome: dict[str, DataFrame]) -> DataFrame:
    first_df, second_df = (
        df.withColumn(OUTCOME_COLUMN, lit(outcome))
        for outcome, df in dfs_by_outcome.items()
    )
    return first_df.unionByName(second_df, allowMissingColumns=True)


def _build_ingest_receipts(load: RoutedLoad, readings: DataFrame) -> DataFrame:
    is_stored = col(OUTCOME_COLUMN) == STORED
    file_stats = readings.groupBy(col("source_id").alias("batch_id")).agg(
        count_if(is_stored).alias("n_stored"),
        count_if(~is_stored).alias("n_rejected"),
        count_if(is_stored & isnotnull("day")).alias("n_dated"),
        F.max(when(is_stored, finite_or_null("prb_load_dl"))).alias("max_load"),
    )
    files = _union_labelled_parts(
        {folder: load[folder].rows() for folder in ("archive", "error")}
    )
    file_destinations = files.select(
        "batch_id", "file_name", col(OUTCOME_COLUMN).alias("folder")
    )
    return file_destinations.join(file_stats, "batch_id", "left").fillna(
        0, ["n_stored", "n_rejected", "n_dated"]
    )
