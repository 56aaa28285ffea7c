"""Queries that build a readings store and read from it."""

from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    input_file_name,
    lit,
)

from mastwatch.functions.values import finite_or_null
from mastwatch.jobs import loading
from mastwatch.jobs.compaction import compact
from mastwatch.jobs.dashboard import BAR_SIZE, DEFAULT_VIEWPORT
from mastwatch.operators.cleaning import clean, filter_dated_readings, with_day
from mastwatch.operators.filters import filter_bounding_box
from mastwatch.plans.settings import (
    BACKFILL_DAYS,
    DASHBOARD_RANGE,
    NOW,
    SECOND_DOCUMENT_LOAD_START,
    SECOND_LOAD_START,
    STORE_NAME,
    THIRD_LOAD_START,
)
from mastwatch.schema import READING_KEY
from mastwatch.session import checkpoint, new_output_path, create_namespace
from mastwatch.sources.catalog import read_readings, read_table
from mastwatch.sources.store import DataView, ReadingStore
from mastwatch.sources.table import LOAD_COLUMN, Step, Table
from mastwatch.sources.typed_store import TypedStore

_INITIAL_LOAD_COUNT = 10
_LOAD_INTERVAL = timedelta(11)


def files_to_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files into a new store and return the bar chart rows: the top five cells by load, plus all others."""
    return loading.load_and_rank_cells(
        read_table(spark, data_dir, "kpi_files"),
        new_output_path(spark, "store"),
        BAR_SIZE,
    )


def store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings to a new store in two loads, and summarise each day from its view."""
    store_location = _new_store_location(spark)
    cleaned_df = clean(read_readings(spark, data_dir))
    is_first_load = col("received_at") < SECOND_LOAD_START
    ReadingStore(spark, *store_location).load(
        cleaned_df.filter(is_first_load), Step("first load")
    )
    store = ReadingStore(spark, *store_location)
    store.load(cleaned_df.filter(~is_first_load), Step("second load"))
    return (
        store.view.rows()
        .groupBy("day")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("cell_name").alias("n_cells"),
            expr("count_if(location.lat = 0 AND location.lon = 0)").alias(
                "n_at_origin"
            ),
            F.sum(finite_or_null("dl_traffic_gb")).alias("dl_traffic_gb"),
        )
    )


def store_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted, a retried and a replayed load, and snapshot the store's view after each stage."""
    (path, name), cleaned_df = _new_store_location(spark), clean(
        read_readings(spark, data_dir)
    )
    is_first_load = col("received_at") < SECOND_LOAD_START
    is_third_load = col("received_at") >= THIRD_LOAD_START
    loads = {
        "a": cleaned_df.filter(is_first_load),
        "b": cleaned_df.filter(~is_first_load & ~is_third_load),
        "c": cleaned_df.filter(is_third_load),
    }
    store = ReadingStore(spark, path, name)
    snapshots = [_summarise_visible_loads(spark, f"{name}_view", loads)]
    for run_stage in (
        lambda: store.load(loads["a"], Step("a")),
        lambda: store.stage(loads["b"], Step("b")),
        lambda: store.load(loads["c"], Step("c")),
        lambda: store.load(loads["b"], Step("b")),
        lambda: ReadingStore(spark, path, name).load(loads["a"], Step("a")),
    ):
        run_stage()
        snapshots.append(_summarise_visible_loads(spark, f"{name}_view", loads))
    return reduce(
        DataFrame.union,
        (df.select(lit(n).alias("stage"), "*") for n, df in enumerate(snapshots, 1)),
    )


def data_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store, and count its view's rows per governorate within the dashboard's time range and viewport."""
    store = ReadingStore(spark, *_new_store_location(spark))
    store.load(clean(read_readings(spark, data_dir)))
    filtered_df = filter_bounding_box(
        store.view.rows(DASHBOARD_RANGE), DEFAULT_VIEWPORT
    )
    return filtered_df.groupBy("governorate").agg(
        count("*").alias("n_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending documents into a new store, and report each as stored or with its rejection reason."""
    store = ReadingStore(spark, new_output_path(spark, "store"))
    rejected_table = loading.index_documents(
        read_table(spark, data_dir, "kpi_documents"), store
    )
    stored_df = store.readings.read().selectExpr(
        "source_id AS document_id",
        "'stored' AS outcome",
        "ts",
        "cell_name",
        "location.*",
        "prb_load_dl",
    )
    rejected_df = rejected_table.read().selectExpr("document_id", "reason AS outcome")
    return stored_df.unionByName(rejected_df, allowMissingColumns=True)


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into a store, upsert the delivered files, and return the reading kept for each cell-day."""
    store = ReadingStore(spark, new_output_path(spark, "store"))
    store.merge(clean(read_readings(spark, data_dir)))
    loading.upsert_files(read_table(spark, data_dir, "kpi_files"), store)
    return store.readings.read().select(
        *READING_KEY, "source", "source_id", "cell_name", "avg_users", "prb_load_dl"
    )


def store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into a store, backfill one week from the files, and summarise each day."""
    store = ReadingStore(spark, new_output_path(spark, "store"))
    store.append(filter_dated_readings(clean(read_readings(spark, data_dir))))
    loading.backfill(read_table(spark, data_dir, "kpi_files"), store, *BACKFILL_DAYS)
    return (
        store.readings.read()
        .groupBy("day", col("day").between(*BACKFILL_DAYS).alias("rebuilt"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("cell_name").alias("n_cells"),
            avg(finite_or_null("prb_load_dl")).alias("mean_load"),
        )
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings in ten loads, compact, append the rest, compact again, and summarise each day partition."""
    store = Table(spark, new_output_path(spark, "store"), partition_by="day")
    pending_df = with_day(read_readings(spark, data_dir))
    for load_index in range(_INITIAL_LOAD_COUNT):
        has_arrived = (
            col("received_at")
            < NOW - (_INITIAL_LOAD_COUNT - 1 - load_index) * _LOAD_INTERVAL
        )
        store.append(pending_df.filter(has_arrived), Step("load", load_index))
        pending_df = pending_df.filter(~has_arrived)
    compact(store)
    store.append(pending_df, Step("load", _INITIAL_LOAD_COUNT))
    compact(store)
    return (
        store.read()
        .withColumn("file", input_file_name())
        .groupBy("day")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("cell_name").alias("n_cells"),
            F.min("row_id").alias("min_row_id"),
            F.max("row_id").alias("max_row_id"),
            F.sum(finite_or_null("dl_traffic_gb")).alias("dl_traffic_gb"),
            count_distinct("file").alias("n_files"),
        )
    )


def document_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents in two loads with a typed column per undeclared field, and return column statistics."""
    store = TypedStore(spark, new_output_path(spark, "typed-store"))
    documents = read_table(spark, data_dir, "kpi_documents")
    is_first_load = col("received_at") < SECOND_DOCUMENT_LOAD_START
    store.load(documents.filter(is_first_load), Step("first load"))
    store.load(documents.filter(~is_first_load), Step("second load"))
    return store.field_statistics()


def _new_store_location(spark: SparkSession) -> tuple[str, str]:
    """Return a unique path and the default store name, qualified by a newly created namespace."""
    path = new_output_path(spark, "store")
    return path, f"{create_namespace(spark, path)}.{STORE_NAME}"


def _summarise_visible_loads(
    spark: SparkSession, view_name: str, load_ids: Iterable[str]
) -> DataFrame:
    """Snapshot per-load statistics as currently seen by a reader that resolves the view by name."""
    view = DataView(spark, view_name)
    visible_df = (
        view.rows()
        .groupBy(LOAD_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            count_if(
                col(view.time_field).between(DASHBOARD_RANGE.start, DASHBOARD_RANGE.end)
            ).alias("n_in_range"),
            count_distinct("day").alias("n_days"),
            F.sum(finite_or_null("dl_traffic_gb")).alias("dl_traffic_gb"),
        )
    )
    expected_df = spark.range(1).select(explode(lit(list(load_ids))).alias(LOAD_COLUMN))
    return checkpoint(
        expected_df.join(visible_df, LOAD_COLUMN, "full").fillna(
            0, ["n_rows", "n_in_range", "n_days"]
        )
    )
