"""Spark session helpers, and the shared directory for checkpoints and intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

# Results do not depend on these settings; the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With 68 columns, codegen produces methods too large for the JIT compiler unless they are split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("mastwatch").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives executor loss.

    On a cluster it must be configured through `spark.checkpoint.dir`. Only a local session
    falls back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="mastwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's output."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_namespace(spark: SparkSession, location: str) -> str:
    """Create a uniquely named catalog database at `location` for one run's tables, and return its name."""
    name = f"mastwatch_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION {sql_string_literal(location)}")
    return name


def sql_string_literal(value: str) -> str:
    """Quote `value` as a SQL string literal for DDL, escaping `${...}` to prevent Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def observe_total(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Callable[[], int]]:
    """Return `rows` observed with the count or sum `agg_expr`, and a getter to call after the write, avoiding a rescan."""
    observation = Observation()

    def get_total() -> int:
        # When Spark determines that the input is empty, it optimises away the observation too.
        return (
            (observation.get["total"] or 0) if observation._jo.getRow().length() else 0
        )

    return rows.observe(observation, agg_expr.alias("total")), get_total


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block for reuse across writes. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value within the block, and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs don't queue up, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
