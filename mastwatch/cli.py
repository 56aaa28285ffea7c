"""Run the jobs and named queries from the command line: `python -m mastwatch <command> --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mastwatch.jobs import cleaning, compaction, experiments, loading, reconciliation
from mastwatch.jobs.dashboard import DEFAULT_START_TIME, Dashboard
from mastwatch.jobs.publishing import ForecastPublisher
from mastwatch.jobs.retraining import ModelRegistry
from mastwatch.jobs.sweeping import LandingSweep
from mastwatch.operators.cleaning import clean
from mastwatch.operators.evaluation import actual_user_load, compare_forecasters
from mastwatch.operators.filters import TimeRange
from mastwatch.plans.index import named_queries
from mastwatch.session import build_session
from mastwatch.sources.exports import read_csv, read_files, read_ndjson, stream_files
from mastwatch.sources.store import ReadingStore
from mastwatch.sources.table import Step, Table
from mastwatch.sources.tracking import ExperimentTracker
from mastwatch.streaming.landing import LandingIngest

_MAX_DISPLAY_ROWS = 60


def convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a folder of export files into JSON lines, and report on each file."""
    cleaning.convert_exports(read_files(spark, args.exports), args.output)
    return spark.read.parquet(f"{args.output}/report").groupBy("status").count()


def reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """As `convert`, but read the documents back and fail unless every file's rows are all there."""
    report = reconciliation.reconcile_folder(spark, args.exports, args.output)
    totals = (
        F.sum(name).alias(name)
        for name in ("n_parsed", "n_geo_filled", "n_dates_lost", "n_written")
    )
    return report.groupBy("status").agg(count("*").alias("n_files"), *totals)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a folder of export files and add their readings to the store."""
    store = ReadingStore(spark, args.store, args.table)
    step = Step(args.name) if args.name else None
    if args.merge:
        loading.upsert_files(read_files(spark, args.exports), store)
    elif args.big_files:
        store.load(clean(read_csv(spark, args.exports)), step)
    else:
        loading.load_files(read_files(spark, args.exports), store, step)


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, store and archive the export files that have landed since the last run."""
    job = LandingIngest(spark, args.work, args.store, args.table)
    job.start(stream_files(spark, args.landing), args.every).awaitTermination()
    return job.result().groupBy("folder").sum("n_stored", "n_rejected")


def sweep(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """As `ingest`, but from a listing by the executors, which also finds empty files and those in subfolders."""
    receipts = LandingSweep(
        spark, args.landing, args.work, args.store, args.table
    ).run()
    totals = (F.sum(name).alias(name) for name in ("n_stored", "n_rejected"))
    return receipts.groupBy("folder").agg(count("*").alias("n_files"), *totals)


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add JSON lines to the store, setting aside those with bad JSON, a bad date or a bad location."""
    step = Step(args.name) if args.name else None
    loading.index_documents(
        read_ndjson(spark, args.documents),
        ReadingStore(spark, args.store, args.table),
        step,
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of days in the store from the archive that `ingest` keeps."""
    loading.backfill(
        Table(spark, args.archive).read(),
        ReadingStore(spark, args.store),
        args.first,
        args.last,
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the store's small files, and show the rows and files of each day."""
    readings = ReadingStore(spark, args.store).readings
    compaction.compact(readings)
    return compaction.count_files_per_partition(readings).orderBy("day")


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enter the store in this session's catalog under its names, and run a Spark SQL statement."""
    _read_stored_readings(spark, args)
    return ReadingStore(spark, args.store).spark.sql(args.statement)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the load map, the top-five bar chart and the top-fifty table from the store."""
    panels = Dashboard(spark, args.output)
    period = TimeRange(args.start, args.end or datetime.now(timezone.utc))
    panels.refresh(
        _read_stored_readings(spark, args, period.days()), period, filters=args.where
    )
    return panels.bar.read().orderBy("rank")


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and rank four forecasters per governorate, and log the runs."""
    results = experiments.forecast_experiment(
        _read_stored_readings(spark, args), args.output, args.metric, name=args.name
    )
    return (
        results.filter("rank = 1")
        .select("governorate", "model", "rmse")
        .distinct()
        .orderBy("governorate")
    )


def detect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train two anomaly detectors per governorate, score every reading, and log the runs."""
    return (
        experiments.anomaly_experiment(
            _read_stored_readings(spark, args), args.output, args.name
        )
        .groupBy("verdict")
        .count()
    )


def compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank the forecasters of each governorate over all logged experiments on user load."""
    tracker = ExperimentTracker(spark, f"{args.experiments}/tracking")
    actuals = actual_user_load(_read_stored_readings(spark, args))
    return compare_forecasters(
        tracker.run_log(), tracker.forecasts.read(), actuals
    ).orderBy("governorate", "rank")


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain the models in service where the data has drifted since a given day, and keep the better ones."""
    readings = _read_stored_readings(spark, args)
    registry = ModelRegistry(spark, args.registry)
    registry.train_missing(
        readings.filter(col("day") < args.since), compare(spark, args)
    )
    return registry.retrain_drifted(readings, args.since).orderBy(
        "governorate", "model"
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the coming week's user load from saved forecasters, which the first issue trains."""
    readings = _read_stored_readings(spark, args)
    publisher = ForecastPublisher(spark, args.output)
    if not publisher.models.exists():
        publisher.train(readings, args.day)
    publisher.publish(readings, args.day)
    return publisher.forecasts.read([args.day]).orderBy("governorate", "day", "model")


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a data folder."""
    result = named_queries()[args.query](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def _read_stored_readings(
    spark: SparkSession, args: argparse.Namespace, days: Sequence[date] | None = None
) -> DataFrame:
    """The store's readings as they are now. Unlike opening a `ReadingStore`, this fails on a mistyped path."""
    return Table(spark, f"{args.store}/readings").snapshot(days)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mastwatch")
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit's, or this machine"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Callable, *paths: str, named: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path)
        if run in (load, ingest, sweep, index):
            options.add_argument(
                "--table", help="the name under which the catalog lists a new store"
            )
        if named:
            options.add_argument(
                "--name", help="running again under the same name adds nothing"
            )
        return options

    command(convert, "exports", "output")
    command(reconcile, "exports", "output")
    how = command(load, "exports", "store", named=True).add_mutually_exclusive_group()
    how.add_argument(
        "--merge",
        action="store_true",
        help="keep only the latest reading per radio cell and day",
    )
    how.add_argument(
        "--big-files",
        action="store_true",
        help="split each file between tasks; needed beyond 2 GB",
    )
    options = command(ingest, "landing", "work", "store")
    options.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    command(sweep, "landing", "work", "store")
    command(index, "documents", "store", named=True)
    options = command(backfill, "archive", "store")
    options.add_argument("first", type=date.fromisoformat)
    options.add_argument("last", type=date.fromisoformat)
    command(compact, "store")
    command(sql, "store", "statement")
    options = command(dashboard, "store", "output")
    options.add_argument("--start", type=_instant, default=DEFAULT_START_TIME)
    options.add_argument("--end", type=_instant, help="by default, now")
    options.add_argument(
        "--where",
        action="append",
        default=[],
        help="a Spark SQL condition; may be repeated",
    )
    command(forecast, "store", "output", named=True).add_argument(
        "--metric", default="avg_users"
    )
    command(detect, "store", "output", named=True)
    command(compare, "store", "experiments")
    command(retrain, "store", "experiments", "registry").add_argument(
        "since", type=date.fromisoformat
    )
    command(publish, "store", "output").add_argument("day", type=date.fromisoformat)
    options = command(query)
    options.add_argument("query", choices=sorted(named_queries()), metavar="query")
    options.add_argument("data_dir")
    options.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in sorted(named_queries().items()):
            print(f"{name:26} {inspect.getdoc(function)}")
        return
    result = args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
