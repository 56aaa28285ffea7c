"""Queries that read a table as a stream, process all available data and return the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.jobs.dashboard import TABLE_SIZE
from mastwatch.jobs.training import train_detectors
from mastwatch.kernels.forest import IsolationForest
from mastwatch.operators.detection import assemble_features
from mastwatch.plans.settings import DASHBOARD_RANGE, TRAINING_END
from mastwatch.session import new_output_path
from mastwatch.sources.catalog import read_readings, stream_table
from mastwatch.streaming.alerts import AnomalyAlerts, filter_valid_readings
from mastwatch.streaming.history import DistinctReadings, LoadAlerts, TopCells
from mastwatch.streaming.landing import LandingIngest
from mastwatch.streaming.scoring import AnomalyScores
from mastwatch.streaming.state import DailyKpis, LatestReadings


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, store and archive each export file as it arrives, and return its ingestion record."""
    job = LandingIngest(spark, new_output_path(spark, "landing"))
    return job.catch_up(stream_table(spark, data_dir, "kpi_files")).drop("file_name")


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily KPIs per governorate; late-arriving readings update the day they belong to."""
    return DailyKpis(spark, new_output_path(spark, "daily-kpis")).catch_up(
        _stream_readings(spark, data_dir)
    )


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading of each radio cell for the live map."""
    return LatestReadings(spark, new_output_path(spark, "latest-readings")).catch_up(
        _stream_readings(spark, data_dir)
    )


def stream_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top fifty cells by load in the dashboard's time range, refreshed after every micro-batch."""
    job = TopCells(
        spark, new_output_path(spark, "top-cells"), DASHBOARD_RANGE, TABLE_SIZE
    )
    return job.catch_up(_stream_readings(spark, data_dir))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that resent readings are stored only once."""
    deduped_df = DistinctReadings(
        spark, new_output_path(spark, "distinct-readings")
    ).catch_up(_stream_readings(spark, data_dir))
    return deduped_df.select(
        "date_text",
        "enodeb_name",
        "local_cell_id",
        "cell_name",
        "governorate",
        "avg_users",
        "prb_load_dl",
    )


def stream_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each cell and one-week sliding window with sustained high load."""
    return LoadAlerts(spark, new_output_path(spark, "load-alerts")).catch_up(
        _stream_readings(spark, data_dir)
    )


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save isolation forests on the training period, then score later readings as they arrive."""
    output_dir = new_output_path(spark, "anomaly-scores")
    is_training = col("received_at") < TRAINING_END
    training_df = assemble_features(read_readings(spark, data_dir).filter(is_training))
    train_detectors(
        training_df, [IsolationForest()], f"{output_dir}/models", thresholds=True
    )
    scores = AnomalyScores(spark, output_dir, f"{output_dir}/models").catch_up(
        _stream_readings(spark, data_dir).filter(~is_training)
    )
    return scores.select("row_id", "governorate", "score", "threshold", "is_anomaly")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save isolation forests, score later readings as they arrive, and open and close alerts per cell."""
    output_dir = new_output_path(spark, "anomaly-alerts")
    is_training = col("received_at") < TRAINING_END
    training_df = assemble_features(
        filter_valid_readings(read_readings(spark, data_dir).filter(is_training))
    )
    train_detectors(
        training_df, [IsolationForest()], f"{output_dir}/models", thresholds=True
    )
    return AnomalyAlerts(spark, output_dir, f"{output_dir}/models").catch_up(
        _stream_readings(spark, data_dir).filter(~is_training)
    )


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "cell_kpis")
