"""Queries that detect anomalous readings and distribution drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from mastwatch.jobs import experiments
from mastwatch.jobs.training import train_detectors
from mastwatch.kernels.autoencoder import Autoencoder
from mastwatch.kernels.forest import IsolationForest
from mastwatch.operators import baselines
from mastwatch.operators.alerts import anomaly_alerts
from mastwatch.operators.cleaning import filter_dated_readings, with_day
from mastwatch.operators.detection import (
    Detector,
    explain_reconstructions,
    assemble_features,
    flag_anomalies,
    score_against_thresholds,
    score_readings,
)
from mastwatch.operators.sketches import sample_per_key
from mastwatch.plans.settings import TRAINING_END
from mastwatch.session import new_output_path
from mastwatch.sources.catalog import read_readings

_SAMPLE_SIZE = 256


def anomaly_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both detectors per governorate, compare their predictions on every reading, and log every run."""
    return experiments.anomaly_experiment(
        read_readings(spark, data_dir), new_output_path(spark, "experiments")
    )


def anomaly_iforest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading with its governorate's isolation forest, and flag the top 1%."""
    _, flagged = _fit_and_flag_anomalies(
        read_readings(spark, data_dir), IsolationForest()
    )
    return flagged.selectExpr(
        "row_id", "governorate", "iforest AS score", "iforest_flag AS is_anomaly"
    )


def anomaly_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading by the reconstruction error of its governorate's autoencoder, and flag the top 1%."""
    _, flagged = _fit_and_flag_anomalies(read_readings(spark, data_dir), Autoencoder())
    return flagged.selectExpr(
        "row_id",
        "governorate",
        "reconstruction",
        "autoencoder AS score",
        "autoencoder_flag AS is_anomaly",
    )


def anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing KPI, with its actual and expected values, for each reading the autoencoder flags."""
    readings = read_readings(spark, data_dir)
    models, flagged = _fit_and_flag_anomalies(readings, Autoencoder())
    causes = explain_reconstructions(
        flagged.filter("autoencoder_flag"), with_day(readings), models
    )
    return causes.selectExpr(
        "row_id",
        "governorate",
        "cell_name",
        "day",
        "autoencoder AS score",
        "feature",
        "value",
        "expected",
        "error_share",
    )


def anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers by z-score within each governorate, and report the KPI responsible."""
    return baselines.zscore_anomalies(read_readings(spark, data_dir))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a cell's user count dropped or spiked relative to the same weekday in earlier weeks."""
    return baselines.seasonal_anomalies(
        read_readings(spark, data_dir)
    ).withColumnRenamed("y", "users")


def kpi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each detector feature since the training period, per governorate."""
    return baselines.feature_drift(read_readings(spark, data_dir), TRAINING_END.date())


def governorate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of up to 256 readings per governorate, so that large regions don't dominate a plot."""
    sample = sample_per_key(read_readings(spark, data_dir), "governorate", _SAMPLE_SIZE)
    position = row_number().over(Window.partitionBy("governorate").orderBy("row_id"))
    return sample.select(
        "governorate",
        position.alias("position"),
        "row_id",
        "cell_name",
        "prb_load_dl",
        "weight",
    )


def model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and close alerts per cell, using predictions from autoencoders fitted on the training period."""
    readings = filter_dated_readings(read_readings(spark, data_dir))
    in_training_period = col("day") < TRAINING_END.date()
    model_dir = new_output_path(spark, "alert-models")
    models = train_detectors(
        assemble_features(readings.filter(in_training_period)),
        [Autoencoder()],
        model_dir,
        thresholds=True,
    )
    recent_readings = readings.filter(~in_training_period)
    predictions = score_against_thresholds(assemble_features(recent_readings), models)
    return anomaly_alerts(
        predictions.join(recent_readings.select("row_id", "cell_name", "day"), "row_id")
    )


def _fit_and_flag_anomalies(
    readings: DataFrame, detector: Detector
) -> tuple[DataFrame, DataFrame]:
    """Train `detector`, and return the saved models and the scored readings with their anomaly flags."""
    features = assemble_features(readings)
    models = train_detectors(
        features,
        [detector],
        new_output_path(readings.sparkSession, f"{detector.name}-models"),
    )
    scores = score_readings(
        features, models, reconstruct=isinstance(detector, Autoencoder)
    )
    return models, flag_anomalies(scores, [detector.name])
