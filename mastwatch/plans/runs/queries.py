"""Queries on logged experiment runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mastwatch.jobs.publishing import ForecastPublisher
from mastwatch.jobs.retraining import ModelRegistry
from mastwatch.operators import evaluation
from mastwatch.operators.cleaning import filter_dated_readings
from mastwatch.plans.settings import FORECAST_ISSUE_DATES, NOW, TRAINING_END
from mastwatch.session import new_output_path
from mastwatch.sources.catalog import read_readings, read_table
from mastwatch.sources.tracking import ExperimentTracker


def experiment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all runs in new tracking tables, and read back each run's status, parameters, metrics and artifacts."""
    tracker = ExperimentTracker(spark, new_output_path(spark, "tracking"))
    tracker.record(
        *_read_tables(
            spark, data_dir, "model_runs", "run_metrics", "run_forecasts", "run_scores"
        )
    )
    return tracker.summary()


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of each run's predictions against the actual user load."""
    return evaluation.forecast_rmse(*_read_forecast_log(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each governorate's forecasting models by RMSE."""
    return evaluation.compare_forecasters(*_read_forecast_log(spark, data_dir))


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual user load alongside each model's latest forecast, for the comparison chart."""
    return evaluation.forecast_overlay(*_read_forecast_log(spark, data_dir))


def param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecasting model's hyperparameter values by RMSE."""
    return evaluation.param_effects(*_read_forecast_log(spark, data_dir))


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each neural network run's best epoch and how much it overfitted afterwards."""
    return evaluation.training_curves(
        *_read_tables(spark, data_dir, "model_runs", "run_metrics")
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each governorate's readings by whether both detectors, only one or neither flagged them."""
    return evaluation.detector_agreement(
        *_read_tables(spark, data_dir, "model_runs", "run_scores")
    )


def anomalous_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List anomalous cells for the operations team, based on the logged anomaly scores."""
    return evaluation.anomalous_cells(
        *_read_tables(spark, data_dir, "model_runs", "run_scores", "cell_kpis")
    )


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and AUC of each governorate's logged detectors, using service faults as labels."""
    fault_labels = evaluation.label_service_faults(read_readings(spark, data_dir))
    return evaluation.evaluate_detectors(
        *_read_tables(spark, data_dir, "model_runs", "run_scores"), fault_labels
    )


def model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy models fitted on the training period, then retrain where the data has drifted and keep the better model."""
    registry = ModelRegistry(spark, new_output_path(spark, "registry"))
    registry.train_missing(*_load_training_period(spark, data_dir))
    return registry.retrain_drifted(read_readings(spark, data_dir), TRAINING_END.date())


def published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each governorate's best forecaster of the training period, then publish next week's load forecast."""
    registry = ModelRegistry(spark, new_output_path(spark, "registry"))
    registry.train_missing_forecasters(*_load_training_period(spark, data_dir))
    return registry.publish_forecasts(read_readings(spark, data_dir), NOW.date())


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save four forecasters per governorate, publish three weekly forecasts, and republish the last one."""
    publisher = ForecastPublisher(spark, new_output_path(spark, "forecasts"))
    readings = read_readings(spark, data_dir)
    publisher.train(readings, TRAINING_END.date())
    for issued_on in (*FORECAST_ISSUE_DATES, FORECAST_ISSUE_DATES[-1]):
        publisher.publish(readings, issued_on)
    model_to_column = {
        "arima": "arima",
        "seasonal_ar": "sarima",
        "additive": "additive",
        "lstm": "lstm",
    }
    return (
        publisher.forecasts.read()
        .groupBy("governorate", "issued_on", "day")
        .agg(
            *(
                F.max(when(col("model") == model, col("yhat"))).alias(name)
                for model, name in model_to_column.items()
            )
        )
    )


def _load_training_period(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training period's readings and a comparison of the logged forecasters over that period."""
    is_training = col("day") < TRAINING_END.date()
    runs, forecasts, actuals = _read_forecast_log(spark, data_dir)
    comparison = evaluation.compare_forecasters(
        runs, forecasts.filter(col("target_day") < TRAINING_END.date()), actuals
    )
    return (
        filter_dated_readings(read_readings(spark, data_dir)).filter(is_training),
        comparison,
    )


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def _read_forecast_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    actuals = evaluation.actual_user_load(read_readings(spark, data_dir))
    return [*_read_tables(spark, data_dir, "model_runs", "run_forecasts"), actuals]
