"""Jobs that train and save forecasters or anomaly detectors for each governorate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mastwatch.operators.autoregression import DAYS_PER_WEEK
from mastwatch.operators.detection import (
    MIN_READINGS,
    Detector,
    compute_feature_moments,
    fit_detectors,
    with_thresholds,
)
from mastwatch.operators.forecasting import (
    MIN_TRAINING_DAYS,
    Forecaster,
    fit_forecasters,
    split_holdout,
    select_model_states,
    expand_by_model,
)
from mastwatch.session import checkpoint
from mastwatch.sources.table import Table

MIN_SERIES_DAYS = MIN_TRAINING_DAYS + DAYS_PER_WEEK


def train_forecasters(
    series: DataFrame, key: str, models: Sequence[Forecaster], path: str
) -> DataFrame:
    """Fit `models` to each series, holding out the last week, then save them to `path` and return the fits.

    Series shorter than `MIN_SERIES_DAYS` are skipped.
    """
    fitted = fit_forecasters(
        expand_by_model(
            split_holdout(series.filter(col("n_days") >= MIN_SERIES_DAYS)), models
        ),
        key,
    )
    Table(series.sparkSession, path).replace(select_model_states(fitted, key))
    return fitted


def train_detectors(
    features_df: DataFrame,
    detectors: Sequence[Detector],
    path: str,
    thresholds: bool = False,
) -> DataFrame:
    """Fit `detectors` per governorate to the output of `assemble_features`, save them to `path`, and return them.

    Governorates with fewer than `MIN_READINGS` readings are skipped. If `thresholds` is true, each model is saved
    with the score threshold above which new readings are flagged as anomalies.
    """
    moments = checkpoint(
        compute_feature_moments(features_df).filter(col("n_readings") >= MIN_READINGS)
    )
    models = fit_detectors(features_df, moments, detectors)
    model_table = Table(features_df.sparkSession, path)
    model_table.replace(with_thresholds(models, features_df) if thresholds else models)
    return model_table.read()
