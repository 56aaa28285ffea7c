"""Publish weekly forecasts from pretrained, saved models."""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mastwatch.jobs.training import MIN_SERIES_DAYS
from mastwatch.kernels.additive import Additive
from mastwatch.kernels.arima import Arima, SeasonalAr
from mastwatch.kernels.lstm import Lstm
from mastwatch.operators.forecasting import (
    Forecaster,
    fit_forecasters,
    forecast,
    split_holdout,
    select_model_states,
    expand_by_model,
)
from mastwatch.operators.series import series_arrays
from mastwatch.session import checkpoint, run_concurrently
from mastwatch.sources.table import Table

PUBLISHED_FORECASTERS = (Arima(order=(1, 1, 1)), SeasonalAr(), Additive(), Lstm())

_GROUP_KEY = "governorate"


class ForecastPublisher:
    """Train forecasters and publish their forecasts to tables under `path`.

    `models` stores the fitted models. `forecasts` and `without_model` (governorates with no saved model) are
    partitioned by issue date.

    Each step uses only readings received before midnight UTC at the start of its date, so republishing a past
    issue date gives the same result regardless of late-arriving data.
    """

    def __init__(self, spark: SparkSession, path: str, metric: str = "avg_users"):
        self.spark = spark
        self.models = Table(spark, f"{path}/models")
        self.forecasts = Table(spark, f"{path}/forecasts", partition_by="issued_on")
        self.without_model = Table(
            spark, f"{path}/without_model", partition_by="issued_on"
        )
        self._metric = metric

    def train(
        self,
        readings: DataFrame,
        as_of_date: date,
        models: Sequence[Forecaster] = PUBLISHED_FORECASTERS,
    ) -> None:
        """Fit `models` to every series of at least five weeks, and save them with their settings."""
        series = self._series(readings, as_of_date).filter(
            col("n_days") >= MIN_SERIES_DAYS
        )
        self.models.replace(
            select_model_states(
                fit_forecasters(expand_by_model(series, models), _GROUP_KEY), _GROUP_KEY
            )
        )

    def publish(self, readings: DataFrame, issued_on: date) -> None:
        """Write each saved model's forecast for the week after its series ends, without refitting.

        Only the `issued_on` partition is overwritten.
        """
        series = checkpoint(self._series(readings, issued_on))
        saved_models = self.models.read()
        predictions = forecast(series.join(saved_models, _GROUP_KEY), _GROUP_KEY).drop(
            "y"
        )
        unmatched = series.join(saved_models, _GROUP_KEY, "left_anti").select(
            _GROUP_KEY, "n_days"
        )
        run_concurrently(
            self.spark,
            lambda: self.forecasts.replace(
                predictions.withColumn("issued_on", lit(issued_on)), [issued_on]
            ),
            lambda: self.without_model.replace(
                unmatched.withColumn("issued_on", lit(issued_on)), [issued_on]
            ),
        )

    def _series(self, readings: DataFrame, as_of_date: date) -> DataFrame:
        received = readings.filter(
            col("received_at") < datetime.combine(as_of_date, time(), timezone.utc)
        )
        return split_holdout(series_arrays(received, _GROUP_KEY, self._metric), 0)
