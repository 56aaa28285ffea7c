"""Drift-triggered retraining of production models.

A governorate's models are retrained when any of its features has drifted. The new model (challenger) and the saved
model (champion) are evaluated on a holdout of the last week, and the challenger is promoted only if its loss is lower.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from mastwatch.functions.values import round_for_comparison, not_null, root_mean_square
from mastwatch.jobs.training import MIN_SERIES_DAYS
from mastwatch.operators.autoregression import DAYS_PER_WEEK
from mastwatch.operators.baselines import feature_drift
from mastwatch.operators.cleaning import aggregate_by_day, filter_dated_readings
from mastwatch.operators.detection import (
    MIN_READINGS,
    compute_feature_moments,
    assemble_features,
    compute_feature_scaling,
    fit_detectors,
    score_against_thresholds,
    with_thresholds,
)
from mastwatch.operators.evaluation import FORECASTER_NAMES
from mastwatch.operators.forecasting import (
    DEFAULT_FORECASTERS,
    MIN_TRAINING_DAYS,
    fit_forecasters,
    forecast,
    split_holdout,
    select_model_states,
    expand_by_model,
)
from mastwatch.operators.series import series_arrays
from mastwatch.operators.skew import top_n_per_key, lookup_join
from mastwatch.schema import DETECTOR_FEATURES
from mastwatch.session import checkpoint, run_concurrently
from mastwatch.sources.table import Table

# Minimum effect size for drift: with millions of readings, any difference is statistically significant.
MIN_DRIFT = 0.05
# A synthetic fault shifts one feature by this many standard deviations.
FAULT_MAGNITUDE = 6

_GROUP_KEY = "governorate"
_MODEL_KEY = [_GROUP_KEY, "model"]
_METRIC = "avg_users"
_FALLBACK_FORECASTER = "sarima"
# Coefficient of the Kolmogorov-Smirnov critical value at the 1% significance level.
_KS_CRITICAL_FACTOR = 1.63


class ModelRegistry:
    """Registry of the production models stored under `path`.

    Each governorate has one model in `forecasters` and two in `detectors`. `forecasts` stores the published forecasts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.forecasters = Table(spark, f"{path}/forecasters")
        self.detectors = Table(spark, f"{path}/detectors")
        self.forecasts = Table(spark, f"{path}/forecasts", partition_by="issued")

    def train_missing(self, readings: DataFrame, comparison: DataFrame) -> None:
        """Train initial models for governorates that have none.

        Each governorate uses its best-ranked forecaster type in `comparison`, the output of `compare_forecasters`.
        """
        run_concurrently(
            self.spark,
            lambda: self.train_missing_forecasters(readings, comparison),
            lambda: self.detectors.append(
                _fit_candidate_detectors(
                    _exclude_saved_governorates(
                        assemble_features(readings), self.detectors
                    )
                )
            ),
        )

    def publish_forecasts(self, readings: DataFrame, issued_on: date) -> DataFrame:
        """Forecast the week after each governorate's last reading before `issued_on` with its saved forecaster.

        No models are trained. Overwrites the `issued_on` partition of `forecasts` and returns its rows.
        """
        series = series_arrays(
            filter_dated_readings(readings).filter(col("day") < issued_on),
            _GROUP_KEY,
            _METRIC,
        )
        saved_models = self.forecasters.read()
        series_with_models = split_holdout(
            series.filter(col("n_days") >= MIN_TRAINING_DAYS), 0
        ).join(saved_models, _GROUP_KEY)
        predictions = (
            forecast(series_with_models, _GROUP_KEY)
            .drop("y")
            .join(saved_models.select(*_MODEL_KEY, "trained_until"), _MODEL_KEY)
        )
        self.forecasts.replace(
            predictions.withColumn("issued", lit(issued_on)), [issued_on]
        )
        return self.forecasts.read([issued_on])

    def retrain_drifted(
        self, readings: DataFrame, since: date, min_drift: float = MIN_DRIFT
    ) -> DataFrame:
        """Retrain governorates whose data from `since` onward has drifted, and promote the models that improve.

        Returns one row per saved model: the governorate's most drifted feature and its `drift`; the `measure`
        and both losses if a challenger was evaluated; and the `action`: 'stable', 'kept' or 'replaced'.
        Forecasters are evaluated by RMSE. Detectors have no ground-truth labels, so they are evaluated by
        `detection_error` on the holdout readings and on copies of them with synthetic faults.
        """
        drift = checkpoint(_drift_by_governorate(readings, since, min_drift))
        production_models = (
            self.forecasters.read()
            .select(*_MODEL_KEY)
            .union(self.detectors.read().select(*_MODEL_KEY))
        )
        measurements = filter_dated_readings(readings).select(
            "row_id", _GROUP_KEY, "day", *DETECTOR_FEATURES
        )
        drifted = lookup_join(
            measurements,
            drift.filter("has_drifted").select(_GROUP_KEY),
            [_GROUP_KEY],
            "left_semi",
        )
        forecaster_results, detector_results = run_concurrently(
            self.spark,
            lambda: self._challenge_forecasters(drifted),
            lambda: self._challenge_detectors(drifted),
        )
        action = (
            when(col("is_better"), "replaced")
            .when(col("has_drifted"), "kept")
            .otherwise("stable")
        )
        return (
            production_models.join(drift, _GROUP_KEY, "left")
            .join(forecaster_results.unionByName(detector_results), _MODEL_KEY, "left")
            .select(
                *_MODEL_KEY,
                "drift_feature",
                "drift",
                "measure",
                "old_loss",
                "new_loss",
                action.alias("action"),
            )
        )

    def train_missing_forecasters(
        self, readings: DataFrame, comparison: DataFrame
    ) -> None:
        """Train initial forecasters for governorates that have none. See `train_missing`."""
        series = _exclude_saved_governorates(
            series_arrays(readings, _GROUP_KEY, _METRIC), self.forecasters
        )
        best_models = (
            comparison.filter(col("model").isin(*FORECASTER_NAMES))
            .groupBy(_GROUP_KEY)
            .agg(min_by("model", struct("rank", "model")).alias("best"))
        )
        candidates = expand_by_model(
            split_holdout(series.filter(col("n_days") >= MIN_TRAINING_DAYS), 0),
            DEFAULT_FORECASTERS,
        )
        tasks = candidates.join(best_models, _GROUP_KEY, "left").filter(
            col("model") == coalesce("best", lit(_FALLBACK_FORECASTER))
        )
        self.forecasters.append(
            select_model_states(fit_forecasters(tasks, _GROUP_KEY), _GROUP_KEY)
        )

    def _challenge_forecasters(self, readings: DataFrame) -> DataFrame:
        def compute_losses(fitted: DataFrame) -> DataFrame:
            error = col("y") - col("yhat")
            return (
                forecast(fitted, _GROUP_KEY)
                .groupBy(*_MODEL_KEY)
                .agg(root_mean_square(error).alias("loss"))
            )

        series = series_arrays(readings, _GROUP_KEY, _METRIC).filter(
            col("n_days") >= MIN_SERIES_DAYS
        )
        champions = checkpoint(
            split_holdout(series).join(self.forecasters.read(), _GROUP_KEY)
        )
        challengers = fit_forecasters(champions, _GROUP_KEY)
        return _promote_better_models(
            self.forecasters,
            select_model_states(challengers, _GROUP_KEY),
            compute_losses(champions),
            compute_losses(challengers),
            "rmse",
        )

    def _challenge_detectors(self, readings: DataFrame) -> DataFrame:
        # Hold out each governorate's last seven days with data, so a gap or an outlier date can't empty the holdout.
        daily_counts = aggregate_by_day(readings, [_GROUP_KEY], count("*").alias("n"))
        holdout_starts = (
            top_n_per_key(daily_counts, [_GROUP_KEY], [desc("day")], DAYS_PER_WEEK)
            .groupBy(_GROUP_KEY)
            .agg(F.min("day").alias("start"))
        )
        readings = lookup_join(readings, checkpoint(holdout_starts), [_GROUP_KEY])
        is_holdout = col("day") >= col("start")
        holdout = assemble_features(readings.filter(is_holdout))
        faulty = inject_synthetic_faults(holdout)

        def compute_losses(models: DataFrame) -> DataFrame:
            return detection_error(
                score_against_thresholds(holdout, models),
                score_against_thresholds(faulty, models),
            )

        challengers = checkpoint(
            _fit_candidate_detectors(assemble_features(readings.filter(~is_holdout)))
        )
        return _promote_better_models(
            self.detectors,
            challengers,
            compute_losses(self.detectors.read()),
            compute_losses(challengers),
            "detection_error",
        )


def inject_synthetic_faults(features_df: DataFrame) -> DataFrame:
    """Shift one feature in each `assemble_features` row up or down by `FAULT_MAGNITUDE` standard deviations.

    A hash of `row_id` selects the feature and the direction.
    """
    bucket_expr = "pmod(xxhash64(row_id), 2 * size(features))"
    shifted_expr = f"value + IF(i = {bucket_expr} DIV 2, {FAULT_MAGNITUDE} * std[i] * ({bucket_expr} % 2 * 2 - 1), 0)"
    with_std = lookup_join(
        features_df,
        compute_feature_scaling(features_df).select(_GROUP_KEY, "std"),
        [_GROUP_KEY],
    )
    return with_std.selectExpr(
        "row_id",
        _GROUP_KEY,
        f"transform(features, (value, i) -> {shifted_expr}) AS features",
    )


def detection_error(real_scores: DataFrame, faulty_scores: DataFrame) -> DataFrame:
    """Compute each model's `loss` from `is_anomaly`: the mean of its false positive and false negative rates.

    The loss is 0 for a perfect detector and 0.5 for a random one, however well its alert rate is calibrated.
    """
    outcomes = real_scores.selectExpr(*_MODEL_KEY, "is_anomaly AS wrong").union(
        faulty_scores.selectExpr(*_MODEL_KEY, "NOT is_anomaly")
    )
    return (
        outcomes.filter(not_null("model"))
        .groupBy(*_MODEL_KEY)
        .agg(avg(col("wrong").cast("int")).alias("loss"))
    )


def _drift_by_governorate(
    readings: DataFrame, since: date, min_drift: float
) -> DataFrame:
    critical_value = _KS_CRITICAL_FACTOR * sqrt(
        try_divide(lit(1), "n_training") + try_divide(lit(1), "n_recent")
    )
    return (
        feature_drift(readings, since)
        .filter(not_null("ks"))
        .groupBy(_GROUP_KEY)
        .agg(
            max_by("feature", struct("ks", "feature")).alias("drift_feature"),
            F.max("ks").alias("drift"),
            bool_or(col("ks") > greatest(critical_value, lit(min_drift))).alias(
                "has_drifted"
            ),
        )
    )


def _fit_candidate_detectors(features_df: DataFrame) -> DataFrame:
    moments = checkpoint(
        compute_feature_moments(features_df).filter(col("n_readings") >= MIN_READINGS)
    )
    return with_thresholds(fit_detectors(features_df, moments), features_df)


def _exclude_saved_governorates(df: DataFrame, model_table: Table) -> DataFrame:
    """Return the rows of governorates that have no model in `model_table`."""
    if not model_table.exists():
        return df
    return lookup_join(
        df, model_table.read().select(_GROUP_KEY).distinct(), [_GROUP_KEY], "left_anti"
    )


def _promote_better_models(
    model_table: Table,
    new_models: DataFrame,
    old_losses: DataFrame,
    new_losses: DataFrame,
    measure: str,
) -> DataFrame:
    """Upsert the new models that have a lower loss than the saved ones, and return the comparison."""
    comparison = checkpoint(
        old_losses.withColumnRenamed("loss", "old_loss")
        .join(new_losses.withColumnRenamed("loss", "new_loss"), _MODEL_KEY)
        .withColumns(
            {
                "measure": lit(measure),
                "is_better": round_for_comparison("new_loss")
                < round_for_comparison("old_loss"),
            }
        )
    )
    model_table.upsert(
        new_models.join(comparison.filter("is_better"), _MODEL_KEY, "left_semi"),
        _MODEL_KEY,
    )
    return comparison
