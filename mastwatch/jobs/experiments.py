"""Experiments: train several models per governorate, compare them, and log every run.

An experiment writes the `tracking` tables, the fitted models (`forecasters` or `detectors`) and the governorates
with insufficient data (`skipped`) under its output directory. All tables are appended to, so one directory can
hold any number of experiments. Rerunning an experiment under the same name is idempotent.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    explode,
    expr,
    format_string,
    from_json,
    lit,
    map_entries,
    sqrt,
    when,
    xxhash64,
)

from mastwatch.jobs.training import MIN_SERIES_DAYS
from mastwatch.operators.detection import (
    DEFAULT_DETECTORS,
    MIN_READINGS,
    compute_feature_moments,
    assemble_features,
    fit_detectors,
    flag_anomalies,
    score_readings,
    unpivot_scores,
)
from mastwatch.operators.forecasting import (
    DEFAULT_FORECASTERS,
    Forecaster,
    fit_forecasters,
    forecast,
    split_holdout,
    select_model_states,
    expand_by_model,
)
from mastwatch.operators.series import series_arrays
from mastwatch.session import checkpoint, run_concurrently
from mastwatch.sources.table import Step, Table
from mastwatch.sources.tracking import ExperimentTracker

_GROUP_KEY = "governorate"


def forecast_experiment(
    readings_df: DataFrame,
    output: str,
    metric: str = "avg_users",
    models: Sequence[Forecaster] = DEFAULT_FORECASTERS,
    name: str | None = None,
) -> DataFrame:
    """Train and evaluate every model per governorate, using the last week as the holdout set.

    Returns one row per governorate, model and day, with `y`, `yhat`, the model's `rmse` and its `rank` by RMSE.
    """
    experiment = _ExperimentTracker(readings_df, output, name)
    series_df = checkpoint(series_arrays(readings_df, _GROUP_KEY, metric))
    has_min_days = col("n_days") >= MIN_SERIES_DAYS
    fitted_df = fit_forecasters(
        expand_by_model(split_holdout(series_df.filter(has_min_days)), models),
        _GROUP_KEY,
    )
    rmse = sqrt(
        avg(F.pow(col("y") - col("yhat"), 2)).over(
            Window.partitionBy(_GROUP_KEY, "model")
        )
    )
    rank = dense_rank().over(Window.partitionBy(_GROUP_KEY).orderBy("rmse", "model"))
    results_df = checkpoint(
        forecast(fitted_df, _GROUP_KEY)
        .repartition(_GROUP_KEY)
        .withColumn("rmse", rmse)
        .withColumn("rank", rank)
    )
    experiment.finish(
        "forecasters",
        select_model_states(fitted_df, _GROUP_KEY),
        figures=results_df.filter("horizon = 1").select(_GROUP_KEY, "model", "rmse"),
        skipped=series_df.filter(~has_min_days).select(
            _GROUP_KEY, _insufficient_data_reason("n_days", "days", MIN_SERIES_DAYS)
        ),
        forecasts=results_df.select(
            experiment.run_id, col("day").alias("target_day"), "yhat"
        ),
    )
    return results_df.select(_GROUP_KEY, "model", "day", "y", "yhat", "rmse", "rank")


def anomaly_experiment(
    readings_df: DataFrame, output: str, name: str | None = None
) -> DataFrame:
    """Score every reading with its governorate's isolation forest and autoencoder.

    Returns one row per reading with both scores and a `verdict` indicating which models score it in the top one
    percent: 'both', 'forest', 'autoencoder' or 'neither'.
    """
    experiment = _ExperimentTracker(readings_df, output, name)
    features_df = assemble_features(readings_df)
    moments_df = checkpoint(compute_feature_moments(features_df))
    has_min_readings = col("n_readings") >= MIN_READINGS
    models = fit_detectors(
        features_df, moments_df.filter(has_min_readings), DEFAULT_DETECTORS
    )
    flags_df = flag_anomalies(
        score_readings(features_df, models), ["iforest", "autoencoder"]
    )
    counts_df = flags_df.groupBy(_GROUP_KEY).agg(
        count("*").alias("n_scored"),
        expr(
            "map('iforest', count_if(iforest_flag), 'autoencoder', count_if(autoencoder_flag))"
        ).alias("by_model"),
    )
    experiment.finish(
        "detectors",
        models,
        figures=counts_df.select(
            _GROUP_KEY, "n_scored", explode("by_model").alias("model", "n_flagged")
        ),
        skipped=moments_df.filter(~has_min_readings).select(
            _GROUP_KEY,
            _insufficient_data_reason("n_readings", "readings", MIN_READINGS),
        ),
        scores=unpivot_scores(flags_df).select(experiment.run_id, "row_id", "score"),
    )
    iforest_flag = col("iforest_flag")
    autoencoder_flag = col("autoencoder_flag")
    verdict = (
        when(iforest_flag & autoencoder_flag, "both")
        .when(iforest_flag, "forest")
        .when(autoencoder_flag, "autoencoder")
        .otherwise("neither")
    )
    return flags_df.select(
        "row_id",
        _GROUP_KEY,
        col("iforest").alias("forest_score"),
        col("autoencoder").alias("autoencoder_score"),
        verdict.alias("verdict"),
    )


class _ExperimentTracker:
    """Tracks a single experiment, with one run per governorate and model."""

    def __init__(self, readings_df: DataFrame, output: str, name: str | None):
        self._spark = readings_df.sparkSession
        self._output = output
        self._name = name or uuid.uuid4().hex
        self._started_at = datetime.now(timezone.utc)
        self.run_id = xxhash64(lit(self._name), _GROUP_KEY, "model").alias("run_id")

    def finish(
        self,
        model_type: str,
        models: DataFrame,
        figures: DataFrame,
        skipped: DataFrame,
        **artifacts: DataFrame,
    ) -> None:
        """Save `models` and log their runs, recording each non-key column of `figures` as a metric."""
        now = lit(datetime.now(timezone.utc))
        load_id = Step(f"{model_type}-{self._name}")
        params = map_entries(from_json("settings", "map<string, string>"))
        runs_df = models.select(
            self.run_id,
            "model",
            _GROUP_KEY,
            lit("FINISHED").alias("status"),
            lit(self._started_at).alias("started_at"),
            now.alias("ended_at"),
            params.cast("array<struct<name: string, value: string>>").alias("params"),
        )
        metrics_df = figures.unpivot(
            [_GROUP_KEY, "model"], None, "metric", "metric_value"
        ).select(
            self.run_id,
            "metric",
            lit(0).alias("step"),
            col("metric_value").cast("double"),
            now.alias("logged_at"),
        )
        tracker = ExperimentTracker(self._spark, f"{self._output}/tracking")
        run_concurrently(
            self._spark,
            lambda: tracker.record(runs_df, metrics_df, may_repeat=False, **artifacts),
            lambda: Table(self._spark, f"{self._output}/{model_type}").append(
                models.select(self.run_id, "*"), load_id
            ),
            lambda: Table(self._spark, f"{self._output}/skipped").append(
                skipped.withColumn("experiment", lit(self._name)), load_id
            ),
        )


def _insufficient_data_reason(count_col: str, unit: str, min_count: int) -> Column:
    return format_string(f"only %d of the {min_count} {unit} needed", count_col).alias(
        "reason"
    )
