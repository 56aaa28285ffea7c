"""Evaluate and compare models using their logged `runs`, `metrics`, `forecasts` and `scores`.

Files are sometimes uploaded twice, so forecast and score rows are deduplicated before aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    asc,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    inline,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from mastwatch.functions.values import (
    round_for_comparison,
    finite_or_null,
    is_finite,
    not_null,
)
from mastwatch.operators.cleaning import with_day
from mastwatch.operators.series import daily_means
from mastwatch.operators.skew import (
    flag_top_fraction,
    lookup_join,
    checkpoint_if_expensive,
    with_running_totals,
    with_row_number,
    with_rank,
)

FORECASTER_NAMES = ("arima", "sarima", "additive", "lstm")
# A logged detector run flags one in every N readings it scored.
LOGGED_FLAG_ONE_IN = 20


def actual_user_load(readings: DataFrame) -> DataFrame:
    """Compute the forecast target `actual`: the mean number of users per governorate and `day`."""
    return daily_means(readings, "governorate", "avg_users").withColumnRenamed(
        "y", "actual"
    )


def finished(runs: DataFrame, *required_columns: str) -> DataFrame:
    """Return finished runs with no nulls in `required_columns`."""
    return runs.filter(col("status") == "FINISHED").filter(not_null(*required_columns))


def forecast_rmse(
    runs: DataFrame, forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """For each run with forecasts, compute `n_forecasts`, the count `n` comparable to an actual, and their `rmse`."""
    deduplicated_df = _distinct_forecasts(runs, forecasts)
    error = col("yhat") - col("actual")
    totals_df = (
        lookup_join(deduplicated_df, actuals, ["governorate", "day"], "left")
        .groupBy("run_id", "model", "governorate")
        .agg(
            count("*").alias("n_forecasts"),
            count(error).alias("n"),
            F.sum(F.pow(error, 2)).alias("squares"),
        )
    )
    return totals_df.withColumn("rmse", sqrt(try_divide("squares", "n"))).drop(
        "squares"
    )


def compare_forecasters(
    runs: DataFrame, forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Rank models within each governorate by `rmse` pooled over finished runs, and report each model's `best_run_id`."""
    run_rmse_df = forecast_rmse(
        finished(runs, "model", "governorate"), forecasts, actuals
    ).filter("n > 0")
    model_rmse_df = run_rmse_df.groupBy("governorate", "model").agg(
        count("*").alias("n_runs"),
        F.sum("n").alias("n_points"),
        expr("sqrt(sum(rmse * rmse * n) / sum(n))").alias("rmse"),
        min_by("run_id", struct(round_for_comparison("rmse"), "run_id")).alias(
            "best_run_id"
        ),
    )
    rank = F.rank().over(
        Window.partitionBy("governorate").orderBy(round_for_comparison("rmse"))
    )
    return model_rmse_df.select(
        "governorate",
        "model",
        "n_runs",
        "n_points",
        "rmse",
        rank.alias("rank"),
        "best_run_id",
    )


def forecast_overlay(
    runs: DataFrame,
    forecasts: DataFrame,
    actuals: DataFrame,
    models: Sequence[str] = FORECASTER_NAMES,
) -> DataFrame:
    """Return the `actual` and each model's latest forecast per governorate and `day`, with one column per model."""
    finished_runs = finished(runs, "governorate").filter(col("model").isin(*models))
    latest_forecasts = [
        max_by(
            "yhat", when(col("model") == model, struct("started_at", "run_id"))
        ).alias(model)
        for model in models
    ]
    pivoted_df = (
        _distinct_forecasts(finished_runs, forecasts)
        .filter(not_null("yhat"))
        .groupBy("governorate", "day")
        .agg(*latest_forecasts)
    )
    return pivoted_df.join(actuals, ["governorate", "day"], "left").select(
        "governorate", "day", "actual", *models
    )


def param_effects(
    runs: DataFrame, forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Compute the number of finished runs and their mean and best RMSE per model and logged parameter value."""
    finished_runs = finished(runs, "model")
    run_rmse_df = (
        forecast_rmse(finished_runs, forecasts, actuals)
        .filter("n > 0")
        .select("run_id", "rmse")
    )
    params_df = finished_runs.join(run_rmse_df, "run_id").select(
        "model", "rmse", inline(array_distinct("params"))
    )
    return (
        params_df.filter(not_null("name", "value"))
        .groupBy(
            "model", col("name").alias("param_name"), col("value").alias("param_value")
        )
        .agg(
            count("*").alias("n_runs"),
            avg("rmse").alias("mean_rmse"),
            F.min("rmse").alias("best_rmse"),
        )
    )


def training_curves(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """For each run with a validation loss, return its best step and the number of steps logged after it."""

    def get_latest_value(metric: str) -> Column:
        entry = when(col("metric") == metric, struct("logged_at", "metric_value"))
        return F.max(entry)["metric_value"].alias(metric)

    steps_df = (
        metrics.filter(
            col("metric").isin("loss", "val_loss") & is_finite("metric_value")
        )
        .groupBy("run_id", "step")
        .agg(get_latest_value("loss"), get_latest_value("val_loss"))
        .filter(not_null("val_loss"))
    )
    curves_df = (
        with_row_number(checkpoint_if_expensive(steps_df), ["run_id"], [asc("step")])
        .groupBy("run_id")
        .agg(
            count("*").alias("n_steps"),
            F.min(struct("val_loss", "step", "position", "loss")).alias("best"),
            max_by("val_loss", "step").alias("final_val_loss"),
        )
    )
    return runs.join(curves_df, "run_id").selectExpr(
        "run_id",
        "model",
        "status",
        "n_steps",
        "best.step AS best_step",
        "best.val_loss AS best_val_loss",
        "final_val_loss",
        "n_steps - best.position AS steps_after_best",
        "best.loss AS loss_at_best",
    )


def detector_agreement(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Count readings flagged by both, one or neither detector per governorate. Only readings scored by both are compared."""
    detector_runs = finished(runs, "governorate").filter(
        col("model").isin("iforest", "autoencoder")
    )
    flags_df = (
        _flag_logged_scores(detector_runs, scores)
        .groupBy("governorate", "row_id")
        .agg(
            expr("max(CASE WHEN model = 'iforest' THEN flagged END)").alias("forest"),
            expr("max(CASE WHEN model = 'autoencoder' THEN flagged END)").alias(
                "network"
            ),
        )
        .filter(not_null("forest", "network"))
    )
    return flags_df.groupBy("governorate").agg(
        count("*").alias("n_compared"),
        expr("count_if(forest AND network)").alias("n_both"),
        expr("count_if(forest AND NOT network)").alias("n_forest_only"),
        expr("count_if(network AND NOT forest)").alias("n_autoencoder_only"),
        expr("count_if(NOT (forest OR network))").alias("n_neither"),
        expr(
            "try_divide(count_if(forest AND network), count_if(forest OR network))"
        ).alias("jaccard"),
    )


def anomalous_cells(
    runs: DataFrame, scores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Rank cells by their number of flagged readings, excluding cells with none."""
    flagging_models_df = (
        _flag_logged_scores(finished(runs, "model"), scores)
        .groupBy("row_id")
        .agg(collect_set(when(col("flagged"), col("model"))).alias("models"))
    )
    cell_readings_df = (
        with_day(readings)
        .filter(not_null("cell_name"))
        .select("row_id", "cell_name", "day")
    )
    is_flagged = array_size("models") > 0
    partial_counts_df = (
        flagging_models_df.join(cell_readings_df, "row_id")
        .groupBy("cell_name", "models")
        .agg(
            count("*").alias("n_scored"),
            count_if(is_flagged).alias("n_flagged"),
            F.max(when(is_flagged, col("day"))).alias("last_day"),
        )
    )
    cell_counts_df = partial_counts_df.groupBy("cell_name").agg(
        F.sum("n_scored").alias("n_scored"),
        F.sum("n_flagged").alias("n_flagged"),
        array_size(array_distinct(flatten(collect_list("models")))).alias("n_models"),
        F.max("last_day").alias("last_day"),
    )
    ranked_df = with_rank(
        cell_counts_df.filter("n_flagged > 0"), [], "n_flagged", "rank"
    )
    return ranked_df.select(
        "cell_name", "n_scored", "n_flagged", "n_models", "last_day", "rank"
    )


def label_service_faults(
    readings: DataFrame, min_setup_rate: float = 90.0, max_interference: float = -105.0
) -> DataFrame:
    """Return `row_id` and a `faulty` label for readings whose call setup rate and interference are both finite."""
    is_faulty = (col("call_setup_sr") < min_setup_rate) | (
        col("ul_interference") > max_interference
    )
    valid_df = readings.filter(
        is_finite("call_setup_sr") & is_finite("ul_interference")
    )
    return valid_df.select("row_id", is_faulty.alias("faulty"))


def evaluate_detectors(
    runs: DataFrame, scores: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute precision, recall and AUC of finished runs against the `faulty` labels, per governorate and model.

    Flags are assigned before unlabelled readings are dropped. `auc` is the fraction of (faulty, non-faulty) pairs
    within a run that are ranked correctly, with ties counting as half. It is computed from running totals over the
    distinct scores, so the pairs are never materialized. Ratios with a zero denominator are null.
    """
    flags_df = _flag_logged_scores(finished(runs, "model", "governorate"), scores)
    score_counts_df = (
        lookup_join(flags_df, labels, ["row_id"])
        .groupBy("governorate", "model", "run_id", "score")
        .agg(
            expr("count_if(faulty)").alias("faulty"),
            expr("count_if(NOT faulty)").alias("sound"),
            expr("count_if(flagged)").alias("flagged"),
            expr("count_if(faulty AND flagged)").alias("caught"),
        )
    )
    cumulative_df = with_running_totals(
        checkpoint_if_expensive(score_counts_df), ["run_id"], [asc("score")], ["sound"]
    )
    concordant_pairs = "sum(faulty * (sound_so_far - sound / 2))"
    total_pairs = "sum(faulty * double(sound_total))"
    return cumulative_df.groupBy("governorate", "model").agg(
        expr("sum(faulty + sound)").alias("n_scored"),
        F.sum("faulty").alias("n_faulty"),
        F.sum("flagged").alias("n_flagged"),
        F.sum("caught").alias("n_caught"),
        expr("try_divide(sum(caught), sum(flagged))").alias("precision"),
        expr("try_divide(sum(caught), sum(faulty))").alias("recall"),
        expr(f"try_divide({concordant_pairs}, {total_pairs})").alias("auc"),
    )


def _distinct_forecasts(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Deduplicate forecasts to one per run and day, and join the run metadata. Non-finite `yhat` values become null."""
    deduplicated_df = forecasts.groupBy("run_id", col("target_day").alias("day")).agg(
        F.max(finite_or_null("yhat")).alias("yhat")
    )
    return deduplicated_df.join(
        runs.select("run_id", "model", "governorate", "started_at"), "run_id"
    )


def _flag_logged_scores(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Deduplicate finite scores and mark the highest as `flagged`. Ranking is per run because score scales differ."""
    deduplicated_df = (
        scores.filter(is_finite("score"))
        .groupBy("run_id", "row_id")
        .agg(F.max("score").alias("score"))
    )
    flags_df = flag_top_fraction(
        checkpoint_if_expensive(deduplicated_df),
        ["run_id"],
        {"flagged": "score"},
        "row_id",
        LOGGED_FLAG_ONE_IN,
    )
    return lookup_join(
        flags_df, runs.select("run_id", "model", "governorate"), ["run_id"]
    )
