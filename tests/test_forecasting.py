import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from mastwatch.jobs.experiments import forecast_experiment
from mastwatch.jobs.training import train_forecasters
from mastwatch.kernels.lstm import Lstm
from mastwatch.operators import autoregression, forecasting
from mastwatch.operators.series import daily_series, series_arrays
from mastwatch.plans.forecasts import queries
from mastwatch.sources.table import Table
from mastwatch.sources.tracking import ExperimentTracker
from tests.support import (
    NAN,
    assert_same_rows,
    data_dir,
    date_text,
    make_df,
    collect_sorted_rows,
)

KEY, USERS = "governorate", "avg_users"
WEEKLY_PATTERN = [10.1, 11.2, 12.3, 11.4, 13.5, 19.6, 4.7]


def users(spark, **series):
    """Build readings from daily values, repeating each a varying number of times to add rounding error to the means."""
    rows = [
        (name, date_text(day), value)
        for name in series
        for day, value in enumerate(series[name])
        for _ in range(1 + day % 11)
    ]
    return make_df(spark, rows, f"{KEY} string, date_text string, {USERS} double")


def test_gaps_are_forward_filled(spark):
    arrays = series_arrays(
        users(spark, A=[None, 1.0, NAN, None, 4.0, None]), KEY, USERS
    )
    assert collect_sorted_rows(arrays) == [
        ("A", date(2024, 4, 2), (1.0, 1.0, 1.0, 4.0), 4)
    ]


def test_deterministic_series_are_extrapolated_exactly(spark):
    df = users(
        spark,
        flat=[0.1] * 35,
        line=[0.1 * day for day in range(35)],
        weekly=WEEKLY_PATTERN * 5,
        short=[1.0] * 27,
    )
    series = daily_series(df, KEY, USERS)
    nonseasonal, seasonal = (
        autoregression.forecast_differenced(series, KEY, lag)
        .toPandas()
        .sort_values("day")
        .groupby(KEY)
        for lag in (1, 7)
    )
    for forecasts, name, expected in (
        (nonseasonal, "flat", [0.1] * 7),
        (nonseasonal, "line", np.arange(35, 42) / 10),
        (seasonal, "weekly", WEEKLY_PATTERN),
    ):
        assert list(forecasts.get_group(name).yhat) == pytest.approx(expected)
        assert set(forecasts.get_group(name).phi) == {0}
    assert (
        list(nonseasonal.get_group("short").status) == ["too_short"] * 7
        and nonseasonal.get_group("short").yhat.isna().all()
    )


def test_holdout_data_does_not_leak_into_training(spark, tmp_path):
    history = list(
        np.tile(WEEKLY_PATTERN, 5) + np.random.default_rng(6).normal(0, 0.5, 35)
    )
    results = forecast_experiment(
        users(spark, calm=history + WEEKLY_PATTERN, wild=history + [1e6] * 7),
        str(tmp_path),
    )
    baseline_df, outlier_df = (
        results.where(col(KEY) == name).select("model", "day", "yhat")
        for name in ("calm", "wild")
    )
    assert baseline_df.count() == 28
    assert_same_rows(baseline_df, outlier_df)


def test_experiment_logs_saves_and_reports_once_per_name(spark, tmp_path):
    df = users(spark, long=WEEKLY_PATTERN * 5, short=WEEKLY_PATTERN * 4)
    for _ in range(2):
        results = forecast_experiment(df, str(tmp_path), name="weekly")
    tracker = ExperimentTracker(spark, str(tmp_path / "tracking"))
    saved_models = Table(spark, str(tmp_path / "forecasters")).read()
    summary_df = tracker.summary()
    assert_same_rows(
        summary_df.where("name = 'rmse'").selectExpr("model", "num_value AS rmse"),
        results.select("model", "rmse").distinct(),
    )
    assert collect_sorted_rows(
        summary_df.where("model = 'lstm' AND name = 'lookback'"), "text_value"
    ) == [("14",)]
    assert collect_sorted_rows(saved_models, "model", "trained_until") == [
        (name, date(2024, 4, 28)) for name in ("additive", "arima", "lstm", "sarima")
    ]
    predictions = tracker.forecasts_of(
        saved_models.where("model = 'sarima'").first().run_id
    )
    assert [
        yhat for _, yhat in collect_sorted_rows(predictions, "target_day", "yhat")
    ] == pytest.approx(WEEKLY_PATTERN)
    assert (
        len(predictions.inputFiles()) == 1
        and len(tracker.forecasts.table.read().inputFiles()) == 4
    )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "skipped")).read(), KEY, "reason"
    ) == [("short", "only 28 of the 35 days needed")]


def test_rejects_duplicate_model_types(spark, tmp_path):
    with pytest.raises(ValueError, match="only once"):
        forecast_experiment(
            users(spark, A=WEEKLY_PATTERN),
            str(tmp_path),
            models=[Lstm(), Lstm(hidden=4)],
        )


def test_forecast_supports_custom_key_and_horizon(spark):
    cells_df = users(spark, A=WEEKLY_PATTERN * 5).withColumnRenamed(KEY, "cell_name")
    history = forecasting.split_holdout(series_arrays(cells_df, "cell_name", USERS), 0)
    fitted = forecasting.fit_forecasters(
        forecasting.expand_by_model(history, forecasting.DEFAULT_FORECASTERS[1:]),
        "cell_name",
    )
    forecasts = (
        forecasting.forecast(fitted, "cell_name", horizon=10)
        .toPandas()
        .sort_values("horizon")
    )
    assert (
        forecasts.y.isna().all()
        and forecasts.day.min() == date(2024, 5, 6)
        and forecasts.model.nunique() == 3
    )
    for _, model_forecasts in forecasts.groupby("model"):
        assert list(model_forecasts.yhat) == pytest.approx(
            (WEEKLY_PATTERN * 2)[:10], abs=1
        )


def test_reloaded_lstm_produces_identical_forecasts(spark, tmp_path):
    series = series_arrays(users(spark, A=WEEKLY_PATTERN * 6), KEY, USERS)
    fitted = train_forecasters(series, KEY, [Lstm()], str(tmp_path))
    saved_models = Table(spark, str(tmp_path)).read()
    assert set(json.loads(saved_models.first().state)) == {"scale", "weights"}
    assert_same_rows(
        forecasting.forecast(
            forecasting.split_holdout(series).join(saved_models, KEY), KEY
        ),
        forecasting.forecast(fitted, KEY),
    )


@pytest.fixture(scope="module")
def components(spark):
    return (
        queries.forecast_additive(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values([KEY, "day"])
    )


def test_seasonal_models_outperform_training_mean_on_sample_data(spark, components):
    results = queries.forecast_experiment(spark, data_dir("sf0.01")).toPandas()
    training_mean = results[KEY].map(
        components[~components.held_out].groupby(KEY).y.mean()
    )
    mse_by_model = ((results.y - results.yhat) ** 2).groupby(results.model).mean()
    assert (
        mse_by_model[["sarima", "additive", "lstm"]]
        < ((results.y - training_mean) ** 2).mean() / 2
    ).all()
    for _, runs in results.drop_duplicates([KEY, "model"]).groupby(KEY):
        assert list(runs.sort_values(["rmse", "model"])["rank"]) == [1, 2, 3, 4]
    assert_same_rows(
        queries.forecast_lstm(spark, data_dir("sf0.01")).select(KEY, "day", "yhat"),
        spark.createDataFrame(results[results.model == "lstm"][[KEY, "day", "yhat"]]),
    )


def test_additive_components_sum_to_forecast(components):
    for _, series in components.groupby(KEY):
        weekly = series.weekly.to_numpy()
        assert list(series.held_out) == [False] * (len(series) - 7) + [True] * 7
        assert list(series.yhat) == pytest.approx(list(series.trend + series.weekly))
        assert weekly[7:] == pytest.approx(weekly[:-7]) and weekly[
            :7
        ].sum() == pytest.approx(0, abs=1e-9)
        assert np.diff(series.trend[-7:], 2) == pytest.approx([0] * 5, abs=1e-9)


def test_arima_estimates_are_computed_on_full_series(spark, components):
    for fit in queries.arima_fit(spark, data_dir("sf0.01")).collect():
        y = components[components[KEY] == fit.governorate].y.to_numpy()
        diffs = np.diff(y) - np.diff(y).mean()
        residuals = [0.0]
        for prev_diff, diff in zip(diffs, diffs[1:]):
            residuals.append(diff - fit.phi * prev_diff - fit.theta * residuals[-1])
        expected_yhat = (
            y[-1] + fit.drift + fit.phi * diffs[-1] + fit.theta * residuals[-1]
        )
        assert (fit.n_days, fit.drift, fit.sse, fit.yhat) == pytest.approx(
            (len(y), np.diff(y).mean(), np.sum(np.square(residuals)), expected_yhat)
        )
        assert max(abs(fit.phi), abs(fit.theta)) <= 0.99


def test_order_search_prefers_simplest_exact_model(spark):
    candidates = forecasting.search_orders(
        series_arrays(
            users(spark, flat=[0.1] * 42, weekly=WEEKLY_PATTERN * 6), KEY, USERS
        ),
        KEY,
    )
    assert collect_sorted_rows(
        candidates.where("is_best"), KEY, "diff_lag", "ar_order"
    ) == [("flat", 1, 0), ("weekly", 7, 0)]
    assert (
        candidates.count() == 32
        and candidates.where("governorate = 'flat' AND rmse IS NOT NULL").count() == 2
    )
