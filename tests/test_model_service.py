"""Tests for model serving: retraining, forecast publishing and anomaly alerts."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from mastwatch.jobs.retraining import ModelRegistry, detection_error
from mastwatch.operators.alerts import anomaly_alerts
from mastwatch.operators.autoregression import forecast_with_intervals
from mastwatch.operators.series import daily_series
from mastwatch.plans.anomalies.queries import model_alerts
from mastwatch.plans.runs.queries import published_forecasts
from mastwatch.schema import DETECTOR_FEATURES
from mastwatch.sources.catalog import read_readings
from tests.support import data_dir, date_text, make_df, collect_sorted_rows

MONDAY = date(2024, 4, 1)
WEEKLY_PATTERN = np.array([10.0, 11, 12, 11, 13, 19, 5])
USERS_DDL = "governorate string, date_text string, avg_users double"


def empty_model_comparison(spark):
    return make_df(spark, [], "governorate string, model string, rank int")


def test_calibrated_random_scorer_has_higher_loss_than_informative_detector(spark):
    def compute_loss(real_flag_expr, faulty_flag_expr):
        df = spark.range(100_000).selectExpr("'G' AS governorate", "'m' AS model", "id")
        return (
            detection_error(
                *(
                    df.withColumn("is_anomaly", expr(flag_expr))
                    for flag_expr in (real_flag_expr, faulty_flag_expr)
                )
            )
            .first()
            .loss
        )

    random_loss = compute_loss(
        "pmod(xxhash64(id), 100) = 0", "pmod(xxhash64(id, 1), 100) = 0"
    )
    assert random_loss == pytest.approx(0.5, abs=0.002)
    assert compute_loss("id % 20 = 0", "id % 2 = 0") == pytest.approx(0.275)


def test_drifted_detectors_are_replaced_only_once(spark, tmp_path):
    rng = np.random.default_rng(3)
    features = (
        50
        + rng.normal(size=(2400, 1)) * [3, 2, 1, -1, 1, 2]
        + rng.normal(size=(2400, 6))
    )
    features[800:, :3] += [25, -15, 10]
    rows = [
        (row_id, "G", date_text(row_id // 40), *values)
        for row_id, values in enumerate(features.tolist())
    ]
    readings_df = make_df(
        spark,
        rows,
        "row_id long, governorate string, date_text string, "
        + ", ".join(f"{name} double" for name in DETECTOR_FEATURES),
    )
    registry = ModelRegistry(spark, str(tmp_path))
    since = MONDAY + timedelta(20)
    registry.train_missing(
        readings_df.where("row_id < 800"), empty_model_comparison(spark)
    )
    decision = (
        registry.retrain_drifted(readings_df, since)
        .where("model = 'autoencoder'")
        .first()
    )
    assert (decision.measure, decision.action) == (
        "detection_error",
        "replaced",
    ) and decision.new_loss < 0.4 < decision.old_loss
    assert set(
        collect_sorted_rows(registry.retrain_drifted(readings_df, since), "action")
    ) == {("kept",)}


@pytest.mark.parametrize("days", [35, 140])
def test_prediction_interval_covers_95_percent_of_holdout_days(spark, days):
    rng, n_series = np.random.default_rng(days), 300
    values = (
        100
        + np.resize(WEEKLY_PATTERN, days + 7)
        + rng.normal(0, 0.05, (n_series, 1)) * np.arange(days + 7)
        + rng.normal(size=(n_series, days + 7))
    )
    rows = [
        (f"{series_id:03}", date_text(day), values[series_id, day])
        for series_id in range(n_series)
        for day in range(days)
    ]
    intervals_df = forecast_with_intervals(
        daily_series(make_df(spark, rows, USERS_DDL), "governorate", "avg_users"),
        "governorate",
    )
    low, high = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(
                intervals_df, "governorate", "horizon", "low", "high"
            )
        ]
    ).T
    assert (
        0.93
        <= np.mean(
            (low <= values[:, days:].ravel()) & (values[:, days:].ravel() <= high)
        )
        <= 0.975
    )


def test_saved_forecasters_publish_from_current_readings_without_retraining(
    spark, tmp_path
):
    rows = [
        ("G", date_text(day), WEEKLY_PATTERN[day % 7] + day // 7) for day in range(63)
    ] + [("New", date_text(50), 1.0)]
    registry = ModelRegistry(spark, str(tmp_path))
    registry.train_missing_forecasters(
        make_df(spark, rows[:42], USERS_DDL), empty_model_comparison(spark)
    )
    for week in (7, 8, 8):
        published_df = registry.publish_forecasts(
            make_df(spark, rows, USERS_DDL), MONDAY + timedelta(7 * week)
        )
    days, forecasts, trained_until = zip(
        *collect_sorted_rows(published_df, "day", "yhat", "trained_until")
    )
    assert list(days) == [MONDAY + timedelta(day) for day in range(56, 63)] and set(
        trained_until
    ) == {MONDAY + timedelta(41)}
    assert list(forecasts) == pytest.approx(list(WEEKLY_PATTERN + 8), abs=0.01)
    assert registry.forecasts.read().count() == 14


def test_published_forecasts_are_close_to_actuals_on_sample_data(spark):
    actual_df = daily_series(
        read_readings(spark, data_dir("sf0.01")), "governorate", "avg_users"
    )
    joined = (
        published_forecasts(spark, data_dir("sf0.01"))
        .join(actual_df, ["governorate", "day"])
        .toPandas()
    )
    assert (
        len(joined) >= 7 and ((joined.yhat - joined.y).abs() / joined.y).median() < 0.1
    )


def test_alerts_open_on_second_anomalous_day_and_close_after_two_normal_days(spark):
    daily_patterns = {"A": "x.x..x..xx.", "B": "x  x ..", "C": "hhh"}
    flags_by_symbol = {
        "x": [True, True, False],
        ".": [False],
        "h": [True, False],
        " ": [None],
    }
    rows = [
        (cell, MONDAY + timedelta(day), float(day), is_anomaly)
        for cell, pattern in {**daily_patterns, None: "xxx"}.items()
        for day, symbol in enumerate(pattern)
        for is_anomaly in flags_by_symbol[symbol]
    ]
    alerts = collect_sorted_rows(
        anomaly_alerts(
            make_df(
                spark,
                rows,
                "cell_name string, day date, score double, is_anomaly boolean",
            )
        )
    )
    assert [
        (cell, *(day and (day - MONDAY).days for day in days), n, peak)
        for cell, *days, n, peak in alerts
    ] == [
        ("A", 0, 2, 4, 2, 2.0),
        ("A", 8, 9, None, 2, 9.0),
        ("B", 0, 3, 6, 2, 3.0),
    ]


def test_sample_data_raises_few_alerts(spark):
    alerts = model_alerts(spark, data_dir("sf0.1")).toPandas()
    assert (
        0 < len(alerts) < 100
        and (alerts.first_day >= date(2024, 7, 1)).all()
        and (alerts.opened > alerts.first_day).all()
    )
