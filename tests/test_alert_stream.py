"""Incrementally maintained alerts must match a sequential pass over each cell's days."""

import itertools
import random

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mastwatch.jobs.training import train_detectors
from mastwatch.kernels.forest import IsolationForest
from mastwatch.operators.detection import assemble_features
from mastwatch.plans.settings import TRAINING_END
from mastwatch.plans.streams.queries import stream_anomaly_alerts
from mastwatch.schema import DETECTOR_FEATURES
from mastwatch.sources.catalog import read_readings
from mastwatch.streaming.alerts import AnomalyAlerts, filter_valid_readings
from tests.support import (
    data_dir,
    date_text,
    with_ingest_metadata,
    readings,
    collect_sorted_rows,
)
from tests.test_streaming import run_with_crash_and_restart


def validate_and_get_alerts(daily_df) -> list[tuple]:
    """Assert that each row has the expected event and opening date, and return the alerts."""
    alerts = {}
    rows = collect_sorted_rows(
        daily_df, "governorate", "cell_name", "day", "flagged", "event", "opened_on"
    )
    for cell, cell_rows in itertools.groupby(rows, lambda row: row[:2]):
        opened_on, unflagged_streak = None, 0
        for *_, day, flagged, event, actual_opened_on in cell_rows:
            unflagged_streak = 0 if flagged else unflagged_streak + 1
            expected = None
            if flagged and not opened_on:
                opened_on, expected = day, "opened"
            elif opened_on and unflagged_streak == 2:
                expected = "closed"
            assert (event, actual_opened_on) == (expected, opened_on), (cell, day)
            if expected:
                alerts[*cell, opened_on] = day if expected == "closed" else None
            opened_on = None if expected == "closed" else opened_on
    return [(*key, closed_on) for key, closed_on in alerts.items()]


def test_alerts_match_single_pass_after_late_data_and_restart(spark, tmp_path):
    rng = random.Random(0)

    def make_reading(cell, day, mean=0, governorate="North"):
        features = {name: rng.gauss(mean, 1) for name in DETECTOR_FEATURES}
        return {
            "governorate": governorate,
            "cell_name": cell,
            "date_text": date_text(day),
            **features,
        }

    def make_batch(days):
        return [
            make_reading(
                f"cell {rng.randrange(20)}", rng.choice(days), rng.choice([0, 0, 50])
            )
            for _ in range(90)
        ]

    models_path = str(tmp_path / "models")
    training_df = assemble_features(
        readings(spark, [make_reading("cell", 0) for _ in range(300)])
    )
    train_detectors(training_df, [IsolationForest()], models_path, thresholds=True)
    # The second batch follows a month-long gap; the third has late data for that gap and the weeks after it.
    batches = [
        make_batch(range(14)),
        make_batch(range(45, 70)),
        make_batch(range(30, 60)),
    ]
    batches[1][0] = make_reading("cell 0", 50, governorate="South")
    rows = with_ingest_metadata(itertools.chain(*zip(*batches)))
    job_dir = str(tmp_path / "job")
    job = run_with_crash_and_restart(
        spark,
        lambda: AnomalyAlerts(spark, job_dir, models_path),
        tmp_path,
        "cell_kpis",
        rows,
    )

    alerts = validate_and_get_alerts(job.result())
    assert collect_sorted_rows(job.alerts.read().drop("closed_week")) == alerts
    assert {closed_on is None for *_, closed_on in alerts} == {True, False}
    assert job.result().agg(F.sum("n_readings")).first()[0] == len(rows) - 1
    assert collect_sorted_rows(job.without_model.read()) == [("South", 1)]


def test_days_with_outlier_features_score_higher(spark):
    daily_df = stream_anomaly_alerts(spark, data_dir("sf0.1"))
    assert validate_and_get_alerts(daily_df)
    df = read_readings(spark, data_dir("sf0.1"))
    features = list(DETECTOR_FEATURES)
    df = df.join(assemble_features(df), "row_id", "left_semi")
    train_groups = (
        filter_valid_readings(df.where(col("received_at") < TRAINING_END))
        .toPandas()
        .groupby("governorate")[features]
    )
    test_pdf = (
        filter_valid_readings(df.where(col("received_at") >= TRAINING_END))
        .toPandas()
        .set_index("governorate")
    )
    test_pdf = test_pdf[test_pdf.index.map(train_groups.size()) >= 100]
    abs_z_scores = (
        test_pdf[features] - train_groups.mean().loc[test_pdf.index]
    ).abs() / train_groups.std(ddof=0).loc[test_pdf.index]
    outlier_flags = (
        test_pdf.assign(is_far=(abs_z_scores > 5).any(axis=1))
        .groupby(["governorate", "cell_name", "day"])
        .is_far
    )
    result = (
        daily_df.toPandas().set_index(["governorate", "cell_name", "day"]).sort_index()
    )
    pd.testing.assert_series_equal(
        result.n_readings, outlier_flags.size(), check_names=False
    )
    assert (
        result.score[outlier_flags.any()].mean()
        >= result.score[~outlier_flags.any()].mean() + 0.1
    )
