from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from mastwatch.jobs.retraining import ModelRegistry
from mastwatch.operators.cleaning import filter_dated_readings
from mastwatch.operators.evaluation import forecast_rmse
from mastwatch.schema import DETECTOR_FEATURES
from mastwatch.sources.catalog import SCHEMAS
from mastwatch.sources.tracking import ExperimentTracker
from tests.odd_data import make_edge_case_run_log
from tests.support import (
    RECEIVED_AT,
    assert_same_rows,
    date_text,
    make_df,
    collect_sorted_rows,
    stop,
)


@pytest.fixture(scope="module")
def log(spark):
    return [
        make_df(spark, rows, SCHEMAS[name])
        for name, rows in make_edge_case_run_log().items()
    ]


def test_incremental_recording_with_retries_matches_single_write(
    spark, log, tmp_path, monkeypatch
):
    runs_df, *detail_dfs = log
    baseline = ExperimentTracker(spark, str(tmp_path / "once"))
    incremental = ExperimentTracker(spark, str(tmp_path / "in_parts"))
    baseline.record(runs_df, *detail_dfs)
    incremental.record(runs_df.filter("run_id < 20"), *detail_dfs)
    initial_files = set(incremental.scores.table.read().inputFiles())
    initial_summary = incremental.summary().toArrow()
    for failing_sink in (incremental.scores, incremental.runs):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(failing_sink.table, "_publish", stop)
            incremental.record(runs_df, *detail_dfs)
        assert_same_rows(incremental.summary(), initial_summary)
        assert incremental.metrics.read().filter("run_id >= 20").isEmpty()
    incremental.record(runs_df.filter("run_id % 2 = 0"), *detail_dfs)
    for _ in range(2):
        incremental.record(runs_df, *detail_dfs)
    for table_name in ("runs", "params", "metrics", "forecasts", "scores"):
        assert_same_rows(
            getattr(incremental, table_name).read(),
            getattr(baseline, table_name).read(),
        )
    assert_same_rows(incremental.summary(), baseline.summary())
    has_params = "array_size(params) > 0"
    assert_same_rows(
        incremental.run_log().filter(has_params), runs_df.filter(has_params)
    )
    assert initial_files < set(incremental.scores.table.read().inputFiles())
    assert_same_rows(
        baseline.scores_of(4), detail_dfs[2].filter("run_id = 4").distinct()
    )


def test_recording_a_run_does_not_read_other_partitions(spark, tmp_path):
    def record_run(run_id):
        ExperimentTracker(spark, str(tmp_path)).record(
            make_df(
                spark,
                [(run_id, "lstm", "G", "FINISHED", RECEIVED_AT, None, [("a", "1")])],
                SCHEMAS["model_runs"],
            ),
            make_df(
                spark, [(run_id, "loss", 0, 0.5, RECEIVED_AT)], SCHEMAS["run_metrics"]
            ),
            make_df(spark, [(run_id, date(2024, 7, 1), 2.0)], SCHEMAS["run_forecasts"]),
        )

    record_run(1)
    # Corrupt the first run's files so that any attempt to read them fails.
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    for _ in range(2):
        record_run(5000)
    tracker = ExperimentTracker(spark, str(tmp_path))
    assert len(original_contents) == 4 and collect_sorted_rows(
        tracker.forecasts_of(5000), "yhat"
    ) == [(2.0,)]
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert (
        collect_sorted_rows(tracker.metrics.read(), "run_id")
        == collect_sorted_rows(tracker.params.read(), "run_id")
        == [(1,), (5000,)]
    )
    assert tracker.forecasts_of(2).isEmpty()


def test_forecast_rmse_matches_known_value(spark):
    days = [date(2024, 7, day) for day in (1, 2, 3)]
    runs_df = make_df(
        spark, [(1, "arima", "G", "FAILED", RECEIVED_AT)], SCHEMAS["model_runs"]
    )
    forecasts_df = make_df(
        spark,
        [(1, day, yhat) for day, yhat in zip(days, (1.0, 2.0, 5.0))] * 2,
        SCHEMAS["run_forecasts"],
    )
    actuals_df = make_df(
        spark,
        zip("GGG", days, (1.0, 2.0, 3.0)),
        "governorate string, day date, actual double",
    )
    assert collect_sorted_rows(
        forecast_rmse(runs_df, forecasts_df, actuals_df), "n", "rmse"
    ) == [(3, pytest.approx(1.154701))]


def test_retrains_only_drifted_governorates_and_promotes_only_better_models(
    spark, tmp_path
):
    rng = np.random.default_rng(8)
    cutoff_date = date(2024, 5, 13)
    baseline = [
        (day, features)
        for day in range(84)
        for features in (20 + rng.normal(size=(20, 6))).tolist()
    ]
    stable_rows = [
        ("Steady", date_text(day + offset), *features)
        for day, features in baseline[:840]
        for offset in (0, 42)
    ]
    drifted_rows = [
        ("Moved", date_text(day), *(value + 15 * (day >= 42) for value in features))
        for day, features in baseline
    ]
    ddl = "row_id bigint, governorate string, date_text string, " + ", ".join(
        f"{name} double" for name in DETECTOR_FEATURES
    )
    readings_df = make_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(stable_rows + drifted_rows)],
        ddl,
    )
    comparison_df = make_df(
        spark,
        [("Moved", "additive", 1), ("Moved", "lstm", 2)],
        "governorate string, model string, rank int",
    )

    registry = ModelRegistry(spark, str(tmp_path))
    for _ in range(2):
        registry.train_missing(
            filter_dated_readings(readings_df).filter(col("day") < cutoff_date),
            comparison_df,
        )
    stable_detectors_df = registry.detectors.read().filter("governorate = 'Steady'")
    assert collect_sorted_rows(
        registry.retrain_drifted(readings_df, cutoff_date),
        "governorate",
        "model",
        "action",
    ) == [
        *(
            ("Moved", model, "replaced")
            for model in ("additive", "autoencoder", "iforest")
        ),
        *(
            ("Steady", model, "stable")
            for model in ("autoencoder", "iforest", "sarima")
        ),
    ]
    assert collect_sorted_rows(
        registry.forecasters.read(), "governorate", "trained_until"
    ) == [
        ("Moved", date(2024, 6, 16)),
        ("Steady", date(2024, 5, 12)),
    ]
    assert_same_rows(
        registry.detectors.read().filter("governorate = 'Steady'"), stable_detectors_df
    )
    assert set(
        collect_sorted_rows(
            registry.retrain_drifted(readings_df, cutoff_date), "action"
        )
    ) == {("kept",), ("stable",)}
