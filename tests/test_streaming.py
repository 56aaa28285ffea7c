"""Streaming results must match batch SQL over the full input, across micro-batches and mid-batch restarts."""

import os
from datetime import date
from operator import attrgetter

import pytest
from pyspark.errors import StreamingQueryException

from mastwatch.jobs.training import train_detectors
from mastwatch.kernels.forest import IsolationForest
from mastwatch.operators.detection import assemble_features, score_against_thresholds
from mastwatch.operators.payloads import parse_files_with_metadata, parse_files
from mastwatch.plans.settings import DASHBOARD_RANGE
from mastwatch.plans.streams import queries
from mastwatch.sources.catalog import SCHEMAS, read_readings, stream_table
from mastwatch.sources.exports import stream_files
from mastwatch.sources.table import Step
from mastwatch.streaming.history import LoadAlerts, TopCells
from mastwatch.streaming.landing import LandingIngest
from mastwatch.streaming.scoring import AnomalyScores
from mastwatch.streaming.state import DailyKpis
from tests.odd_data import make_edge_case_files, make_edge_case_readings
from tests.support import (
    assert_same_rows,
    with_read_counter,
    csv_line,
    data_dir,
    date_text,
    make_deliveries,
    export,
    files,
    make_df,
    with_ingest_metadata,
    explain_plan,
    readings,
    collect_sorted_rows,
    stop,
    write_part,
)

START_DATE = date(2024, 6, 3)


def run_with_crash_and_restart(spark, job_factory, folder, table_name, rows):
    """Stream `rows` as three files, crashing after the second batch is written but before Spark commits it.

    Return the restarted job once it has processed all the files.
    """

    def read_stream():
        return stream_table(spark, str(folder), table_name, bytes_per_batch=1)

    write_part(folder, table_name, rows[0::3])
    write_part(folder, table_name, rows[1::3])
    failing_job = job_factory()
    original_write = failing_job.write

    def write_then_crash(batch_df, load_id):
        original_write(batch_df, load_id)
        if load_id.number == 1:
            raise InterruptedError("stopping on purpose")

    failing_job.write = write_then_crash
    with pytest.raises(StreamingQueryException, match="stopping on purpose"):
        failing_job.catch_up(read_stream())
    write_part(folder, table_name, rows[2::3])
    restarted_job = job_factory()
    restarted_job.catch_up(read_stream())
    return restarted_job


def test_batch_reads_and_decodes_each_file_once(spark, tmp_path):
    batch_df, read_count = with_read_counter(
        make_df(spark, make_edge_case_files(), SCHEMAS["kpi_files"])
    )
    for _ in range(2):
        LandingIngest(spark, str(tmp_path)).write(batch_df, Step("batch"))
    assert read_count.value == len(make_edge_case_files())
    assert (
        explain_plan(parse_files_with_metadata(batch_df, keep_bodies=True))
        .lower()
        .count("validateutf8")
        == 1
    )


@pytest.mark.parametrize("table", ["archive", "store.readings", "receipts"])
def test_partially_published_batch_is_retried_without_duplicates(
    spark, tmp_path, monkeypatch, table
):
    batch_df = files(
        spark,
        export(csv_line(date_text=date_text(0), prb_load_dl=7), csv_line(latitude=95)),
        b"\xff",
        b"",
    )
    failing_job = LandingIngest(spark, str(tmp_path))
    monkeypatch.setattr(attrgetter(table)(failing_job), "_publish", stop)
    with pytest.raises(InterruptedError):
        failing_job.write(batch_df, Step("batch"))
    job = LandingIngest(spark, str(tmp_path))
    assert job.result().isEmpty()
    job.write(batch_df, Step("batch"))
    assert [row[2:] for row in collect_sorted_rows(job.result())] == [
        ("archive", 1, 1, 1, 7.0),
        ("error", 0, 0, 0, None),
        ("archive", 0, 0, 0, None),
    ]
    sinks = (
        job.store.readings,
        job.store.rejects,
        job.processed,
        job.archive,
        job.failed_files,
    )
    assert [sink.read().count() for sink in sinks] == [1, 1, 2, 2, 1]


def test_landing_directory_can_be_source_for_any_streaming_job(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for load in (10, 30):
        line = csv_line(date_text=date_text(0), governorate="G", prb_load_dl=load)
        (landing_dir / f"export_{load}.csv").write_bytes(export(line))
        daily_df = DailyKpis(spark, str(tmp_path / "job")).catch_up(
            parse_files(stream_files(spark, str(landing_dir)))
        )
    assert collect_sorted_rows(daily_df, "governorate", "n_rows", "mean_load") == [
        ("G", 2, 20.0)
    ]


def test_late_file_with_old_modification_time_is_ingested(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, mtime in (("prompt.csv", 1_720_000_000), ("late.csv", 1_700_000_000)):
        (landing_dir / name).write_bytes(
            export(csv_line(date_text=date_text(0), governorate="G"))
        )
        os.utime(landing_dir / name, (mtime, mtime))
        daily_df = DailyKpis(spark, str(tmp_path / "job")).catch_up(
            parse_files(stream_files(spark, str(landing_dir)))
        )
    assert collect_sorted_rows(daily_df, "n_rows") == [(2,)]


def test_running_query_ingests_files_as_they_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = LandingIngest(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    query = job.start(stream_files(spark, str(landing_dir)), every="200 milliseconds")
    try:
        for name, body in (
            ("good.csv", export(csv_line(cell_name="A"))),
            ("bad.csv", b"\xff"),
        ):
            (tmp_path / name).write_bytes(body)
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "file_name", "folder", "n_stored") == [
        ("bad.csv", "error", 0),
        ("good.csv", "archive", 1),
    ]


def process_batch(spark, folder, job, *cell_loads):
    """Run `job` on one new batch of (cell, day, load) readings and return its result."""
    rows = [
        {
            "cell_name": cell,
            "date_text": date_text(day, START_DATE),
            "prb_load_dl": load,
        }
        for cell, day, load in cell_loads
    ]
    write_part(folder, "cell_kpis", with_ingest_metadata(rows))
    return job.catch_up(stream_table(spark, str(folder), "cell_kpis"))


def test_new_rows_retract_alerts_only_for_affected_cells(spark, tmp_path):
    def process_and_count_alerts(*cell_loads):
        alerts_df = process_batch(
            spark, tmp_path, LoadAlerts(spark, str(tmp_path / "job")), *cell_loads
        )
        return collect_sorted_rows(alerts_df.groupBy("cell_name").count())

    assert process_and_count_alerts(*[("A", 7, 85.0), ("B", 7, 85.0)] * 5) == [
        ("A", 7),
        ("B", 7),
    ]
    assert process_and_count_alerts(("A", 3, 10.0)) == [("A", 4), ("B", 7)]
    assert process_and_count_alerts(("A", 8, 10.0)) == [("B", 7)]


def test_cell_reentering_top_n_retains_full_history(spark, tmp_path):
    def process_and_collect_panel(*cell_loads):
        panel_df = process_batch(
            spark,
            tmp_path,
            TopCells(spark, str(tmp_path / "job"), DASHBOARD_RANGE, 1),
            *cell_loads,
        )
        return collect_sorted_rows(panel_df, "cell_name", "n_rows", "median_load")

    assert process_and_collect_panel(("A", 0, 50.0), ("B", 0, 40.0)) == [
        ("A", 1, 50.0),
        (None, 1, 40.0),
    ]
    assert process_and_collect_panel(("A", 1, 10.0)) == [
        ("B", 1, 40.0),
        (None, 2, 30.0),
    ]
    assert process_and_collect_panel(("A", 2, 90.0)) == [
        ("A", 3, 50.0),
        (None, 1, 40.0),
    ]


def test_small_batch_reads_only_partitions_of_updated_and_top_cells(spark, tmp_path):
    job = TopCells(spark, str(tmp_path / "job"), DASHBOARD_RANGE, 1)
    process_batch(
        spark, tmp_path, job, *[(f"C{i}", 0, float(i)) for i in range(41)] * 2
    )
    original_read = job.counts.read
    requested_partitions = []
    job.counts.read = lambda partitions=None: requested_partitions.append(
        partitions
    ) or original_read(partitions)
    panel_df = process_batch(spark, tmp_path, job, ("C0", 1, 0.0), ("C0", 1, 1.0))
    assert collect_sorted_rows(panel_df, "cell_name", "n_rows", "median_load") == [
        ("C40", 2, 40.0),
        (None, 82, 19.0),
    ]
    assert (
        list(map(len, requested_partitions)) == [1, 1, 1]
        and original_read().count() == 42
    )


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = DailyKpis(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    body = export(csv_line(date_text=date_text(0), governorate="G"))
    for i in range(5):
        (landing_dir / f"export_{i}.csv").write_bytes(body)
    query = job.start(
        parse_files(
            stream_files(spark, str(landing_dir), bytes_per_batch=2 * len(body))
        )
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 1]
    assert collect_sorted_rows(job.result(), "n_rows") == [(5,)]


def test_receipt_max_load_includes_undated_and_excludes_rejected_readings(
    spark, tmp_path
):
    dated_line = csv_line(date_text=date_text(0), prb_load_dl=10)
    other_lines = (
        csv_line(date_text="soon", prb_load_dl=20),
        csv_line(latitude=95, prb_load_dl=30),
        csv_line(prb_load_dl="Inf"),
    )
    write_part(
        tmp_path, "kpi_files", make_deliveries([export(dated_line, *other_lines)])
    )
    receipts_df = queries.landing_ingest(spark, str(tmp_path))
    assert collect_sorted_rows(
        receipts_df, "n_stored", "n_rejected", "n_dated", "max_load"
    ) == [(3, 1, 1, 20.0)]


def test_streaming_scores_match_batch_scores(spark, tmp_path):
    rows = make_edge_case_readings()
    models_path = str(tmp_path / "models")
    models = train_detectors(
        assemble_features(readings(spark, rows)),
        [IsolationForest()],
        models_path,
        thresholds=True,
    )
    job = run_with_crash_and_restart(
        spark,
        lambda: AnomalyScores(spark, str(tmp_path / "job"), models_path),
        tmp_path,
        "cell_kpis",
        rows,
    )
    assert_same_rows(
        job.result(),
        score_against_thresholds(
            assemble_features(read_readings(spark, str(tmp_path))), models
        ),
    )
    scores_pdf = job.result().toPandas()
    assert (
        scores_pdf[scores_pdf.governorate == "Tiny"][
            ["score", "threshold", "is_anomaly"]
        ]
        .isna()
        .all(axis=None)
    )
    for _, group in scores_pdf.dropna().groupby("governorate"):
        assert list(group.threshold.unique()) == pytest.approx(
            [group.score.quantile(0.99)]
        )


def test_anomaly_rate_on_new_sample_readings_is_about_one_percent(spark):
    scores_pdf = queries.stream_anomaly_scores(spark, data_dir("sf0.01")).toPandas()
    assert (
        scores_pdf.row_id.is_unique
        and 0.003 < scores_pdf.is_anomaly.dropna().astype(float).mean() < 0.03
    )
