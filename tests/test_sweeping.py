"""Sweeps must write one receipt per landing file and ingest its readings exactly once. Test files are synthetic."""

import os

import pytest

from mastwatch.cli import main
from mastwatch.jobs.sweeping import LandingSweep
from mastwatch.sources.exports import read_files, stream_files
from mastwatch.sources.table import Table
from tests.support import csv_line, date_text, export, collect_sorted_rows, stop

START = 1_720_000_000


def body(prb_load):
    return export(csv_line(date_text=date_text(0), prb_load_dl=prb_load))


def write_landing_file(base_dir, name, content, mtime_offset):
    path = base_dir / "landing" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (START + mtime_offset, START + mtime_offset))
    return path


def make_sweep(spark, base_dir):
    return LandingSweep(spark, str(base_dir / "landing"), str(base_dir / "work"))


def stored_loads(sweep):
    return [
        prb_load
        for (prb_load,) in collect_sorted_rows(
            sweep.ingest.store.readings.read(), "prb_load_dl"
        )
    ]


def test_empty_nested_late_and_redelivered_files_each_get_one_receipt(spark, tmp_path):
    initial_files = {
        "a.csv": body(10),
        "north/july/empty.csv": b"",
        "north/b c%20.csv": b"\xff",
        "_unfinished.csv": body(99),
    }
    for name, content in initial_files.items():
        write_landing_file(tmp_path, name, content, 0)
    expected_ids = collect_sorted_rows(
        read_files(spark, str(tmp_path / "landing")), "batch_id"
    )
    assert (
        collect_sorted_rows(make_sweep(spark, tmp_path).run(), "batch_id")
        == expected_ids
    )
    write_landing_file(tmp_path, "late.csv", body(20), -(10**7))
    write_landing_file(tmp_path, "a.csv", body(30), 5)
    for _ in range(2):
        sweep = make_sweep(spark, tmp_path)
        assert collect_sorted_rows(sweep.run(), "file_name", "folder", "n_stored") == [
            *[("a.csv", "archive", 1)] * 2,
            ("b c%20.csv", "error", 0),
            ("empty.csv", "archive", 0),
            ("late.csv", "archive", 1),
        ]
    assert stored_loads(sweep) == [10, 20, 30] and sweep.claims.partitions() == {1, 2}


def test_interrupted_sweep_resumes_original_batches_before_new_files(
    spark, tmp_path, monkeypatch
):
    for i in range(3):
        write_landing_file(tmp_path, f"{i}.csv", body(10 + i), i)
    failing_sweep = make_sweep(spark, tmp_path)
    monkeypatch.setattr(failing_sweep.ingest.receipts, "_publish", stop)
    with pytest.raises(InterruptedError):
        failing_sweep.run(bytes_per_batch=2 * len(body(10)))
    assert stored_loads(failing_sweep) == [10, 11]
    write_landing_file(tmp_path, "older.csv", body(13), -1)
    sweep = make_sweep(spark, tmp_path)
    assert sweep.run().count() == 4 and stored_loads(sweep) == [10, 11, 12, 13]
    assert collect_sorted_rows(sweep.claims.read(), "name", "sweep", "batch") == [
        ("0.csv", 1, 0),
        ("1.csv", 1, 0),
        ("2.csv", 1, 1),
        ("older.csv", 2, 0),
    ]


def test_deleted_or_modified_claimed_files_do_not_block_sweep(
    spark, tmp_path, monkeypatch
):
    removed_path = write_landing_file(tmp_path, "removed.csv", body(10), 0)
    write_landing_file(tmp_path, "replaced.csv", body(20), 0)
    failing_sweep = make_sweep(spark, tmp_path)
    monkeypatch.setattr(failing_sweep.ingest, "write", stop)
    with pytest.raises(InterruptedError):
        failing_sweep.run()
    removed_path.unlink()
    write_landing_file(tmp_path, "replaced.csv", body(30), 1)
    sweep = make_sweep(spark, tmp_path)
    assert collect_sorted_rows(sweep.run(), "file_name", "folder") == [
        ("removed.csv", "error"),
        ("replaced.csv", "archive"),
        ("replaced.csv", "error"),
    ]
    assert stored_loads(sweep) == [30]
    assert (
        sweep.ingest.failed_files.read()
        .filter("reason LIKE '%removed or replaced%'")
        .count()
        == 2
    )


def test_listing_too_large_for_one_task_is_batched_by_modification_time(
    spark, tmp_path, as_if_huge
):
    for i in range(150):
        write_landing_file(tmp_path, f"{i % 7}/{i:03}.csv", body(10), i)
    sweep = make_sweep(spark, tmp_path)
    assert (
        sweep.run(bytes_per_batch=100 * len(body(10))).count()
        == len(stored_loads(sweep))
        == 150
    )
    assert [
        batch
        for _, batch in collect_sorted_rows(sweep.claims.read(), "modified_at", "batch")
    ] == [0] * 100 + [1] * 50


def test_sweeps_with_separate_work_directories_can_share_a_store(spark, tmp_path):
    for region, prb_load in (("north", 10), ("south", 20)):
        landing_dir = write_landing_file(
            tmp_path / region, "export.csv", body(prb_load), 0
        ).parent
        main(
            [
                "sweep",
                str(landing_dir),
                str(tmp_path / region / "work"),
                str(tmp_path / "store"),
            ]
        )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "store" / "readings")).read(), "prb_load_dl"
    ) == [(10,), (20,)]


def test_sweep_and_stream_cannot_share_a_work_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="isn't a folder"):
        make_sweep(spark, tmp_path)
    (tmp_path / "landing").mkdir()
    sweep = make_sweep(spark, tmp_path)
    assert sweep.run().isEmpty()
    with pytest.raises(ValueError, match="fed by sweeps"):
        sweep.ingest.catch_up(stream_files(spark, sweep.landing))
    (tmp_path / "streamed" / "checkpoint").mkdir(parents=True)
    with pytest.raises(ValueError, match="fed by a stream"):
        LandingSweep(spark, sweep.landing, str(tmp_path / "streamed"))
