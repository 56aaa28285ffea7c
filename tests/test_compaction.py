"""Compaction must preserve all rows and delete only files written by the same run."""

from datetime import date
from pathlib import Path

import pytest

from mastwatch.jobs.compaction import compact, count_files_per_partition
from mastwatch.plans.storage.queries import store_compaction
from mastwatch.sources.table import Step, Table
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
    stop,
)

DDL = "day date, value int"
BUSY, QUIET = date(2024, 4, 1), date(2024, 4, 2)
BATCHES = [
    [(BUSY, 7)] * 20 + [(None, batch_id)] + [(QUIET, 0)] * (batch_id == 0)
    for batch_id in range(4)
]
ROWS = [row for batch in BATCHES for row in batch]


def make_populated_table(spark, path: Path) -> Table:
    table = Table(spark, str(path), partition_by="day")
    for batch in BATCHES:
        table.append(make_df(spark, batch, DDL))
    return table


def list_data_files(path: Path) -> set[Path]:
    return set(path.rglob("*.parquet"))


def test_rewrites_only_fragmented_partitions_and_is_idempotent(spark, tmp_path):
    table = make_populated_table(spark, tmp_path)
    untouched_files = {
        file for file in list_data_files(tmp_path) if str(QUIET) in str(file)
    }
    assert compact(table, rows_per_file=40) == {BUSY, None}
    assert_same_rows(table.read(), make_df(spark, ROWS, DDL))
    file_counts = {
        day: n_files
        for day, _, n_files in collect_sorted_rows(count_files_per_partition(table))
    }
    assert file_counts[BUSY] <= 2 and file_counts[None] == file_counts[QUIET] == 1

    files_after = list_data_files(tmp_path)
    assert (
        untouched_files <= files_after
        and len(files_after) == sum(file_counts.values())
        and not table.superseded()
    )
    assert (
        compact(table, rows_per_file=40) == set()
        and list_data_files(tmp_path) == files_after
    )
    assert table.partitions() == {BUSY, QUIET, None}


def test_rerun_after_crash_completes_and_keeps_previous_run_files(
    spark, tmp_path, monkeypatch
):
    failing_table = make_populated_table(spark, tmp_path)
    monkeypatch.setattr(failing_table, "_publish", stop)
    with pytest.raises(InterruptedError):
        compact(failing_table)
    files_before = list_data_files(tmp_path)
    table = Table(spark, str(tmp_path), partition_by="day")
    assert compact(table) == {BUSY, None}
    assert_same_rows(table.read(), make_df(spark, ROWS, DDL))
    assert (
        files_before <= list_data_files(tmp_path)
        and len(table.superseded()) == 4 + 4 + 2
    )


@pytest.mark.parametrize("partition_by", ["day", None])
def test_appends_stay_idempotent_after_compaction(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path), partition_by)
    for _ in range(2):
        for batch_id, batch in enumerate(BATCHES):
            table.append(make_df(spark, batch, DDL), Step("load", batch_id))
        compact(table)
    assert_same_rows(table.read(), make_df(spark, ROWS, DDL))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "data")).select("day", "value"), table.read()
    )
    assert len(list_data_files(tmp_path)) == (3 if partition_by else 1)


def test_rewrite_aborts_on_row_count_mismatch(spark, tmp_path):
    table = make_populated_table(spark, tmp_path)
    with pytest.raises(RuntimeError, match="old ones stay"):
        table.rewrite(table.read([BUSY]).distinct(), [BUSY])
    assert_same_rows(table.read(), make_df(spark, ROWS, DDL))


def test_compacted_store_contains_all_loaded_readings(spark):
    expected_sql = """
        SELECT CASE WHEN regexp_full_match(date_text, '\\d\\d-\\d\\d-\\d{4}')
                    THEN CAST(try_strptime(date_text, '%m-%d-%Y') AS DATE) END AS day,
               count(*) AS n_rows, count(DISTINCT cell_name) AS n_cells, min(row_id) AS min_row_id,
               max(row_id) AS max_row_id, sum(dl_traffic_gb) FILTER (isfinite(dl_traffic_gb)) AS dl_traffic_gb,
               CAST(1 AS BIGINT) AS n_files
        FROM cell_kpis GROUP BY ALL
    """
    assert_same_rows(
        store_compaction(spark, data_dir("sf0.01")),
        run_sql(expected_sql, data_dir("sf0.01")),
    )
