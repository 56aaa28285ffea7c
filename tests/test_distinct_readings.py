import pytest
from pyspark.sql.functions import input_file_name

from mastwatch.sources.table import Step, Table
from mastwatch.streaming.history import DistinctReadings
from tests.support import NAN, date_text, readings, collect_sorted_rows


@pytest.fixture
def job(spark, tmp_path):
    return DistinctReadings(spark, str(tmp_path))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table write."""
    plans, original_save = [], Table._save

    def capture_plan_and_save(table, df, step):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(table, df, step)

    monkeypatch.setattr(Table, "_save", capture_plan_and_save)
    return plans


def write_batch(job, batch_id, rows):
    job.write(job.transform(readings(job.spark, rows)), Step("batch", batch_id))


def cells(count, day=0):
    return [
        {"date_text": date_text(day), "enodeb_name": "ENB", "local_cell_id": float(n)}
        for n in range(count)
    ]


def row_counts_per_file(job):
    return collect_sorted_rows(
        job.table.read().groupBy("day", input_file_name()).count(), "day", "count"
    )


def test_readings_and_stored_digests_are_each_shuffled_once(
    job, as_if_huge, written_plans
):
    write_batch(job, 0, cells(10) * 2 + cells(5, day=1))
    assert [count for _, count in row_counts_per_file(job)] == [10, 5]
    write_batch(job, 1, cells(12))
    assert [plan.count("- Exchange ") for plan in written_plans] == [1, 2]
    assert job.result().count() == 17


def test_splits_large_partitions_and_deduplicates_before_shuffle(
    job, as_if_huge, written_plans
):
    write_batch(job, 0, cells(300) * 2 + cells(1, day=1) * 200)
    row_counts = [count for _, count in row_counts_per_file(job)]
    assert sum(row_counts) == 301 and max(row_counts) <= 60
    assert "row_number(), 1, Partial" in written_plans[0]
    write_batch(job, 1, cells(301) + cells(2, day=1) * 100)
    assert job.result().count() == 303


def test_keeps_first_occurrence_of_edge_case_readings_across_batches(job):
    edge_cases = [
        {},
        {"date_text": "02-30-2024"},
        {"avg_users": NAN},
        {"date_text": "01-01-0001"},
    ]
    write_batch(job, 0, [])
    write_batch(job, 1, edge_cases[:3] * 2)
    write_batch(
        job, 2, [{**row, "row_id": 7} for row in edge_cases * 2 + [{"cell_name": ""}]]
    )
    write_batch(job, 3, edge_cases)
    assert collect_sorted_rows(job.result(), "row_id") == [(1,), (2,), (3,), (7,), (7,)]
