from datetime import date, datetime, time, timedelta, timezone

import pytest

from mastwatch.jobs import loading
from mastwatch.operators.cleaning import clean
from mastwatch.operators.filters import Box, TimeRange, filter_bounding_box
from mastwatch.schema import EXPORT_COLUMNS
from mastwatch.session import create_namespace
from mastwatch.sources.catalog import SCHEMAS
from mastwatch.sources.store import DataView, ReadingStore
from mastwatch.sources.table import Step, Table
from tests.odd_data import make_edge_case_readings
from tests.support import (
    INF,
    NAN,
    RECEIVED_AT,
    assert_same_rows,
    with_read_counter,
    csv_line,
    export,
    files,
    make_df,
    explain_plan,
    readings,
    collect_sorted_rows,
    stop,
)

CELL = {"enodeb_name": "ENB", "local_cell_id": 1.0}


@pytest.fixture
def store(spark, tmp_path):
    return ReadingStore(spark, str(tmp_path / "store"))


def make_three_day_readings(spark, **fields):
    """Return one cleaned reading per day for 14, 15 and 16 July."""
    return clean(
        readings(
            spark, [{"date_text": f"07-{day}-2024", **fields} for day in (14, 15, 16)]
        )
    )


def test_load_preserves_all_fields_of_stored_and_rejected_readings(spark, store):
    cleaned_df = clean(readings(spark, make_edge_case_readings()))
    for _ in range(2):
        ReadingStore(spark, store.path).load(cleaned_df, Step("first"))
    columns = ["row_id", "received_at", *EXPORT_COLUMNS, "location", "ts"]
    assert_same_rows(
        store.readings.read()
        .select(*columns)
        .union(store.rejects.read().select(*columns)),
        cleaned_df.select(*columns),
    )
    assert set(collect_sorted_rows(store.rejects.read(), "reason")) == {
        ("out of range: latitude",),
        ("out of range: longitude",),
    }


def test_other_sessions_see_each_committed_load_once_in_catalog(spark, tmp_path):
    table_name = f"{create_namespace(spark, str(tmp_path))}.network_data"
    reader_session = spark.newSession()
    store = ReadingStore(spark, str(tmp_path), table_name)
    df, read_count = with_read_counter(
        make_three_day_readings(spark).union(
            make_three_day_readings(spark, latitude=95.0)
        )
    )

    def count_rows_by_load():
        count_dfs = (
            reader_session.table(table_name + suffix).groupBy("load_name").count()
            for suffix in ("", "_view", "_rejects")
        )
        (counts,) = {tuple(collect_sorted_rows(count_df)) for count_df in count_dfs}
        return dict(counts)

    assert count_rows_by_load() == {}
    store.load(df, Step("a"))
    assert count_rows_by_load() == {"a": 3} and read_count.value == 6
    store.stage(df, Step("b"))
    assert count_rows_by_load() == {"a": 3}
    for load_name in ("b", "a", "b"):
        ReadingStore(spark, store.path).load(df, Step(load_name))
    assert count_rows_by_load() == {"a": 3, "b": 3} and read_count.value == 18
    assert [
        column.name
        for column in reader_session.catalog.listColumns(table_name)
        if column.isPartition
    ] == ["day", "load_name"]


def test_retrying_interrupted_load_does_not_duplicate_rejects(
    spark, store, monkeypatch
):
    df = make_three_day_readings(spark).union(
        make_three_day_readings(spark, longitude=181.0)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.readings, "_publish", stop)
        store.load(df, Step("load"))
    assert (store.view.rows().count(), store.rejects.read().count()) == (0, 3)
    store.load(df, Step("load"))
    assert (store.view.rows().count(), store.rejects.read().count()) == (3, 3)


def test_reopening_store_preserves_view_definition(spark, store):
    spark.sql(
        f"ALTER VIEW {store.view.name} SET TBLPROPERTIES (time_field = 'received_at')"
    )
    assert ReadingStore(spark, store.path).view.time_field == "received_at"


def test_view_prunes_partitions_and_pushes_down_bounding_box_filter(spark, store):
    view = DataView(spark, store.view.name)
    assert view.rows().isEmpty()
    store.load(make_three_day_readings(spark, latitude=36.0, longitude=10.0))
    time_range = TimeRange(
        datetime(2024, 7, 14, 1, tzinfo=timezone.utc),
        datetime(2024, 7, 15, tzinfo=timezone.utc),
    )
    filtered_df = filter_bounding_box(view.rows(time_range), Box(9, 35, 11, 37))
    assert collect_sorted_rows(filtered_df, "day") == [(date(2024, 7, 15),)]
    assert (
        spark.sql(f"SELECT count({view.time_field}) FROM {view.name}").first()[0] == 3
    )
    assert {file.split("/")[-2] for file in filtered_df.inputFiles()} == {
        "day=2024-07-14",
        "day=2024-07-15",
    }
    plan = explain_plan(filtered_df)
    assert "<= 2024-07-15" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert "GreaterThanOrEqual(location.lat,35.0)" in plan


def test_undecodable_files_are_quarantined(spark, store):
    loading.load_files(files(spark, export(csv_line(cell_name="A")), b"\xff"), store)
    quarantined_df = Table(spark, f"{store.path}/undecodable_files").read()
    assert collect_sorted_rows(quarantined_df, "body", "reason") == [
        (b"\xff", "the body is not valid UTF-8")
    ]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    table_df = make_three_day_readings(spark, **CELL, avg_users=1.0, avg_ta=1.0)
    lines = [
        csv_line(**CELL, date_text="07-15-2024", avg_users=users) for users in (2, 3)
    ]
    on_time_df = files(spark, export(*lines, csv_line(date_text="07-15-2024")))
    stale_body = export(
        *(csv_line(**CELL, date_text=f"07-{day}-2024", avg_users=4) for day in (16, 17))
    )
    stale_df = make_df(
        spark,
        [(9, "earlier.csv", RECEIVED_AT - timedelta(1), stale_body)],
        SCHEMAS["kpi_files"],
    )
    first_store, second_store = (
        ReadingStore(spark, str(tmp_path / name)) for name in ("first", "second")
    )

    first_store.merge(table_df)
    unaffected_files = first_store.readings.read([date(2024, 7, 14)]).inputFiles()
    for files_df in (on_time_df, stale_df, on_time_df):
        loading.upsert_files(files_df, first_store)
    for files_df in (stale_df, on_time_df):
        loading.upsert_files(files_df, second_store)
    second_store.merge(table_df)

    assert [
        row[1:]
        for row in collect_sorted_rows(
            first_store.readings.read(), "day", "source", "avg_users", "avg_ta"
        )
    ] == [
        ("table", 1.0, 1.0),
        ("file", 3.0, None),
        ("table", 1.0, 1.0),
        ("file", 4.0, None),
    ]
    assert_same_rows(first_store.readings.read(), second_store.readings.read())
    assert (
        first_store.readings.read([date(2024, 7, 14)]).inputFiles() == unaffected_files
    )
    assert collect_sorted_rows(first_store.rejects.read(), "line_no", "reason") == [
        (4, "no day, site or local cell")
    ]


def test_merge_handles_calendar_boundary_dates(spark, store):
    days = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    df = clean(
        readings(
            spark,
            [{**CELL, "date_text": f"{day:%m-%d}-{day.year:04d}"} for day in days],
        )
    )
    for _ in range(2):
        store.merge(df)
    assert collect_sorted_rows(store.readings.read(), "day", "ts") == [
        (day, datetime.combine(day, time())) for day in days
    ]


def test_merge_preserves_existing_readings_without_merge_key(spark, store):
    store.load(clean(readings(spark, [{"date_text": "07-15-2024"}] * 2)))
    loading.upsert_files(
        files(spark, export(csv_line(**CELL, date_text="07-15-2024"))), store
    )
    assert store.readings.read().count() == 3


def test_initial_merge_scans_input_once_each_for_readings_and_rejects(spark, store):
    df, read_count = with_read_counter(
        make_three_day_readings(spark, **CELL).union(make_three_day_readings(spark))
    )
    store.merge(df)
    assert read_count.value == 2 * 6
    assert (store.readings.read().count(), store.rejects.read().count()) == (3, 3)


def test_merge_scans_target_partitions_once_and_deduplicates_before_shuffle(
    spark, store, monkeypatch
):
    store.merge(make_three_day_readings(spark, **CELL))
    plans = []
    monkeypatch.setattr(
        store.readings, "replace", lambda df, days: plans.append(explain_plan(df))
    )
    store.merge(make_three_day_readings(spark, **CELL))
    assert plans[0].count(") Scan parquet") == 1
    assert "row_number(), 1, Partial" in plans[0]


def test_merge_deduplicates_only_readings_with_merge_key(spark, store):
    cells = [
        CELL,
        {"local_cell_id": 1.0},
        *({**CELL, "local_cell_id": cell_id} for cell_id in (None, NAN, INF, -INF)),
    ]
    df = clean(
        readings(
            spark, [{**cell, "date_text": "07-15-2024"} for cell in cells] + [CELL]
        )
    )
    duplicated_df = df.union(df)
    keyless_df = df.filter("row_id > 1")
    for _ in range(2):
        store.append(duplicated_df)
    for _ in range(2):
        store.merge(duplicated_df)
    columns = ["row_id", "day", *EXPORT_COLUMNS]
    expected_df = df.union(keyless_df).union(keyless_df).union(keyless_df)
    assert_same_rows(
        store.readings.read().select(*columns), expected_df.select(*columns)
    )
    assert collect_sorted_rows(store.rejects.read(), "row_id") == collect_sorted_rows(
        keyless_df.union(keyless_df), "row_id"
    )


def test_backfill_overwrites_partitions_even_without_new_rows_and_is_retryable(
    spark, store, monkeypatch
):
    store.append(make_three_day_readings(spark, cell_name="old"))
    body = export(
        *(csv_line(date_text=f"07-{day}-2024", cell_name="new") for day in (14, 15, 15))
    )
    archive_df = files(spark, body, body)
    days = (date(2024, 7, 15), date(2024, 7, 16))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", stop)
        loading.backfill(archive_df, store, *days)
    assert (
        collect_sorted_rows(
            ReadingStore(spark, store.path).readings.read(), "cell_name"
        )
        == [("old",)] * 3
    )
    for _ in range(2):
        loading.backfill(archive_df, store, *days)
    assert collect_sorted_rows(store.readings.read(), "day", "cell_name") == [
        (date(2024, 7, 14), "old"),
        *[(days[0], "new")] * 2,
    ]
