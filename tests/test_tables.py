import shutil
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from mastwatch.session import (
    SHARED_FOLDER_CONF,
    new_output_path,
    run_concurrently,
    get_shared_folder,
)
from mastwatch.sources.folders import Folder
from mastwatch.sources.table import Step, Table, stage_routed
from tests.support import with_read_counter, make_df, collect_sorted_rows, stop

MONDAY = date(2024, 7, 15)
TUESDAY = date(2024, 7, 16)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), partition_by="day")


def days(spark, *rows):
    return make_df(spark, rows, "day date, key string, value int")


def test_create_does_not_overwrite_existing_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(days(spark).schema)
    assert table.read().schema == days(spark).schema and table.read().isEmpty()
    table.append(days(spark, (MONDAY, "a", 1)))
    table.create(spark.range(1).schema)
    assert collect_sorted_rows(Table(spark, table.path, "day").read()) == [
        (MONDAY, "a", 1)
    ]


def test_append_is_idempotent_per_load_id(spark, table):
    for load_id in (
        Step("load"),
        Step("load"),
        Step("stream", 0),
        Step("stream", 1),
        Step("stream", 1),
    ):
        Table(spark, table.path, "day").append(
            days(spark, (MONDAY, load_id.name, load_id.number)), load_id
        )
    assert collect_sorted_rows(table.read(), "key", "value") == [
        ("load", 0),
        ("stream", 0),
        ("stream", 1),
    ]


def test_replayed_load_is_skipped_after_1001_later_loads(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    first_load = table.stage(spark.range(1), Step("first"))
    first_load.publish()
    # To avoid a thousand Spark jobs, copy the first load's files and register the copies in the catalog in bulk.
    monkeypatch.setattr(table, "_alter", lambda added, dropped: None)
    for i in range(1001):
        other_load = table._new_load(Step(f"other {i}"))
        shutil.copytree(tmp_path / first_load.folder, tmp_path / other_load.folder)
        other_load.publish()
    spark.sql(f"DROP TABLE {table.name}")
    for load_name in ("first", "other 0", "other 1000"):
        Table(spark, table.path).append(spark.range(1), Step(load_name))
    assert collect_sorted_rows(
        spark.sql(f"SELECT count(*), count(DISTINCT load_name) FROM {table.name}")
    ) == [(1002, 1002)]


def test_load_names_and_paths_support_special_characters(spark, tmp_path):
    names = [
        "it's \\ ${spark.app.name}",
        "a/b=c%20 *?[x]",
        "_hidden",
        "\u00e9 \u4e2d",
        "NULL",
        "007",
    ]
    table = Table(spark, str(tmp_path / "o'dd %41 \u00e9"), "day")
    for name in names * 2:
        table.append(days(spark, (None, name, 1)), Step(name))
    Table(spark, table.path).refresh()
    assert collect_sorted_rows(spark.table(table.name), "key", "load_name") == sorted(
        zip(names, names)
    )
    table.replace(days(spark, (None, "last", 2)))
    assert (
        collect_sorted_rows(table.read(), "key")
        == collect_sorted_rows(table.snapshot(), "key")
        == [("last",)]
    )


def test_registering_in_new_catalog_exposes_only_current_rows(spark, tmp_path):
    table_name = f"ns_{tmp_path.name}.figures"
    table = Table(spark, str(tmp_path), "day", name=table_name)
    table.append(
        days(spark, (MONDAY, "replaced", 1), (TUESDAY, "kept", 2)), Step("first")
    )
    table.replace(days(spark, (MONDAY, "new", 3)), [MONDAY])
    table.stage(days(spark, (TUESDAY, "stopped", 4)))
    spark.sql(f"DROP DATABASE ns_{tmp_path.name} CASCADE")
    Table(spark, table.path).append(days(spark, (MONDAY, "replayed", 5)), Step("first"))
    assert collect_sorted_rows(spark.table(table_name), "day", "key") == [
        (MONDAY, "new"),
        (TUESDAY, "kept"),
    ]
    assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"
    with pytest.raises(ValueError, match="is taken"):
        Table(spark, str(tmp_path / "elsewhere"), name=table_name).append(days(spark))


@pytest.mark.parametrize("reopened", [False, True])
def test_recovers_from_crash_between_commit_marker_and_catalog_update(
    spark, table, monkeypatch, reopened
):
    table.append(days(spark, (MONDAY, "old", 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_alter", lambda _, added, dropped: added and stop())
        table.replace(days(spark, (MONDAY, "new", 2)), step=Step("second"))
    assert collect_sorted_rows(spark.table(table.name), "key") == [("old",)]
    (Table(spark, table.path) if reopened else table).replace(
        days(spark, (MONDAY, "again", 3)), step=Step("second")
    )
    assert collect_sorted_rows(spark.table(table.name), "key") == [("new",)]


def test_upsert_preserves_writes_made_through_another_catalog(spark, table):
    table.append(days(spark, (MONDAY, "a", 1), (MONDAY, "b", 1)))
    # A second table name for the same path has its own partition metadata, which simulates another catalog.
    Table(spark, table.path, name=f"{table.name}_elsewhere").upsert(
        days(spark, (MONDAY, "a", 2)), ["key"]
    )
    table.upsert(days(spark, (MONDAY, "b", 3)), ["key"])
    assert (
        collect_sorted_rows(table.read(), "key", "value")
        == collect_sorted_rows(table.snapshot(), "key", "value")
        == [("a", 2), ("b", 3)]
    )


def test_concurrent_appends_are_atomic_for_readers(spark, table):
    df = spark.range(150).selectExpr(
        "date_add(DATE '2024-01-01', int(id)) AS day", "'a' AS key", "1 AS value"
    )
    table_name = table.create(df.schema).name
    partition_counts = {0}
    staged_loads = [
        Table(spark, table.path).stage(df, Step(load_name))
        for load_name in ("one", "two", "two")
    ]

    def poll_partition_count():
        deadline = time.monotonic() + 120
        while 300 not in partition_counts and time.monotonic() < deadline:
            partition_counts.add(
                len(spark.sql(f"SHOW PARTITIONS {table_name}").collect())
            )

    run_concurrently(
        spark, poll_partition_count, staged_loads[0].publish, staged_loads[1].publish
    )
    staged_loads[2].publish()
    assert partition_counts - {150} == {0, 300} and table.read().count() == 300


def test_stage_routed_writes_multiple_tables_in_one_pass(spark, table, tmp_path):
    tables = {
        "stored": table.create(days(spark).schema),
        "aside": Table(spark, str(tmp_path / "aside")).create(
            "key string, note string"
        ),
        "unused": Table(spark, str(tmp_path / "unused")).create("key string"),
    }
    df, read_count = with_read_counter(
        days(spark, (MONDAY, "stored", 1), (None, "stored", 2), (TUESDAY, "aside", 3))
    )
    staged_load = stage_routed(
        df.selectExpr("*", "key AS outcome", "'why' AS note"), tables, Step("load")
    )
    assert table.read().isEmpty() and tables["aside"].read().isEmpty()
    staged_load.publish()
    assert [collect_sorted_rows(target.read()) for target in tables.values()] == [
        [(MONDAY, "stored", 1), (None, "stored", 2)],
        [("aside", "why")],
        [],
    ]
    assert read_count.value == 3 and all(
        target.has_done(Step("load")) and not target.superseded()
        for target in tables.values()
    )
    assert len(list((tmp_path / "aside").rglob("*.parquet"))) == 1


def test_replace_aborts_on_row_count_mismatch(spark, table, monkeypatch):
    table.append(days(spark, (MONDAY, "a", 1)))
    original_save = table._save
    monkeypatch.setattr(
        table,
        "_save",
        lambda df, load_id: original_save(df.filter("value = 2"), load_id),
    )
    with pytest.raises(RuntimeError, match="old ones stay"):
        table.replace(days(spark, (MONDAY, "b", 2), (MONDAY, "c", 3)))
    assert collect_sorted_rows(table.read(), "key") == [("a",)]


def test_replace_preserves_other_partitions_and_existing_snapshots(spark, table):
    table.append(days(spark, (MONDAY, "a", 1), (TUESDAY, "b", 2), (None, "c", 3)))
    snapshot_df = table.snapshot()
    files_before = set(Path(table.path).rglob("*"))
    table.replace(days(spark, (None, "d", 4)), [MONDAY, None])
    assert collect_sorted_rows(table.read()) == [(TUESDAY, "b", 2), (None, "d", 4)]
    assert collect_sorted_rows(table.read([TUESDAY])) == [(TUESDAY, "b", 2)]
    assert snapshot_df.count() == 3 and files_before < set(Path(table.path).rglob("*"))
    assert sorted(Path(folder).name for folder in table.superseded()) == [
        "day=2024-07-15",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_superseded_excludes_unrelated_directories(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    table = Table(spark, str(tmp_path))
    for _ in range(2):
        table.replace(spark.range(1))
    assert [Path(folder).parent.name[:6] for folder in table.superseded()] == ["write="]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.upsert(
        days(spark, (MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "b", 3)),
        ["day", "key"],
    )
    monday_files = table.read([MONDAY]).inputFiles()
    table.upsert(days(spark, (TUESDAY, "a", 4), (TUESDAY, "c", 5)), ["day", "key"])
    assert collect_sorted_rows(table.read(), "value") == [(1,), (3,), (4,), (5,)]
    assert table.read([MONDAY]).inputFiles() == monday_files


def test_sparse_table_coalesces_output_files(spark, tmp_path):
    quarantine = Table(spark, str(tmp_path), sparse=True)
    quarantine.append(spark.range(20, numPartitions=20))
    assert (quarantine.read().count(), len(quarantine.read().inputFiles())) == (20, 1)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(days(spark, (MONDAY, "a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("failing on purpose")),
            step=Step("retry"),
        )
    assert collect_sorted_rows(table.read(), "value") == [(1,)] and not table.has_done(
        Step("retry")
    )


def test_publish_fails_if_file_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("notes/first", "é")
    with pytest.raises(FileExistsError):
        folder.publish("notes/first", "other")
    assert folder.read("notes/first") == "é"


def test_output_path_uses_configured_shared_folder():
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    cluster_session = SimpleNamespace(
        sparkContext=spark_context, conf={SHARED_FOLDER_CONF: "hdfs://cluster/scratch/"}
    )
    assert new_output_path(cluster_session, "store").startswith(
        "hdfs://cluster/scratch/store-"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_returns_results_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
