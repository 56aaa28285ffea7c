"""End-to-end CLI tests, from input files to published dashboard panels and models."""

import random
import re

from mastwatch.cli import main
from mastwatch.sources.table import Table
from tests.support import csv_line, data_dir, date_text, export, collect_sorted_rows


def write_export(path, days):
    rng = random.Random(9)
    lines = [
        csv_line(
            date_text=date_text(day),
            enodeb_name="ENB",
            local_cell_id=cell,
            cell_name=f"C{cell}",
            governorate="North",
            latitude=36.5,
            longitude=10,
            prb_load_dl=10 * cell,
            **{
                name: round(rng.uniform(1, 9), 2)
                for name in ("avg_users", "prb_load_ul", "dl_user_thrput_all")
            },
            call_setup_sr=99,
            ul_interference=-110,
        )
        for day in days
        for cell in range(7)
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(export(*lines))


def run(*args):
    main([str(arg) for arg in args])


def stored(spark, store_dir):
    return Table(spark, str(store_dir / "readings"), "day").read()


def test_pipeline_from_landing_dir_to_panels_and_models(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    store_dir = tmp_path / "store"
    for name, days in (("first.csv", range(20)), ("second.csv", range(20, 36))):
        write_export(landing_dir / name, days)
        run("ingest", landing_dir, work_dir, store_dir)
    run("backfill", work_dir / "archive", store_dir, "2024-04-02", "2024-04-03")
    assert (
        stored(spark, store_dir).count() == 36 * 7
        and len(list(landing_dir.iterdir())) == 2
    )

    run(
        "dashboard",
        store_dir,
        tmp_path / "panels",
        "--start",
        "2024-04-01",
        "--where",
        "cell_name != 'C6'",
    )
    bar_df = Table(spark, str(tmp_path / "panels" / "bar")).read()
    assert [name for _, name in collect_sorted_rows(bar_df, "rank", "cell_name")] == [
        "C5",
        "C4",
        "C3",
        "C2",
        "C1",
        None,
    ]

    run("forecast", store_dir, tmp_path / "models")
    run("detect", store_dir, tmp_path / "models")
    assert (
        Table(spark, str(tmp_path / "models" / "tracking" / "runs")).read().count() == 6
    )
    assert "neither" in capsys.readouterr().out

    run("compare", store_dir, tmp_path / "models")
    (best_model,) = re.findall(
        r"North\| *(\w+)\|[^\n]*\| +1\|[ \d-]+\|$",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    run("retrain", store_dir, tmp_path / "models", tmp_path / "registry", "2024-04-29")
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "registry" / "forecasters")).read(), "model"
    ) == [(best_model,)]


def test_all_load_modes_store_the_same_readings(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    write_export(exports_dir / "export.csv", range(2))
    run("convert", exports_dir, tmp_path / "converted")
    commands = {
        "plain": ["load", "--name", "first", exports_dir],
        "big": ["load", "--big-files", "--name", "first", exports_dir],
        "merged": ["load", "--merge", exports_dir],
        "indexed": ["index", "--name", "first", tmp_path / "converted" / "documents"],
    }
    for name, args in [*commands.items()] * 2:
        run(*args, tmp_path / name)
    first, *others = (
        collect_sorted_rows(
            stored(spark, tmp_path / name), "day", "cell_name", "avg_users"
        )
        for name in commands
    )
    assert len(first) == 14 and others == [first] * 3


def test_lists_and_runs_named_queries(spark, tmp_path, capsys):
    run("list")
    assert "top_five_cells" in capsys.readouterr().out
    run("query", "field_stats", data_dir("sf0.001"), "--output", tmp_path / "stats")
    assert spark.read.parquet(str(tmp_path / "stats")).count() == 1


def test_reconciles_exports_then_compacts_and_queries_registered_table(
    spark, tmp_path, capsys
):
    exports_dir = tmp_path / "exports"
    store_dir = tmp_path / "store"
    write_export(exports_dir / "export.csv", range(2))
    (exports_dir / "nothing.csv").touch()
    run("reconcile", exports_dir, tmp_path / "reconciled")
    assert re.search(r"empty\| +1\| +0\|", capsys.readouterr().out)
    run("load", exports_dir, store_dir, "--table", "from_the_command_line")
    run("load", exports_dir, store_dir)
    run("compact", store_dir)
    spark.sql("DROP VIEW from_the_command_line_view")
    spark.sql("DROP TABLE from_the_command_line")
    run(
        "sql",
        store_dir,
        "SELECT count(*) AS n, count(DISTINCT day, load_name) AS n FROM from_the_command_line_view",
    )
    assert "| 28|  2|" in capsys.readouterr().out
