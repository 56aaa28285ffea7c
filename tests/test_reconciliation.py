"""Tests for file discovery and row count reconciliation: every file is reported and lost rows are detected."""

import gzip
import json

import pytest

from mastwatch.jobs import reconciliation
from mastwatch.jobs.cleaning import convert_exports, build_export_documents
from mastwatch.jobs.reconciliation import (
    RowCountMismatchError,
    audit_row_counts,
    reconcile_folder,
    write_with_lineage,
)
from mastwatch.operators.payloads import file_status
from mastwatch.plans.ingestion.queries import csv_to_ndjson
from mastwatch.schema import EXPORT_HEADERS
from mastwatch.sources.exports import read_files
from mastwatch.sources.listing import can_list, list_files
from tests.support import (
    HEADER,
    with_read_counter,
    csv_line,
    data_dir,
    export,
    files,
    explain_plan,
    collect_sorted_rows,
)

VALID_COORDINATES = {"latitude": 36, "longitude": 10}
LINES = [
    csv_line(date_text="07-15-2024", **VALID_COORDINATES),
    *[csv_line(date_text="2024-07-15", latitude="NaN", longitude=10)] * 2,
    csv_line(latitude=36),
]
# Synthetic test data. The gzip file is intentionally unparseable: readers must not decompress it.
BODIES = {
    "blank.csv": b" \n\r\n",
    "empty.csv": b"",
    "header.csv": HEADER.encode(),
    "july/odd name %41 é.csv": export(*LINES),
    "july/week 2/empty.csv": b"",
    "lone.csv": LINES[0].encode(),
    "packed.csv.gz": gzip.compress(export(*LINES)),
    "resent.csv": export(*LINES),
}


@pytest.fixture
def exports(tmp_path):
    for name, body in {**BODIES, "_SUCCESS": b"", ".uploads/part.csv": b"x"}.items():
        (tmp_path / "the exports" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "the exports" / name).write_bytes(body)
    return tmp_path / "the exports"


def test_list_files_is_recursive_and_skips_hidden_files(spark, exports):
    assert collect_sorted_rows(list_files(spark, f"{exports}/"), "name", "n_bytes") == [
        (name, len(body)) for name, body in BODIES.items()
    ]


def test_directory_and_glob_reads_return_same_files_including_empty_ones(
    spark, exports
):
    assert can_list(spark, str(exports)) and not can_list(spark, f"{exports}*")
    listed_df = read_files(spark, str(exports))
    assert collect_sorted_rows(listed_df, "body") == sorted(
        (body,) for body in BODIES.values()
    )
    assert collect_sorted_rows(read_files(spark, f"{exports}*")) == collect_sorted_rows(
        listed_df
    )
    assert (
        collect_sorted_rows(
            file_status(listed_df).filter("n_bytes = 0"), "file_name", "status"
        )
        == [("empty.csv", "empty")] * 2
    )


def test_read_files_supports_hadoop_only_file_systems(spark, exports):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./in", exports.as_uri()
    )
    assert collect_sorted_rows(
        read_files(spark, "viewfs://exports/in"), "body"
    ) == sorted((body,) for body in BODIES.values())


def test_report_covers_every_file_and_audit_detects_corrupted_output(
    spark, exports, tmp_path
):
    report_df = reconcile_folder(spark, str(exports), str(tmp_path / "out"))
    assert collect_sorted_rows(
        report_df,
        "file_name",
        "status",
        "n_parsed",
        "n_geo_filled",
        "n_dates_lost",
        "n_written",
    ) == [
        ("blank.csv", "empty", 0, 0, 0, 0),
        *[("empty.csv", "empty", 0, 0, 0, 0)] * 2,
        ("header.csv", "header_only", 0, 0, 0, 0),
        ("lone.csv", "no_rows", 0, 0, 0, 0),
        ("odd name %41 é.csv", "ok", 4, 3, 2, 4),
        ("packed.csv.gz", "error", 0, 0, 0, 0),
        ("resent.csv", "ok", 4, 3, 2, 4),
    ]
    assert collect_sorted_rows(report_df.dropna(), "error") == [
        ("the body is not valid UTF-8",)
    ]
    lines = [
        line
        for (line,) in collect_sorted_rows(
            spark.read.text(str(tmp_path / "out" / "cleaned")), "value"
        )
    ]
    assert [list(json.loads(line)) for line in lines[:8]] == [
        [*EXPORT_HEADERS, "location", "origin"]
    ] * 8

    # Truncate one document to simulate corrupted output.
    (tmp_path / "damaged.json").write_text("\n".join([lines[0][:100], *lines[1:]]))
    mismatched_df = audit_row_counts(spark, str(tmp_path / "damaged.json")).filter(
        "NOT balanced"
    )
    assert collect_sorted_rows(mismatched_df, "n_parsed", "n_written") == [
        (4, 3),
        (None, 1),
    ]


def test_rows_lost_in_cleaning_are_reported_and_fail_the_job(
    spark, exports, tmp_path, monkeypatch
):
    original_clean = reconciliation.clean
    monkeypatch.setattr(
        reconciliation,
        "clean",
        lambda df: original_clean(df).filter("line_no IS DISTINCT FROM 2"),
    )
    with pytest.raises(RowCountMismatchError, match="6 of 8 rows"):
        reconcile_folder(spark, str(exports), str(tmp_path / "out"))
    report_df = spark.read.parquet(str(tmp_path / "out" / "report"))
    assert (
        collect_sorted_rows(report_df.filter("NOT balanced"), "n_parsed", "n_written")
        == [(4, 3)] * 2
    )


def test_each_file_is_read_once(spark, tmp_path):
    files_df, n_read = with_read_counter(files(spark, *BODIES.values()))
    assert write_with_lineage(
        files_df, str(tmp_path / "out")
    ) == 8 and n_read.value == len(BODIES)


def test_convert_exports_validates_written_count_against_report(spark, tmp_path):
    files_df = files(spark, *BODIES.values())
    documents_df, n_built = with_read_counter(build_export_documents(files_df))
    assert (
        convert_exports(files_df, str(tmp_path / "whole"), documents_df)
        == n_built.value
        == 8
    )
    assert convert_exports(files(spark, b""), str(tmp_path / "none")) == 0
    with pytest.raises(RowCountMismatchError, match="6 documents"):
        convert_exports(
            files_df, str(tmp_path / "short"), documents_df.filter("line_no > 2")
        )


def test_csv_to_ndjson_result_does_not_reparse_input(spark):
    plan = explain_plan(csv_to_ndjson(spark, data_dir("sf0.001")))
    assert "from_csv" not in plan and "parquet" not in plan
