"""Tests for scanning directories with many small files. The unusual file names and malformed bytes are synthetic."""

import gzip

import pytest

from mastwatch.sources.exports import read_csv, read_ndjson
from tests.conftest import settings
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    export,
    explain_plan,
    collect_sorted_rows,
)

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
LINES = [csv_line(avg_users=number) for number in range(300)]
SMALL_FILES = {
    "blank.csv": " \n\r\n \r".encode(),
    "breaks.csv": "\n\r\r\n \rh\r\na\rb\n\nh\nc\x0bd\x85e f\r\n\r\n".encode(),
    "empty.csv": b"",
    "header.csv": HEADER.encode(),
    "latin.csv": b"caf\xe9\ncaf\xe8\ncaf\xe9\n\x00\xff\xc3",
    "mark only.csv": BYTE_ORDER_MARK,
    "marked.csv": BYTE_ORDER_MARK + b"h\nh\n" + BYTE_ORDER_MARK + b"h\n",
    "odd %41 é\xa0#?[1]{2}^`|<>\"+&=@,;'~!$(*).csv": export(*LINES[:2]),
    "upload.csv._COPYING_": export(*LINES[:2]),
    "_hidden.csv": export(*LINES[:2]),
}
OTHER_FILES = {
    "big [1] {a,b} %41*.csv": export(*LINES),
    "packed.csv.gz": gzip.compress(export(*LINES[:2])),
}


def write(folder, contents_by_name):
    for name, content in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize(
    "name", ["{0}.csv", "day={1}/{0}.csv"], ids=["flat", "partitioned"]
)
def test_small_files_are_listed_on_executors_and_read_once(spark, tmp_path, name):
    folder = write(
        tmp_path, {name.format(i, i % 3): export(LINES[i]) for i in range(100)}
    )
    df = read_csv(spark, folder)
    assert df.inputFiles() == [] and "Join" not in explain_plan(df)
    assert collect_sorted_rows(df, "avg_users") == [(i,) for i in range(100)]


@pytest.mark.parametrize("prefix", ["", "day=1/"], ids=["flat", "partitioned"])
def test_directory_and_glob_scans_return_same_rows_and_ids(
    spark, tmp_path, any_size, prefix
):
    folder = write(
        tmp_path / "the exports",
        {prefix + name: body for name, body in (SMALL_FILES | OTHER_FILES).items()},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(spark, folder)
        assert (
            len(df.inputFiles()) == len(OTHER_FILES)
            and df.count() == 3 + 2 + 1 + 2 + 300 + 2
        )
        assert_same_rows(df, read_csv(spark, f"{folder}*"))
        columns = ("document_id", "received_at", "CAST(document AS binary)")
        assert_same_rows(
            *(
                read_ndjson(spark, path).selectExpr(*columns)
                for path in (folder, f"{folder}*")
            )
        )


def test_scan_skips_non_partition_subdirectories(spark, tmp_path):
    folder = write(
        tmp_path, {"new.csv": export(LINES[1]), "archive/old.csv": export(LINES[2])}
    )
    assert collect_sorted_rows(read_csv(spark, folder), "avg_users") == [(1,)]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == []
