"""Tests for parsing raw export files. The malformed lines and bytes are synthetic test data."""

import csv
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from mastwatch.jobs.cleaning import convert_exports, quarantine_malformed_lines
from mastwatch.operators import payloads
from mastwatch.schema import EXPORT_COLUMNS, EXPORT_FIELDS, EXPORT_HEADERS
from mastwatch.sources.catalog import read_table
from mastwatch.sources.exports import read_csv
from mastwatch.sources.table import Table
from tests.conftest import settings as session_settings
from tests.support import (
    HEADER,
    INF,
    assert_same_rows,
    csv_line,
    data_dir,
    export,
    files,
    collect_sorted_rows,
)

NUMBER_PATTERN = re.compile(
    r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf) *"
)
BYTE_FRAGMENTS = [
    *(text.encode() for text in 'ab,"1.e é\t\xa0\n\r\x0b\x0c\x1c\x1e\x85  \ufeff'),
    b"\xed\xa0\x80",
    b"\xc3",
]
BODIES = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join),
    min_size=40,
    max_size=40,
)


def reference_split_lines(body: bytes) -> list[tuple[int, str]]:
    try:
        lines = [line for line in body.decode().splitlines() if line.strip()]
    except UnicodeDecodeError:
        return []
    return [
        (line_no, line) for line_no, line in enumerate(lines, 1) if line != lines[0]
    ]


def reference_parse_values(line: str) -> list:
    raw_values = next(csv.reader([line])) + [""] * len(EXPORT_FIELDS)
    return [
        (
            (text or None)
            if field.type == "string"
            else float(text) if NUMBER_PATTERN.fullmatch(text) else None
        )
        for field, text in zip(EXPORT_FIELDS, raw_values)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(BODIES)
def test_lines_and_fields_match_python_reference_parser(spark, bodies):
    expected = [
        (batch_id, *line)
        for batch_id, body in enumerate(bodies, 1)
        for line in reference_split_lines(body)
    ]
    files_df = files(spark, *bodies)
    assert (
        collect_sorted_rows(
            payloads.explode_data_lines(files_df), "batch_id", "line_no", "line"
        )
        == expected
    )
    parsed_rows = collect_sorted_rows(
        payloads.parse_files(files_df), "batch_id", "line_no", *EXPORT_COLUMNS
    )
    assert parsed_rows == [
        (batch_id, line_no, *reference_parse_values(line))
        for batch_id, line_no, line in expected
    ]


def test_unsupported_number_formats_parse_as_null(spark):
    valid_numbers = {
        " 8 ": 8.0,
        "1e3": 1000.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "Inf": INF,
        "-Inf": -INF,
        '"7"': 7.0,
    }
    raw_values = [
        *valid_numbers,
        "NIL",
        "/0",
        "97%",
        '"1,5"',
        "5d",
        "0x1p3",
        "Infinity",
        "nan",
        "\t1",
        "١",
        "",
    ]
    parsed_df = payloads.parse_files(
        files(spark, export(*(csv_line(avg_users=text) for text in raw_values)))
    )
    assert [
        value for _, value in collect_sorted_rows(parsed_df, "line_no", "avg_users")
    ] == [valid_numbers.get(text) for text in raw_values]


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a,""' * 50_000
    parsed_df = payloads.parse_files(
        files(
            spark, export(csv_line(enodeb_function_name=f'"{name}"', governorate="G"))
        )
    )
    assert collect_sorted_rows(parsed_df, "enodeb_function_name", "governorate") == [
        (name.replace('""', '"'), "G")
    ]


def test_every_file_gets_a_status(spark):
    expected_by_body = {
        b"": ("empty", 0),
        b" \t\r\n": ("empty", 0),
        export(): ("header_only", 0),
        b" " + export(): ("no_rows", 0),
        export(HEADER): ("no_rows", 0),
        b"1,2": ("no_rows", 0),
        b"1,2\n3,4": ("ok", 1),
        f"{HEADER}\r\nx\r\n\r\nx\r\n".encode(): ("ok", 2),
        b"\xff\xfe": ("error", 0),
    }
    statuses = collect_sorted_rows(
        payloads.file_status(files(spark, *expected_by_body)),
        "batch_id",
        "status",
        "n_rows",
        "n_bytes",
    )
    assert [row[1:] for row in statuses] == [
        (*expected, len(body)) for body, expected in expected_by_body.items()
    ]


def test_headers_are_validated_column_by_column(spark):
    reordered_headers = [
        *EXPORT_HEADERS[:10],
        "Longitude",
        "Latitude",
        *EXPORT_HEADERS[12:],
    ]
    expected_by_header = {
        HEADER: (68, 0, None, "match"),
        ",".join(reordered_headers): (68, 2, 11, "reordered"),
        "\ufeff" + HEADER: (68, 1, 1, "changed"),
        HEADER + ",More": (69, 0, None, "changed"),
        "Date,eNodeB Name": (2, 66, 3, "changed"),
        HEADER.replace(",", ";"): (1, 68, 1, "absent"),
    }
    checks_df = payloads.check_headers(
        files(
            spark,
            *(f"\n{header}\nx".encode() for header in expected_by_header),
            b"",
            b"\xff",
        )
    )
    rows = collect_sorted_rows(
        checks_df, "batch_id", "n_fields", "n_wrong", "first_wrong", "verdict"
    )
    assert [row[1:] for row in rows] == list(expected_by_header.values())


def test_malformed_lines_are_quarantined_with_file_and_reason(spark, tmp_path):
    body = export(
        csv_line(cell_name="97%"),
        "a,b,x",
        csv_line(latitude="N/A", avg_ta="--"),
        csv_line() + ",NIL",
    )
    quarantine_malformed_lines(files(spark, body), str(tmp_path))
    assert collect_sorted_rows(
        Table(spark, str(tmp_path)).read(),
        "line_no",
        "file_name",
        "first_bad",
        "reason",
    ) == [
        (
            3,
            "file_1.csv",
            "frequency_band",
            "3 fields instead of 68; no number in frequency_band",
        ),
        (4, "file_1.csv", "latitude", "no number in latitude, avg_ta"),
        (5, "file_1.csv", None, "69 fields instead of 68"),
    ]


def test_converted_documents_match_cleaned_values(spark, tmp_path):
    files_df = read_table(spark, data_dir("sf0.01"), "kpi_files")
    convert_exports(files_df, str(tmp_path))

    def parse_non_finite(value):
        return float(value) if value in ("NaN", "Infinity", "-Infinity") else value

    expected = []
    for (body,) in files_df.select("body").collect():
        for _, line in reference_split_lines(bytes(body)):
            document = dict(zip(EXPORT_HEADERS, reference_parse_values(line)))
            for name in ("Latitude", "Longitude"):
                document[name] = (
                    0.0
                    if document[name] is None or document[name] != document[name]
                    else document[name]
                )
            date_match = re.fullmatch(
                r"(0[78])-([012]\d|3[01])-(2024)", document["Date"] or ""
            )
            document["Date"] = date_match and date_match.expand(
                r"\3-\1-\2T00:00:00.000Z"
            )
            expected.append(
                {
                    **document,
                    "location": {
                        "lat": document["Latitude"],
                        "lon": document["Longitude"],
                    },
                }
            )
    written = [
        json.loads(
            line,
            object_hook=lambda obj: {
                name: parse_non_finite(value) for name, value in obj.items()
            },
        )
        for part_file in (tmp_path / "documents").glob("part-*")
        for line in part_file.read_bytes().splitlines()
    ]
    assert len(written) > 1000 and sorted(map(repr, written)) == sorted(
        map(repr, expected)
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert sum(n_rows for (n_rows,) in collect_sorted_rows(report_df, "n_rows")) == len(
        written
    )
    assert set(collect_sorted_rows(report_df.filter("status = 'error'"), "error")) == {
        ("the body is not valid UTF-8",)
    }


def test_splittable_reader_matches_line_parser(spark, tmp_path):
    lines = [
        csv_line(
            date_text="07-15-2024", cell_name='"A,""1"""', avg_users=" 2 ", avg_ta="NIL"
        ),
        "x,y",
        HEADER,
    ]
    body = export(*lines, "", csv_line(governorate=" G ") + ",extra", lines[0])
    (tmp_path / "export.csv").write_bytes(body)
    scanned_df = read_csv(spark, str(tmp_path))
    assert_same_rows(
        scanned_df.select(*EXPORT_COLUMNS),
        payloads.parse_files(files(spark, body)).select(*EXPORT_COLUMNS),
    )
    assert scanned_df.select("row_id").distinct().count() == 4


def test_large_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        export(*(csv_line(avg_users=i % 500) for i in range(1000)))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        rows = collect_sorted_rows(
            read_csv(spark, str(tmp_path)).select(
                "avg_users", "row_id", spark_partition_id()
            )
        )
    users, row_ids, partition_ids = zip(*rows)
    assert (
        list(users) == sorted([*range(500)] * 2)
        and len(set(row_ids)) == 1000
        and len(set(partition_ids)) > 5
    )


def test_header_detection_and_row_ids_are_independent_of_input_splits(spark, tmp_path):
    data_lines = [
        csv_line(date_text="Date" if i % 3 else "", avg_users=i) for i in range(200)
    ]
    reversed_header = ",".join(reversed(EXPORT_HEADERS))
    lines_by_file = {
        "changed": [HEADER.lower(), *data_lines, HEADER.lower(), HEADER],
        "reordered": [
            *[" " * 90] * 200,
            reversed_header,
            *data_lines[:100],
            reversed_header,
            *data_lines[100:],
        ],
        "absent": [*data_lines, data_lines[0]],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines))
    expected_df = payloads.parse_files(
        files(spark, *(path.read_bytes() for path in tmp_path.iterdir()))
    )
    unsplit_table = read_csv(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        unsplit_table.select(EXPORT_COLUMNS), expected_df.select(*EXPORT_COLUMNS)
    )
    assert len(unsplit_table["row_id"].unique()) == 201 + 200 + 199
    for broadcast_threshold in ("0", "1000000"):
        with session_settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "4k",
                "spark.mastwatch.broadcastBytes": broadcast_threshold,
            },
        ):
            assert_same_rows(read_csv(spark, str(tmp_path)), unsplit_table)
