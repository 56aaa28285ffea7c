"""Test JSON document parsing and indexing. The malformed documents are synthetic."""

import json
from datetime import date, datetime

from mastwatch.jobs.cleaning import convert_exports
from mastwatch.jobs.loading import index_documents, load_files, rejected_documents
from mastwatch.operators.documents import (
    document_fields,
    documents_as_readings,
    get_undeclared_field,
)
from mastwatch.schema import EXPORT_COLUMNS
from mastwatch.sources.catalog import SCHEMAS
from mastwatch.sources.exports import read_ndjson
from mastwatch.sources.store import ReadingStore
from tests.support import (
    RECEIVED_AT,
    assert_same_rows,
    with_read_counter,
    csv_line,
    export,
    files,
    make_df,
    collect_sorted_rows,
)


def documents(spark, *texts):
    return make_df(
        spark,
        [(document_id, RECEIVED_AT, text) for document_id, text in enumerate(texts)],
        SCHEMAS["kpi_documents"],
    )


def test_accepts_only_a_single_strict_json_object(spark):
    valid = ["{}", ' {"a": "NaN"}\n', '{"a": {"b": 1, "b": 2}}', '{"a": 1e999}']
    invalid = [
        "",
        "[]",
        "null",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1,}',
    ]
    invalid += ['{"a": "\t"}', "\ufeff{}", '{"a": 1']
    results = collect_sorted_rows(
        documents_as_readings(documents(spark, *valid, *invalid)),
        "document_id",
        "reason",
    )
    assert [reason for _, reason in results] == [None] * len(valid) + [
        "bad_json"
    ] * len(invalid)


def test_rejection_reason_is_first_validation_error(spark):
    reasons = {
        '{"Date": "soon", "location": 1}': "bad_date",
        '{"Date": 2024}': "bad_date",
        '{"Date": "soon", "Date": null, "date": "soon"}': None,
        '{"location": {"lat": 1}}': "bad_location",
        '{"location": {"lat": true, "lon": 1}}': "bad_location",
        '{"location": "{\\"lat\\": 1, \\"lon\\": 1}"}': "bad_location",
        '{"location": {"lat": -90, "lon": 180, "height": 3}}': None,
    }
    results = collect_sorted_rows(
        documents_as_readings(documents(spark, *reasons)), "document_id", "reason"
    )
    assert [reason for _, reason in results] == list(reasons.values())


def test_parses_iso_week_and_ordinal_dates(spark):
    expected = {
        "2024-W11-5": datetime(2024, 3, 15),
        "2020W537T12:00+01": datetime(2021, 1, 3, 11),
        "2025-W01-1": datetime(2024, 12, 30),
        "2024-075": datetime(2024, 3, 15),
        "2024366T0130": datetime(2024, 12, 31, 1, 30),
        **dict.fromkeys(
            [
                "2024-W53-1",
                "2024-W00-1",
                "2024-W11-8",
                "2024-W115",
                "2023-366",
                "2024-000",
                "2024-02-30",
            ]
        ),
    }
    parsed_df = documents_as_readings(
        documents(spark, *(json.dumps({"Date": text}) for text in expected))
    )
    assert [
        row[1:] for row in collect_sorted_rows(parsed_df, "document_id", "ts", "reason")
    ] == [(ts, None if ts else "bad_date") for ts in expected.values()]


def test_parses_iso_end_of_day_leap_seconds_and_fractional_units(spark):
    expected = {
        "2024-02-29T24:00:00Z": datetime(2024, 3, 1),
        "2016-12-31T23:59:60Z": datetime(2017, 1, 1),
        "2024-03-15T10:30,5": datetime(2024, 3, 15, 10, 30, 30),
        "2024-03-15T10.25-01:30": datetime(2024, 3, 15, 11, 45),
        "2024-03-15T10:30:01.123456789": datetime(2024, 3, 15, 10, 30, 1, 123_456),
        **dict.fromkeys(
            [
                "2024-03-15T24:00:01",
                "2024-03-15T25:00",
                "2024-03-15T10:60",
                "2024-03-15T10:00:61",
            ]
        ),
        **dict.fromkeys(
            ["2024-03-15T10:00+25:00", "2024-03-15T10.", "2024-00-15", "1|2"]
        ),
    }
    parsed_df = documents_as_readings(
        documents(spark, *(json.dumps({"Date": text}) for text in expected))
    )
    assert [
        ts for _, ts in collect_sorted_rows(parsed_df, "document_id", "ts")
    ] == list(expected.values())


def test_documents_are_parsed_and_written_in_one_pass(spark, tmp_path):
    documents_df, read_counter = with_read_counter(
        documents(spark, '{"Cell Name": "A", "Cell Name": "B"}', "{")
    )
    store = ReadingStore(spark, str(tmp_path))
    index_documents(documents_df, store)
    assert read_counter.value == 2 and collect_sorted_rows(
        store.readings.read(), "cell_name"
    ) == [("B",)]


def test_duplicate_keys_use_last_value_without_changing_session_conf(spark):
    original_conf = dict(spark.conf.getAll)
    duplicate_key_docs = [
        '{"Average TA": 5, "Average TA": "x"}',
        '{"Average TA": "x", "Average TA": 5}',
    ]
    parsed_df = documents_as_readings(documents(spark, *duplicate_key_docs))
    assert dict(spark.conf.getAll) == original_conf
    assert [
        (row.avg_ta, row.other_fields)
        for row in parsed_df.orderBy("document_id").collect()
    ] == [
        (None, {"Average TA": '"x"'}),
        (5.0, None),
    ]


def test_preserves_all_fields_of_accepted_documents(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    valid_doc = {
        "Date": "2024-03-25T00:30:00+01:00",
        "FT_UL.Interference": -110,
        "Average TA": "far",
        "note": {"by": [1]},
    }
    index_documents(documents(spark, json.dumps(valid_doc), "{"), store)
    (row,) = store.readings.read().collect()
    assert (row.day, row.ul_interference, row.avg_ta, row.location) == (
        date(2024, 3, 24),
        -110.0,
        None,
        None,
    )
    assert row.other_fields == {"Average TA": '"far"', "note": '{"by":[1]}'}
    typed_columns = [
        get_undeclared_field(*field)
        for field in (
            ("note", "struct<by: array<int>>"),
            ("Average TA", "double"),
            ("x", "int"),
        )
    ]
    assert collect_sorted_rows(store.readings.read().select(typed_columns)) == [
        (((1,),), None, None)
    ]
    assert collect_sorted_rows(store.readings.read(), "ts") == [
        (datetime(2024, 3, 24, 23, 30),)
    ]
    assert collect_sorted_rows(
        rejected_documents(store).read(), "document", "reason"
    ) == [("{", "bad_json")]


def test_convert_then_index_matches_direct_load(spark, tmp_path):
    line = csv_line(
        date_text="07-15-2024",
        cell_name='"É ""1"", \\"',
        latitude=36.12345,
        avg_users=0.1,
        avg_ta="1e-9",
    )
    files_df = files(
        spark, export(line, line, csv_line(date_text="soon"), csv_line(latitude=95))
    )
    direct_store = ReadingStore(spark, str(tmp_path / "direct"))
    json_store = ReadingStore(spark, str(tmp_path / "by_json"))
    load_files(files_df, direct_store)
    convert_exports(files_df, str(tmp_path / "converted"))
    index_documents(
        read_ndjson(spark, str(tmp_path / "converted" / "documents")), json_store
    )
    columns = ["day", "ts", "location", *EXPORT_COLUMNS[1:]]
    assert_same_rows(
        json_store.readings.read().select(*columns),
        direct_store.readings.read().select(*columns),
    )
    assert json_store.readings.read().select("row_id").distinct().count() == 3


def test_field_type_conflicts_ignore_nulls(spark):
    fields_df = document_fields(
        documents(
            spark,
            '{"a": 1, "b": null, "\\u00e9.": []}',
            '{"a": 1, "a": "1", "b": {}}',
            "[1]",
        )
    )
    assert collect_sorted_rows(fields_df) == [
        ("a", "number", 1, 0, True),
        ("a", "string", 1, 1, True),
        ("b", "null", 1, 0, False),
        ("b", "object", 1, 1, False),
        ("é.", "array", 1, 0, False),
    ]
