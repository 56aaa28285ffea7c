from datetime import datetime

from pyspark.sql.functions import col

from mastwatch.functions.dates import format_iso, parse_iso_timestamp
from mastwatch.functions.values import fingerprint
from mastwatch.jobs.cleaning import write_cleaned_readings, quarantine_invalid_locations
from mastwatch.operators.cleaning import clean
from mastwatch.sources.table import Table
from tests.odd_data import make_edge_case_readings
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    readings,
    collect_sorted_rows,
)


def test_parses_only_valid_dates_in_exact_format(spark):
    valid_dates = {
        "03-15-2024": "2024-03-15",
        "02-29-2024": "2024-02-29",
        "10-10-1582": "1582-10-10",
    }
    texts = [
        *valid_dates,
        "3-5-2024",
        "02-30-2024",
        "02-29-2023",
        "2024-03-15",
        "03-15-2024 10:00",
        "03-15-2024\n",
        "",
        None,
    ]
    cleaned_df = clean(readings(spark, [{"date_text": text} for text in texts]))
    cleaned_df = cleaned_df.withColumn("iso", format_iso(col("day")))
    assert [
        row[1:] for row in collect_sorted_rows(cleaned_df, "row_id", "ts", "iso")
    ] == [
        (
            (
                datetime.fromisoformat(valid_dates[text]),
                f"{valid_dates[text]}T00:00:00.000Z",
            )
            if text in valid_dates
            else (None, None)
        )
        for text in texts
    ]


def test_iso_timestamps_apply_offset_and_default_to_utc(spark):
    expected = {
        "2024-03-25": datetime(2024, 3, 25),
        "20240325": datetime(2024, 3, 25),
        "2024-03-25T10": datetime(2024, 3, 25, 10),
        "2024-03-25T10:15": datetime(2024, 3, 25, 10, 15),
        "2024-03-25T00:00:00.250+01:00": datetime(2024, 3, 24, 23, 0, 0, 250_000),
        "20240325T101500,5-0230": datetime(2024, 3, 25, 12, 45, 0, 500_000),
    }
    texts = [
        *expected,
        "03-25-2024",
        "2024-0325",
        "2024-02-30",
        "2024-03-25T25:00",
        "2024-03-25 10:00",
        "2024",
        "",
        None,
    ]
    parsed_df = make_df(spark, enumerate(texts), "id int, text string").select(
        "id", parse_iso_timestamp("text")
    )
    assert [ts for _, ts in collect_sorted_rows(parsed_df)] == [
        expected.get(text) for text in texts
    ]


def test_imputes_each_missing_coordinate_with_zero_independently(spark):
    points = [(36.0, 10.0), (None, 10.0), (36.0, NAN), (95.0, INF)]
    cleaned_df = clean(
        readings(spark, [{"latitude": lat, "longitude": lon} for lat, lon in points])
    )
    assert collect_sorted_rows(cleaned_df, "row_id", "location", "geo_imputed") == [
        (1, (36.0, 10.0), False),
        (2, (0.0, 10.0), True),
        (3, (36.0, 0.0), True),
        (4, (95.0, INF), False),
    ]


def test_cleaned_table_preserves_non_coordinate_columns(spark, tmp_path):
    raw_df = readings(spark, make_edge_case_readings())
    expected_df = raw_df.drop("latitude", "longitude")
    assert_same_rows(
        write_cleaned_readings(raw_df, str(tmp_path)).select(*expected_df.columns),
        expected_df,
    )


def test_quarantines_full_rows_with_out_of_range_coordinates(spark, tmp_path):
    points = [(90.0, -180.0), (90.5, 0.0), (None, -INF), (-91.0, 181.0)]
    raw_df = readings(
        spark,
        [{"latitude": lat, "longitude": lon, "avg_ta": 1.5} for lat, lon in points],
    )
    quarantine_invalid_locations(raw_df, str(tmp_path))
    assert collect_sorted_rows(
        Table(spark, str(tmp_path)).read(), "row_id", "reason", "avg_ta"
    ) == [
        (2, "latitude", 1.5),
        (3, "longitude", 1.5),
        (4, "both", 1.5),
    ]


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [
        (1.0, None),
        (None, 1.0),
        (None, None),
        (NAN, 0.0),
        (NAN, -0.0),
        (1.0, None),
    ]
    assert (
        make_df(spark, rows, "a double, b double")
        .select(fingerprint(["a", "b"]))
        .distinct()
        .count()
        == 4
    )
