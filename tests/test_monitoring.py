import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from mastwatch.jobs.dashboard import Dashboard
from mastwatch.operators import filters, monitoring, sketches, trends
from mastwatch.operators.cleaning import clean
from mastwatch.operators.filters import Box, TimeRange
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    date_text,
    make_df,
    readings,
    collect_sorted_rows,
)

LOADS = {
    "A": [90.0, 80.0, 100.0],
    "B": [70.0, 90.0],
    "C": [80.0],
    "D": [10.0, 20.0, 30.0, NAN],
    "E": [None],
    None: [99.0],
}


def loads(spark, loads_by_cell, **common_fields):
    return readings(
        spark,
        [
            {"cell_name": name, "prb_load_dl": load, **common_fields}
            for name in loads_by_cell
            for load in loads_by_cell[name]
        ],
    )


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_other_row_uses_median_of_readings_not_median_of_medians(spark):
    assert collect_sorted_rows(monitoring.top_cells(loads(spark, LOADS), 2)) == [
        (1, "A", False, 3, 90.0),
        (2, "B", False, 2, 80.0),
        (3, None, True, 6, 25.0),
    ]


def test_other_row_is_omitted_when_all_cells_are_shown(spark):
    assert collect_sorted_rows(
        monitoring.top_cells(loads(spark, LOADS), 5), "rank", "cell_name"
    ) == list(enumerate("ABCDE", 1))


def test_outlier_does_not_stretch_severity_scale(spark):
    df = loads(spark, {"calm": [0.0] * 99, "glitch": [100.0], "void": [INF]})
    (stats,) = collect_sorted_rows(
        monitoring.field_stats(df), "n", "mean_load", "std_load", "lo", "hi"
    )
    assert stats == pytest.approx((100, 1.0, 9.949874, 0.0, 50.749372))
    severity_df = (
        monitoring.with_severity(df, df).select("cell_name", "severity").distinct()
    )
    assert collect_sorted_rows(severity_df) == [
        ("calm", 0.0),
        ("glitch", 1.0),
        ("void", None),
    ]


def test_equal_loads_have_zero_severity(spark):
    df = loads(spark, {"A": [0.1] * 30}).repartition(7)
    assert set(collect_sorted_rows(monitoring.with_severity(df, df), "severity")) == {
        (0.0,)
    }


@pytest.mark.parametrize("end", [utc(2024, 4, 3), utc(2034, 4, 3)])
def test_time_range_filter_selects_same_rows_before_and_after_cleaning(spark, end):
    parsed_df = readings(
        spark,
        [{"date_text": text} for text in (*map(date_text, range(3)), "4-2-2024", None)],
    )
    time_range = TimeRange(
        datetime(2024, 4, 1, 1, 0, 1, tzinfo=timezone(timedelta(hours=1))), end
    )
    for df in (parsed_df, clean(parsed_df)):
        assert collect_sorted_rows(
            filters.filter_time_range(df, time_range), "row_id"
        ) == [(2,), (3,)]
    assert filters.filter_time_range(
        parsed_df, TimeRange(end, time_range.start)
    ).isEmpty()


def test_bounding_box_can_cross_antimeridian_or_contain_origin(spark):
    parsed_df = readings(
        spark,
        [
            {"latitude": 1.0, "longitude": lon}
            for lon in (175.0, -175.0, 10.0, None, 185.0)
        ],
    )
    for df in (parsed_df, clean(parsed_df)):
        assert collect_sorted_rows(
            filters.filter_bounding_box(df, Box(170, 0, -170, 1)), "lon"
        ) == [(-175.0,), (175.0,)]
        assert collect_sorted_rows(
            filters.filter_bounding_box(df, Box(0, 0, 10, 1)), "lon"
        ) == [(0.0,), (10.0,)]


def test_missing_value_fails_filter_and_passes_its_negation(spark):
    df = loads(spark, {"A": [50.0, 70.0, INF, NAN, None]})
    is_high_load = filters.in_range("prb_load_dl", at_least=60)
    assert collect_sorted_rows(filters.apply_filters(df, is_high_load), "row_id") == [
        (2,)
    ]
    assert collect_sorted_rows(
        filters.apply_filters(df, filters.negate(is_high_load), "row_id > 1"), "row_id"
    ) == [(3,), (4,), (5,)]
    assert filters.apply_filters(df).count() == 5


def test_name_patterns_require_full_match_and_denylist_takes_precedence(spark):
    df = loads(spark, dict.fromkeys(["A1", "A1\n", "xA1", "A2", "B", None], [1.0]))
    allowed_df = filters.filter_terms(df, "cell_name", ["B"], r"A\d|Z", deny=["A2"])
    assert collect_sorted_rows(allowed_df, "cell_name") == [("A1",), ("B",)]
    assert collect_sorted_rows(
        filters.filter_terms(df, "cell_name", deny_pattern="(?s).*A.*"), "cell_name"
    ) == [("B",)]


def test_refresh_overwrites_all_three_panels(spark, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    time_range = TimeRange(utc(2024, 4, 1), utc(2024, 4, 2))
    df = loads(spark, LOADS, date_text=date_text(0), latitude=36.0, longitude=10.0)
    dashboard.refresh(df, time_range)
    dashboard.refresh(df, time_range, filters=[filters.equals("cell_name", "C")])
    assert (
        collect_sorted_rows(dashboard.bar.read())
        == collect_sorted_rows(dashboard.table.read())
        == [(1, "C", False, 1, 80.0)]
    )
    assert dashboard.map.read().columns == [
        "row_id",
        "lat",
        "lon",
        *monitoring.TOOLTIP_FIELDS,
        "severity",
    ]
    assert collect_sorted_rows(dashboard.map.read(), "cell_name", "lat", "lon") == [
        ("C", 36.0, 10.0)
    ]


def test_weekly_trend_includes_weeks_without_readings(spark):
    df = readings(
        spark,
        [
            {"date_text": date_text(day), "cell_name": "A", "avg_users": day + 0.0}
            for day in (1, 3, 20)
        ],
    )
    weekly_df = trends.kpi_trend(df, "cell_name", {"users": "avg_users"}, grain="week")
    assert collect_sorted_rows(weekly_df, "day", "n_rows", "users") == [
        (date(2024, 4, 1), 2, 2.0),
        (date(2024, 4, 8), 0, None),
        (date(2024, 4, 15), 1, 20.0),
    ]


@pytest.fixture(scope="module")
def many_rows():
    """Generate enough rows to force sketch compression, including a hot key, null names and missing loads."""
    rng = random.Random(2)
    return [
        (
            row_id,
            date_text(rng.randrange(14)),
            rng.choice(["North", "North", "South", None]),
            rng.choice(
                [
                    "hot",
                    "hot",
                    f"cell{rng.randrange(9000)}",
                    f"cell{rng.randrange(9000)}",
                    "",
                    None,
                ]
            ),
            f"site{rng.randrange(3)}",
            rng.choice([rng.expovariate(0.05)] * 20 + [NAN, None]),
        )
        for row_id in range(60_000)
    ]


@pytest.fixture
def many_readings(spark, many_rows):
    string_columns_ddl = (
        "date_text string, governorate string, cell_name string, enodeb_name string"
    )
    return make_df(
        spark, many_rows, f"row_id bigint, {string_columns_ddl}, prb_load_dl double"
    )


def is_within_rank_bounds(estimate, rows, low_quantile, high_quantile):
    values = sorted(
        row[-1] for row in rows if row[-1] is not None and not math.isnan(row[-1])
    )
    min_rank = max(math.floor(low_quantile * len(values)), 1)
    max_rank = min(math.ceil(high_quantile * len(values)) + 1, len(values))
    return values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_medians_are_within_one_percent_rank_error(many_rows, many_readings):
    *top_rows, other_row = collect_sorted_rows(
        sketches.top_cells_approx(many_readings, 5)
    )
    top_names = [name for _, name, *_ in top_rows]
    groups = [[row for row in many_rows if row[3] == name] for name in top_names]
    groups.append([row for row in many_rows if row[3] not in [*top_names, None]])
    assert [row[4] for row in top_rows] == sorted(
        (row[4] for row in top_rows), reverse=True
    ) and other_row[:3] == (6, None, True)
    for (*_, n_rows, estimate), group in zip([*top_rows, other_row], groups):
        assert n_rows == len(group) and is_within_rank_bounds(
            estimate, group, 0.49, 0.51
        )


def test_daily_sketches_merge_over_date_range(many_rows, many_readings):
    first_week_df = sketches.build_daily_load_sketches(many_readings).filter(
        col("day") < date(2024, 4, 8)
    )
    estimates = collect_sorted_rows(sketches.percentiles_from_sketches(first_week_df))
    assert len(estimates) == 15
    for governorate, percent, n, load in estimates:
        group = [
            row
            for row in many_rows
            if row[1] < date_text(7) and governorate in (row[2], None)
        ]
        assert n == sum(
            row[-1] is not None and not math.isnan(row[-1]) for row in group
        )
        assert is_within_rank_bounds(
            load, group, (percent - 0.5) / 100, (percent + 0.5) / 100
        )


def test_approx_distinct_counts_are_within_tolerance(many_rows, many_readings):
    estimates = collect_sorted_rows(sketches.active_cells_approx(many_readings))
    assert len(estimates) == 6
    for week, governorate, n_rows, n_cells, n_sites in estimates:
        days = {date_text(day, week) for day in range(7)}
        group = [
            row for row in many_rows if row[1] in days and governorate in (row[2], None)
        ]
        assert (n_rows, n_sites) == (len(group), 3)
        assert n_cells == pytest.approx(
            len({row[3] for row in group} - {None}), rel=0.05
        )


def test_distinct_counts_ignore_nulls_and_include_empty_strings(spark):
    df = readings(spark, [{"date_text": date_text(0), "enodeb_name": ""}] * 2)
    assert collect_sorted_rows(sketches.active_cells_approx(df)) == [
        (date(2024, 4, 1), None, 2, 0, 1)
    ]


def test_samples_are_uniform_weighted_and_deterministic(many_rows, many_readings):
    sample_df = sketches.sample_per_key(many_readings, "governorate", 256)
    assert_same_rows(
        sample_df,
        sketches.sample_per_key(many_readings.repartition(5), "governorate", 256),
    )
    sampled_rows = collect_sorted_rows(
        sample_df.filter("governorate = 'South'"), "row_id", "weight"
    )
    assert (
        len(set(sampled_rows)) == 256
        and 90 < sum(row_id < 30_000 for row_id, _ in sampled_rows) < 166
    )
    assert sum(weight for _, weight in sampled_rows) == pytest.approx(
        sum(row[2] == "South" for row in many_rows)
    )
    small_groups_df = sketches.sample_per_key(
        many_readings.filter("row_id < 9"), "enodeb_name", 256
    )
    assert collect_sorted_rows(small_groups_df, "weight") == [(1.0,)] * 9
