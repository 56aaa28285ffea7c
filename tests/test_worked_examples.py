"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta, timezone

import pytest

from mastwatch.plans.index import named_queries
from mastwatch.sources.catalog import SCHEMAS
from tests.support import (
    INF,
    NAN,
    RECEIVED_AT,
    date_text,
    with_ingest_metadata,
    collect_sorted_rows,
    write_part,
)

MONDAY = date(2024, 4, 1)
WEEKLY_PATTERN = [13.0, 9.0, 10.0, 10.0, 10.0, 10.0, 8.0]


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def at(offset: int, **timedelta_kwargs: int) -> datetime:
    return datetime(2024, 4, 1, tzinfo=timezone.utc) + timedelta(
        offset, **timedelta_kwargs
    )


def on(offset: int, **fields: object) -> dict:
    return {
        "date_text": date_text(offset),
        "governorate": "G",
        "cell_name": "A",
        "enodeb_name": "S",
        "local_cell_id": 1.0,
        **fields,
    }


def make_model_run(
    run_id: int, model: str, status: str = "FINISHED", params: list | None = None
) -> tuple:
    return (
        run_id,
        model,
        "G",
        status,
        RECEIVED_AT,
        None,
        params and [{"name": name, "value": value} for name, value in params],
    )


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a named query on the given rows, filters by `where`, and compares with `expected`."""

    def assert_query_result(query_name, expected, readings=(), where="true", **tables):
        for table in SCHEMAS:
            write_part(
                tmp_path,
                table,
                (
                    with_ingest_metadata(readings)
                    if table == "cell_kpis"
                    else tables.get(table, [])
                ),
            )
        actual = collect_sorted_rows(
            named_queries()[query_name](spark, str(tmp_path)).filter(where)
        )
        assert actual == [
            tuple(
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in expected
        ]

    return assert_query_result


def test_kpi_profile(expect):
    rows = [{"avg_users": value} for value in (0.0, 0.0, 3.0, 5.0, None, NAN, -INF)]
    expected = [
        ("avg_cqi", 7, 0, 0, 0, None, None, None, None),
        ("avg_users", 1, 2, 4, 2, 0.0, 5.0, 2.0, 4.5**0.5),
    ]
    expect("kpi_profile", expected, rows, "column_name IN ('avg_users', 'avg_cqi')")


def test_feed_completeness(expect):
    rows = [
        on(0, received_at=at(2, seconds=-1), integrity="100%"),
        on(0, received_at=at(2), integrity="100% "),
        on(0, received_at=at(1), local_cell_id=2.0),
        on(2, received_at=at(2), integrity="100%", local_cell_id=NAN),
        on(9, governorate=None),
    ]
    expect(
        "feed_completeness",
        [
            ("G", day(0), 3, 2, 1, 2, 2),
            ("G", day(1), 0, 0, 0, None, 0),
            ("G", day(2), 1, 0, 0, 0, 0),
        ],
        rows,
    )


def test_duplicate_readings(expect):
    rows = [
        on(0, avg_users=NAN),
        on(0, avg_users=NAN),
        on(1, received_at=at(200)),
        on(1, cell_name="a"),
        on(1),
        on(2),
    ]
    expected = [
        (day(0), "S", 1.0, 2, 1, "resent", 1, 2),
        (day(1), "S", 1.0, 3, 2, "corrected", 4, 3),
    ]
    expect("duplicate_readings", expected, [*rows, *[on(3, enodeb_name=None)] * 2])


def test_reporting_gaps(expect):
    rows = [
        on(0),
        on(0),
        on(1),
        on(4),
        on(5, cell_name="B"),
        on(6, cell_name="B"),
        on(6, cell_name=None),
    ]
    expect(
        "reporting_gaps",
        [("A", day(2), day(3), 2, False), ("A", day(5), day(6), 2, True)],
        rows,
    )


def test_cell_config_history(expect):
    def make_reading(offset, band):
        return on(
            offset, frequency_band=band, dl_earfcn=1.0, dl_bandwidth="w", tx_rx_mode="m"
        )

    rows = [
        make_reading(0, 3.0),
        make_reading(1, 7.0),
        make_reading(1, 3.0),
        make_reading(4, 3.0),
        make_reading(5, 7.0),
        make_reading(5, NAN),
        make_reading(6, 3.0),
    ]
    versions = [
        (1, day(0), day(5), 3.0),
        (2, day(5), day(6), 7.0),
        (3, day(6), None, 3.0),
    ]
    expect(
        "cell_config_history",
        [("S", 1.0, *version, 1.0, "w", "m") for version in versions],
        rows,
    )


def test_traffic_rollup(expect):
    rows = [
        on(0, dl_traffic_gb=9.0),
        on(0, dl_traffic_gb=1.0),
        on(29, dl_traffic_gb=2.0, ul_traffic_gb=INF, cell_name=None),
        on(30),
    ]
    expected = [
        (MONDAY, "cell", "G", "S", "A", 1, 1.0, None, None),
        (MONDAY, "cell", "G", "S", None, 1, 2.0, None, None),
        (MONDAY, "governorate", "G", None, None, 2, 3.0, None, None),
        (MONDAY, "network", None, None, None, 2, 3.0, None, None),
        (MONDAY, "site", "G", "S", None, 2, 3.0, None, None),
    ]
    expect("traffic_rollup", expected, rows, "month < DATE'2024-05-01'")


def test_quality_scorecard(expect):
    rows = [
        on(
            0,
            init_erab_succ=1.0,
            init_erab_fail=1.0,
            ho_s1_succ=3.0,
            ho_s1_req=2.0,
            avg_users=1.0,
            dl_user_thrput_all=10.0,
        ),
        on(
            6,
            init_erab_succ=8.0,
            init_erab_fail=0.0,
            ho_x2_succ=0.0,
            ho_x2_fail=0.0,
            avg_users=3.0,
            dl_user_thrput_all=30.0,
        ),
        on(6, init_erab_succ=50.0, avg_users=9.0, dl_user_thrput_all=NAN),
        on(7),
    ]
    expect(
        "quality_scorecard",
        [
            ("G", day(0), 3, 90.0, None, 150.0, 25.0, None),
            ("G", day(7), 1, *[None] * 5),
        ],
        rows,
    )


def test_congestion_episodes(expect):
    loads = [
        (0, 80.0),
        (1, 10.0),
        (1, 95.0),
        (2, 95.0),
        (3, NAN),
        (4, 90.0),
        (5, 90.0),
        (6, 79.99),
        (7, 90.0),
    ]
    expect(
        "congestion_episodes",
        [("A", day(0), day(2), 3, 95.0, day(1))],
        [on(d, prb_load_dl=load) for d, load in loads],
    )


def test_seasonal_decomposition(expect):
    rows = [on(d, avg_users=WEEKLY_PATTERN[d % 7] + d) for d in range(28)] + [
        on(d, avg_users=1.0, governorate="Short") for d in range(27)
    ]
    expected = [
        (
            "G",
            day(d),
            WEEKLY_PATTERN[d % 7] + d,
            *(
                (10.0 + d, WEEKLY_PATTERN[d % 7] - 10, 0.0)
                if 3 <= d < 25
                else (None, WEEKLY_PATTERN[d % 7] - 10, None)
            ),
        )
        for d in range(28)
    ]
    expect("seasonal_decomposition", expected, rows)


def test_series_autocorrelation(expect):
    rows = [on(2 * n, prb_load_dl=50.0 + (-1) ** n) for n in range(28)] + [
        on(n, prb_load_dl=5.0, cell_name="B") for n in range(28)
    ]
    expected = [
        ("A", 1, 0, None),
        ("A", 2, 27, -27 / 28),
        ("A", 4, 26, 26 / 28),
        ("B", 1, 27, None),
        ("B", 2, 26, None),
        ("B", 4, 24, None),
    ]
    expect("series_autocorrelation", expected, rows, "lag IN (1, 2, 4)")


def test_seasonal_anomalies(expect):
    weekly_users = {
        "A": [10, 10, 90, 21, 4],
        "B": [10, 10, 10, 20, 5],
        "C": [0, 0, 0, 9],
        "D": [10, None, 10, 99],
    }
    rows = [
        on(7 * week, cell_name=cell, avg_users=users)
        for cell in weekly_users
        for week, users in enumerate(weekly_users[cell])
    ]
    expect(
        "seasonal_anomalies",
        [
            ("A", day(21), 21.0, 10.0, 2.1, "surge"),
            ("A", day(28), 4.0, 15.5, 4 / 15.5, "drop"),
        ],
        rows,
    )


def test_kpi_drift(expect):
    rows = [
        on(90, avg_users=users, prb_load_dl=1.0) for users in (1.0, 2.0, 2.0, 3.0)
    ] + [on(91, avg_users=users) for users in (2.0, 4.0, INF)]
    expected = [
        ("G", "avg_users", 4, 2, 2.0, 3.0, 0.5),
        ("G", "prb_load_dl", 4, 0, 1.0, None, None),
    ]
    expect("kpi_drift", expected, rows, "feature IN ('avg_users', 'prb_load_dl')")


def test_forecast_backtest(expect):
    """Values increase by 2 week over week, with an additional 3 on the final day."""
    rows = [
        on(d, avg_users=WEEKLY_PATTERN[d % 7] + d // 7 * 2 + 3 * (d == 41))
        for d in range(42)
    ]
    expected = [
        ("G", "sarima", 1, 2, 0.0),
        ("G", "sarima", 7, 2, 4.5**0.5),
        ("G", "seasonal_naive", 1, 2, 2.0),
        ("G", "seasonal_naive", 7, 2, 14.5**0.5),
    ]
    expect("forecast_backtest", expected, rows, "horizon IN (1, 7)")


def test_forecast_cells(expect):
    rows = [
        on(d, prb_load_dl=WEEKLY_PATTERN[d % 7] + 2 * d + 8)
        for d in range(29)
        if d != 10
    ]
    rows += [
        on(d, prb_load_dl=1.0, cell_name="No Sundays") for d in range(40) if d % 7 != 6
    ]
    forecasts = zip(range(29, 36), [75.0, 78.0, 80.0, 82.0, 84.0, 84.0, 91.0])
    expect(
        "forecast_cells",
        [("A", day(d), 28, 2.0, yhat, yhat >= 80) for d, yhat in forecasts],
        rows,
    )


def test_forecast_intervals(expect):
    """Weekly differences cycle through 0, 1, 0, -1, so phi and the intercept are 0, and 10 of 20 residuals are +/-1."""
    users = list(WEEKLY_PATTERN)
    for step in range(21):
        users.append(users[-7] + [0, 1, 0, -1][step % 4])
    rows = [on(d, avg_users=value) for d, value in enumerate(users)] + [
        on(0, avg_users=1.0, governorate="Short")
    ]
    margin = 2.1009 * (10 / 18 * 21 / 20) ** 0.5
    bounds = [pytest.approx(users[21] + sign * margin, abs=1e-3) for sign in (-1, 1)]
    expected = [
        ("G", day(28), 1, "ok", users[21], *bounds),
        ("Short", day(1), 1, "too_short", None, None, None),
    ]
    expect("forecast_intervals", expected, rows, "horizon = 1")


ACTUALS = [on(0, avg_users=9.0), on(0, avg_users=11.0), on(1, avg_users=20.0)]
FORECAST_LOG = {
    "model_runs": [
        make_model_run(
            1, "arima", params=[("rate", "0.001"), ("rate", "0.001"), ("p", None)]
        ),
        make_model_run(2, "arima", params=[("rate", "0.001"), ("rate", "1e-3")]),
        make_model_run(3, "lstm"),
        make_model_run(4, "sarima"),
        make_model_run(5, "sarima", "FAILED", [("rate", "1")]),
        make_model_run(6, "sarima"),
    ],
    "run_forecasts": [
        *[(1, day(0), 17.0)] * 2,
        (1, day(2), 5.0),
        (2, day(0), NAN),
        (2, day(1), 21.0),
        (3, day(0), 15.0),
        (4, day(1), 26.0),
        (5, day(1), 20.0),
        (6, day(1), 14.0),
    ],
}


def test_compare_models(expect):
    expected = [
        ("G", "arima", 2, 2, 5.0, 1, 2),
        ("G", "lstm", 1, 1, 5.0, 1, 3),
        ("G", "sarima", 2, 2, 6.0, 3, 4),
    ]
    expect("compare_models", expected, ACTUALS, **FORECAST_LOG)


def test_forecast_overlay(expect):
    expected = [
        ("G", day(0), 10.0, 17.0, None, None, 15.0),
        ("G", day(1), 20.0, 21.0, 14.0, None, None),
        ("G", day(2), None, 5.0, None, None, None),
    ]
    expect("forecast_overlay", expected, ACTUALS, **FORECAST_LOG)


def test_param_effects(expect):
    expect(
        "param_effects",
        [
            ("arima", "rate", "0.001", 2, 4.0, 1.0),
            ("arima", "rate", "1e-3", 1, 1.0, 1.0),
        ],
        ACTUALS,
        **FORECAST_LOG,
    )


def test_training_curves(expect):
    val_losses = [
        (0, 5.0, 0),
        (1, 1.0, 0),
        (1, 3.0, 1),
        (2, 2.0, 0),
        (2, 3.0, 0),
        (2, NAN, 5),
        (7, 4.0, 0),
    ]
    metrics = [
        (1, "val_loss", step, value, at(offset)) for step, value, offset in val_losses
    ]
    metrics += [
        (1, "loss", 1, 0.5, at(0)),
        (2, "val_loss", 0, 1.0, at(0)),
        (3, "loss", 0, 1.0, at(0)),
        (9, "val_loss", 0, 1.0, at(0)),
    ]
    expected = [
        (1, "lstm", "KILLED", 4, 1, 3.0, 4.0, 2, 0.5),
        (2, "lstm", "FINISHED", 1, 0, 1.0, 1.0, 0, None),
    ]
    expect(
        "training_curves",
        expected,
        model_runs=[
            make_model_run(1, "lstm", "KILLED"),
            make_model_run(2, "lstm"),
            make_model_run(3, "lstm"),
        ],
        run_metrics=metrics,
    )


# The isolation forest flags readings 1 and 2 out of 21; autoencoder runs 2 and 3 flag readings 2 and 3, respectively.
SCORE_LOG = {
    "model_runs": [
        make_model_run(1, "iforest"),
        make_model_run(2, "autoencoder"),
        make_model_run(3, "autoencoder"),
        make_model_run(4, "iforest", "FAILED"),
    ],
    "run_scores": [
        *((1, row_id, 0.5) for row_id in range(1, 22)),
        *(
            (2, row_id, score)
            for row_id, score in [
                (1, 1.0),
                (2, 9.0),
                (2, 9.0),
                (3, 9.0),
                (4, 0.0),
                (5, NAN),
                (99, 0.0),
            ]
        ),
        (3, 3, 0.0),
        (4, 4, 1.0),
    ],
}


def test_detector_agreement(expect):
    expect("detector_agreement", [("G", 4, 1, 1, 1, 1, 1 / 3)], **SCORE_LOG)


def test_anomalous_cells(expect):
    rows = [
        on(0, cell_name=None),
        on(1),
        on(2, cell_name="B", date_text="soon"),
        on(3),
        on(4, cell_name="C"),
    ]
    expect(
        "anomalous_cells",
        [("A", 2, 1, 2, day(1), 1), ("B", 1, 1, 1, None, 1)],
        rows,
        **SCORE_LOG,
    )


def test_geo_bounds(expect):
    rows = [
        on(0, latitude=36.0, longitude=10.0),
        on(0, latitude=NAN, longitude=11.0),
        on(0, latitude=90.1, longitude=1.0),
    ]
    expected = [
        ("measured", "G", 1, 10.0, 36.0, 10.0, 36.0),
        ("measured", None, 2, -180.0, 36.0, 10.0, 90.0),
        ("stored", "G", 2, 10.0, 0.0, 11.0, 36.0),
        ("stored", None, 3, -180.0, 0.0, 11.0, 90.0),
    ]
    expect(
        "geo_bounds",
        expected,
        [*rows, on(0, latitude=90.0, longitude=-180.0, governorate=None)],
    )


def test_saved_view_summary(expect):
    rows = [
        on(0, latitude=36.0, longitude=10.0, prb_load_dl=10.0),
        on(1, latitude=36.0, longitude=10.0, prb_load_dl=30.0),
        on(2, latitude=36.0, longitude=10.0, prb_load_dl=INF, cell_name=None),
        on(1, longitude=179.0, cell_name="B"),
        on(1, latitude=91.0),
    ]
    views = [
        (1, None, 10.0, 36.0, 10.0, 36.0, 1, None, None),
        (2, None, None, None, None, None, 1, at(0, seconds=1), at(1)),
        (3, None, 179.0, None, -170.0, 0.0, 1, None, at(2, seconds=-1)),
        (4, None, None, None, None, None, 1, at(2), at(1)),
        (5, None, None, 40.0, None, 30.0, 1, None, None),
        (6, None, None, None, None, None, 1, at(2), None),
    ]
    expected = [
        (1, 3, 1, 20.0, 30.0),
        (2, 2, 2, 30.0, 30.0),
        (3, 1, 1, None, None),
        (4, 0, 0, None, None),
        (5, 0, 0, None, None),
        (6, 1, 0, None, None),
    ]
    expect("saved_view_summary", expected, rows, map_views=views)


def test_top_hits(expect):
    rows = [
        on(0),
        on(1, received_at=at(200)),
        on(1),
        on(1),
        on(2, date_text="soon"),
        on(2, enodeb_name=None),
    ]
    expect(
        "top_hits",
        [
            ("S", recency, row_id, day(1), "A", None)
            for recency, row_id in ((1, 2), (2, 4), (3, 3))
        ],
        rows,
    )


def test_panel_refresh(expect):
    rows = [
        on(60, cell_name=name, prb_load_dl=load, latitude=36.0, longitude=10.0)
        for name, load in (("CELL_0", 80.0), ("A", 79.0))
    ]
    expected = [
        ("bar", 1, "A", 79.0),
        ("map", 1, "CELL_0", 80.0),
        ("table", 1, "CELL_0", 80.0),
        ("table", 2, "A", 79.0),
    ]
    expect("panel_refresh", expected, rows)


def test_dashboard_panel_filters(expect):
    def make_reading(cell, load, offset=40, **fields):
        defaults = {"duplex_mode": "FDD", "latitude": 36.0, "longitude": 10.0}
        return on(offset, cell_name=cell, prb_load_dl=load, **defaults | fields)

    readings = [
        make_reading("S_L8A", 60.0, governorate="Valmerrak"),
        make_reading("S_L8A", 20.0, governorate=None),
        make_reading("CELL_0", 99.0),
        make_reading("S_L18CX", 70.0, latitude=40.0),
        make_reading("S_L18B", NAN),
        make_reading(None, 61.0),
        make_reading("S_L8A", 90.0, duplex_mode="TDD"),
        make_reading("S_L8A", 90.0, offset=33),
    ]
    bar_rows = [
        ("bar", 1, "S_L18CX", 70.0),
        ("bar", 2, "S_L8A", 20.0),
        ("bar", 3, "S_L18B", None),
    ]
    map_rows = [
        ("map", 1, "S_L8A", 60.0),
        ("map", 3, "CELL_0", 99.0),
        ("map", 6, None, 61.0),
    ]
    table_rows = [("table", 1, "S_L8A", 40.0), ("table", 2, "S_L18B", None)]
    expect("dashboard_panel_filters", bar_rows + map_rows + table_rows, readings)


def test_detector_evaluation(expect):
    """Readings 1 and 2 are faulty, 3 and 4 are healthy, and 5 is unlabeled. Each run flags one reading.

    Run 1 flags reading 5 and ranks 2.5 of 4 faulty/healthy pairs correctly (ties count as 0.5 toward AUC).
    Run 2 flags reading 2 on a tie-break and ranks 0.5 of 1 pair correctly.
    """
    service_kpis = [
        (89.0, -110.0),
        (99.0, -104.0),
        (90.0, -105.0),
        (99.0, -110.0),
        (NAN, -100.0),
    ]
    readings = [
        on(0, call_setup_sr=rate, ul_interference=interference)
        for rate, interference in service_kpis
    ]
    runs = [
        make_model_run(1, "iforest"),
        make_model_run(2, "iforest"),
        make_model_run(3, "autoencoder"),
        make_model_run(4, "iforest", "FAILED"),
    ]
    scores = [
        (1, 1, 0.8),
        (1, 1, 0.8),
        (1, 2, 0.3),
        (1, 3, 0.5),
        (1, 4, 0.3),
        (1, 5, 0.9),
    ]
    scores += [(2, 2, 0.1), (2, 3, 0.1), (2, 4, NAN), (3, 3, 7.0), (4, 1, 0.0)]
    expected = [
        ("G", "autoencoder", 1, 0, 1, 0, 0.0, None, None),
        ("G", "iforest", 6, 3, 1, 1, 1.0, 1 / 3, 0.6),
    ]
    expect(
        "detector_evaluation", expected, readings, model_runs=runs, run_scores=scores
    )
