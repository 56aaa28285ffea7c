"""Compare named queries that have no SQL equivalent with pandas and NumPy references on edge-case rows."""

import math

import numpy as np
import pandas as pd
import pytest

from mastwatch.plans.index import named_queries
from mastwatch.schema import DETECTOR_FEATURES, EXPORT_HEADERS
from tests.odd_data import make_edge_case_files, make_edge_case_readings

QUERIES = named_queries()
FEATURES = list(DETECTOR_FEATURES)


@pytest.fixture
def run(spark, odd_folder):
    return lambda name: QUERIES[name](spark, odd_folder).toPandas()


@pytest.fixture(scope="module")
def readings():
    pdf = pd.DataFrame(make_edge_case_readings()).set_index("row_id")
    pdf[FEATURES] = pdf[FEATURES].astype(float).replace([math.inf, -math.inf], math.nan)
    well_formed_dates = pdf.date_text.where(
        pdf.date_text.str.fullmatch(r"[0-9]{2}-[0-9]{2}-2024", na=False)
    )
    return pdf.assign(
        day=pd.to_datetime(well_formed_dates, format="%m-%d-%Y", errors="coerce")
    )


@pytest.fixture(scope="module")
def series(readings):
    """Return the daily mean user count for each governorate, with gaps forward-filled."""
    means = (
        readings.dropna(subset="avg_users")
        .groupby(["governorate", "day"])
        .avg_users.mean()
    )
    return {
        name: daily_means.droplevel(0).asfreq("D").ffill()
        for name, daily_means in means.groupby(level=0)
    }


def test_header_check(run):
    expected = {}
    for batch_id, _, _, body in make_edge_case_files():
        text = body.decode(errors="replace")
        lines = [line for line in text.splitlines() if line.strip()]
        if lines and text.encode() == body:
            names = lines[0].split(",")
            n_wrong = sum(
                names[index : index + 1] != [name]
                for index, name in enumerate(EXPORT_HEADERS)
            )
            expected[batch_id] = (len(names), n_wrong)
    assert {
        row.batch_id: (row.n_fields, row.n_wrong)
        for row in run("header_check").itertuples()
    } == expected


def test_governorate_sample(run, readings):
    sample = run("governorate_sample").sort_values("position")
    assert set(sample.governorate) == set(readings.governorate.dropna())
    for name, group in sample.groupby("governorate"):
        n = (readings.governorate == name).sum()
        assert list(group.position) == list(
            range(1, min(n, 256) + 1)
        ) and group.weight.sum() == pytest.approx(n)
        assert (np.diff(group.row_id) > 0).all() and set(
            readings.governorate[group.row_id]
        ) == {name}
        assert list(group.cell_name) == list(readings.cell_name[group.row_id])


def test_load_percentiles_approx(run, readings):
    estimates = run("load_percentiles_approx")
    valid = readings.dropna(subset=["day", "prb_load_dl"])
    assert len(estimates) == 5 * (valid.governorate.nunique() + 1)
    for row in estimates.itertuples():
        group = (
            valid
            if row.governorate is None
            else valid[valid.governorate == row.governorate]
        )
        # The sketches are exact for inputs this small.
        assert (row.n, row.load) == (
            len(group),
            np.percentile(group.prb_load_dl, row.percent, method="inverted_cdf"),
        )


def test_top_cells_approx(run, readings):
    loads_by_cell = readings.groupby("cell_name").prb_load_dl
    medians = (
        loads_by_cell.quantile(0.5, interpolation="lower")
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    ranking = run("top_cells_approx").sort_values("rank")
    assert list(zip(ranking.cell_name, ranking.median_load)) == list(medians.items())
    assert list(ranking.n_rows) == list(loads_by_cell.size()[medians.index])


def test_forecast_experiment(run, series):
    results = run("forecast_experiment").sort_values("day")
    assert set(results.governorate) == {
        name for name, values in series.items() if len(values) >= 35
    }
    assert (
        np.isfinite(results.yhat).all()
        and len(results) == 28 * results.governorate.nunique()
    )
    for (name, _), holdout in results.groupby(["governorate", "model"]):
        assert list(pd.to_datetime(holdout.day)) == list(series[name].index[-7:])
        assert list(holdout.y) == pytest.approx(list(series[name][-7:]))
        assert list(holdout.rmse) == pytest.approx(
            [np.sqrt(np.mean((holdout.y - holdout.yhat) ** 2))] * 7
        )


def test_forecast_order_search(run, series):
    results = run("forecast_order_search")
    assert (
        len(results)
        == 16 * sum(len(daily_means) >= 42 for daily_means in series.values())
        > 0
    )
    for row in results.itertuples():
        values, actual = (
            list(series[row.governorate][:-7]),
            series[row.governorate][-7:],
        )
        diffs = [
            current - lagged for lagged, current in zip(values, values[row.diff_lag :])
        ]
        design_matrix = np.array(
            [
                [1, *diffs[day - row.ar_order : day]]
                for day in range(row.ar_order, len(diffs))
            ]
        )
        weights, _, rank, _ = np.linalg.lstsq(
            design_matrix, diffs[row.ar_order :], rcond=None
        )
        for _ in actual:
            diffs.append(weights @ [1, *diffs[len(diffs) - row.ar_order :]])
            values.append(values[-row.diff_lag] + diffs[-1])
        expected = (
            np.sqrt(np.mean((values[-7:] - actual) ** 2))
            if rank == len(weights)
            else math.nan
        )
        assert row.rmse == pytest.approx(expected, nan_ok=True)
    best = results[results.is_best].sort_values("governorate")
    assert list(best.rmse) == list(results.groupby("governorate").rmse.min())


def test_anomaly_experiment(run, readings):
    eligible = (
        readings.dropna(subset=["governorate", *FEATURES])
        .groupby("governorate")
        .filter(lambda group: len(group) >= 100)
    )
    scored = run("anomaly_experiment").set_index("row_id")
    assert sorted(scored.index) == sorted(eligible.index) and len(eligible) > 0
    scores = scored[["forest_score", "autoencoder_score"]]
    assert np.isfinite(scores).all(axis=None)
    duplicate_groups = eligible.join(scores).groupby(["governorate", *FEATURES])
    assert duplicate_groups.size().max() > 1 and (
        duplicate_groups[list(scores)].nunique() == 1
    ).all(axis=None)


def test_model_retraining(run):
    decisions = run("model_retraining")
    retrained = decisions.dropna(subset="new_loss")
    assert (
        len(decisions) > 0 and not decisions.duplicated(["governorate", "model"]).any()
    )
    assert list(retrained.action == "replaced") == list(
        retrained.new_loss.round(6) < retrained.old_loss.round(6)
    )
    assert "replaced" not in set(decisions.drop(retrained.index).action)
