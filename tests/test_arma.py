"""Test two-stage regression ARIMA against a NumPy reference, known coefficients, and holdout data."""

from datetime import date, timedelta

import numpy as np
import pytest

from mastwatch.kernels.arima import Arima
from mastwatch.operators.arma import RIDGE_PENALTY, fit_arima, forecast_from_fits
from mastwatch.operators.autoregression import forecast_differenced
from mastwatch.operators.series import daily_series
from mastwatch.plans.forecasts.queries import forecast_cells_sarima
from tests.support import data_dir, make_df, explain_plan, collect_sorted_rows

START = date(2020, 1, 1)


def make_daily_series(spark, **values):
    rows = [
        (name, START + timedelta(day), float(y))
        for name, ys in values.items()
        for day, y in enumerate(ys)
    ]
    return daily_series(
        make_df(spark, rows, "cell string, day date, load double"), "cell", "load"
    )


def simulate_arma(seed, n_days, ar=(), ma=()):
    shocks = np.random.default_rng(seed).normal(size=n_days)
    values = np.convolve(shocks, [1, *ma])[:n_days]
    for day in range(len(ar), n_days):
        values[day] += np.dot(ar, values[day - len(ar) : day][::-1])
    return values


def reference_forecast(values, model, ar_lags, ma_lags, long_order, horizon):
    def ridge_solve(gram, target):
        return np.linalg.solve(gram + RIDGE_PENALTY * np.diag(np.diag(gram)), target)

    differencing = model.differencing()
    diffs = np.convolve(values, differencing, "valid")
    z, lags = diffs - diffs.mean(), np.arange(long_order)
    covariances = np.correlate(z, z, "full")[len(z) - 1 :]
    long_ar = ridge_solve(
        covariances[np.abs(lags[:, None] - lags)], covariances[lags + 1]
    )
    z, values, residuals = (
        list(z),
        list(values),
        [*[np.nan] * long_order, *np.convolve(z, [1, *-long_ar], "valid")],
    )

    def get_regressors(day):
        return [
            *(z[day - lag] for lag in ar_lags),
            *(residuals[day - lag] for lag in ma_lags),
        ]

    first_day = max([*ar_lags, *(long_order + lag for lag in ma_lags)])
    x = np.array([get_regressors(day) for day in range(first_day, len(z))])
    coefficients = ridge_solve(x.T @ x, x.T @ z[first_day:])
    for _ in range(horizon):
        z.append(coefficients @ get_regressors(len(z)))
        residuals.append(0.0)
        values.append(
            z[-1]
            + diffs.mean()
            - np.dot(differencing[1:], values[::-1][: len(differencing) - 1])
        )
    return values[-horizon:]


@pytest.mark.parametrize(
    "model, ar_lags, ma_lags",
    [
        (Arima((1, 1, 1)), [1], [1]),
        (Arima((2, 0, 0)), [1, 2], []),
        (Arima((0, 1, 1), (0, 1, 1)), [], [1, 7, 8]),
        (Arima((1, 0, 2), (1, 1, 0)), [1, 7, 8], [1, 2]),
    ],
)
def test_forecasts_match_numpy_reference(spark, model, ar_lags, ma_lags):
    values = {
        f"C{seed}": 50 + simulate_arma(seed, 200 + seed, [0.6], [0.5])
        for seed in range(3)
    }
    forecasts = forecast_from_fits(
        fit_arima(make_daily_series(spark, **values), "cell", model, long_order=12),
        model,
        horizon=10,
    )
    assert collect_sorted_rows(forecasts, "cell", "day", "status", "yhat") == [
        (name, START + timedelta(len(ys) + step), "ok", pytest.approx(yhat, rel=1e-9))
        for name, ys in values.items()
        for step, yhat in enumerate(
            reference_forecast(ys, model, ar_lags, ma_lags, 12, 10)
        )
    ]


def test_recovers_known_coefficients_per_series(spark):
    expected = {"a": (0.6, 0.4), "b": (-0.5, -0.3), "c": (0.0, -0.7)}
    values = {
        name: np.cumsum(0.1 + simulate_arma(1, 8000, [phi], [theta]))
        for name, (phi, theta) in expected.items()
    }
    fits = fit_arima(make_daily_series(spark, **values), "cell", Arima((1, 1, 1)))
    assert {
        name: (*ar, *ma)
        for name, ar, ma in collect_sorted_rows(fits, "cell", "ar", "ma")
    } == {
        name: pytest.approx(coefficients, abs=0.06)
        for name, coefficients in expected.items()
    }


def test_handles_short_constant_huge_and_explosive_series(spark):
    days, model = np.arange(60), Arima((1, 1, 1))
    series = make_daily_series(
        spark,
        short=days[:20],
        zero=0 * days,
        line=2 * days,
        huge=1e300 * (days % 3),
        wild=1.3**days,
    )
    forecasts = forecast_from_fits(fit_arima(series, "cell", model), model).filter(
        "horizon = 7"
    )
    results = {
        name: rest
        for name, *rest in collect_sorted_rows(forecasts, "cell", "status", "yhat")
    }
    assert [results[name] for name in ("short", "zero", "line")] == [
        ["too_short", None],
        ["ok", 0],
        ["ok", 132],
    ]
    assert abs(results["huge"][1]) < 3e300
    explosive_fit = fit_arima(
        series.filter("cell = 'wild'"), "cell", Arima((1, 0, 0)), long_order=5
    ).first()
    assert (
        explosive_fit.status == "long_ar"
        and explosive_fit.ma == []
        and np.abs(np.roots([1, *-np.array(explosive_fit.ar)])).max() < 1
    )


def test_seasonal_ma_outperforms_seasonal_differencing_baseline(spark):
    actuals = (
        40
        + np.tile([0, 2, 3, 3, 5, -9, -12], 17)
        + np.random.default_rng(4).normal(size=(60, 119))
    )
    series = make_daily_series(
        spark, **{f"C{cell:02}": ys[:-7] for cell, ys in enumerate(actuals)}
    )
    model = Arima((1, 0, 0), (0, 1, 1))

    def rmse(forecasts):
        errors = [
            yhat for *_, yhat in collect_sorted_rows(forecasts, "cell", "day", "yhat")
        ] - actuals[:, -7:].ravel()
        return np.sqrt(np.mean(errors**2))

    sarima_forecasts = forecast_from_fits(fit_arima(series, "cell", model), model)
    assert rmse(sarima_forecasts) < 0.9 * rmse(
        forecast_differenced(series, "cell", lag=7)
    )


def test_both_regressions_reuse_the_series_shuffle(spark):
    result = forecast_cells_sarima(spark, data_dir("sf0.001"))
    result.collect()
    final_plan = explain_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and final_plan.count("- Exchange") == 2
