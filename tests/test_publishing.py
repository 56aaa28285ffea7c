"""Compare weekly forecasts from saved models with a NumPy reference forecast and with actual values."""

from datetime import date, datetime, timezone

import numpy as np
import pandas as pd
import pytest

from mastwatch.jobs.publishing import ForecastPublisher
from mastwatch.kernels.arima import SeasonalAr
from mastwatch.plans.runs.queries import forecast_publish
from tests.support import data_dir, date_text, readings, collect_sorted_rows


def series_before(pdf: pd.DataFrame, cutoff: object) -> pd.Series:
    received = pdf[pdf.received_at < pd.Timestamp(cutoff, tz="UTC")]
    return received.groupby("day").avg_users.mean().asfreq("D").ffill()


def test_forecasts_match_reference_fit_and_beat_mean_baseline(spark):
    published = forecast_publish(spark, data_dir("sf0.1")).toPandas()
    published["day"] = pd.to_datetime(published.day)
    columns = ["governorate", "date_text", "avg_users", "received_at"]
    pdf = pd.read_parquet(f"{data_dir('sf0.1')}/cell_kpis.parquet", columns=columns)
    pdf = pdf[
        np.isfinite(pdf.avg_users)
        & pdf.date_text.str.fullmatch(r"\d\d-\d\d-\d{4}", na=False)
    ]
    pdf = pdf.assign(
        day=pd.to_datetime(pdf.date_text, format="%m-%d-%Y", errors="coerce"),
        received_at=pd.to_datetime(pdf.received_at, utc=True),
    )
    trained_governorates = [
        name
        for name, group in pdf.groupby("governorate")
        if len(series_before(group, "2024-07-01")) >= 35
    ]
    assert published.governorate.value_counts().to_dict() == dict.fromkeys(
        trained_governorates, 21
    )

    for (governorate, issued_on), forecast in published.sort_values("day").groupby(
        ["governorate", "issued_on"]
    ):
        group = pdf[pdf.governorate == governorate]
        training = series_before(group, "2024-07-01")
        history = series_before(group, issued_on)
        seasonal_diffs = training.diff(7).dropna().to_numpy()
        coefficients = np.polyfit(seasonal_diffs[:-1], seasonal_diffs[1:], 1)
        diff = history.diff(7).iloc[-1]
        expected = []
        for previous_week_value in history.iloc[-7:]:
            diff = np.polyval(coefficients, diff)
            expected.append(previous_week_value + diff)
        assert list(forecast.day) == list(
            pd.date_range(history.index[-1], periods=8)[1:]
        )
        assert list(forecast.sarima) == pytest.approx(expected)
        published.loc[forecast.index, "actual"] = (
            series_before(group, "2100-01-01").reindex(forecast.day).to_numpy()
        )
        published.loc[forecast.index, "training_mean"] = training.mean()

    predictions = published[["arima", "sarima", "additive", "lstm", "training_mean"]]
    mse = (predictions.sub(published.actual, axis=0) ** 2).mean()
    assert (
        np.isfinite(predictions).all(axis=None)
        and max(mse.additive, mse.lstm) < mse.training_mean
    )


def test_publish_is_idempotent_and_reports_short_series(spark, tmp_path):
    received_at = datetime(2024, 6, 1, tzinfo=timezone.utc)
    df = readings(
        spark,
        [
            {
                "governorate": name,
                "date_text": date_text(day),
                "avg_users": float(day),
                "received_at": received_at,
            }
            for name, n_days in {"long": 35, "short": 34}.items()
            for day in range(n_days)
        ],
    )
    ForecastPublisher(spark, str(tmp_path)).train(df, date(2024, 7, 1), [SeasonalAr()])
    publisher = ForecastPublisher(spark, str(tmp_path))
    issue_dates = [date(2024, 7, 8), date(2024, 7, 15)]
    for issued_on in (*issue_dates, issue_dates[0]):
        publisher.publish(df, issued_on)
    expected = [
        (issued_on, "long", float(day))
        for issued_on in issue_dates
        for day in range(35, 42)
    ]
    assert (
        collect_sorted_rows(
            publisher.forecasts.read(), "issued_on", "governorate", "yhat"
        )
        == expected
    )
    assert collect_sorted_rows(
        publisher.without_model.read(), "issued_on", "governorate"
    ) == [(day, "short") for day in issue_dates]
