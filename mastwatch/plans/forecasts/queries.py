"""Queries that forecast each governorate's user load, or each cell's downlink load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.jobs import experiments
from mastwatch.jobs.training import train_forecasters
from mastwatch.kernels.additive import Additive
from mastwatch.kernels.arima import Arima
from mastwatch.kernels.lstm import Lstm
from mastwatch.operators import arma, autoregression, forecasting
from mastwatch.operators.autoregression import MIN_DAYS, DAYS_PER_WEEK
from mastwatch.operators.series import daily_series, series_arrays
from mastwatch.session import new_output_path
from mastwatch.sources.catalog import read_readings

_KEY = "governorate"
_USER_LOAD_METRIC = "avg_users"
# Four weeks of training data, plus one week lost to seasonal differencing and one held out.
_MIN_SEARCH_DAYS = 42


def forecast_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four kinds of forecaster per governorate, rank them on a held-out week, and log every run."""
    return experiments.forecast_experiment(
        read_readings(spark, data_dir), new_output_path(spark, "experiments")
    )


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's user load using ARIMA(1,1,0) with drift."""
    return autoregression.forecast_differenced(
        _read_daily_series(spark, data_dir), _KEY, lag=1
    )


def forecast_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's user load using seasonal ARIMA(1,0,0)(0,1,0) with a period of 7 days."""
    return autoregression.forecast_differenced(
        _read_daily_series(spark, data_dir), _KEY, lag=DAYS_PER_WEEK
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seasonal ARIMA against a seasonal naive baseline, and report errors by forecast horizon."""
    return autoregression.backtest_weekly(_read_daily_series(spark, data_dir), _KEY)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's user load using seasonal ARIMA, with a 95% prediction interval from the model's residuals."""
    return autoregression.forecast_with_intervals(
        _read_daily_series(spark, data_dir), _KEY
    )


def arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a full ARIMA(1,1,1) model of user load per governorate, and forecast the next day."""
    return forecasting.arima_estimates(
        _read_series_arrays(spark, data_dir).filter(col("n_days") >= MIN_DAYS), _KEY
    )


def forecast_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the differencing and autoregressive order that best forecast a held-out week."""
    return forecasting.search_orders(
        _read_series_arrays(spark, data_dir).filter(col("n_days") >= _MIN_SEARCH_DAYS),
        _KEY,
    )


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a piecewise trend plus weekly seasonality, and return both components through a held-out week."""
    models = train_forecasters(
        _read_series_arrays(spark, data_dir),
        _KEY,
        [Additive()],
        new_output_path(spark, "additive-models"),
    )
    return forecasting.additive_components(models, _KEY)


def forecast_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an LSTM network per governorate, and forecast a held-out week."""
    models = train_forecasters(
        _read_series_arrays(spark, data_dir),
        _KEY,
        [Lstm()],
        new_output_path(spark, "lstm-models"),
    )
    return forecasting.forecast(models, _KEY).drop("model")


def forecast_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's downlink load per cell, and flag predicted overloads."""
    return autoregression.forecast_weekday_trend(
        read_readings(spark, data_dir), "cell_name", "prb_load_dl"
    )


def forecast_cells_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's downlink load with a seasonal ARIMA(1,0,0)(0,1,1) per cell, which downweights one-off outliers."""
    series = daily_series(read_readings(spark, data_dir), "cell_name", "prb_load_dl")
    model = Arima((1, 0, 0), (0, 1, 1))
    return arma.forecast_from_fits(
        arma.fit_arima(series, "cell_name", model), model
    ).selectExpr(
        "cell_name",
        "day",
        "status",
        "IF(status = 'ok', ar[0], NULL) AS phi",
        f"get(ma, {DAYS_PER_WEEK - 1}) AS seasonal_theta",
        "yhat",
    )


def _read_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(read_readings(spark, data_dir), _KEY, _USER_LOAD_METRIC)


def _read_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_arrays(read_readings(spark, data_dir), _KEY, _USER_LOAD_METRIC)
