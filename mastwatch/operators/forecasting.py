"""Forecasting models that require an iterative fit per series.

Spark aggregates the readings with `series_arrays`, splits off the holdout period and distributes the
fits across the cluster. Each task receives only daily values, never raw readings.
"""

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    date_add,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sequence,
    struct,
    unix_date,
)

from mastwatch.functions.values import round_for_comparison
from mastwatch.kernels.additive import Additive
from mastwatch.kernels.arima import Arima, SeasonalAr, autoregression_error
from mastwatch.kernels.lstm import Lstm
from mastwatch.kernels.settings import deserialize_settings, serialize_settings
from mastwatch.operators.autoregression import DAYS_PER_WEEK
from mastwatch.operators.skew import task_count
from mastwatch.session import checkpoint

Forecaster = Arima | SeasonalAr | Additive | Lstm

DEFAULT_FORECASTERS = (
    Arima(order=(1, 1, 1)),
    Arima(order=(1, 0, 1), seasonal_order=(0, 1, 1)),
    Additive(),
    Lstm(),
)
MIN_TRAINING_DAYS = 28

_FORECASTER_CLASSES = {
    "arima": Arima,
    "sarima": Arima,
    "seasonal_ar": SeasonalAr,
    "additive": Additive,
    "lstm": Lstm,
}


def split_holdout(series: DataFrame, holdout_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Split `values` into the training `history` and `held_out`, the last `holdout_days` values."""
    n_history = greatest(col("n_days") - holdout_days, lit(0))
    return series.withColumns(
        {
            "history": F.slice("values", 1, n_history),
            "held_out": F.slice("values", n_history + 1, holdout_days),
        }
    )


def expand_by_model(df: DataFrame, models: Sequence[Forecaster]) -> DataFrame:
    """Replicate each row per model, adding the model name as `model` and its `settings` as JSON."""
    names = [model.name for model in models]
    if len(set(names)) < len(names):
        raise ValueError(
            f"results are told apart by the kind of model, so each kind may come only once: {names}"
        )
    model_structs = [
        struct(
            lit(model.name).alias("model"),
            lit(serialize_settings(model)).alias("settings"),
        )
        for model in models
    ]
    return df.select("*", inline(array(*model_structs)))


def fit_forecasters(tasks: DataFrame, key: str) -> DataFrame:
    """Fit each row's `model` to its `history` and add the fitted `state` as JSON. Checkpointed to avoid refitting."""

    @pandas_udf("string")
    def fit(
        names: pd.Series,
        settings: pd.Series,
        histories: pd.Series,
        first_days: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            json.dumps(
                deserialize_settings(_FORECASTER_CLASSES[name], settings_json).fit(
                    history, int(first_day)
                )
            )
            for name, settings_json, history, first_day in zip(
                names, settings, histories, first_days
            )
        )

    repartitioned = tasks.repartition(task_count(tasks.sparkSession), key, "model")
    return checkpoint(
        repartitioned.withColumn(
            "state", fit("model", "settings", "history", unix_date("first_day"))
        )
    )


def forecast(fitted: DataFrame, key: str, horizon: int = DAYS_PER_WEEK) -> DataFrame:
    """Return the 1-based `horizon`, `yhat` and held-out `y` (if known) per key, model and `day` after the history.

    The history may be longer than the one that the model was fitted to, so saved models can be reused.
    """

    @pandas_udf("array<double>")
    def predict(
        names: pd.Series,
        settings: pd.Series,
        states: pd.Series,
        histories: pd.Series,
        first_days: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            deserialize_settings(_FORECASTER_CLASSES[name], settings_json).forecast(
                json.loads(state), history, int(first_day), horizon
            )
            for name, settings_json, state, history, first_day in zip(
                names, settings, states, histories, first_days
            )
        )

    predictions = predict(
        "model", "settings", "state", "history", unix_date("first_day")
    )
    return fitted.select("*", posexplode(predictions).alias("index", "yhat")).select(
        key,
        "model",
        date_add("first_day", array_size("history") + col("index")).alias("day"),
        (col("index") + 1).alias("horizon"),
        get("held_out", "index").alias("y"),
        "yhat",
    )


def select_model_states(fitted: DataFrame, key: str) -> DataFrame:
    """Select the columns to persist for each fit: the key, `model`, `settings`, `state` and last training day."""
    trained_until = date_add("first_day", array_size("history") - 1)
    return fitted.select(
        key, "model", "settings", "state", trained_until.alias("trained_until")
    )


def additive_components(fitted: DataFrame, key: str) -> DataFrame:
    """Decompose fitted additive models into daily `trend` and `weekly` components and their sum `yhat`."""

    @pandas_udf("trend array<double>, weekly array<double>")
    def decompose(
        settings: pd.Series,
        states: pd.Series,
        first_days: pd.Series,
        lengths: pd.Series,
    ) -> pd.DataFrame:
        components = (
            deserialize_settings(Additive, settings_json).components(
                json.loads(state), range(first_day, first_day + length)
            )
            for settings_json, state, first_day, length in zip(
                settings, states, first_days, lengths
            )
        )
        return pd.DataFrame(components, columns=["trend", "weekly"])

    decomposed = fitted.withColumn(
        "parts", decompose("settings", "state", unix_date("first_day"), "n_days")
    )
    daily_components = posexplode(
        arrays_zip("values", "parts.trend", "parts.weekly")
    ).alias("index", "at")
    return decomposed.select(
        key, "first_day", array_size("history").alias("n_history"), daily_components
    ).selectExpr(
        key,
        "date_add(first_day, index) AS day",
        "at.values AS y",
        "index >= n_history AS held_out",
        "at.trend AS trend",
        "at.weekly AS weekly",
        "at.trend + at.weekly AS yhat",
    )


def arima_estimates(series: DataFrame, key: str) -> DataFrame:
    """Fit ARIMA(1,1,1) to each full series and return `drift`, `phi`, `theta`, `sse` and the next day's `yhat`."""
    fitted = fit_forecasters(
        expand_by_model(split_holdout(series, 0), [Arima(order=(1, 1, 1))]), key
    )
    state = from_json(
        "state",
        "drift double, ar array<double>, ma array<double>, sse double, next double",
    )
    return fitted.withColumn("fit", state).selectExpr(
        key,
        "n_days",
        "fit.drift",
        "fit.ar[0] AS phi",
        "fit.ma[0] AS theta",
        "fit.sse",
        "fit.next AS yhat",
    )


def search_orders(
    series: DataFrame,
    key: str,
    diff_lags: Sequence[int] = (1, DAYS_PER_WEEK),
    max_order: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Grid search autoregressions over `diff_lag` and `ar_order`; `is_best` flags each key's lowest holdout `rmse`.

    The error is null where the least-squares fit isn't unique. Ties go to the simpler model.
    """

    @pandas_udf("double")
    def holdout_rmse(
        histories: pd.Series, actuals: pd.Series, lags: pd.Series, orders: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(autoregression_error, histories, actuals, lags, orders), dtype="float64"
        )

    candidates = (
        split_holdout(series)
        .withColumn("diff_lag", explode(lit(list(diff_lags))))
        .withColumn("ar_order", explode(sequence(lit(0), lit(max_order))))
        .select(
            key,
            "diff_lag",
            "ar_order",
            holdout_rmse("history", "held_out", "diff_lag", "ar_order").alias("rmse"),
        )
    )
    return candidates.withColumn(
        "is_best", _is_best(key, "rmse", "ar_order", "diff_lag")
    )


def _is_best(key: str, error_col: str, *tie_breakers: str) -> Column:
    rank_window = Window.partitionBy(key).orderBy(
        round_for_comparison(error_col).asc_nulls_last(), *tie_breakers
    )
    return isnotnull(error_col) & (row_number().over(rank_window) == 1)
