"""Seasonal ARIMA with moving-average terms for many series, fitted by two-stage regression (Hannan and Rissanen, 1982).

Past shocks are unobserved, and estimating them day by day would require a sequential loop. Instead, a long
autoregression is fitted first and its residuals are used as proxies, which makes the model linear. Both stages need
only sums of lagged products, so everything runs in Spark SQL and reuses the single shuffle by key that `daily_series`
already performs. No row holds an entire series.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    date_add,
    expr,
    greatest,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from mastwatch.kernels.arima import Arima
from mastwatch.kernels.settings import RELATIVE_TOLERANCE
from mastwatch.operators.autoregression import DAYS_PER_WEEK

# A day's difference and its shock can be nearly collinear. Adding this fraction of their variance stabilises the fit.
RIDGE_PENALTY = 0.001
# Minimum number of days per coefficient in the second-stage regression.
MIN_DAYS_PER_COEFFICIENT = 7


def fit_arima(
    series: DataFrame, key: str, model: Arima, long_order: int | None = None
) -> DataFrame:
    """Fit the orders of `model` to each `daily_series`, returning one row per key for `forecast_from_fits`.

    `ar` and `ma` are the coefficients of the lagged differences and shocks, most recent first, with differences
    centred on their mean `drift`. Each lag produced by multiplying non-seasonal and seasonal terms gets its own
    coefficient. `status` is 'ok'; 'too_short', with null coefficients; or 'long_ar' if the fit is non-stationary and
    falls back to the first-stage autoregression, which is always stationary. That autoregression has `long_order`
    lags, by default the model's maximum lag plus 14.
    """
    (p, _, q), (seasonal_p, _, seasonal_q) = model.order, model.seasonal_order
    ar_lags = _expand_lags(p, seasonal_p, model.period)
    ma_lags = _expand_lags(q, seasonal_q, model.period)
    if not ar_lags + ma_lags:
        raise ValueError("The model has no weight to fit.")
    differencing = model.differencing()
    max_lag = max(ar_lags + ma_lags)
    long_order = max(long_order or max_lag + 2 * DAYS_PER_WEEK, max_lag)
    by_day = Window.partitionBy(key).orderBy("day")

    def lag_columns(column_name: str, lags: Sequence[int]) -> list[Column]:
        return [F.lag(column_name, lag).over(by_day) for lag in lags]

    differenced = _with_scaled_differences(series, key, differencing)
    differenced = differenced.withColumn(
        "past", array(lag_columns("z", range(long_order + 1)))
    )
    covariances = differenced.groupBy(key).agg(
        _sums(f"z * past[{lag}]" for lag in range(long_order + 1)).alias("sums")
    )
    long_ar_fits = covariances.select(
        key,
        _solve_normal_equations(long_order, "sums[abs(i - j)]", "sums[i + 1]").alias(
            "long_ar"
        ),
    )
    shock = expr(
        " - ".join(
            ["z", *(f"long_ar[{lag}] * past[{lag + 1}]" for lag in range(long_order))]
        )
    )
    with_regressors = (
        differenced.join(long_ar_fits.hint("merge"), key)
        .withColumn("shock", shock)
        .withColumns(
            {
                "x": array(
                    *lag_columns("z", ar_lags), *lag_columns("shock", ma_lags), "z"
                ),
                "state": struct(
                    array(lag_columns("y", range(len(differencing)))).alias("values"),
                    col("past").alias("changes"),
                    array(lag_columns("shock", range(max_lag))).alias("shocks"),
                ),
            }
        )
    )

    num_coefficients = len(ar_lags + ma_lags)
    is_complete = " AND ".join(f"x[{i}] IS NOT NULL" for i in range(num_coefficients))
    products = (
        f"IF({is_complete}, x[{i}] * x[{j}], NULL)"
        for i in range(num_coefficients)
        for j in range(num_coefficients + 1)
    )
    totals = with_regressors.groupBy(key).agg(
        F.max("day").alias("last_day"),
        max_by(struct("n_days", "drift", "scale", "long_ar", "state"), "day").alias(
            "last"
        ),
        count_if(expr(is_complete)).alias("n_complete"),
        _sums(products).alias("sums"),
    )
    coefficients = _solve_normal_equations(
        num_coefficients,
        f"sums[i * {num_coefficients + 1} + j]",
        f"sums[i * {num_coefficients + 1} + {num_coefficients}]",
    )
    fits = totals.select("*", "last.*", coefficients.alias("weights")).withColumns(
        {
            "ar": _coefficients_by_lag(ar_lags, 0),
            "ma": _coefficients_by_lag(ma_lags, len(ar_lags)),
        }
    )
    status = when(
        col("n_complete") < MIN_DAYS_PER_COEFFICIENT * num_coefficients, "too_short"
    ).when(_is_stationary("ar"), "ok")
    return fits.withColumn("status", status.otherwise("long_ar")).selectExpr(
        key,
        "n_days",
        "last_day",
        "status",
        "drift",
        "CASE status WHEN 'ok' THEN ar WHEN 'long_ar' THEN long_ar END AS ar",
        "CASE status WHEN 'ok' THEN ma WHEN 'long_ar' THEN array() END AS ma",
        "scale",
        "state",
    )


def forecast_from_fits(
    fits: DataFrame, model: Arima, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Expand each `fit_arima` row into one row per forecast `day`, with `horizon` and `yhat` (null if 'too_short')."""

    def dot_product_sql(coefficients: str, values: str) -> str:
        return f"aggregate(transform({coefficients}, (weight, i) -> weight * {values}[i]), 0D, (sum, term) -> sum + term)"

    inverse_differencing = f"array({', '.join(f'{-coefficient}D' for coefficient in model.differencing()[1:])})"
    forecast_sql = f"""aggregate(
        sequence(1, {horizon}),
        state,
        (so_far, step) -> transform(
            array({dot_product_sql("ar", "so_far.changes")} + {dot_product_sql("ma", "so_far.shocks")}),
            z -> named_struct(
                'values', array_prepend(so_far.values, z * scale + drift + {dot_product_sql(inverse_differencing, "so_far.values")}),
                'changes', array_prepend(so_far.changes, z),
                'shocks', array_prepend(so_far.shocks, 0D)
            )
        )[0],
        last -> reverse(slice(last.values, 1, {horizon}))
    )"""
    forecasts = fits.select(
        "*", posexplode(expr(forecast_sql)).alias("index", "yhat")
    ).withColumn("horizon", col("index") + 1)
    return forecasts.withColumn("day", date_add("last_day", "horizon")).drop(
        "index", "last_day", "scale", "state"
    )


def _expand_lags(order: int, seasonal_order: int, period: int) -> list[int]:
    return sorted(
        {
            lag + period * seasonal_lag
            for lag in range(order + 1)
            for seasonal_lag in range(seasonal_order + 1)
        }
        - {0}
    )


def _with_scaled_differences(
    series: DataFrame, key: str, differencing: np.ndarray
) -> DataFrame:
    """Add `z`, the differenced value minus its mean `drift`, divided by `scale` to prevent sums from overflowing."""
    by_key = Window.partitionBy(key)
    terms = (
        coefficient * F.lag("y", lag).over(by_key.orderBy("day"))
        for lag, coefficient in enumerate(differencing)
        if coefficient
    )
    differenced = series.withColumn("change", sum(terms)).withColumns(
        {
            "drift": avg("change").over(by_key),
            "scale": greatest(F.max(F.abs("y")).over(by_key), lit(1e-300)),
        }
    )
    return differenced.withColumn("z", expr("(change - drift) / scale"))


def _sums(terms: Iterable[str]) -> Column:
    return expr(f"array({', '.join(f'coalesce(sum({term}), 0D)' for term in terms)})")


def _solve_normal_equations(size: int, entry_sql: str, rhs_sql: str) -> Column:
    """Solve the normal equations by Gauss-Jordan elimination, given SQL for matrix entry (i, j) and right-hand side i.

    The ridge penalty makes the matrix positive definite, so no pivot is 0 and a constant series gets zero coefficients.
    """
    augmented_matrix = f"""transform(sequence(0, {size - 1}), i -> transform(sequence(0, {size}), j -> CASE j
        WHEN {size} THEN {rhs_sql} WHEN i THEN {entry_sql} * {1 + RIDGE_PENALTY}D + {RELATIVE_TOLERANCE**2} ELSE {entry_sql} END))"""
    return expr(f"""aggregate(
            sequence(0, {size - 1}),
            {augmented_matrix},
            (m, p) -> transform(m, (row, i) -> zip_with(
                row, m[p], (own, pivot) -> IF(i = p, own / m[p][p], own - row[p] * pivot / m[p][p])
            )),
            m -> transform(m, row -> row[{size}])
        )""")


def _coefficients_by_lag(lags: list[int], offset: int) -> Column:
    """Map `weights`, starting at `offset`, onto `lags` as a dense array with zeros for the missing lags."""
    sql_by_lag = {lag: f"weights[{index}]" for index, lag in enumerate(lags, offset)}
    terms = (sql_by_lag.get(lag, "0D") for lag in range(1, max(lags, default=0) + 1))
    return expr(f"CAST(array({', '.join(terms)}) AS array<double>)")


def _is_stationary(ar_column: str) -> Column:
    """Check that all partial autocorrelations lie in (-1, 1). Each step of the reverse Levinson recursion yields one."""
    lower_order_coefficient = "(weight + a[size(a) - 1] * a[size(a) - 2 - i]) / (1 - power(a[size(a) - 1], 2))"
    step = f"IF(abs(a[size(a) - 1]) < 1, transform(slice(a, 1, size(a) - 1), (weight, i) -> {lower_order_coefficient}), NULL)"
    return expr(
        f"aggregate({ar_column}, {ar_column}, (a, unused) -> {step})"
    ).isNotNull()
