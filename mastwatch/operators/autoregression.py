"""Forecasting models with closed-form fits, implemented in pure Spark SQL so they scale to one model per cell."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    create_map,
    date_add,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regr_sxx,
    regr_sxy,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
)

from mastwatch.functions.values import round_for_comparison, root_mean_square
from mastwatch.kernels.settings import RELATIVE_TOLERANCE
from mastwatch.operators.series import daily_means
from mastwatch.schema import OVERLOAD_THRESHOLD

DAYS_PER_WEEK = 7
MIN_DAYS = 28


def forecast_differenced(
    series: DataFrame,
    key: str,
    lag: int,
    horizon: int = DAYS_PER_WEEK,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Forecast each `daily_series` with an AR(1) model plus intercept, fitted to its `lag`-day differences.

    Lag 1 is ARIMA(1,1,0) with drift, and lag 7 is seasonal ARIMA(1,0,0)(0,1,0). Returns one row per future `day`
    with `phi`, `intercept` and `yhat`, which are null if `status` is 'too_short' rather than 'ok'.
    """
    has_enough_days = col("n_days") >= min_days
    latest_fits = _fit_expanding_window(series, key, lag).filter("t = n_days")
    forecasts = latest_fits.withColumn(
        "forecast",
        when(has_enough_days, _recursive_forecast(lag, horizon)).otherwise(
            array_repeat(lit(None), horizon)
        ),
    )
    return forecasts.select("*", posexplode("forecast").alias("index", "yhat")).select(
        key,
        date_add("day", col("index") + 1).alias("day"),
        when(has_enough_days, "ok").otherwise("too_short").alias("status"),
        when(has_enough_days, col("phi")).alias("phi"),
        when(has_enough_days, col("intercept")).alias("intercept"),
        "yhat",
    )


def backtest_weekly(series: DataFrame, key: str, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute the `rmse` per `horizon` for 'sarima' and 'seasonal_naive' (repeat last week), refitting every week."""
    next_week = Window.partitionBy(key).orderBy("day").rowsBetween(1, DAYS_PER_WEEK)
    origins = (
        _fit_expanding_window(series, key, DAYS_PER_WEEK)
        .withColumn("actual", collect_list("y").over(next_week))
        .filter(
            f"t >= {min_days} AND (t - {min_days}) % {DAYS_PER_WEEK} = 0 AND t + {DAYS_PER_WEEK} <= n_days"
        )
    )
    forecasts_by_model = create_map(
        lit("seasonal_naive"),
        col("recent"),
        lit("sarima"),
        _recursive_forecast(DAYS_PER_WEEK, DAYS_PER_WEEK),
    )
    return (
        origins.select(
            key, "actual", explode(forecasts_by_model).alias("model", "forecast")
        )
        .select(key, "model", "actual", posexplode("forecast").alias("index", "yhat"))
        .groupBy(key, "model", (col("index") + 1).alias("horizon"))
        .agg(
            count("*").alias("n_origins"),
            root_mean_square(expr("yhat - actual[index]")).alias("rmse"),
        )
    )


def forecast_with_intervals(
    series: DataFrame, key: str, confidence: float = 0.95, min_days: int = MIN_DAYS
) -> DataFrame:
    """Return next week's seasonal forecast with a prediction interval from `low` to `high`.

    The margin is the AR(1) forecast standard error times a Student's t quantile. The standard error accounts for all
    residuals of the fit and the uncertainty of its two coefficients. Values are null if `status` is 'too_short'
    rather than 'ok'.
    """
    has_enough_days = col("n_days") >= max(min_days, 2 * DAYS_PER_WEEK)
    latest_fits = _fit_expanding_window(series, key, DAYS_PER_WEEK).filter("t = n_days")
    forecast_values = when(
        has_enough_days, _recursive_forecast(DAYS_PER_WEEK, DAYS_PER_WEEK)
    ).otherwise(array_repeat(lit(None), DAYS_PER_WEEK))
    forecasts = latest_fits.select(
        "*", posexplode(forecast_values).alias("index", "yhat")
    ).withColumn("horizon", col("index") + 1)

    def sum_phi_powers(power: int) -> Column:
        return expr(
            f"aggregate(sequence(0, index), 0D, (sum, i) -> sum + power(phi, {power} * i))"
        )

    num_observations = col("t") - DAYS_PER_WEEK - 1
    residual_variance = (
        greatest(expr("change_variance - phi * covariance"), lit(0.0))
        * num_observations
        / (num_observations - 2)
    )
    leverage = expr(
        "CASE WHEN phi = 0 THEN 0 ELSE power(horizon * power(phi, index) * (change - mean_previous), 2) / variance END"
    )
    standard_error = sqrt(
        residual_variance
        * (sum_phi_powers(2) + (sum_phi_powers(1) ** 2 + leverage) / num_observations)
    )
    margin = when(
        has_enough_days,
        _student_t_quantile((1 + confidence) / 2, num_observations - 2)
        * standard_error,
    )
    return forecasts.select(
        key,
        date_add("day", "horizon").alias("day"),
        "horizon",
        when(has_enough_days, "ok").otherwise("too_short").alias("status"),
        "yhat",
        (col("yhat") - margin).alias("low"),
        (col("yhat") + margin).alias("high"),
    )


def forecast_weekday_trend(
    readings: DataFrame,
    key: str,
    metric: str,
    horizon: int = DAYS_PER_WEEK,
    min_days: int = MIN_DAYS,
    threshold: float = OVERLOAD_THRESHOLD,
) -> DataFrame:
    """Forecast each key with a least-squares linear trend that has one intercept per weekday.

    `overloaded` is true when the forecast is at least `threshold`. A key needs `min_days` days covering all weekdays.
    The shared slope is the pooled within-weekday slope, so the fit takes two aggregations and no matrix operations.
    """
    x = unix_date("day").cast("double")
    weekday_stats = (
        daily_means(readings, key, metric)
        .repartition(key)
        .groupBy(key, weekday("day").alias("weekday"))
        .agg(
            count("*").alias("n"),
            avg(x).alias("mean_x"),
            avg("y").alias("mean_y"),
            regr_sxy("y", x).alias("products"),
            regr_sxx("y", x).alias("squares"),
            F.max("day").alias("last_day"),
        )
    )
    by_key = Window.partitionBy(key)
    fits = weekday_stats.withColumns(
        {
            "n_days": F.sum("n").over(by_key).cast("int"),
            "n_weekdays": count("*").over(by_key),
            "slope": try_divide(
                F.sum("products").over(by_key), F.sum("squares").over(by_key)
            ),
            "last_day": F.max("last_day").over(by_key),
        }
    ).filter(f"n_days >= {min_days} AND n_weekdays = {DAYS_PER_WEEK}")
    forecast_days = f"filter(transform(sequence(1, {horizon}), h -> date_add(last_day, h)), d -> weekday(d) = weekday)"
    return (
        fits.withColumn("day", explode(expr(forecast_days)))
        .withColumn("yhat", col("mean_y") + col("slope") * (x - col("mean_x")))
        .select(
            key,
            "day",
            "n_days",
            "slope",
            "yhat",
            (round_for_comparison("yhat") >= threshold).alias("overloaded"),
        )
    )


def _fit_expanding_window(series: DataFrame, key: str, lag: int) -> DataFrame:
    """Add `phi` and `intercept`, fitted on all days up to each row, and the state needed to forecast from that row."""
    by_day = Window.partitionBy(key).orderBy("day")
    expanding_window = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    differenced = series.withColumns(
        {
            "t": row_number().over(by_day),
            "change": col("y") - F.lag("y", lag).over(by_day),
            "previous": F.lag("y").over(by_day) - F.lag("y", lag + 1).over(by_day),
            "recent": collect_list("y").over(
                by_day.rowsBetween(1 - lag, Window.currentRow)
            ),
        }
    )
    running_stats = differenced.withColumns(
        {
            "covariance": covar_pop("change", "previous").over(expanding_window),
            "variance": var_pop("previous").over(expanding_window),
            "change_variance": var_pop(when(isnotnull("previous"), col("change"))).over(
                expanding_window
            ),
            "mean_change": avg(when(isnotnull("previous"), col("change"))).over(
                expanding_window
            ),
            "mean_previous": avg("previous").over(expanding_window),
            "level": F.max(F.abs("y")).over(expanding_window),
        }
    )
    return running_stats.withColumn(
        "phi",
        expr(
            f"CASE WHEN sqrt(variance) > {RELATIVE_TOLERANCE} * level THEN covariance / variance ELSE 0D END"
        ),
    ).withColumn("intercept", expr("mean_change - phi * mean_previous"))


def _student_t_quantile(probability: float, degrees_of_freedom: Column) -> Column:
    """Approximate the Student's t quantile with Fisher's expansion around the normal quantile.

    At 97.5%, the error is within 0.001 for 16 or more degrees of freedom.
    """
    z = NormalDist().inv_cdf(probability)
    return (
        z
        + (z**3 + z) / 4 / degrees_of_freedom
        + (5 * z**5 + 16 * z**3 + 3 * z) / 96 / degrees_of_freedom**2
    )


def _recursive_forecast(lag: int, horizon: int) -> Column:
    """Forecast the next `horizon` values, each as the value `lag` days earlier plus the predicted change."""
    next_change = "intercept + phi * state.change"
    return expr(f"""aggregate(
            sequence(1, {horizon}),
            named_struct('change', change, 'path', recent),
            (state, h) -> named_struct(
                'change', {next_change},
                'path', array_append(state.path, element_at(state.path, -{lag}) + ({next_change}))
            ),
            state -> slice(state.path, {lag + 1}, {horizon})
        )""")
