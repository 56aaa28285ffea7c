"""Daily, weekly and monthly KPI trends."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    date_sub,
    expr,
    grouping_id,
    inline,
    last,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    try_divide,
    weekday,
    when,
)

from mastwatch.functions.dates import week_start
from mastwatch.functions.values import (
    round_for_comparison,
    finite_or_null,
    is_finite,
    not_null,
)
from mastwatch.operators.cleaning import aggregate_by_day, filter_dated_readings
from mastwatch.operators.monitoring import LOAD_METRIC
from mastwatch.operators.percentiles import percentiles
from mastwatch.operators.quality import get_latest_readings
from mastwatch.operators.series import (
    daily_means,
    daily_series,
    value_at_day_offset,
    fill_calendar,
    measured,
)
from mastwatch.operators.skew import with_rank
from mastwatch.schema import OVERLOAD_THRESHOLD

_VOLUME_METRICS = {
    "dl_gb": "dl_traffic_gb",
    "ul_gb": "ul_traffic_gb",
    "volte_gb": "volte_traffic_gb",
}


def kpi_trend(
    readings: DataFrame, key: str, metrics: Mapping[str, str], grain: str = "day"
) -> DataFrame:
    """Return `n_rows` and the mean of each metric per key and `day`, with calendar gaps filled.

    `metrics` maps output names to input columns. With the grain 'week', `day` is the week's Monday.
    Periods without readings have null means.
    """
    agg_exprs = [
        count("*").alias("n_rows"),
        *(avg(finite_or_null(metric)).alias(name) for name, metric in metrics.items()),
    ]
    step_days = {"day": 1, "week": 7}[grain]
    if grain == "week":
        readings = filter_dated_readings(readings).withColumn("day", week_start("day"))
    means = aggregate_by_day(readings.filter(not_null(key)), [key], *agg_exprs)
    return fill_calendar(means, key, {"n_rows": 0, **dict.fromkeys(metrics)}, step_days)


def forward_fill(value_col: str, key: str) -> Column:
    """Fill nulls in a trend column with the key's last non-null value. Never backfills from later days."""
    running_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return last(value_col, ignorenulls=True).over(running_window)


def trailing_mean(value_col: str, key: str, periods: int) -> Column:
    """Return the moving average of a trend column over the last `periods` rows, including the current one."""
    return avg(value_col).over(
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(1 - periods, Window.currentRow)
    )


def weekly_load_change(readings: DataFrame) -> DataFrame:
    """Return each cell's weekly median load, its week-over-week change, and the rank of that change within the week."""
    load_readings = filter_dated_readings(
        measured(readings, "cell_name", LOAD_METRIC)
    ).withColumn("week", week_start("day"))
    medians = percentiles(
        load_readings, ["cell_name", "week"], LOAD_METRIC, {"median_load": 50}
    ).drop("n_rows")
    change = round_for_comparison(
        col("median_load")
        - value_at_day_offset("median_load", "cell_name", -7, day="week")
    )
    ranked = with_rank(
        medians.withColumn("load_change", change), ["week"], "load_change", "rise_rank"
    )
    return ranked.select(
        "cell_name", "week", "n_values", "median_load", "load_change", "rise_rank"
    )


def traffic_rollup(readings: DataFrame) -> DataFrame:
    """Roll up monthly traffic by `level` ('network', 'governorate', 'site', 'cell'), deduplicated per cell and day."""
    hierarchy = ["governorate", "enodeb_name", "cell_name"]
    cell_totals = (
        get_latest_readings(
            readings, ["governorate", "cell_name", *_VOLUME_METRICS.values()]
        )
        .groupBy(trunc("day", "month").alias("month"), *hierarchy)
        .agg(
            count("*").alias("n_rows"),
            *(
                F.sum(finite_or_null(column)).alias(name)
                for name, column in _VOLUME_METRICS.items()
            ),
        )
    )
    grouping_sets = [
        ["month", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    level = lit(["cell", "site", "governorate", "network"])[bit_count(grouping_id())]
    return (
        cell_totals.groupingSets(grouping_sets, "month", *hierarchy)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in ("n_rows", *_VOLUME_METRICS)),
        )
        .select("month", "level", *hierarchy, "n_rows", *_VOLUME_METRICS)
    )


def quality_scorecard(readings: DataFrame) -> DataFrame:
    """Compute weekly service quality KPIs per governorate.

    Rates are ratios of summed counters and means are weighted by users, so that low-traffic cells don't
    count as much as busy ones.
    """

    def ratio_of_sums(
        first_col: str, second_col: str, numerator: str, denominator: str
    ) -> Column:
        both_finite = is_finite(first_col) & is_finite(second_col)
        return try_divide(
            F.sum(when(both_finite, expr(numerator))),
            F.sum(when(both_finite, expr(denominator))),
        )

    def success_rate(successes: str, failures: str) -> Column:
        return 100 * ratio_of_sums(
            successes, failures, successes, f"{successes} + {failures}"
        )

    def user_weighted_mean(metric: str) -> Column:
        return ratio_of_sums(metric, "avg_users", f"{metric} * avg_users", "avg_users")

    return (
        filter_dated_readings(readings, "governorate")
        .groupBy("governorate", week_start("day").alias("week"))
        .agg(
            count("*").alias("n_rows"),
            success_rate("init_erab_succ", "init_erab_fail").alias("erab_sr"),
            success_rate("ho_x2_succ", "ho_x2_fail").alias("x2_handover_sr"),
            (
                100
                * ratio_of_sums("ho_s1_succ", "ho_s1_req", "ho_s1_succ", "ho_s1_req")
            ).alias("s1_handover_sr"),
            user_weighted_mean("dl_user_thrput_all").alias("user_thrput"),
            user_weighted_mean("dl_delay_ms").alias("user_delay_ms"),
        )
    )


def congestion_episodes(
    readings: DataFrame, threshold: float = OVERLOAD_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days on which a cell's peak load reached `threshold`."""
    overloaded = measured(
        readings.filter(col(LOAD_METRIC) >= threshold), "cell_name", LOAD_METRIC
    )
    congested_days = aggregate_by_day(
        overloaded, ["cell_name"], F.max(LOAD_METRIC).alias("load")
    )
    # Gaps and islands: the day minus its row number is constant within a run of consecutive days.
    run_id = date_sub(
        "day", row_number().over(Window.partitionBy("cell_name").orderBy("day"))
    )
    episodes = (
        congested_days.withColumn("run", run_id)
        .groupBy("cell_name", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            count("*").cast("int").alias("n_days"),
            F.max("load").alias("peak_load"),
            min_by("day", struct(-col("load"), "day")).alias("peak_day"),
        )
    )
    return episodes.filter(col("n_days") >= min_days).drop("run")


def seasonal_decomposition(
    readings: DataFrame, key: str, metric: str, min_days: int = 28
) -> DataFrame:
    """Decompose each daily series into a centred 7-day `trend`, a weekly `season` that sums to 0, and a `remainder`."""
    series = daily_series(readings, key, metric).filter(col("n_days") >= min_days)
    day_window = Window.partitionBy(key).orderBy("day")
    trend_window = day_window.rowsBetween(-3, 3)
    weekday_window = Window.partitionBy(key, weekday("day"))
    in_first_week = row_number().over(day_window) <= 7
    weekday_effects = (
        series.withColumn(
            "trend",
            when(count("*").over(trend_window) == 7, avg("y").over(trend_window)),
        )
        .withColumn("in_first_week", in_first_week)
        .withColumn("effect", avg(col("y") - col("trend")).over(weekday_window))
    )
    mean_effect = avg(when(col("in_first_week"), col("effect"))).over(
        Window.partitionBy(key)
    )
    return weekday_effects.withColumn("season", col("effect") - mean_effect).selectExpr(
        key, "day", "y", "trend", "season", "y - trend - season AS remainder"
    )


def autocorrelation(
    readings: DataFrame, key: str, metric: str, max_lag: int = 14, min_days: int = 28
) -> DataFrame:
    """Compute the `acf` of each key's daily means at every `lag` up to `max_lag` calendar days. Gaps aren't filled."""
    key_window = Window.partitionBy(key)
    centred = (
        daily_means(readings, key, metric)
        .withColumns(
            {
                "deviation": col("y") - avg("y").over(key_window),
                "n_days": count("*").over(key_window),
            }
        )
        .filter(col("n_days") >= min_days)
    )
    lags = range(1, max_lag + 1)
    paired = centred.withColumns(
        {f"after_{lag}": value_at_day_offset("deviation", key, lag) for lag in lags}
    )
    lag_structs_sql = ", ".join(
        f"named_struct('lag', {lag}, 'n_pairs', count(after_{lag}), 'products', sum(deviation * after_{lag}))"
        for lag in lags
    )
    has_variance = round_for_comparison(F.min("y")) != round_for_comparison(F.max("y"))
    totals = paired.groupBy(key).agg(
        expr(f"array({lag_structs_sql})").alias("lags"),
        when(has_variance, F.sum(F.pow("deviation", 2))).alias("squares"),
    )
    return totals.select(key, "squares", inline("lags")).select(
        key, "lag", "n_pairs", try_divide("products", "squares").alias("acf")
    )
