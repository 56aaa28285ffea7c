"""Daily time series per key, such as a governorate or a cell.

Readings are first aggregated to one row per key and day. A key's row count is then bounded by the number
of calendar days, however many readings it had, so windows partitioned by key are safe from skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from mastwatch.functions.values import is_finite, not_null
from mastwatch.operators.cleaning import aggregate_by_day


def measured(readings: DataFrame, key: str, metric: str) -> DataFrame:
    """Filter to the readings with a non-null key and a finite value of `metric`."""
    return readings.filter(not_null(key) & is_finite(metric))


def daily_means(readings: DataFrame, key: str, metric: str) -> DataFrame:
    """Compute `y`, the mean of `metric` per key and day. Days without a value have no row."""
    return aggregate_by_day(
        measured(readings, key, metric), [key], avg(metric).alias("y")
    )


def fill_calendar(
    daily: DataFrame,
    key: str,
    fill_values: Mapping[str, int | None],
    step_days: int = 1,
) -> DataFrame:
    """Add a row for each `day` missing between a key's first and last.

    In the added rows, the columns named in `fill_values` take the given value and the others are
    forward-filled. Each row is exploded over the gap that follows it, which avoids a calendar join.
    """
    days_until_next = datediff(
        lead("day").over(Window.partitionBy(key).orderBy("day")), "day"
    )
    offsets = explode(sequence(lit(0), col("_until_next") - 1, lit(step_days)))
    exploded = daily.withColumn(
        "_until_next", coalesce(days_until_next, lit(1))
    ).withColumn("_offset", offsets)
    filled_cols = {
        name: when(col("_offset") == 0, col(name)).otherwise(value)
        for name, value in fill_values.items()
    }
    return exploded.withColumns(
        {**filled_cols, "day": date_add("day", "_offset")}
    ).drop("_until_next", "_offset")


def daily_series(readings: DataFrame, key: str, metric: str) -> DataFrame:
    """Return the daily means with gaps forward-filled, and the series length `n_days`."""
    series = fill_calendar(daily_means(readings, key, metric), key, {})
    return series.withColumn(
        "n_days", count("*").over(Window.partitionBy(key)).cast("int")
    )


def series_arrays(readings: DataFrame, key: str, metric: str) -> DataFrame:
    """Return one row per key with its `first_day`, forward-filled daily `values` and series length `n_days`."""
    series = fill_calendar(daily_means(readings, key, metric), key, {})
    return series.groupBy(key).agg(
        F.min("day").alias("first_day"),
        sort_array(collect_list(struct("day", "y")))["y"].alias("values"),
        count("*").cast("int").alias("n_days"),
    )


def value_at_day_offset(
    value_col: str, key: str, offset_days: int, day: str = "day"
) -> Column:
    """Return the key's `value_col` exactly `offset_days` later (earlier if negative); null if that day has no row."""
    key_window = Window.partitionBy(key).orderBy(unix_date(day))
    return F.max(value_col).over(key_window.rangeBetween(offset_days, offset_days))
