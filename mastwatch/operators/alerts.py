"""Aggregate per-reading anomaly flags into per-cell alerts that open and close."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    last,
    lead,
    lit,
    max_by,
    when,
)

from mastwatch.functions.values import not_null


def anomaly_alerts(
    scored: DataFrame, days_to_open: int = 2, days_to_close: int = 2
) -> DataFrame:
    """Return one row per `cell_name` and alert, given readings with `day`, `score` and `is_anomaly`.

    A cell's day is anomalous if more than half of its scored readings are. Anomalous days separated by fewer than
    `days_to_close` normal days form one incident. `opened` is the day the incident reaches `days_to_open` anomalous
    days. `closed` is the last of `days_to_close` consecutive normal days, and is null until then. Days without a
    scored reading are ignored, so an alert stays open if its cell stops reporting.
    """
    daily = (
        scored.filter(not_null("cell_name", "day", "is_anomaly"))
        .groupBy("cell_name", "day")
        .agg(
            (2 * count_if("is_anomaly") > count("*")).alias("anomalous"),
            F.max("score").alias("score"),
        )
    )
    by_day = Window.partitionBy("cell_name").orderBy("day")
    has_recent_anomaly = coalesce(
        bool_or("anomalous").over(by_day.rowsBetween(-days_to_close, -1)), lit(False)
    )
    with_boundaries = daily.withColumns(
        {
            "starts": ~has_recent_anomaly,
            "closes": lead("day", days_to_close).over(by_day),
        }
    )
    incidents = with_boundaries.filter("anomalous").withColumn(
        "incident", count_if("starts").over(by_day)
    )
    alerts = incidents.groupBy("cell_name", "incident").agg(
        F.min("day").alias("first_day"),
        get(array_sort(collect_list("day")), days_to_open - 1).alias("opened"),
        max_by("closes", "day").alias("closed"),
        count("*").alias("n_days"),
        F.max("score").alias("peak_score"),
    )
    return alerts.filter(not_null("opened")).drop("incident")


def with_alert_events(
    daily: DataFrame, keys: Sequence[str], days_to_close: int = 2
) -> DataFrame:
    """Add `event` and `opened_on` to a DataFrame with a `flagged` column and one row per key and `day`.

    A flagged day opens an alert unless one is already open, and the last of `days_to_close` consecutive unflagged
    rows closes it. `opened_on` is set from the opening row through the closing row. To run incrementally, include
    each key's last `days_to_close` previous rows with their `opened_on`, leave it null on all other rows, and drop
    the previous rows from the result.
    """
    by_day = Window.partitionBy(*keys).orderBy("day")
    flagged = col("flagged")

    def any_flagged(start: int, end: int) -> Column:
        return coalesce(
            bool_or(flagged).over(by_day.rowsBetween(start, end)), lit(False)
        )

    was_open = any_flagged(-days_to_close, -1)
    stays_open = any_flagged(1 - days_to_close, 0)
    event = when(flagged & ~was_open, "opened").when(was_open & ~stays_open, "closed")
    with_events = daily.withColumns({"event": event, "_in_alert": flagged | was_open})
    open_date = coalesce("opened_on", when(col("event") == "opened", col("day")))
    latest_open_date = last(open_date, ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_events.withColumn(
        "opened_on", when(col("_in_alert"), latest_open_date)
    ).drop("_in_alert")
