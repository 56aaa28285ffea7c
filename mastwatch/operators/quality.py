"""Data quality checks for the completeness and consistency of the readings feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    split,
    struct,
    when,
)

from mastwatch.functions.dates import to_utc_date
from mastwatch.functions.values import (
    DIGEST_COLUMNS,
    fingerprint,
    finite_or_null,
    is_finite,
    not_null,
    population_std,
)
from mastwatch.operators.cleaning import (
    aggregate_by_day,
    filter_dated_readings,
    filter_keyed_readings,
)
from mastwatch.operators.series import fill_calendar
from mastwatch.schema import (
    EXPORT_COLUMNS,
    NUMERIC_COLUMNS,
    RADIO_CELL_KEY,
    READING_KEY,
)

RADIO_SETTINGS = ("frequency_band", "dl_earfcn", "dl_bandwidth", "tx_rx_mode")


def profile_columns(
    readings: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Profile each numeric column: null, non-finite, finite and zero counts, plus statistics of the finite values."""
    values = readings.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (index, value)"
    )
    finite_value = finite_or_null("value")
    profile = values.groupBy("index").agg(
        count_if(isnull("value")).alias("n_null"),
        (count("value") - count(finite_value)).alias("n_nonfinite"),
        count(finite_value).alias("n_finite"),
        count_if(col("value") == 0).alias("n_zero"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
        population_std(finite_value).alias("std_value"),
    )
    # Left join from the column names so that an empty table still yields a profile, with all counts 0.
    column_names = readings.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("index"),
        split(lit(",".join(columns)), ",")[col("id")].alias("column_name"),
    )
    count_cols = ["n_null", "n_nonfinite", "n_finite", "n_zero"]
    return (
        column_names.join(profile, "index", "left").drop("index").fillna(0, count_cols)
    )


def feed_completeness(readings: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Return volume, lateness and completeness metrics per governorate and day, including days without rows."""
    delay_days = datediff(to_utc_date("received_at"), "day")
    radio_cell = when(
        isnotnull("enodeb_name") & is_finite("local_cell_id"), struct(*RADIO_CELL_KEY)
    )
    per_cell = (
        filter_dated_readings(readings, "governorate")
        .groupBy("governorate", "day", radio_cell.alias("radio_cell"))
        .agg(
            count("*").alias("n_rows"),
            count_if(delay_days > on_time_days).alias("n_late"),
            F.max(delay_days).alias("max_delay"),
            count_if(~col("integrity").eqNullSafe("100%")).alias("n_incomplete"),
        )
    )
    daily = per_cell.groupBy("governorate", "day").agg(
        F.sum("n_rows").alias("n_rows"),
        count("radio_cell").alias("n_cells"),
        F.sum("n_late").alias("n_late"),
        F.max("max_delay").alias("max_delay"),
        F.sum("n_incomplete").alias("n_incomplete"),
    )
    fill_values = {
        "n_rows": 0,
        "n_cells": 0,
        "n_late": 0,
        "max_delay": None,
        "n_incomplete": 0,
    }
    return fill_calendar(daily, "governorate", fill_values)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the cell-days delivered more than once: 'resent' if all duplicates are identical, else 'corrected'."""
    arrival_order = struct("received_at", "row_id")
    versions = (
        filter_keyed_readings(readings.select("*", fingerprint(EXPORT_COLUMNS)))
        .groupBy(*DIGEST_COLUMNS, *READING_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min(arrival_order).alias("first"),
            F.max(arrival_order).alias("last"),
        )
    )
    per_key = versions.groupBy(*READING_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_versions"),
        when(count("*") == 1, "resent").otherwise("corrected").alias("kind"),
        F.min("first")["row_id"].alias("first_row_id"),
        F.max("last")["row_id"].alias("last_row_id"),
    )
    return per_key.filter(col("n_rows") > 1)


def get_latest_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per radio cell and day, taking `columns` from the most recently received reading."""
    latest = max_by(struct(*columns), struct("received_at", "row_id"))
    return (
        filter_keyed_readings(readings)
        .groupBy(*READING_KEY)
        .agg(latest.alias("latest"))
        .select(*READING_KEY, "latest.*")
    )


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Return each cell's runs of consecutive days without readings; `ongoing` if one reaches the table's last day."""
    last_day = lit(
        aggregate_by_day(readings, [], count("*").alias("n"))
        .agg(F.max("day"))
        .first()[0]
    ).cast("date")
    reported_days = aggregate_by_day(
        readings.filter(not_null("cell_name")), ["cell_name"], count("*").alias("n")
    )
    next_reported_day = lead("day").over(Window.partitionBy("cell_name").orderBy("day"))
    gaps = reported_days.select(
        "cell_name",
        date_add("day", 1).alias("gap_start"),
        coalesce(date_sub(next_reported_day, 1), last_day).alias("gap_end"),
    )
    return gaps.filter(col("gap_start") <= col("gap_end")).withColumns(
        {
            "n_days": datediff("gap_end", "gap_start") + 1,
            "ongoing": col("gap_end") == last_day,
        }
    )


def build_config_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each radio cell's settings; `valid_to` is null for the current `version`."""
    valid_readings = readings.filter(
        is_finite("frequency_band") & is_finite("dl_earfcn")
    ).filter(not_null(*RADIO_SETTINGS))
    cell_window = Window.partitionBy(*RADIO_CELL_KEY).orderBy("day")
    settings = struct(*RADIO_SETTINGS)
    changes = (
        get_latest_readings(valid_readings, RADIO_SETTINGS)
        .withColumn("changed", ~settings.eqNullSafe(lag(settings).over(cell_window)))
        .filter("changed")
    )
    return changes.select(
        *RADIO_CELL_KEY,
        row_number().over(cell_window).alias("version"),
        col("day").alias("valid_from"),
        lead("day").over(cell_window).alias("valid_to"),
        *RADIO_SETTINGS,
    )
