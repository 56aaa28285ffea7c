"""Clean parsed readings and derive the common columns and filters used by other operators.

Most operators accept either parsed readings or cleaned, stored readings. `with_day` and `with_map_coordinates`
derive missing columns and reuse stored ones where available, so that filters on them can prune the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
)

from mastwatch.functions.dates import format_iso, utc_midnight, parse_export_date
from mastwatch.functions.geo import (
    fill_coordinate,
    is_missing,
    is_known_position,
    make_location,
    out_of_range_coordinate,
)
from mastwatch.functions.values import evaluate_once, is_finite, not_null
from mastwatch.schema import EXPORT_FIELDS


def fill_coordinates(readings: DataFrame, default: float = 0.0) -> DataFrame:
    """Impute null or NaN latitude and longitude independently, and set `geo_imputed` if either was imputed."""
    return readings.withColumns(
        {
            "geo_imputed": is_missing("latitude") | is_missing("longitude"),
            "latitude": fill_coordinate("latitude", default),
            "longitude": fill_coordinate("longitude", default),
        }
    )


def clean(readings: DataFrame) -> DataFrame:
    """Impute missing coordinates and add `location`, `day` and `ts` (midnight UTC). No rows are dropped."""
    return with_day(fill_coordinates(readings)).withColumns(
        {
            "ts": utc_midnight("day"),
            "location": make_location(col("latitude"), col("longitude")),
        }
    )


def validate_geo(cleaned_df: DataFrame) -> DataFrame:
    """Add `geo_valid` and, for out-of-range locations, a `reason`: 'latitude', 'longitude' or 'both'."""
    reason = out_of_range_coordinate("location.lat", "location.lon")
    return cleaned_df.withColumns({"geo_valid": reason.isNull(), "reason": reason})


def row_to_json(*extra_columns: Column) -> Column:
    """Serialize a cleaned reading to JSON with standard header names, an ISO date, explicit nulls and a nested location.

    Any `extra_columns` are appended after the standard fields.
    """
    date_field, *other_fields = EXPORT_FIELDS
    json_columns = [
        format_iso(col("day")).alias(date_field.header),
        *(expr(f"{field.column} AS `{field.header}`") for field in other_fields),
        col("location"),
    ]
    return to_json(struct(*json_columns, *extra_columns), {"ignoreNullFields": "false"})


def with_day(readings: DataFrame) -> DataFrame:
    """Add the measurement `day` if the column is missing. Invalid dates become null."""
    return (
        readings
        if "day" in readings.columns
        else readings.withColumn("day", parse_export_date("date_text"))
    )


def filter_dated_readings(readings: DataFrame, *required_columns: str) -> DataFrame:
    """Return readings with a valid `day` and no nulls in `required_columns`."""
    if "day" not in readings.columns:
        readings = readings.withColumn(
            "day", evaluate_once(parse_export_date("date_text"))
        )
    return readings.filter(not_null("day", *required_columns))


def aggregate_by_day(
    readings: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate readings by `keys` and `day`, dropping invalid dates.

    A valid date has exactly one string representation, so parsed readings are grouped by the raw string
    and the date is parsed only once per group.
    """
    date_column = "day" if "day" in readings.columns else "date_text"
    aggregated_df = readings.groupBy(*keys, date_column).agg(*aggregates)
    return filter_dated_readings(aggregated_df).select(
        *keys, "day", *aggregated_df.columns[len(keys) + 1 :]
    )


def has_reading_key() -> Column:
    """Check whether a reading has a complete key identifying its radio cell and day. Never null."""
    return (
        isnotnull("day")
        & isnotnull("enodeb_name")
        & coalesce(is_finite("local_cell_id"), lit(False))
    )


def filter_keyed_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a `day`, a site name and a finite local cell ID."""
    return filter_dated_readings(readings).filter(has_reading_key())


def has_valid_position(readings: DataFrame) -> Column:
    """Check whether `latitude` and `longitude` form a valid position and neither was imputed. Never null."""
    is_valid = coalesce(
        is_known_position(col("latitude"), col("longitude")), lit(False)
    )
    return (
        is_valid & ~col("geo_imputed")
        if "geo_imputed" in readings.columns
        else is_valid
    )


def with_map_coordinates(readings: DataFrame) -> DataFrame:
    """Add the map display coordinates `lat` and `lon`, along with `geo_imputed`."""
    if "location" in readings.columns:
        return readings.withColumns(
            {"lat": col("location.lat"), "lon": col("location.lon")}
        )
    return fill_coordinates(readings).withColumns(
        {"lat": col("latitude"), "lon": col("longitude")}
    )


def expand_to_network_level(df: DataFrame) -> DataFrame:
    """Emit each row once for its governorate, if any, and once with a null governorate for the network-wide rollup."""
    rollup_levels = array_distinct(array("governorate", lit(None).cast("string")))
    return df.withColumn("governorate", explode(rollup_levels))
