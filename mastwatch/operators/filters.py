"""Dashboard filters for readings: time range, map bounding box, field predicates and allow/deny lists."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from mastwatch.functions.dates import utc_midnight
from mastwatch.functions.geo import is_missing
from mastwatch.functions.values import is_finite
from mastwatch.operators.cleaning import with_day, with_map_coordinates
from mastwatch.schema import NUMERIC_COLUMNS

_MAX_LISTED_DAYS = 1000


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range from `start` to `end`. Both must be timezone-aware."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("a time range needs instants with a time zone")

    @property
    def first_day(self) -> date:
        return self.start.astimezone(timezone.utc).date()

    @property
    def last_day(self) -> date:
        return self.end.astimezone(timezone.utc).date()

    def days(self) -> list[date]:
        """Return the UTC dates that overlap the range."""
        return [
            self.first_day + timedelta(offset)
            for offset in range((self.last_day - self.first_day).days + 1)
        ]


@dataclass(frozen=True)
class Box:
    """An inclusive bounding box in degrees. If `west` is greater than `east`, it crosses the antimeridian."""

    west: float
    south: float
    east: float
    north: float


@dataclass(frozen=True)
class TermFilter:
    """A panel's allow and deny lists and patterns, as accepted by `filter_terms`."""

    allow: Sequence[str] = ()
    allow_pattern: str | None = None
    deny: Sequence[str] = ()
    deny_pattern: str | None = None


def filter_time_range(
    readings: DataFrame, time_range: TimeRange, time_field: str = "ts"
) -> DataFrame:
    """Return readings within `time_range`, including their `day` and `ts` columns.

    For stored readings this prunes day partitions. For parsed readings the range is expanded to an IN list of
    date strings, which is pushed down to Parquet and avoids parsing dates outside the range.
    """
    if time_field in readings.columns:
        filtered_df = readings.filter(
            col(time_field).between(time_range.start, time_range.end)
        )
        return (
            filtered_df.filter(
                col("day").between(time_range.first_day, time_range.last_day)
            )
            if time_field == "ts"
            else filtered_df
        )
    if (time_range.last_day - time_range.first_day).days > _MAX_LISTED_DAYS:
        return filter_time_range(
            with_day(readings).withColumn("ts", utc_midnight("day")), time_range
        )
    days = [
        day
        for day in time_range.days()
        if datetime.combine(day, time(), timezone.utc) >= time_range.start
    ]
    date_literals = ", ".join(f"'{day:%m-%d}-{day.year:04d}'" for day in days)
    return with_day(
        readings.filter(f"date_text IN ({date_literals or 'NULL'})")
    ).withColumn("ts", utc_midnight("day"))


def filter_bounding_box(readings: DataFrame, box: Box) -> DataFrame:
    """Return readings inside `box`, with their map coordinates `lat` and `lon`. Missing coordinates are treated as 0."""
    is_cleaned = "location" in readings.columns

    def is_within_bounds(column_name: str, lower: float, upper: float) -> Column:
        # Filter on the raw column rather than the imputed value to allow Parquet predicate pushdown.
        in_bounds = col(column_name).between(lower, upper)
        return (
            in_bounds | is_missing(column_name)
            if lower <= 0 <= upper and not is_cleaned
            else in_bounds
        )

    lat, lon = (
        ("location.lat", "location.lon") if is_cleaned else ("latitude", "longitude")
    )
    if box.west <= box.east:
        lon_condition = is_within_bounds(lon, box.west, box.east)
    else:
        lon_condition = is_within_bounds(lon, box.west, 180.0) | is_within_bounds(
            lon, -180.0, box.east
        )
    return with_map_coordinates(
        readings.filter(is_within_bounds(lat, box.south, box.north) & lon_condition)
    )


def exists(field: str) -> Column:
    """Check that the field is not null. NaN and infinite values are treated as missing."""
    return is_finite(field) if field in NUMERIC_COLUMNS else isnotnull(field)


def equals(field: str, value: str | float) -> Column:
    return exists(field) & (col(field) == value)


def in_range(
    field: str, at_least: float | None = None, below: float | None = None
) -> Column:
    """Check that the field is in the half-open interval [`at_least`, `below`). Either bound may be omitted."""
    condition = exists(field)
    if at_least is not None:
        condition &= col(field) >= at_least
    if below is not None:
        condition &= col(field) < below
    return condition


def negate(condition: Column) -> Column:
    """Return the null-safe negation of `condition`, which matches rows where it is false or null."""
    return ~coalesce(condition, lit(False))


def apply_filters(readings: DataFrame, *conditions: Column | str) -> DataFrame:
    """Return readings that satisfy all conditions, each given as a Column or a Spark SQL predicate."""
    return reduce(lambda df, condition: df.filter(condition), conditions, readings)


def filter_terms(
    readings: DataFrame,
    key: str,
    allow: Sequence[str] = (),
    allow_pattern: str | None = None,
    deny: Sequence[str] = (),
    deny_pattern: str | None = None,
) -> DataFrame:
    """Return readings whose `key` value is allowed and not denied. Patterns must match the entire value.

    Without an allow list or pattern, all values are allowed. Null values are always excluded.
    """

    def build_match_conditions(
        terms: Sequence[str], pattern: str | None
    ) -> list[Column]:
        list_conditions = [col(key).isin(*terms)] if terms else []
        pattern_conditions = (
            [col(key).rlike(rf"\A(?:{pattern})\z")] if pattern is not None else []
        )
        return list_conditions + pattern_conditions

    is_allowed = reduce(
        or_, build_match_conditions(allow, allow_pattern) or [isnotnull(key)]
    )
    return apply_filters(
        readings,
        is_allowed,
        *(~is_denied for is_denied in build_match_conditions(deny, deny_pattern)),
    )
