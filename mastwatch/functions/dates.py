"""Date and timestamp expressions. Dates are interpreted as midnight UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    dayofyear,
    floor,
    lit,
    make_date,
    regexp_replace,
    rlike,
    split,
    substring,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
    zeroifnull,
)

SECONDS_PER_DAY = 86_400

_EXPORT_DATE_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4}\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4})(-?)(?:(\d\d)\2(\d\d)|W(\d\d)\2([1-7])|(\d{3}))"
    r"(?:T(\d\d)(?::?([0-5]\d)(?::?([0-5]\d|60))?)?(?:[.,](\d{1,18})\d*)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_ISO_GROUP_COUNT = 12


def parse_export_date(text: Column | str) -> Column:
    """Parse an MM-dd-yyyy export date. Invalid values such as 3-5-2024 or 02-30-2024 return null and never raise."""
    iso_date = concat_ws("-", substring(text, 7, 4), substring(text, 1, 5))
    return when(rlike(text, lit(_EXPORT_DATE_PATTERN)), iso_date.try_cast("date"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 calendar, week or ordinal date or date-time, returning null if it is invalid.

    Values without an offset are treated as UTC. The last time component may be fractional. 24:00 is the end of the
    day, and a leap second rolls over to the start of the next minute.
    """

    def build_timestamp(parts: Column) -> Column:
        year, _, month, day, week, weekday, ordinal, hour, minute, second = (
            parts[index].try_cast("int") for index in range(_ISO_GROUP_COUNT - 2)
        )
        fraction_digits = parts[_ISO_GROUP_COUNT - 2]
        utc_offset = parts[_ISO_GROUP_COUNT - 1]
        week_date = date_add(
            week_start(make_date(year, lit(1), lit(4))), 7 * week + weekday - 8
        )
        ordinal_date = date_add(make_date(year, lit(1), lit(1)), ordinal - 1)
        date_str = (
            when(month.isNotNull(), concat_ws("-", parts[0], month, day))
            .when(weekofyear(week_date) == week, week_date.cast("string"))
            .when(dayofyear(ordinal_date) == ordinal, ordinal_date.cast("string"))
        )
        day_start = concat(
            date_str,
            lit("T00:00:00"),
            when(utc_offset == "", "Z").otherwise(utc_offset),
        ).try_cast("timestamp")
        unit_seconds = (
            when(second.isNotNull(), 1).when(minute.isNotNull(), 60).otherwise(3600)
        )
        whole_seconds = (
            3600 * zeroifnull(hour) + 60 * zeroifnull(minute) + zeroifnull(second)
        )
        fraction_seconds = concat(lit("0."), fraction_digits).try_cast(
            "decimal(18, 18)"
        ) * unit_seconds.cast("decimal(4, 0)")
        micros = whole_seconds.cast("long") * 10**6 + (
            fraction_seconds * 10**6
        ).cast("long")
        is_valid_time = (zeroifnull(hour) < 24) | (micros == SECONDS_PER_DAY * 10**6)
        return when(is_valid_time, timestamp_micros(unix_micros(day_start) + micros))

    replacement = "|".join(f"${group}" for group in range(1, _ISO_GROUP_COUNT + 1))
    # Pass the parts as a lambda argument so they are extracted once, however often they are referenced.
    parts = array(
        split(regexp_replace(text, _ISO_TIMESTAMP_PATTERN, replacement), r"\|")
    )
    return when(
        rlike(text, lit(_ISO_TIMESTAMP_PATTERN)), transform(parts, build_timestamp)[0]
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_iso(day: Column) -> Column:
    """The day's midnight as documents carry it, such as 2024-03-15T00:00:00.000Z."""
    return concat(day.cast("string"), lit("T00:00:00.000Z"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")
