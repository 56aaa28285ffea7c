"""Geospatial expressions for coordinates (in degrees), web map tiles and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    col,
    cos,
    floor,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    radians,
    signum,
    sin,
    sqrt,
    struct,
    tan,
    when,
)

EARTH_RADIUS_KM = 6371.0088
MAX_ZOOM = 24

# Latitude limit of the square Web Mercator projection.
_MAX_MERCATOR_LATITUDE = 85.05112878


def is_missing(coordinate: Column | str) -> Column:
    return isnull(coordinate) | isnan(coordinate)


def fill_coordinate(col_name: str, default: float = 0.0) -> Column:
    """Replace a null or NaN coordinate with `default`."""
    return when(is_missing(col_name), default).otherwise(col(col_name))


def make_location(lat: Column, lon: Column) -> Column:
    """Build a geo point. Using a struct lets range filters on its fields be pushed down to the Parquet scan."""
    return struct(lat.alias("lat"), lon.alias("lon"))


def is_valid_coordinate(lat: Column | str, lon: Column | str) -> Column:
    """Check that the latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def out_of_range_coordinate(lat: Column | str, lon: Column | str) -> Column:
    """Return which coordinate is out of range: 'latitude', 'longitude' or 'both', or null if neither is."""
    invalid_lat = F.abs(lat) > 90
    invalid_lon = F.abs(lon) > 180
    return (
        when(invalid_lat & invalid_lon, "both")
        .when(invalid_lat, "latitude")
        .when(invalid_lon, "longitude")
    )


def is_known_position(lat: Column, lon: Column) -> Column:
    """Check that a point is valid and not the (0, 0) placeholder for unknown positions. Null coordinates give null."""
    return is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0))


def tile_x(lon: Column, zoom: int) -> Column:
    """Return the tile x index, counted east from the antimeridian. Boundary points belong to the eastern tile."""
    return _tile_index((lon + 180) / 360, zoom)


def tile_y(lat: Column, zoom: int) -> Column:
    """Return the tile y index, counted from the north. Boundary points belong to the southern tile."""
    # asinh loses precision on negative arguments, so use the absolute latitude and restore the sign afterwards.
    abs_lat_rad = radians(least(F.abs(lat), lit(_MAX_MERCATOR_LATITUDE)))
    return _tile_index((1 - signum(lat) * asinh(tan(abs_lat_rad)) / math.pi) / 2, zoom)


def _tile_index(normalized_coord: Column, zoom: int) -> Column:
    if not 0 <= zoom <= MAX_ZOOM:
        raise ValueError(f"zoom must be from 0 to {MAX_ZOOM}, not {zoom}")
    tiles_per_axis = 2**zoom
    return greatest(
        least(floor(normalized_coord * tiles_per_axis), lit(tiles_per_axis - 1)), lit(0)
    ).cast("int")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        cos(radians(lat_a))
        * cos(radians(lat_b))
        * F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    )
    return asin(sqrt(least(lat_term + lon_term, lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def to_cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to Cartesian `x`, `y` and `z`, which avoids special cases at the poles and the antimeridian."""
    xy_radius = cos(radians(lat)) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_KM,
    }
