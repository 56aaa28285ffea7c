"""Site positions, coordinate imputation and nearest-neighbour search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from mastwatch.functions.geo import to_cartesian_km, distance_km
from mastwatch.functions.values import round_for_comparison, finite_or_null, not_null
from mastwatch.operators.cleaning import has_valid_position
from mastwatch.operators.monitoring import LOAD_METRIC
from mastwatch.operators.skew import top_n_per_key, lookup_join
from mastwatch.session import checkpoint

# Levels of the cubic grid. Cell size halves at each level, down to 2 mm for a 10 km search.
_GRID_LEVELS = 23
_AXES = ("x", "y", "z")
_GRID_CELL_KEY = ("level", *(f"cell_{axis}" for axis in _AXES))
_POSITION_COLUMNS = ("lat", "lon")
# Distances are rounded to the millimetre for ranking, so the search radius is padded to include ties.
_TIE_TOLERANCE_KM = 2e-6


def summarise_sites(readings: DataFrame) -> DataFrame:
    """Return the most frequent position (`lat`, `lon`) and mean `load` of each site with a known position.

    Ties between positions are broken by the lower latitude, then the lower longitude.
    """
    point = when(
        has_valid_position(readings),
        struct(col("latitude").alias("lat"), col("longitude").alias("lon")),
    )
    point_stats = (
        readings.filter(not_null("enodeb_name"))
        .groupBy("enodeb_name", point.alias("point"))
        .agg(
            count("*").alias("n"),
            F.sum(finite_or_null(LOAD_METRIC)).alias("load_sum"),
            count(finite_or_null(LOAD_METRIC)).alias("n_loads"),
        )
    )
    sort_key = when(isnotnull("point"), struct((-col("n")).alias("against"), "point"))
    sites = point_stats.groupBy("enodeb_name").agg(
        F.min(sort_key)["point"].alias("point"),
        try_divide(F.sum("load_sum"), F.sum("n_loads")).alias("load"),
    )
    return sites.filter(isnotnull("point")).select("enodeb_name", "point.*", "load")


def repair_coordinates(readings: DataFrame) -> DataFrame:
    """Add `lat` and `lon`, imputing invalid coordinates from the site's position.

    `origin` records the source: 'own' (the reading), 'site', or 'none' (defaults to 0, 0).
    Only readings with invalid coordinates are joined.
    """
    valid_readings = readings.filter(has_valid_position(readings)).withColumns(
        {"lat": col("latitude"), "lon": col("longitude"), "origin": lit("own")}
    )
    site_positions = summarise_sites(readings).drop("load")
    imputed_readings = (
        lookup_join(
            readings.filter(~has_valid_position(readings)),
            site_positions,
            ["enodeb_name"],
            "left",
        )
        .withColumn("origin", when(isnull("lat"), "none").otherwise("site"))
        .fillna(0.0, ["lat", "lon"])
    )
    return valid_readings.unionByName(imputed_readings)


def nearest_sites(sites: DataFrame, k: int = 3, max_km: float = 10.0) -> DataFrame:
    """Return the exact `k` nearest neighbours within `max_km` for each row of `summarise_sites`, breaking ties by name.

    Comparing all sites within `max_km` would be quadratic in a city. Instead, each position's search
    radius is bounded by the far corner of the smallest enclosing grid cell that holds more than `k`
    sites. Few positions in a cell search at that cell's level (the others fall in a smaller cell that
    also qualifies), so the number of candidate pairs stays linear regardless of site density.
    """
    sites = checkpoint(sites)
    indexed_positions = _index_positions_by_grid(sites, k, max_km)
    nearest = _nearest_per_position(
        lookup_join(
            indexed_positions,
            _cells_to_search(indexed_positions, k, max_km),
            _GRID_CELL_KEY,
        ),
        k,
        max_km,
    )
    neighbours = F.slice(
        F.filter("closest", lambda site: site["neighbour"] != col("enodeb_name")), 1, k
    )
    return (
        lookup_join(sites, nearest, _POSITION_COLUMNS)
        .select("enodeb_name", "load", posexplode(neighbours).alias("index", "site"))
        .select(
            "enodeb_name",
            (col("index") + 1).alias("rank"),
            "site.neighbour",
            "site.distance_km",
            col("load").alias("site_load"),
            "site.neighbour_load",
        )
    )


def _index_positions_by_grid(sites: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return one row per distinct position and grid level, with its grid cell and its sites (`residents`).

    Only the first k + 1 sites by name are kept per position, since the rest can never rank as neighbours.
    """
    site_struct = struct(col("enodeb_name").alias("neighbour"), "load")
    return (
        top_n_per_key(sites, _POSITION_COLUMNS, [asc("enodeb_name")], k + 1)
        .groupBy(*_POSITION_COLUMNS)
        .agg(sort_array(collect_list(site_struct)).alias("residents"))
        .withColumns(to_cartesian_km(col("lat"), col("lon")))
        .withColumn("level", explode(sequence(lit(0), lit(_GRID_LEVELS - 1))))
        .withColumns({f"cell_{axis}": _grid_index(axis, max_km) for axis in _AXES})
    )


def _cells_to_search(indexed_positions: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return one row per position (`origin`) and grid cell that its search `radius` may reach, at its search level."""
    dense_cells = (
        indexed_positions.groupBy(*_GRID_CELL_KEY)
        .agg(
            F.sum(array_size("residents")).alias("n_sites"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
        .filter(col("n_sites") > k)
    )
    max_squared_distance = " + ".join(
        f"power(greatest({axis} - low_{axis}, high_{axis} - {axis}), 2)"
        for axis in _AXES
    )
    searches = (
        lookup_join(
            indexed_positions.drop("residents"), dense_cells, _GRID_CELL_KEY, "left"
        )
        .groupBy(struct(*_POSITION_COLUMNS, *_AXES).alias("origin"))
        .agg(
            expr("max(CASE WHEN n_sites IS NULL THEN 0 ELSE level END)").alias("level"),
            (
                least(expr(f"min(sqrt({max_squared_distance}))"), lit(float(max_km)))
                + _TIE_TOLERANCE_KM
            ).alias("radius"),
        )
    )
    for axis in _AXES:
        cell_range = sequence(
            _grid_index(f"origin.{axis} - radius", max_km),
            _grid_index(f"origin.{axis} + radius", max_km),
        )
        searches = searches.withColumn(f"cell_{axis}", explode(cell_range))
    return searches


def _nearest_per_position(
    position_pairs: DataFrame, k: int, max_km: float
) -> DataFrame:
    """Collect each position's k + 1 nearest candidate sites into `closest`, which may include the query site itself."""
    within_radius = (
        " + ".join(f"power({axis} - origin.{axis}, 2)" for axis in _AXES)
        + " <= power(radius, 2)"
    )
    distance = distance_km(col("origin.lat"), col("origin.lon"), col("lat"), col("lon"))
    candidates = (
        position_pairs.filter(within_radius)
        .select(
            "origin.lat",
            "origin.lon",
            distance.alias("distance_km"),
            inline("residents"),
        )
        .filter(col("distance_km") <= max_km)
    )
    neighbour_struct = struct(
        "place", "neighbour", "distance_km", col("load").alias("neighbour_load")
    )
    return (
        top_n_per_key(
            candidates,
            _POSITION_COLUMNS,
            [round_for_comparison("distance_km"), col("neighbour")],
            k + 1,
            position="place",
        )
        .groupBy(*_POSITION_COLUMNS)
        .agg(sort_array(collect_list(neighbour_struct)).alias("closest"))
    )


def _grid_index(coordinate_expr: str, max_cell_size_km: float) -> Column:
    return expr(
        f"floor(({coordinate_expr}) / {float(max_cell_size_km)}D * shiftleft(1L, level))"
    )
