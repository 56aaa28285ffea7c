"""Spatial aggregations of readings: bounding boxes, map tiles and summaries of saved viewports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from mastwatch.functions.dates import utc_midnight
from mastwatch.functions.geo import MAX_ZOOM, is_valid_coordinate, tile_x, tile_y
from mastwatch.functions.values import evaluate_once, finite_or_null
from mastwatch.operators.cleaning import (
    filter_dated_readings,
    expand_to_network_level,
    with_map_coordinates,
)
from mastwatch.operators.monitoring import LOAD_METRIC
from mastwatch.operators.skew import lookup_join

# Viewports are joined on a hierarchy of square grids whose cell width shrinks fourfold at each level.
_FINEST_GRID_LEVEL = 8
_GRID_CELL_KEY = ("level", "column", "row")


def _filter_mappable(readings: DataFrame) -> DataFrame:
    return with_map_coordinates(readings).filter(is_valid_coordinate("lat", "lon"))


def geo_bounds(readings: DataFrame) -> DataFrame:
    """Return the bounding box per governorate and for the network (null governorate), to fit the map to the data.

    `points` is 'stored' for all readings, and 'measured' when those with imputed coordinates are excluded.
    """

    def bounds_aggregates(west: str, south: str, east: str, north: str) -> list[Column]:
        return [
            F.min(west).alias("west"),
            F.min(south).alias("south"),
            F.max(east).alias("east"),
            F.max(north).alias("north"),
        ]

    partial_bounds = (
        _filter_mappable(readings)
        .groupBy("governorate", "geo_imputed")
        .agg(count("*").alias("n_rows"), *bounds_aggregates("lon", "lat", "lon", "lat"))
    )
    point_types = when(col("geo_imputed"), lit(["stored"])).otherwise(
        lit(["stored", "measured"])
    )
    return (
        expand_to_network_level(partial_bounds)
        .withColumn("points", explode(point_types))
        .groupBy("points", "governorate")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *bounds_aggregates("west", "south", "east", "north"),
        )
    )


def with_tile(readings: DataFrame, zoom: int) -> DataFrame:
    """Add the web map tile `x`, `y` of each reading at `zoom`; null if its coordinates are out of range."""
    lat, lon = col("lat"), col("lon")
    is_valid = is_valid_coordinate(lat, lon)
    return with_map_coordinates(readings).withColumns(
        {"x": when(is_valid, tile_x(lon, zoom)), "y": when(is_valid, tile_y(lat, zoom))}
    )


def tile_pyramid(readings: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Return `n_rows`, `n_cells`, `mean_load` and `max_load` per non-empty tile at each zoom up to `max_zoom`.

    The readings are pre-aggregated to one row per position and cell, and only those rows are replicated
    per zoom. Tile indices at lower zooms are derived by right-shifting the indices at `max_zoom`.
    """
    partials = _partial_load_aggregates(_filter_mappable(readings), "lat", "lon")
    max_zoom_tiles = partials.withColumns(
        {"x": tile_x(col("lon"), max_zoom), "y": tile_y(col("lat"), max_zoom)}
    )
    tiles_by_zoom = max_zoom_tiles.withColumn(
        "zoom", explode(sequence(lit(0), lit(max_zoom)))
    ).withColumns(
        {axis: expr(f"shiftright({axis}, {max_zoom} - zoom)") for axis in ("x", "y")}
    )
    return _summarise_load(
        _merge_partial_aggregates(tiles_by_zoom, "zoom", "x", "y"), "zoom", "x", "y"
    )


def summarise_views(views: DataFrame, readings: DataFrame) -> DataFrame:
    """Return `n_rows`, `n_cells`, `mean_load` and `max_load` per saved view. A null limit means unbounded.

    Raw readings are never joined to views. They are pre-aggregated per position, cell and date bucket, with
    buckets split at every view's time range boundaries. Each view is covered by at most 5 x 5 grid cells at a
    level chosen for its size, and the grid cell is the join key.
    """
    view_grid_cells = _explode_views_to_grid(views)
    # Safe to collect: there are only nine levels, and the boundaries are distinct calendar days.
    levels, *boundary_sets = view_grid_cells.selectExpr(
        "collect_set(level)",
        "collect_set(ceil(unix_micros(time_from) / 86400000000BD))",
        "collect_set(floor(unix_micros(time_to) / 86400000000BD) + 1)",
    ).first()
    date_bucket = _search_floor(
        col("day_number"), sorted({int(day) for days in boundary_sets for day in days})
    )
    bucketed = (
        _filter_mappable(filter_dated_readings(readings))
        .withColumn("day_number", evaluate_once(unix_date("day")))
        .withColumn("stretch", date_bucket)
    )
    partials = _partial_load_aggregates(
        bucketed, "lat", "lon", "stretch", ts=F.min(utc_midnight("day"))
    )
    points = partials.withColumn(
        "level", explode(lit(sorted(levels)).cast("array<int>"))
    ).withColumns({"column": _grid_index("lon", 180), "row": _grid_index("lat", 90)})
    points_in_view = lookup_join(points, view_grid_cells, _GRID_CELL_KEY).filter(
        "lat BETWEEN south AND north AND lon BETWEEN west AND east "
        "AND coalesce(ts >= time_from, true) AND coalesce(ts <= time_to, true)"
    )
    summary = _summarise_load(
        _merge_partial_aggregates(points_in_view, "view_id"), "view_id"
    )
    return (
        views.select("view_id")
        .join(summary, "view_id", "left")
        .fillna(0, ["n_rows", "n_cells"])
    )


def _explode_views_to_grid(views: DataFrame) -> DataFrame:
    """Return one row per view and overlapping grid cell. Views crossing the antimeridian are split into two boxes."""
    bounds = views.fillna({"south": -90.0, "north": 90.0}).selectExpr(
        "view_id",
        "time_from",
        "time_to",
        "greatest(south, -90D) AS south",
        "least(north, 90D) AS north",
        "nanvl(west, NULL) AS west",
        "nanvl(east, NULL) AS east",
    )
    lon_ranges_sql = (
        "CASE WHEN west > east THEN array(array(west, 180D), array(-180D, east)) "
        "ELSE array(array(coalesce(west, -180D), coalesce(east, 180D))) END"
    )
    boxes = (
        bounds.withColumn("span", explode(expr(lon_ranges_sql)))
        .withColumns(
            {
                "west": expr("greatest(span[0], -180D)"),
                "east": expr("least(span[1], 180D)"),
            }
        )
        .filter("west <= east AND south <= north")
        .drop("span")
    )
    extent_sql = (
        f"greatest(east - west, north - south, 360 / power(4, {_FINEST_GRID_LEVEL}))"
    )
    return (
        boxes.withColumn(
            "level", expr(f"CAST(ceil(log(4, 360 / {extent_sql})) AS int)")
        )
        .withColumn(
            "column",
            explode(sequence(_grid_index("west", 180), _grid_index("east", 180))),
        )
        .withColumn(
            "row", explode(sequence(_grid_index("south", 90), _grid_index("north", 90)))
        )
    )


def _grid_index(coordinate_col: str, offset: int) -> Column:
    return expr(
        f"CAST(floor(({coordinate_col} + {offset}) / 360 * shiftleft(1L, 2 * level)) AS int)"
    )


def _search_floor(value: Column, boundaries: list[int]) -> Column:
    """Binary search the sorted `boundaries` for the largest one that is at most `value`; null if there is none."""
    if not boundaries:
        return lit(None).cast("int")
    mid = len(boundaries) // 2
    upper_result = coalesce(
        _search_floor(value, boundaries[mid + 1 :]), lit(boundaries[mid])
    )
    return when(value >= boundaries[mid], upper_result).otherwise(
        _search_floor(value, boundaries[:mid])
    )


def _partial_load_aggregates(
    readings: DataFrame, *keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Pre-aggregate the load per key and cell, so that `_summarise_load` can count distinct cells cheaply."""
    load = finite_or_null(LOAD_METRIC)
    return readings.groupBy(*keys, "cell_name").agg(
        count("*").alias("n_rows"),
        count(load).alias("n_loads"),
        F.sum(load).alias("load_sum"),
        F.max(load).alias("max_load"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def _merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_rows", "n_loads", "load_sum"))
    return partials.groupBy(*keys, "cell_name").agg(
        *sums, F.max("max_load").alias("max_load")
    )


def _summarise_load(partials: DataFrame, *keys: str) -> DataFrame:
    return partials.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        count("cell_name").alias("n_cells"),
        try_divide(F.sum("load_sum"), F.sum("n_loads")).alias("mean_load"),
        F.max("max_load").alias("max_load"),
    )
