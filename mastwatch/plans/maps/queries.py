"""Geospatial queries on readings, sites and overload hotspots."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs.dashboard import DEFAULT_VIEWPORT, publish_tiles
from mastwatch.operators import hotspots, maps, monitoring, sites
from mastwatch.operators.filters import filter_bounding_box, filter_time_range
from mastwatch.plans.settings import DASHBOARD_RANGE
from mastwatch.session import new_output_path
from mastwatch.sources.catalog import read_readings, read_table

_COUNTRY_ZOOM = 8
# Tiles of about 20 km and 1 km at the equator.
_HOTSPOT_ZOOMS = (11, 15)


def load_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's load layer: readings in the default viewport and time range, with tooltip fields and severity."""
    points = monitoring.load_map(
        filter_time_range(read_readings(spark, data_dir), DASHBOARD_RANGE),
        DEFAULT_VIEWPORT,
    )
    return points.select(
        "row_id",
        "day",
        "cell_name",
        "enodeb_name",
        "lat",
        "lon",
        "dl_user_thrput_all",
        "prb_load_dl",
        "prb_load_ul",
        "severity",
    )


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter readings to the default viewport's bounding box, regardless of date."""
    return filter_bounding_box(read_readings(spark, data_dir), DEFAULT_VIEWPORT).select(
        "row_id", "cell_name", "lat", "lon"
    )


def geo_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of the readings, network-wide and per governorate."""
    return maps.geo_bounds(read_readings(spark, data_dir))


def tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's web map tile coordinates at zoom level 8."""
    return maps.with_tile(read_readings(spark, data_dir), _COUNTRY_ZOOM).select(
        "row_id", "x", "y"
    )


def tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reading counts and load per tile at zoom levels 0 to 24."""
    return publish_tiles(
        read_readings(spark, data_dir), new_output_path(spark, "tiles")
    ).read()


def saved_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the reading count, cell count and load of each saved viewport."""
    return maps.summarise_views(
        read_table(spark, data_dir, "map_views"), read_readings(spark, data_dir)
    )


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's coordinates, falling back to its site's when they are missing or invalid."""
    readings = read_readings(spark, data_dir).select(
        "row_id", "enodeb_name", "latitude", "longitude", "prb_load_dl"
    )
    return sites.repair_coordinates(readings).select("row_id", "lat", "lon", "origin")


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's three nearest neighbours within 10 km and their load, as traffic offload candidates."""
    return sites.nearest_sites(sites.summarise_sites(read_readings(spark, data_dir)))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tiles with overloaded readings into connected hotspots at two zoom levels."""
    tiles = hotspots.find_hot_tiles(read_readings(spark, data_dir), _HOTSPOT_ZOOMS)
    return hotspots.cluster_tiles(tiles, max(_HOTSPOT_ZOOMS))
