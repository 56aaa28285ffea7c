"""Hotspot detection: connected components of map tiles that contain overloaded readings."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from mastwatch.functions.geo import tile_x, tile_y
from mastwatch.functions.values import is_finite
from mastwatch.kernels.tiles import merge_adjacent_tiles
from mastwatch.operators.cleaning import has_valid_position
from mastwatch.operators.monitoring import LOAD_METRIC
from mastwatch.operators.skew import lookup_join, rows_per_task
from mastwatch.schema import OVERLOAD_THRESHOLD
from mastwatch.session import checkpoint

# The initial pass labels blocks of at most 512 x 512 tiles, which bounds the input per task.
_INITIAL_BLOCK_SIZE = 512
_BLOCK_GROWTH_FACTOR = 4
_HOTSPOT_KEY = ("zoom", "label")


def find_hot_tiles(
    readings: DataFrame, zooms: Sequence[int], threshold: float = OVERLOAD_THRESHOLD
) -> DataFrame:
    """Count the readings with a valid position and a load of at least `threshold` per zoom and tile, as `n_hot`."""
    lat = col("latitude")
    lon = col("longitude")
    max_zoom = max(zooms)
    overloaded = readings.where(
        (col(LOAD_METRIC) >= threshold)
        & is_finite(LOAD_METRIC)
        & has_valid_position(readings)
    )
    tiles = overloaded.groupBy(
        tile_x(lon, max_zoom).alias("x"), tile_y(lat, max_zoom).alias("y")
    ).count()
    return (
        tiles.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy(
            "zoom",
            *(
                expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(axis)
                for axis in ("x", "y")
            ),
        )
        .agg(F.sum("count").alias("n_hot"))
    )


def cluster_tiles(tiles: DataFrame, max_zoom: int) -> DataFrame:
    """Cluster the output of `find_hot_tiles` into connected components of tiles that share an edge or corner.

    Adds the hotspot's first tile (`hotspot_x`, `hotspot_y`) and its tile and reading counts.

    Tiles are first labelled within square blocks. Each later pass uses larger blocks and merges labels
    across the previous block borders, reading only the border tiles. A task's input is therefore bounded
    by the block geometry, and the number of passes by the zoom, regardless of a hotspot's shape.
    """
    grid_size = 2**max_zoom
    block_size = _INITIAL_BLOCK_SIZE
    labelled = tiles.withColumn("label", col("x").cast("long") * grid_size + col("y"))
    labelled = checkpoint(
        _label_block_components(labelled, block_size).drop("previous")
    )
    while block_size < grid_size:
        border_tiles = labelled.where(
            f"x % {block_size} IN (0, {block_size - 1}) OR y % {block_size} IN (0, {block_size - 1})"
        )
        n_border_tiles = border_tiles.count()
        if n_border_tiles == 0:
            break
        block_size = (
            grid_size
            if n_border_tiles <= rows_per_task(tiles.sparkSession)
            else block_size * _BLOCK_GROWTH_FACTOR
        )
        label_mapping = (
            _label_block_components(border_tiles, block_size)
            .where("label != previous")
            .selectExpr("zoom", "previous AS label", "label AS merged")
            .distinct()
        )
        joined = lookup_join(labelled, label_mapping, _HOTSPOT_KEY, "left")
        labelled = checkpoint(
            joined.withColumn("label", coalesce("merged", "label")).drop("merged")
        )
    hotspots = labelled.groupBy(*_HOTSPOT_KEY).agg(
        expr(f"CAST(label DIV {grid_size} AS int)").alias("hotspot_x"),
        expr(f"CAST(label % {grid_size} AS int)").alias("hotspot_y"),
        count("*").alias("hotspot_tiles"),
        F.sum("n_hot").alias("hotspot_readings"),
    )
    return lookup_join(labelled, hotspots, _HOTSPOT_KEY).drop("label")


def _label_block_components(tiles: DataFrame, block_size: int) -> DataFrame:
    """Assign each connected component within a block its minimum `label`, keeping the old label as `previous`."""

    def label_block(block: pd.DataFrame) -> pd.DataFrame:
        merged_labels = merge_adjacent_tiles(
            block["x"].to_numpy(), block["y"].to_numpy(), block["label"].to_numpy()
        )
        return block.assign(previous=block["label"], label=merged_labels)

    blocks = tiles.select("zoom", "x", "y", "n_hot", "label").groupBy(
        "zoom",
        expr(f"x DIV {block_size}").alias("block_x"),
        expr(f"y DIV {block_size}").alias("block_y"),
    )
    return blocks.applyInPandas(
        label_block,
        "zoom int, x int, y int, n_hot bigint, label bigint, previous bigint",
    )
