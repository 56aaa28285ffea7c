"""Jobs that publish the tables behind the monitoring dashboard."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from mastwatch.operators.filters import (
    Box,
    TermFilter,
    TimeRange,
    apply_filters,
    filter_terms,
    filter_time_range,
)
from mastwatch.operators.maps import tile_pyramid
from mastwatch.operators.monitoring import (
    TOOLTIP_FIELDS,
    CellRanking,
    weighted_cell_loads,
    load_map,
)
from mastwatch.operators.sketches import build_daily_load_sketches
from mastwatch.session import run_concurrently
from mastwatch.sources.table import Table

# Saved dashboard settings: time range start, map viewport, and the sizes of the two top-N panels.
DEFAULT_START_TIME = datetime(2024, 5, 4, 17, 41, 50, 689_000, tzinfo=timezone.utc)
DEFAULT_VIEWPORT = Box(west=8.4375, south=35.46067, east=12.65625, north=38.82259)
BAR_SIZE = 5
TABLE_SIZE = 50


class Dashboard:
    """The `map`, `bar` and `table` dashboard panels, each stored as a separate table under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.map = Table(spark, f"{path}/map")
        self.bar = Table(spark, f"{path}/bar")
        self.table = Table(spark, f"{path}/table")

    def refresh(
        self,
        readings_df: DataFrame,
        time_range: TimeRange,
        viewport: Box = DEFAULT_VIEWPORT,
        filters: Sequence[Column | str] = (),
        panel_filters: Mapping[str, Sequence[Column | str]] | None = None,
        panel_names: Mapping[str, TermFilter] | None = None,
    ) -> None:
        """Recompute and overwrite all panels. The viewport applies to the map only.

        `filters` apply to all panels, while `panel_filters` are keyed by panel: 'map', 'bar' or 'table'.
        `panel_names` holds per-panel allowlists or denylists of cell names. Excluded cells are also left out of the
        panel's Other row.

        `readings_df` should be read directly from files or from a table's `snapshot`. Both pin the file list when
        opened, so the panels stay consistent with each other during concurrent loads.
        """
        filters_by_panel = dict(panel_filters or {})
        term_filters = dict(panel_names or {})
        filtered_panels = {*filters_by_panel, *term_filters}
        if unknown_panels := filtered_panels - {"map", "bar", "table"}:
            raise ValueError(f"There is no panel {sorted(unknown_panels)}")
        filtered_df = apply_filters(
            filter_time_range(readings_df, time_range), *filters
        )

        def filter_for_panel(panel: str) -> DataFrame:
            panel_df = apply_filters(filtered_df, *filters_by_panel.get(panel, ()))
            return (
                filter_terms(panel_df, "cell_name", **vars(term_filters[panel]))
                if panel in term_filters
                else panel_df
            )

        bar_ranking = CellRanking(weighted_cell_loads(filter_for_panel("bar")))
        table_ranking = (
            CellRanking(weighted_cell_loads(filter_for_panel("table")))
            if filtered_panels & {"bar", "table"}
            else bar_ranking
        )
        map_columns = ["row_id", "lat", "lon", *TOOLTIP_FIELDS, "severity"]
        run_concurrently(
            readings_df.sparkSession,
            lambda: self.map.replace(
                load_map(filter_for_panel("map"), viewport).select(*map_columns)
            ),
            lambda: self.bar.replace(bar_ranking.top(BAR_SIZE)),
            lambda: self.table.replace(table_ranking.top(TABLE_SIZE)),
        )


def publish_tiles(readings_df: DataFrame, path: str) -> Table:
    """Write the tile pyramid, partitioned by zoom level so that `read([zoom])` scans a single partition."""
    tiles_table = Table(
        readings_df.sparkSession, path, partition_by="zoom", sort_by=["x", "y"]
    )
    tiles_table.replace(tile_pyramid(readings_df))
    return tiles_table


def publish_load_sketches(readings_df: DataFrame, path: str) -> Table:
    """Write one load sketch per governorate and day, for estimating percentiles over any date range."""
    sketches_table = Table(readings_df.sparkSession, path)
    sketches_table.replace(build_daily_load_sketches(readings_df))
    return sketches_table
