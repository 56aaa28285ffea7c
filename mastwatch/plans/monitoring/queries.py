"""Queries behind the dashboard's filters, rankings and colour scale."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.functions.values import finite_or_null
from mastwatch.jobs.dashboard import (
    BAR_SIZE,
    TABLE_SIZE,
    Dashboard,
    publish_load_sketches,
)
from mastwatch.operators import filters, monitoring, sketches
from mastwatch.operators.cleaning import with_map_coordinates
from mastwatch.operators.monitoring import LOAD_METRIC
from mastwatch.operators.percentiles import median_by_key
from mastwatch.plans.settings import DASHBOARD_RANGE
from mastwatch.session import new_output_path
from mastwatch.sources.catalog import read_readings


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the map, bar chart and table panels, and return the union of their rows."""
    return _refresh_dashboard_panels(spark, data_dir)


def panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with per-panel filters: the map keeps high-load readings, the bar chart excludes the default cell name."""
    default_name_filter = filters.equals("cell_name", "CELL_0")
    panel_filters = {
        "map": [filters.in_range(LOAD_METRIC, at_least=80)],
        "bar": [filters.negate(default_name_filter)],
    }
    return _refresh_dashboard_panels(spark, data_dir, panel_filters=panel_filters)


def dashboard_panel_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard for FDD cells, with per-panel filters and cell name allow/deny rules."""
    return _refresh_dashboard_panels(
        spark,
        data_dir,
        filters=[filters.equals("duplex_mode", "FDD")],
        panel_filters={
            "map": [filters.in_range(LOAD_METRIC, at_least=60)],
            "bar": [filters.negate(filters.equals("governorate", "Valmerrak"))],
        },
        panel_names={
            "bar": filters.TermFilter(deny=["CELL_0"]),
            "table": filters.TermFilter(allow_pattern=".*_L(8|18)[A-C]"),
        },
    )


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter readings to the dashboard's time range."""
    return _read_dashboard_readings(spark, data_dir).select(
        "row_id",
        "ts",
        "enodeb_name",
        "cell_name",
        "governorate",
        "avg_users",
        LOAD_METRIC,
    )


def dashboard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine dashboard-wide and panel filters to select high-load FDD readings outside one governorate."""
    global_filters = [
        filters.equals("duplex_mode", "FDD"),
        filters.negate(filters.equals("governorate", "Valmerrak")),
    ]
    panel_filters = [
        filters.in_range(LOAD_METRIC, at_least=60, below=100),
        filters.exists("dl_user_thrput_all"),
    ]
    filtered_df = filters.apply_filters(
        read_readings(spark, data_dir), *global_filters, *panel_filters
    )
    return filtered_df.select(
        "row_id", "cell_name", "governorate", LOAD_METRIC, "dl_user_thrput_all"
    )


def term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median load per cell after filtering cell names by an allowlist and allow/deny patterns."""
    filtered_df = filters.filter_terms(
        read_readings(spark, data_dir),
        "cell_name",
        allow=["CELL_0"],
        allow_pattern=".*_L(8|18)[A-C]",
        deny_pattern="OST.*",
    )
    return median_by_key(filtered_df, ["cell_name"], LOAD_METRIC, "median_load").drop(
        "n_values"
    )


def median_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median downlink load per cell."""
    return median_by_key(
        read_readings(spark, data_dir), ["cell_name"], LOAD_METRIC, "median_load"
    )


def top_five_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart rows: the top five cells by median load, plus one row for all other cells."""
    return monitoring.top_cells(read_readings(spark, data_dir), BAR_SIZE)


def top_fifty_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data table rows: the top fifty cells by median load, plus one row for all other cells."""
    return monitoring.top_cells(read_readings(spark, data_dir), TABLE_SIZE)


def top_cells_by_governorate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cells by median load per governorate, in the bar chart's format."""
    return monitoring.top_cells(
        read_readings(spark, data_dir), BAR_SIZE, within=["governorate"]
    )


def top_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data table's top fifty cells, ranked by approximate median load."""
    return sketches.top_cells_approx(read_readings(spark, data_dir), TABLE_SIZE)


def field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics that set the bounds of the map's colour scale."""
    return monitoring.field_stats(_read_dashboard_readings(spark, data_dir))


def field_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five exact load percentiles for the map's colour breaks."""
    return monitoring.field_percentiles(_read_dashboard_readings(spark, data_dir))


def load_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a load sketch per governorate and day, then estimate percentiles from the sketches alone."""
    sketch_table = publish_load_sketches(
        read_readings(spark, data_dir), new_output_path(spark, "load-summaries")
    )
    return sketches.percentiles_from_sketches(sketch_table.read())


def active_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting cells and sites per governorate and week."""
    return sketches.active_cells_approx(read_readings(spark, data_dir))


def latest_cell_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each cell, with its coordinates and tooltip fields."""
    return with_map_coordinates(
        monitoring.top_hits(read_readings(spark, data_dir))
    ).select(
        "cell_name",
        "row_id",
        "day",
        "enodeb_name",
        "lat",
        "lon",
        "dl_user_thrput_all",
        LOAD_METRIC,
        "prb_load_ul",
    )


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest readings for each site."""
    hits = monitoring.top_hits(read_readings(spark, data_dir), "enodeb_name", 3)
    return hits.select(
        "enodeb_name", "recency", "row_id", "day", "cell_name", LOAD_METRIC
    )


def _read_dashboard_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_time_range(read_readings(spark, data_dir), DASHBOARD_RANGE)


def _refresh_dashboard_panels(
    spark: SparkSession, data_dir: str, **filter_kwargs
) -> DataFrame:
    dashboard = Dashboard(spark, new_output_path(spark, "dashboard"))
    dashboard.refresh(read_readings(spark, data_dir), DASHBOARD_RANGE, **filter_kwargs)
    map_df = dashboard.map.read().selectExpr(
        "'map' AS panel", "row_id AS item", "cell_name", f"{LOAD_METRIC} AS load"
    )
    map_df = map_df.withColumn("load", finite_or_null("load"))
    bar_df = dashboard.bar.read().selectExpr(
        "'bar'", "rank", "cell_name", "median_load"
    )
    table_df = dashboard.table.read().selectExpr(
        "'table'", "rank", "cell_name", "median_load"
    )
    return map_df.union(bar_df).union(table_df)
