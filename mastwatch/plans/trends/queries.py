"""Queries on traffic, load and quality trends."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators import trends
from mastwatch.operators.correlation import correlate
from mastwatch.sources.catalog import read_readings


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean users, load and throughput per governorate, including days with no readings."""
    metrics = {
        "mean_users": "avg_users",
        "mean_load": "prb_load_dl",
        "mean_thrput": "dl_user_thrput_all",
    }
    return trends.kpi_trend(
        read_readings(spark, data_dir), "governorate", metrics
    ).withColumns(
        {
            "users_filled": trends.forward_fill("mean_users", "governorate"),
            "users_week": trends.trailing_mean("mean_users", "governorate", 7),
        }
    )


def weekly_load_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's weekly median load, ranked by week-over-week increase."""
    return trends.weekly_load_change(read_readings(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly traffic at network, governorate, site and cell level, deduplicating resent readings."""
    return trends.traffic_rollup(read_readings(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly success rates, throughput and delay per governorate."""
    return trends.quality_scorecard(read_readings(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days in which a cell was overloaded."""
    return trends.congestion_episodes(read_readings(spark, data_dir))


def kpi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise KPI correlations, to find redundant KPIs and guide feature selection."""
    return correlate(read_readings(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each governorate's daily user load into trend, weekly seasonality and residual."""
    return trends.seasonal_decomposition(
        read_readings(spark, data_dir), "governorate", "avg_users"
    )


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each cell's daily load at lags 1 to 14, to guide forecast model selection."""
    return trends.autocorrelation(
        read_readings(spark, data_dir), "cell_name", "prb_load_dl"
    )
