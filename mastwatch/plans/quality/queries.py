"""Queries on the completeness and consistency of the readings."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators import quality
from mastwatch.sources.catalog import read_readings


def kpi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, range and spread of each numeric column."""
    return quality.profile_columns(read_readings(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's volume, arrival delay and completeness per governorate and day."""
    return quality.feed_completeness(read_readings(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell-days delivered more than once, as either exact duplicates or corrections."""
    return quality.duplicate_readings(read_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a cell has no readings."""
    return quality.reporting_gaps(read_readings(spark, data_dir))


def cell_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each radio cell's change history of band, channel, bandwidth and antenna mode."""
    return quality.build_config_history(read_readings(spark, data_dir))
