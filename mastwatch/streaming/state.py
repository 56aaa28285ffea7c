"""Streaming jobs whose state fits in Spark's state store: one row per governorate and day, or per radio cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, max_by, pmod, struct, trunc, xxhash64

from mastwatch.functions.values import finite_or_null
from mastwatch.operators.cleaning import (
    filter_dated_readings,
    filter_keyed_readings,
    with_map_coordinates,
)
from mastwatch.schema import RADIO_CELL_KEY
from mastwatch.session import cached
from mastwatch.sources.table import Step, Table
from mastwatch.streaming.job import StreamJob


class DailyKpis(StreamJob):
    """Aggregates daily KPIs per governorate. There is no watermark, so a late reading always updates its day."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = Table(spark, f"{path}/daily_kpis", partition_by="month")

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_dated_readings(stream, "governorate")
            .groupBy("governorate", "day")
            .agg(
                count("*").alias("n_rows"),
                avg(finite_or_null("avg_users")).alias("mean_users"),
                avg(finite_or_null("prb_load_dl")).alias("mean_load"),
                F.max(finite_or_null("prb_load_dl")).alias("max_load"),
                F.sum(finite_or_null("total_traffic_gb")).alias("traffic_gb"),
                F.max("received_at").alias("last_received"),
            )
        )

    def write(self, batch: DataFrame, load_id: Step) -> None:
        with cached(batch.withColumn("month", trunc("day", "month"))) as updates_df:
            self.table.upsert(updates_df, ["governorate", "day"], load_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("month")


class LatestReadings(StreamJob):
    """Maintains the latest reading per radio cell. A late row for an earlier day is counted but doesn't replace it."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        super().__init__(spark, path)
        self.table = Table(spark, f"{path}/latest_readings", partition_by="bucket")
        self._buckets = buckets

    def transform(self, stream: DataFrame) -> DataFrame:
        reading_struct = struct(
            "row_id", "day", "cell_name", "lat", "lon", "prb_load_dl"
        )
        latest_df = (
            with_map_coordinates(filter_keyed_readings(stream))
            .groupBy(*RADIO_CELL_KEY)
            .agg(
                max_by(reading_struct, struct("day", "received_at", "row_id")).alias(
                    "current"
                ),
                count("*").alias("n_rows"),
                F.min("day").alias("first_day"),
            )
        )
        return latest_df.select(*RADIO_CELL_KEY, "current.*", "n_rows", "first_day")

    def write(self, batch: DataFrame, load_id: Step) -> None:
        with cached(
            batch.withColumn(
                "bucket", pmod(xxhash64("enodeb_name"), lit(self._buckets))
            )
        ) as updates_df:
            self.table.upsert(updates_df, RADIO_CELL_KEY, load_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("bucket")
