"""Streaming jobs with unbounded state that covers every reading received.

The state is too large for Spark's state store, so it is persisted in tables. Each batch recomputes only
the days and cells that it affects.
"""

import math
from collections import Counter
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    date_sub,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from mastwatch.functions.dates import week_start
from mastwatch.functions.values import DIGEST_COLUMNS, round_for_comparison, fingerprint
from mastwatch.jobs.compaction import ROWS_PER_FILE
from mastwatch.operators.cleaning import filter_dated_readings, with_day
from mastwatch.operators.filters import TimeRange, filter_time_range
from mastwatch.operators.monitoring import (
    LOAD_METRIC,
    weighted_cell_loads,
    top_n_by_median,
    median_loads,
    with_other_row,
)
from mastwatch.operators.percentiles import merge_values
from mastwatch.operators.series import measured
from mastwatch.operators.skew import top_n_per_key, lookup_join, rows_per_task
from mastwatch.schema import EXPORT_COLUMNS, OVERLOAD_THRESHOLD, RADIO_CELL_KEY
from mastwatch.session import cached, checkpoint
from mastwatch.sources.table import Step, Table
from mastwatch.streaming.job import StreamJob

_CELL_KEY = ["cell_name"]
_WEEK = timedelta(7)
# Each day's readings are counted in this many hash buckets of radio cells. Heavy duplication shows up as a skewed bucket.
_NUM_CELL_BUCKETS = 256
# For task sizing, this many stored digests take up as much space as one full reading.
_DIGESTS_PER_READING = 16
_LAYOUT_DDL = "_day date, _first_task int, _n_tasks int, _flooded boolean"


class DistinctReadings(StreamJob):
    """Deduplicates readings on all 68 fields, storing each once no matter how often or how late it is resent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = Table(spark, f"{path}/readings", partition_by="day")

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_day(stream)

    def write(self, batch: DataFrame, load_id: Step) -> None:
        """Append the readings not already stored. Duplicates share a day and digest, so partitioning by those
        shuffles full rows only once: the task that writes each of a day's files also deduplicates it.
        """
        if self.table.has_done(load_id):
            return
        hashed_df = batch.select("*", fingerprint(EXPORT_COLUMNS))
        arrival_order = [asc("received_at"), asc("row_id")]
        if not (day_layouts := self._layout(batch)):
            return self.table.append(hashed_df, load_id)
        layout_df = broadcast(
            self.spark.createDataFrame(pa.Table.from_pylist(day_layouts), _LAYOUT_DDL)
        )
        n_tasks = sum(layout["_n_tasks"] for layout in day_layouts)
        task_id = col("_first_task") + pmod(DIGEST_COLUMNS[0], "_n_tasks")

        def with_task_id(input_df: DataFrame) -> DataFrame:
            return input_df.join(
                layout_df, col("day").eqNullSafe(col("_day"))
            ).withColumn("_task", task_id.cast("int"))

        df = with_task_id(hashed_df)
        if any(layout["_flooded"] for layout in day_layouts):
            # All duplicates of a reading would be shuffled to one task, so deduplicate skewed days first.
            df = df.filter("NOT _flooded").unionByName(
                top_n_per_key(df.filter("_flooded"), DIGEST_COLUMNS, arrival_order)
            )
        df = df.select(*hashed_df.columns, "_task").repartitionById(n_tasks, "_task")
        join_keys = ["_task", *DIGEST_COLUMNS]
        if self.table.has_loads():
            stored_digests = with_task_id(
                self.table.read([layout["_day"] for layout in day_layouts])
            ).select(*join_keys, lit(True).alias("_seen"))
            # Use a left join and filter: Spark would push an anti join below the repartition, adding a second shuffle.
            df = df.join(
                stored_digests.repartitionById(n_tasks, "_task"), join_keys, "left"
            ).filter(isnull("_seen"))
        deduped_df = top_n_per_key(df, ["day", *join_keys], arrival_order)
        self.table.append(deduped_df.select(*hashed_df.columns), load_id, arranged=True)

    def result(self) -> DataFrame:
        return self.table.read().drop(*DIGEST_COLUMNS)

    def _layout(self, batch: DataFrame) -> list[dict]:
        """Assign each day in `batch` a range of tasks, sized for its new readings and its stored digests.

        A day is marked as skewed (`_flooded`) if the duplicates of a single reading could exceed a task's row limit.
        """
        max_rows = min(ROWS_PER_FILE, rows_per_task(self.spark))
        bucket_counts = batch.groupBy(
            "day", pmod(xxhash64(*RADIO_CELL_KEY), _NUM_CELL_BUCKETS)
        ).count()
        day_sizes = (
            bucket_counts.groupBy("day").agg(F.sum("count"), F.max("count")).collect()
        )
        n_stored = Counter()
        if self.table.has_loads():
            n_stored.update(
                dict(
                    self.table.read([day for day, _, _ in day_sizes])
                    .groupBy("day")
                    .count()
                    .collect()
                )
            )
        day_layouts, first_task = [], 0
        for day, n_rows, max_bucket_size in day_sizes:
            n_tasks = math.ceil(
                (n_rows + n_stored[day] / _DIGESTS_PER_READING) / max_rows
            )
            day_layouts.append(
                {
                    "_day": day,
                    "_first_task": first_task,
                    "_n_tasks": n_tasks,
                    "_flooded": max_bucket_size > max_rows,
                }
            )
            first_task += n_tasks
        return day_layouts


class TopCells(StreamJob):
    """Publishes the top `n` cells by median load in `period`, plus one row for all other cells, after every batch.

    The state is a frequency table with one row per cell and load value. This keeps medians exact and lets a cell
    re-enter the top `n` with its full history. Cells are hash-partitioned into `buckets`, and a batch reads counts only
    from the buckets of its own cells and the top cells. The remainder is the network totals minus the top cells.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: TimeRange,
        n: int,
        buckets: int = 32,
    ):
        super().__init__(spark, path)
        self.counts = Table(
            spark, f"{path}/load_counts", partition_by="bucket", sort_by=_CELL_KEY
        )
        self.medians = Table(spark, f"{path}/cell_medians", partition_by="bucket")
        self.totals = Table(spark, f"{path}/load_totals")
        self.table = Table(spark, f"{path}/top_cells")
        self._period = period
        self._n = n
        self._bucket = pmod(xxhash64(*_CELL_KEY), lit(buckets)).cast("int")

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_time_range(stream, self._period).select("cell_name", LOAD_METRIC)

    def write(self, batch: DataFrame, load_id: Step) -> None:
        with cached(
            merge_values(weighted_cell_loads(batch), _CELL_KEY).withColumn(
                "bucket", self._bucket
            )
        ) as batch_counts:
            affected_buckets = self.counts.partitions_of(batch_counts)
            value_counts = batch_counts.select("value", "n")
            self.counts.create(batch_counts.schema)
            self.totals.create(value_counts.schema)
            merged_counts = merge_values(
                self.counts.read(affected_buckets).unionByName(batch_counts),
                [*_CELL_KEY, "bucket"],
            )
            self.counts.replace(merged_counts, affected_buckets, load_id)
            self.totals.replace(
                merge_values(self.totals.read().union(value_counts), []), step=load_id
            )
        medians = median_loads(
            self.counts.read(affected_buckets).drop("bucket"), _CELL_KEY
        )
        self.medians.replace(
            medians.withColumn("bucket", self._bucket), affected_buckets, load_id
        )

        top_cells = checkpoint(top_n_by_median(self.medians.read(), self._n))
        top_counts = self.counts.read(self.counts.partitions_of(top_cells)).join(
            broadcast(top_cells.select(*_CELL_KEY)), _CELL_KEY, "left_semi"
        )
        other_counts = merge_values(
            self.totals.read().union(top_counts.select("value", -col("n"))), []
        ).filter("n > 0")
        self.table.replace(
            with_other_row(
                top_cells, median_loads(checkpoint(other_counts), []), self._n
            ),
            step=load_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LoadAlerts(StreamJob):
    """Raises an alert per cell and 7-day window with at least `min_values` loads whose mean reaches `threshold`.

    The state is a table of daily aggregates per cell. For the cells in a batch, the windows around the batch's days
    are recomputed, which handles inserting, updating and retracting alerts in the same way.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float = OVERLOAD_THRESHOLD,
        min_values: int = 5,
    ):
        super().__init__(spark, path)
        self.daily = Table(spark, f"{path}/daily_loads", partition_by="week")
        self.table = Table(spark, f"{path}/alerts", partition_by="week")
        self._threshold = threshold
        self._min_values = min_values

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_dated_readings(measured(stream, "cell_name", LOAD_METRIC)).select(
            "cell_name", "day", week_start("day").alias("week"), LOAD_METRIC
        )

    def write(self, batch: DataFrame, load_id: Step) -> None:
        daily_sums = batch.groupBy("cell_name", "day", "week").agg(
            count("*").alias("n_values"),
            F.sum(LOAD_METRIC).alias("load_sum"),
            F.max(LOAD_METRIC).alias("max_load"),
        )
        with cached(daily_sums) as batch_sums:
            self.daily.append(batch_sums, load_id)
            # A window containing a given day starts in that day's week or the previous one, and ends at most a week later.
            start_weeks = {
                week - offset
                for week in self.daily.partitions_of(batch_sums)
                for offset in (timedelta(0), _WEEK)
            }
            affected_cells = batch_sums.select(*_CELL_KEY).distinct()
            daily_df = lookup_join(
                self.daily.read(start_weeks | {week + _WEEK for week in start_weeks}),
                affected_cells,
                _CELL_KEY,
                "left_semi",
            )
            alerts = self._alerts(daily_df).filter(col("week").isin(*start_weeks))
            self.table.create(alerts.schema)
            unaffected_alerts = self.table.read(start_weeks).join(
                affected_cells, _CELL_KEY, "left_anti"
            )
            self.table.replace(
                alerts.unionByName(unaffected_alerts), start_weeks, load_id
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("week")

    def _alerts(self, daily_df: DataFrame) -> DataFrame:
        windows = (
            daily_df.withColumn("back", explode(sequence(lit(0), lit(6))))
            .withColumn("window_start", date_sub("day", "back"))
            .withColumn("week", week_start("window_start"))
            .groupBy("cell_name", "window_start", "week")
            .agg(
                F.sum("n_values").alias("n_values"),
                (F.sum("load_sum") / F.sum("n_values")).alias("mean_load"),
                F.max("max_load").alias("max_load"),
            )
        )
        return windows.filter(
            (col("n_values") >= self._min_values)
            & (round_for_comparison("mean_load") >= self._threshold)
        )
