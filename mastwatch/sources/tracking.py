"""Table-backed experiment tracking for runs, parameters, metrics, forecasts and scores.

A run's row in `runs` is its commit marker. It is published last and identifies the `attempt` that wrote the run's
other rows. Recording therefore only checks the markers of the incoming runs, regardless of history size, and
rows left by an interrupted attempt are never visible to readers.
"""

import secrets
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from mastwatch.functions.values import is_finite, not_null
from mastwatch.operators.skew import lookup_join
from mastwatch.session import checkpoint, run_concurrently
from mastwatch.sources.catalog import SCHEMAS
from mastwatch.sources.table import StagedLoad, Table

# Markers, forecasts and scores are partitioned by run ID range, so single-run reads can prune partitions. Adjacent IDs
# share a partition, or an imported log would create thousands of small files. Experiments hash their IDs, so each
# gets its own partition.
_IDS_PER_FOLDER = 1000

_RUNS_DDL = "run_id bigint, model string, governorate string, status string, started_at timestamp, ended_at timestamp"
_PARAMS_DDL = "run_id bigint, position int, name string, value string"
_ATTEMPT_KEY = ["run_id", "attempt"]


@dataclass(frozen=True)
class CommittedRunTable:
    """A view of a tracking table that exposes only the rows of committed runs."""

    table: Table
    markers: Table

    def read(self) -> DataFrame:
        df = self.table.read()
        if self.table is not self.markers:
            df = lookup_join(
                df, self.markers.read().select(*_ATTEMPT_KEY), _ATTEMPT_KEY, "left_semi"
            )
        return df.drop("attempt", "run_folder")

    def of(self, run_id: int) -> DataFrame:
        """Return the rows of one run. If the table is partitioned by run, only that run's partition is read."""
        partitions = [abs(run_id) // _IDS_PER_FOLDER * (-1 if run_id < 0 else 1)]
        matches_run = col("run_id") == run_id
        attempts = [
            marker.attempt
            for marker in self.markers.read(partitions).filter(matches_run).take(1)
        ]
        return (
            self.table.read(partitions)
            .filter(matches_run & col("attempt").isin(attempts))
            .drop("attempt", "run_folder")
        )


class ExperimentTracker:
    """Opens the tracking tables under `path`, creating any that do not exist."""

    def __init__(self, spark: SparkSession, path: str):
        def create_table(name: str, ddl: str, by_run: bool = False) -> Table:
            table = Table(
                spark,
                f"{path}/{name}",
                partition_by="run_folder" if by_run else None,
                sort_by=["run_id"],
            )
            return table.create(
                f"{ddl}, attempt bigint" + ", run_folder bigint" * by_run
            )

        markers = create_table("runs", _RUNS_DDL, by_run=True)
        self.spark = spark
        self.runs = CommittedRunTable(markers, markers)
        self.params = CommittedRunTable(create_table("params", _PARAMS_DDL), markers)
        self.metrics = CommittedRunTable(
            create_table("metrics", SCHEMAS["run_metrics"]), markers
        )
        self.forecasts = CommittedRunTable(
            create_table("forecasts", SCHEMAS["run_forecasts"], by_run=True), markers
        )
        self.scores = CommittedRunTable(
            create_table("scores", SCHEMAS["run_scores"], by_run=True), markers
        )

    def record(
        self,
        runs: DataFrame,
        metrics: DataFrame | None = None,
        forecasts: DataFrame | None = None,
        scores: DataFrame | None = None,
        may_repeat: bool = True,
    ) -> None:
        """Record the runs that have no commit marker yet, ignoring rows of other runs. Safe to retry if interrupted.

        Forecast and score rows are deduplicated. Set `may_repeat` to False to skip that shuffle.
        """
        markers = self.runs.table
        tracking_columns = {
            "attempt": lit(secrets.randbits(63)),
            "run_folder": expr(f"run_id DIV {_IDS_PER_FOLDER}"),
        }
        committed_runs = markers.read(
            markers.partitions_of(runs.withColumns(tracking_columns))
        )
        new_runs = checkpoint(runs.join(committed_runs, "run_id", "left_anti"))
        if new_runs.isEmpty():
            return

        def stage(table: Table, df: DataFrame) -> StagedLoad:
            return table.stage(df.withColumns(tracking_columns))

        def stage_new_rows(
            table: Table, df: DataFrame, dedup_key: str | None
        ) -> StagedLoad:
            deduped_df = (
                df.dropDuplicates(["run_id", dedup_key])
                if dedup_key and may_repeat
                else df
            )
            return stage(
                table,
                lookup_join(
                    deduped_df, new_runs.select("run_id"), ["run_id"], "left_semi"
                ),
            )

        params = new_runs.select(
            "run_id", posexplode("params").alias("position", "entry")
        ).select("*", "entry.*")
        writes = [
            (self.metrics, metrics, None),
            (self.forecasts, forecasts, "target_day"),
            (self.scores, scores, "row_id"),
        ]
        staged_loads = run_concurrently(
            self.spark,
            *(
                partial(stage_new_rows, target.table, df, dedup_key)
                for target, df, dedup_key in writes
                if df is not None
            ),
            partial(stage, self.params.table, params),
            partial(stage, markers, new_runs),
        )
        for load in staged_loads:
            load.publish()

    def run_log(self) -> DataFrame:
        """Return the runs with their `params`, in the schema expected by `record` and the evaluation operators."""
        entries = sort_array(
            collect_list(struct("position", struct("name", "value").alias("entry")))
        )
        params = (
            self.params.table.read()
            .groupBy(*_ATTEMPT_KEY)
            .agg(entries["entry"].alias("params"))
        )
        return (
            self.runs.table.read()
            .join(params, _ATTEMPT_KEY, "left")
            .drop("attempt", "run_folder")
        )

    def forecasts_of(self, run_id: int) -> DataFrame:
        """Return one run's forecasts, reading only its partition."""
        return self.forecasts.of(run_id)

    def scores_of(self, run_id: int) -> DataFrame:
        """Return one run's anomaly scores, reading only its partition."""
        return self.scores.of(run_id)

    def summary(self) -> DataFrame:
        """Return status, parameters, latest metrics and artifact row counts, one row per run, `kind` and `name`."""
        runs = self.runs.table.read()
        latest_metric = max_by(
            "metric_value", struct("step", "logged_at", "metric_value")
        )
        summary_dfs = [
            runs.selectExpr(
                *_ATTEMPT_KEY,
                "'run' AS kind",
                "'status' AS name",
                "status AS text_value",
            ),
            self.params.table.read()
            .filter(not_null("name"))
            .groupBy(*_ATTEMPT_KEY, lit("param").alias("kind"), "name")
            .agg(max_by("value", "position").alias("text_value")),
            self.metrics.table.read()
            .filter(is_finite("metric_value"))
            .groupBy(
                *_ATTEMPT_KEY, lit("metric").alias("kind"), col("metric").alias("name")
            )
            .agg(latest_metric.alias("num_value")),
            *(
                artifacts.table.read()
                .groupBy(
                    *_ATTEMPT_KEY,
                    lit("artifact").alias("kind"),
                    lit(name).alias("name"),
                )
                .agg(count("*").cast("double").alias("num_value"))
                for name, artifacts in (
                    ("forecasts", self.forecasts),
                    ("scores", self.scores),
                )
            ),
        ]
        summary_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
        )
        return summary_df.join(runs, _ATTEMPT_KEY).select(
            "run_id", "kind", "name", "model", "governorate", "text_value", "num_value"
        )
