"""Per-cell alerts based on the anomaly scores of incoming readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    when,
)

from mastwatch.functions.dates import week_start
from mastwatch.operators.alerts import with_alert_events
from mastwatch.operators.cleaning import filter_dated_readings
from mastwatch.operators.detection import assemble_features, score_against_thresholds
from mastwatch.schema import DETECTOR_FEATURES
from mastwatch.session import checkpoint, run_concurrently
from mastwatch.sources.table import Step, Table
from mastwatch.streaming.job import StreamJob

DAYS_TO_CLOSE = 2

_CELL_KEY = ["governorate", "cell_name"]
_DAY_DDL = (
    "governorate string, cell_name string, day date, n_readings bigint, score double, threshold double, "
    "flagged boolean, event string, opened_on date, week date"
)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that have a cell key and a valid `day`."""
    return filter_dated_readings(readings, *_CELL_KEY).select(
        "row_id", *_CELL_KEY, "day", *DETECTOR_FEATURES
    )


class AnomalyAlerts(StreamJob):
    """Scores readings with the detectors saved at `models_path`, one per governorate, and maintains per-cell alerts.

    `days` has one row per cell and day. `alerts` has one row per alert, with a null `closed_on` while it is open.
    `without_model` counts the readings that no model could score.

    A late reading can open, close, merge or shift later alerts, so each batch recomputes all weeks from its earliest
    day onward. Earlier weeks aren't read: only each cell's last two rows are needed, and `week_ends` snapshots
    those at the end of every week. A cell has at most one row per day, regardless of how many readings it has.
    """

    def __init__(self, spark: SparkSession, path: str, models_path: str):
        def create_table(name: str, ddl: str, partition_by: str | None) -> Table:
            return Table(spark, f"{path}/{name}", partition_by).create(ddl)

        super().__init__(spark, path)
        self.models = Table(spark, models_path)
        self.days = create_table("days", _DAY_DDL, "week")
        self.week_ends = create_table(
            "week_ends", f"{_DAY_DDL}, as_of_week date", "as_of_week"
        )
        alert_ddl = "governorate string, cell_name string, opened_on date, closed_on date, closed_week date"
        self.alerts = create_table("alerts", alert_ddl, "closed_week")
        self.without_model = create_table(
            "without_model", "governorate string, n_readings bigint", None
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream)

    def write(self, batch: DataFrame, load_id: Step) -> None:
        scores = score_against_thresholds(
            assemble_features(batch), self.models.snapshot()
        )
        scored_df = scores.join(batch.select("row_id", "cell_name", "day"), "row_id")
        daily_df = checkpoint(
            _aggregate_daily_scores(scored_df.withColumn("n_readings", lit(1)))
        )
        unscored_counts = (
            daily_df.filter(isnull("score"))
            .groupBy("governorate")
            .agg(F.sum("n_readings").alias("n_readings"))
        )
        self.without_model.append(unscored_counts, load_id)
        new_scores = daily_df.filter(isnotnull("score"))
        if affected_weeks := self.days.partitions_of(new_scores):
            self._revise(
                new_scores,
                {*affected_weeks, *self.days.partitions()},
                min(affected_weeks),
                load_id,
            )

    def result(self) -> DataFrame:
        """Return the maximum `score`, its `flagged` status and the alert event for each cell and day."""
        return self.days.read().drop("week")

    def _revise(
        self, new_scores: DataFrame, weeks: set[date], first_week: date, load_id: Step
    ) -> None:
        revised_weeks = sorted(week for week in weeks if week >= first_week)
        prior_state = self.week_ends.read(
            sorted(week for week in weeks if week < first_week)[-1:]
        ).drop("as_of_week")
        merged_df = _aggregate_daily_scores(
            self.days.read(revised_weeks).unionByName(
                new_scores, allowMissingColumns=True
            )
        )
        events_df = with_alert_events(
            prior_state.unionByName(merged_df, allowMissingColumns=True),
            _CELL_KEY,
            DAYS_TO_CLOSE,
        )
        self.days.replace(
            events_df.filter(col("week") >= first_week), revised_weeks, load_id
        )

        daily_df = prior_state.unionByName(self.days.read(revised_weeks))
        run_concurrently(
            self.spark,
            lambda: self.week_ends.replace(
                _expand_to_week_ends(daily_df, revised_weeks), revised_weeks, load_id
            ),
            lambda: self.alerts.replace(
                _alerts(daily_df, first_week), [*revised_weeks, None], load_id
            ),
        )


def _aggregate_daily_scores(df: DataFrame) -> DataFrame:
    daily_df = df.groupBy(*_CELL_KEY, "day").agg(
        F.sum("n_readings").alias("n_readings"),
        F.max("score").alias("score"),
        max_by("threshold", "score").alias("threshold"),
    )
    return daily_df.withColumns(
        {"flagged": col("score") > col("threshold"), "week": week_start("day")}
    )


def _expand_to_week_ends(daily_df: DataFrame, weeks: list[date]) -> DataFrame:
    """Emit each row once for every week in `weeks` that ends with it among its cell's last `DAYS_TO_CLOSE` rows."""
    superseded_week = lead("week", DAYS_TO_CLOSE).over(
        Window.partitionBy(*_CELL_KEY).orderBy("day")
    )
    snapshot_weeks = F.filter(
        lit(weeks),
        lambda week: (week >= col("week"))
        & coalesce(week < col("displaced"), lit(True)),
    )
    return daily_df.withColumn("displaced", superseded_week).withColumn(
        "as_of_week", explode(snapshot_weeks)
    )


def _alerts(daily_df: DataFrame, first_week: date) -> DataFrame:
    """Return the alerts that are still open or were closed in `first_week` or later."""
    closed_on = F.max(when(col("event") == "closed", col("day")))
    alerts = (
        daily_df.filter(isnotnull("opened_on"))
        .groupBy(*_CELL_KEY, "opened_on")
        .agg(closed_on.alias("closed_on"))
    )
    affected_alerts = alerts.filter(
        isnull("closed_on") | (col("closed_on") >= first_week)
    )
    return affected_alerts.withColumn("closed_week", week_start("closed_on"))
