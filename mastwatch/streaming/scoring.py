"""Streaming anomaly scoring of incoming readings."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators.detection import assemble_features, score_against_thresholds
from mastwatch.sources.table import Step, Table
from mastwatch.streaming.job import StreamJob


class AnomalyScores(StreamJob):
    """Scores readings with the detectors and thresholds saved at `models_path`.

    Scores are null for governorates without a model. Models are reloaded for every batch, so a retrained model
    takes effect without a restart.
    """

    def __init__(self, spark: SparkSession, path: str, models_path: str):
        super().__init__(spark, path)
        self.models = Table(spark, models_path)
        self.table = Table(spark, f"{path}/scores")

    def transform(self, stream: DataFrame) -> DataFrame:
        return assemble_features(stream)

    def write(self, batch: DataFrame, load_id: Step) -> None:
        self.table.append(
            score_against_thresholds(batch, self.models.snapshot()), load_id
        )

    def result(self) -> DataFrame:
        return self.table.read()
