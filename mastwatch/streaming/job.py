"""Base class for streaming jobs, providing checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastwatch.sources.table import Step


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under `path`. Restarting it on the same path resumes it.

    Spark may replay a batch after a restart. Each batch therefore carries a `Step`,
    which tables use as an idempotency key to skip writes they have already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations, stateful or not, that run as part of the streaming query."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, load_id: Step) -> None:
        """Write one micro-batch of `transform`'s output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'). If omitted, process available data and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so batches from a new checkpoint aren't mistaken for replays.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.write(batch, Step(query_id, batch_id))

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
