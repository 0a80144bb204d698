"""Base class for streaming jobs: query startup and one directory for output and checkpoints."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from canvass.sources.folders import Inbox


class StreamJob(ABC):
    """A streaming job that writes to `folder` and resumes from its checkpoint there on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored result. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last micro-batch. Safe to read while the stream runs."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def run(
        self, *streams: DataFrame, every: str | None = None, inbox: Inbox | None = None
    ) -> DataFrame:
        """Run until the stream ends or is stopped, and return the result.

        If an `inbox` feeds the stream, it is polled for new files at each trigger interval.
        """
        query = self.start(*streams, every=every)
        if inbox and every:
            interval = self.spark.sql(f"SELECT INTERVAL '{every}'").first()[0]
            try:
                while not query.awaitTermination(interval.total_seconds()):
                    inbox.note_arrivals()
            finally:
                query.stop()
        query.awaitTermination()
        return self.result()
