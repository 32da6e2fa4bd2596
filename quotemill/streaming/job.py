"""Base class for streaming jobs: output folder, result table and micro-batch loop."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.sources.table import ParquetTable


class StreamJob(ABC):
    """A streaming job that stores its ``table``, auxiliary tables and checkpoint under ``folder``."""

    table: ParquetTable
    progress_name = "progress"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.progress = f"{folder}/{self.progress_name}"

    @abstractmethod
    def apply(self, payloads: DataFrame) -> None:
        """Update the tables with one micro-batch of payloads."""

    def read(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def compact(self) -> None:
        """Remove any superseded rows so that ``table`` holds only the result. Do not call while the job is running."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on data added since the last run; stop when caught up, or trigger every ``interval``."""
        self.table.create()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .outputMode("update")
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Call :meth:`start` and block until the query terminates."""
        query = self.start(stream, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
