"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from latebird.sources import files
from latebird.sources.tables import table_path
from latebird.sources.workspace import temporary


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that writes its tables and checkpoint under one shared directory.

    On restart, Spark replays the uncommitted batch with the same batch ID, so every job's batch
    writes must be idempotent.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream).trigger(**trigger)
        return writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last checkpoint, stop the query and return the result."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _for_each_batch(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink that deletes intermediate tables after each batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary(self.spark):
                batch_handler(batch_df, batch_id)

        return stream.writeStream.foreachBatch(process_batch)

    def _table(self, name: str) -> str:
        return table_path(self.folder, name)
