"""Streaming quality monitoring for deployed models as ground-truth labels arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from latebird.functions.clock import week_start
from latebird.operators import confusion
from latebird.session import SHUFFLE_PARTITIONS, configured
from latebird.sources import batches
from latebird.streaming.job import StreamingJob

_STATE_PARTITIONS = 8
_SCHEMA = """
    model string, week_start date, tn bigint, fp bigint, fn bigint, tp bigint,
    accuracy double, delayed_recall double
"""


def weekly_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute confusion counts, accuracy and delay recall per model and week (batch or stream)."""
    valid_df = confusion.get_valid_predictions(predictions_df).filter(
        F.isnotnull("flightdate")
    )
    weekly_df = valid_df.withColumn("week_start", week_start(F.col("flightdate")))
    recall = confusion.class_metrics(1)["class_recall"]
    return confusion.confusion_counts(weekly_df, ["model", "week_start"]).withColumns(
        {"accuracy": confusion.accuracy(), "delayed_recall": recall}
    )


class ModelMonitor(StreamingJob):
    """Maintains weekly metrics for each model.

    The state is four counters per model and week, regardless of the number of flights. No
    watermark is needed, so late labels still count toward their flight's week. Each micro-batch
    writes a full snapshot under its batch ID, so readers always see the last committed snapshot.
    """

    def result(self) -> DataFrame:
        """Return the latest committed metrics, with one row per model and week."""
        table_path = self._table("weekly_metrics")
        last_batch_id = batches.get_last_committed_batch(self.spark, table_path)
        return batches.read_batch(self.spark, table_path, last_batch_id, _SCHEMA)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start with few state partitions, as each is checkpointed every batch, even if empty."""
        with configured(self.spark, SHUFFLE_PARTITIONS, _STATE_PARTITIONS):
            return super().start(stream_df, trigger_interval)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            weekly_metrics(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def _store(self, metrics_df: DataFrame, batch_id: int) -> None:
        batches.write_batch(metrics_df, self._table("weekly_metrics"), batch_id)
