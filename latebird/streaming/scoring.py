"""Streaming inference for upcoming flights."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from latebird.ml.training import predict_upcoming
from latebird.streaming.job import StreamingJob


@dataclass(frozen=True)
class DepartureScorer(StreamingJob):
    """Scores each incoming flight record with a saved model and appends it to a table.

    Scoring is stateless and requires no shuffle; Spark's file sink commits each batch exactly once.
    """

    model_path: str

    def result(self) -> DataFrame:
        """Return all processed records with ``status``, ``probability`` and ``prediction``."""
        return self.spark.read.parquet(self._table("predictions"))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        predictions_df = predict_upcoming(
            PipelineModel.load(self.model_path), stream_df
        )
        return predictions_df.writeStream.format("parquet").option(
            "path", self._table("predictions")
        )
