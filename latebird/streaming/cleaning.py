"""Streaming job that cleans raw flights."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from latebird.functions.schedule import with_derived_features
from latebird.operators.cleaning import clean, get_required_columns
from latebird.session import run_concurrently
from latebird.sources import batches, files
from latebird.sources.batches import BATCH
from latebird.streaming.job import StreamingJob


class FlightCleaner(StreamingJob):
    """Cleans a stream of raw flights, adds derived features and appends the result to a table."""

    def result(self) -> DataFrame:
        """Return the clean flights from all batches."""
        return self.spark.read.parquet(self._table("flights_clean")).drop(BATCH)

    def batch_log(self) -> DataFrame:
        """Return the number of rows read and dropped in each batch."""
        schema = f"{BATCH} bigint, rows_read bigint, rows_dropped bigint"
        return self.spark.read.json(
            files.join(self.folder, "batch_log"), schema, multiLine=True
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Select columns up front, since Spark cannot push column pruning through foreachBatch.
        return stream.select(
            get_required_columns(stream.columns)
        ).writeStream.foreachBatch(self._store)

    def _store(self, raw_flights: DataFrame, batch_id: int) -> None:
        def write_clean_flights() -> int:
            flights = with_derived_features(clean(raw_flights))
            return batches.write_batch(
                flights, self._table("flights_clean"), batch_id
            ).count()

        rows_written, rows_read = run_concurrently(
            self.spark, [write_clean_flights, raw_flights.count]
        )
        log_entry = {
            BATCH: batch_id,
            "rows_read": rows_read,
            "rows_dropped": rows_read - rows_written,
        }
        files.write_json(
            self.spark,
            files.join(self.folder, "batch_log", f"{batch_id}.json"),
            log_entry,
        )
