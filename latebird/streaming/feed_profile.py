"""Streaming job that maintains an hourly profile of the departure feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from latebird.operators.feed import count_flight_messages, hourly_profile
from latebird.schema import FLIGHT_ID
from latebird.sources import batches, files, tables
from latebird.sources.batches import BATCH
from latebird.sources.workspace import checkpoint
from latebird.streaming.job import StreamingJob

_HOUR = "hour"
_SEEN_SCHEMA = f"origin string, {FLIGHT_ID} bigint, {_HOUR} bigint, {BATCH} int"
_PROFILE_SCHEMA = """
    origin string, hour_start timestamp_ntz, messages bigint, flights bigint,
    late_messages bigint, incomplete_messages bigint
"""


class FeedProfiler(StreamingJob):
    """Counts distinct flights and total, late and incomplete messages per airport and hour.

    Late data is never dropped, so a watermark could never evict the IDs needed for an exact
    distinct count. They are kept in a table partitioned by hour instead of in the state store.
    Each batch reads only the partitions for its own hours and writes incremental counts.
    """

    def result(self) -> DataFrame:
        """Return the profile, with one row per origin and hour."""
        increments = tables.read_or_empty(
            self.spark, self._table("hourly"), _PROFILE_SCHEMA
        )
        return hourly_profile(increments)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(stream, self._store)

    def _store(self, feed: DataFrame, batch_id: int) -> None:
        epoch_hour = F.expr(
            "timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', hour_start)"
        )
        message_counts = checkpoint(
            count_flight_messages(feed).withColumn(_HOUR, epoch_hour)
        )
        join_keys = ["origin", FLIGHT_ID, _HOUR]
        seen_flights = self._seen_in_hours_of(message_counts).filter(
            F.col(BATCH) < batch_id
        )
        is_new = F.isnull(BATCH).cast("bigint")
        increments = checkpoint(
            message_counts.join(seen_flights, join_keys, "left").withColumn(
                "flights", is_new
            )
        )

        new_flights = increments.filter("flights = 1").select(
            *join_keys, F.lit(batch_id).alias(BATCH)
        )
        tables.overwrite_partitions(
            tables.rebalance_partitions(new_flights, [_HOUR]),
            self._seen,
            [_HOUR, BATCH],
        )
        batches.write_batch(hourly_profile(increments), self._table("hourly"), batch_id)

    def _seen_in_hours_of(self, message_counts: DataFrame) -> DataFrame:
        """Read seen flights for the batch's hours by partition path to avoid a full listing."""
        hours = message_counts.select(_HOUR).distinct().toLocalIterator()
        partition_paths = (
            files.join(self._seen, f"{_HOUR}={hour}") for (hour,) in hours
        )
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return tables.empty_table(self.spark, _SEEN_SCHEMA)
        return (
            self.spark.read.schema(_SEEN_SCHEMA)
            .option("basePath", self._seen)
            .parquet(*existing_paths)
        )

    @property
    def _seen(self) -> str:
        return self._table("seen_flights")
