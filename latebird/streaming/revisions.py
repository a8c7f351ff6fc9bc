"""Streaming upserts that maintain the latest revision of each flight."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from latebird.plans.revising import LatestRevisionTable
from latebird.streaming.job import StreamingJob


class RevisionTracker(StreamingJob):
    """Upserts each micro-batch into the latest-revision table in the job's directory.

    The table itself is the state. The upsert is order-independent and idempotent, so late or
    redelivered revisions need no special handling.
    """

    def result(self) -> DataFrame:
        """Return the latest revision of each flight."""
        return LatestRevisionTable(self.spark, self.folder).read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._store)

    def _store(self, revisions_df: DataFrame, batch_id: int) -> None:
        LatestRevisionTable(revisions_df.sparkSession, self.folder).upsert(
            revisions_df, delivery=batch_id + 1
        )
