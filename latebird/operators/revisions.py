"""Deduplication of flight revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.schema import FLIGHT_ID


def latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest full record for each flight, by ``filed_at`` and then ``revision_id``.

    Unlike a ranking window, partial aggregation leaves one row per flight and task before the
    shuffle, regardless of the number of revisions or duplicate deliveries.
    """
    record = F.struct(*revisions_df.drop(FLIGHT_ID).columns)
    latest = F.max_by(record, F.struct("filed_at", "revision_id"))
    return (
        revisions_df.groupBy(FLIGHT_ID)
        .agg(latest.alias("latest"))
        .select(FLIGHT_ID, "latest.*")
    )
