"""Merge-on-read tables for flight revisions that may arrive out of order or more than once.

Each delivery is appended as a numbered batch, so its write cost depends only on its own size.
Revisions are resolved at read time, and compaction materializes the result for later readers.
Committed batches are immutable and uncommitted ones are invisible, so the table stays consistent
after a failure at any point. Batches superseded by compaction are no longer read and may be
deleted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.operators.cleaning import clean
from latebird.operators.joins import Lookup
from latebird.operators.revisions import latest_revisions
from latebird.plans.history import MONTH_PARTITION_COLUMNS
from latebird.schema import FLIGHT_ID, SCHEDULE_COLUMNS, TARGET, to_ddl, source_columns
from latebird.sources import batches, files
from latebird.sources.batches import BATCH
from latebird.sources.tables import rebalance_partitions, read_or_empty, table_path
from latebird.sources.workspace import temporary

_ID_COLUMNS = {FLIGHT_ID: "bigint", "revision_id": "bigint"}
_OUTCOME_COLUMNS = source_columns("cancelled", "diverted", "arrdelay", TARGET)
REVISION_COLUMNS = {
    **_ID_COLUMNS,
    "filed_at": "timestamp_ntz",
    **SCHEDULE_COLUMNS,
    **_OUTCOME_COLUMNS,
}
REVISED_COLUMNS = {**_ID_COLUMNS, **SCHEDULE_COLUMNS, TARGET: "int"}


@dataclass(frozen=True)
class LatestRevisionTable:
    """A persistent table that exposes exactly one row per revised flight: its latest revision."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return each flight's latest revision, deduplicating only those revised since compaction."""
        compacted_batch_id = batches.get_last_committed_batch(
            self.spark, self._compacted
        )
        recent_df = self.delivered_after(compacted_batch_id or 0)
        if compacted_batch_id is None:
            return latest_revisions(recent_df)
        compacted_df = batches.read_batch(
            self.spark, self._compacted, compacted_batch_id, to_ddl(REVISION_COLUMNS)
        )
        revised_ids = Lookup.of(recent_df.select(FLIGHT_ID).distinct())
        matched_df = revised_ids.attach(compacted_df, [FLIGHT_ID], "left_semi")
        unchanged_df = revised_ids.attach(compacted_df, [FLIGHT_ID], "left_anti")
        return unchanged_df.unionByName(
            latest_revisions(recent_df.unionByName(matched_df))
        )

    def upsert(self, revisions_df: DataFrame, delivery: int | None = None) -> None:
        """Write revisions as batch ``delivery`` (1-based), defaulting to the next batch ID."""
        latest_df = latest_revisions(revisions_df.select(*REVISION_COLUMNS))
        batches.write_batch(
            latest_df, self._deliveries, delivery or self.last_delivery() + 1
        )

    def compact(self) -> None:
        """Compact all committed deliveries into a snapshot of the latest revisions."""
        last_batch_id = self.last_delivery()
        if last_batch_id > (
            batches.get_last_committed_batch(self.spark, self._compacted) or 0
        ):
            batches.write_batch(self.read(), self._compacted, last_batch_id)

    def last_delivery(self) -> int:
        """Return the batch ID of the last committed delivery, or 0 if there is none."""
        paths = (self._deliveries, self._compacted)
        return max(
            batches.get_last_committed_batch(self.spark, path) or 0 for path in paths
        )

    def delivered_after(self, delivery: int) -> DataFrame:
        """Return the revisions from all committed batches after ``delivery``."""
        df = read_or_empty(
            self.spark, self._deliveries, to_ddl(REVISION_COLUMNS | {BATCH: "int"})
        )
        return df.filter(F.col(BATCH).between(delivery + 1, self.last_delivery())).drop(
            BATCH
        )

    @property
    def _deliveries(self) -> str:
        return table_path(self.folder, "filings")

    @property
    def _compacted(self) -> str:
        return table_path(self.folder, "latest_revisions")


@dataclass(frozen=True)
class RevisedFlightTable:
    """A table of clean flights, partitioned by month, into which revisions are merged.

    A separate revision log retains revisions that removed a flight. They act as tombstones, so a
    late-arriving older revision cannot restore the flight.
    """

    spark: SparkSession
    folder: str

    def create(self, clean_df: DataFrame) -> None:
        """Populate the table with clean flights. Previously merged revisions still apply."""
        self._store_version(
            clean_df.withColumn("revision_id", F.lit(None).cast("bigint")), 0
        )

    def merge(self, revisions_df: DataFrame) -> None:
        """Replace each revised flight's rows with its latest revision if clean, else remove them."""
        self._ledger.upsert(revisions_df)

    def read(self) -> DataFrame:
        """Return the current table, with the source ``revision_id`` of each revised row."""
        version = batches.get_last_committed_batch(self.spark, self._versions)
        snapshot_df = batches.read_batch(
            self.spark, self._versions, version, to_ddl(REVISED_COLUMNS)
        )
        last_applied_batch_id = files.read_json(self.spark, self._note(version)).get(
            "last_delivery", 0
        )
        revised_ids = Lookup.of(
            self._ledger.delivered_after(last_applied_batch_id)
            .select(FLIGHT_ID)
            .distinct()
        )
        latest_df = revised_ids.attach(self._ledger.read(), [FLIGHT_ID], "left_semi")
        unchanged_df = revised_ids.attach(snapshot_df, [FLIGHT_ID], "left_anti")
        return unchanged_df.unionByName(clean(latest_df, carry=["revision_id"])).select(
            *REVISED_COLUMNS
        )

    def compact(self) -> None:
        """Write a new table version with all committed revisions applied."""
        with temporary(self.spark):
            self._ledger.compact()
            self._store_version(self.read(), self._ledger.last_delivery())

    def _store_version(self, df: DataFrame, last_delivery: int) -> None:
        version = (
            batches.get_last_committed_batch(self.spark, self._versions) or 0
        ) + 1
        files.write_json(
            self.spark, self._note(version), {"last_delivery": last_delivery}
        )
        rebalanced_df = rebalance_partitions(
            df.select(*REVISED_COLUMNS), MONTH_PARTITION_COLUMNS
        )
        batches.write_batch(
            rebalanced_df, self._versions, version, MONTH_PARTITION_COLUMNS
        )

    def _note(self, version: int | None) -> str:
        return files.join(self.folder, "versions", f"{version}.json")

    @property
    def _versions(self) -> str:
        return table_path(self.folder, "flights_clean")

    @property
    def _ledger(self) -> LatestRevisionTable:
        return LatestRevisionTable(self.spark, self.folder)
