"""Incrementally ingest monthly files into the raw table, never loading a file twice."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.operators import csv_lines
from latebird.schema import FLIGHT_ID, SOURCE_COLUMNS, TARGET, to_ddl
from latebird.sources import batches, tables
from latebird.sources.batches import BATCH
from latebird.sources.landing import read_landing, without_files
from latebird.sources.workspace import checkpoint

log = logging.getLogger(__name__)

RAW_SCHEMA = to_ddl(
    {
        FLIGHT_ID: "bigint",
        **csv_lines.with_trailing_field(SOURCE_COLUMNS),
        "file_name": "string",
    }
)


@dataclass(frozen=True)
class RawStore:
    """A directory containing the raw table and a manifest of loaded files.

    Each load writes one numbered batch to both. The manifest is written last and commits the load:
    an interrupted load is invisible to readers, and the next load overwrites its rows.
    """

    spark: SparkSession
    folder: str

    def flights(self) -> DataFrame:
        """Return the rows of all committed loads, with their batch ID in ``batch``."""
        return self._finished(self._raw_table, RAW_SCHEMA)

    def loaded_files(self) -> DataFrame:
        """Return one row per loaded file, with its data line count and batch ID in ``batch``."""
        return self._finished(self._record, "file_name string, data_lines bigint")

    def file_totals(self) -> DataFrame:
        """Return each loaded file's batch ID and its total and delayed row counts in the table."""
        counts_df = (
            self.flights()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col(TARGET) == 1).alias("delayed_rows"),
            )
        )
        return (
            self.loaded_files()
            .drop("data_lines")
            .join(counts_df, "file_name", "left")
            .fillna(0)
        )

    def load(self, source: str | DataFrame) -> int | None:
        """Load new files from a landing path or a DataFrame of lines.

        Returns the batch ID, or None if there was nothing to load. A file with an unexpected
        header is not added to the manifest, so a corrected copy is picked up later.
        """
        if isinstance(source, str):
            lines_df = read_landing(self.spark, source, skip=self.loaded_files())
        else:
            lines_df = without_files(source, self.loaded_files())
        audit_df = checkpoint(csv_lines.audit_files(lines_df))
        file_counts = dict(audit_df.groupBy("status").count().collect())
        log.info("new files by status: %s", file_counts)
        if "ok" not in file_counts:
            return None

        batch_id = self._last_load() + 1
        flights_df = csv_lines.parse_flights(
            csv_lines.accepted_lines(lines_df, audit_df)
        )
        batches.write_batch(flights_df, self._raw_table, batch_id)
        accepted_files_df = audit_df.filter(csv_lines.is_accepted()).select(
            "file_name", "data_lines"
        )
        batches.write_batch(accepted_files_df, self._record, batch_id)
        return batch_id

    @property
    def _raw_table(self) -> str:
        return tables.table_path(self.folder, "flights_raw")

    @property
    def _record(self) -> str:
        return tables.table_path(self.folder, "loaded_files")

    def _last_load(self) -> int:
        return batches.get_last_committed_batch(self.spark, self._record) or 0

    def _finished(self, path: str, schema: str) -> DataFrame:
        df = tables.read_or_empty(self.spark, path, f"{schema}, {BATCH} int")
        return df.filter(F.col(BATCH) <= self._last_load())
