"""Streaming job that ingests CSV files from the landing directory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from latebird.operators import csv_lines
from latebird.plans.history import MONTH_PARTITION_COLUMNS
from latebird.plans.loading import RAW_SCHEMA
from latebird.schema import TARGET
from latebird.session import run_concurrently
from latebird.sources import batches, tables
from latebird.sources.landing import number_lines, with_positions
from latebird.sources.workspace import checkpoint
from latebird.streaming.job import StreamingJob

_COUNTS_SCHEMA = (
    "year int, month int, flights bigint, delayed bigint, unlabelled bigint"
)
_REJECTED_FILES_SCHEMA = (
    "file_name string, status string, header_columns int, missing_columns int"
)


class FileIngest(StreamingJob):
    """Appends incoming files to the raw table and maintains running monthly counts.

    The stream must come from ``watch_landing``, or contain numbered lines with all lines of a
    file in the same batch.
    """

    def result(self) -> DataFrame:
        """Return total, delayed and unlabelled flight counts per flight month."""
        return self._counts_after(
            batches.get_last_committed_batch(self.spark, self._table("monthly"))
        )

    def flights(self) -> DataFrame:
        """Return the raw flights table."""
        return tables.read_or_empty(self.spark, self._table("flights_raw"), RAW_SCHEMA)

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their file name or header validation errors."""
        return tables.read_or_empty(
            self.spark, self._table("refused_files"), _REJECTED_FILES_SCHEMA
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(stream, self._store)

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        if "line_no" not in lines.columns:
            # File splits are fixed within a batch, so positions are deterministic across scans.
            lines = number_lines(with_positions(lines))
        audit = checkpoint(csv_lines.audit_files(lines))
        flights = csv_lines.parse_flights(csv_lines.accepted_lines(lines, audit))
        rejected_files = audit.filter(~csv_lines.is_accepted())
        run_concurrently(
            self.spark,
            [
                partial(self._append, flights, batch_id),
                partial(
                    batches.write_batch,
                    rejected_files,
                    self._table("refused_files"),
                    batch_id,
                ),
            ],
        )

    def _append(self, flights: DataFrame, batch_id: int) -> None:
        """Write the batch, then add its counts to the previous totals without reading old rows."""
        written_flights = batches.write_batch(
            flights, self._table("flights_raw"), batch_id
        )
        batch_counts = written_flights.groupBy(*MONTH_PARTITION_COLUMNS).agg(
            F.count("*").alias("flights"),
            F.count_if(F.col(TARGET) == 1).alias("delayed"),
            F.count_if(F.isnull(TARGET)).alias("unlabelled"),
        )
        combined_counts = batch_counts.unionByName(
            self._counts_after(batch_id - 1 if batch_id else None)
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_counts.drop(*MONTH_PARTITION_COLUMNS).columns
        ]
        batches.write_batch(
            combined_counts.groupBy(*MONTH_PARTITION_COLUMNS).agg(*sum_exprs),
            self._table("monthly"),
            batch_id,
        )

    def _counts_after(self, batch_id: int | None) -> DataFrame:
        return batches.read_batch(
            self.spark, self._table("monthly"), batch_id, _COUNTS_SCHEMA
        )
