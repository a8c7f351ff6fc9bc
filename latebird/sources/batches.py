"""Incrementally written tables, partitioned by batch ID.

Appends are not idempotent, so each batch overwrites its own partition. Retrying a batch after
a failure replaces any partial output from the previous attempt.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from latebird.sources import files
from latebird.sources.tables import write_table

BATCH = "batch"


def batch_path(table: str, batch: int) -> str:
    """Return the partition path for a batch."""
    return files.join(table, f"{BATCH}={batch}")


def write_batch(
    rows: DataFrame, table: str, batch: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write or overwrite a batch's partition and read it back from storage."""
    return write_table(rows, batch_path(table, batch), partition_by)


def get_last_committed_batch(spark: SparkSession, table: str) -> int | None:
    """Return the highest batch ID with a ``_SUCCESS`` marker, or None if there is none."""
    markers = files.glob_paths(
        spark, files.join(files.escape_glob(table), f"{BATCH}=*", "_SUCCESS")
    )
    return max(
        (int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers),
        default=None,
    )


def read_batch(
    spark: SparkSession, table: str, batch: int | None, schema: str
) -> DataFrame:
    """Read one batch, or return an empty DataFrame if ``batch`` is None."""
    return spark.read.schema(schema).parquet(
        *([] if batch is None else [batch_path(table, batch)])
    )
