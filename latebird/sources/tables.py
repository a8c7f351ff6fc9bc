"""Parquet table I/O and JSON/CSV exports."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latebird.functions.sql_text import identifier
from latebird.sources import files


def table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table under ``folder``."""
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table, which may be a single file or a directory."""
    return spark.read.parquet(table_path(folder, name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet()


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records (e.g. one per model) without using Python workers."""
    records_json = F.lit(json.dumps(list(records)))
    return spark.tvf.inline(F.from_json(records_json, f"array<struct<{schema}>>"))


def rebalance_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to avoid small files while splitting skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_by)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and read it back from storage."""
    _overwrite(rows, path, partition_by, "static")
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        written_df.select(*map(identifier, rows.columns))
        if partition_by
        else written_df
    )


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_by, "dynamic")


def export_json(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON Lines, overwriting ``path``, and read them back."""
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.json(path, schema=rows.schema)


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as CSV with a header, overwriting ``path``, and read them back."""
    rows.write.csv(path, mode="overwrite", header=True)
    return rows.sparkSession.read.csv(path, schema=rows.schema, header=True)


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], scope: str
) -> None:
    writer = rows.write.option("partitionOverwriteMode", scope)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
