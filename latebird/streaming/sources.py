"""File sources for Structured Streaming."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from latebird.sources import files
from latebird.sources.landing import text_blocks
from latebird.sources.workspace import new_scratch_path


def watch_landing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Recursively stream text lines from a directory, tagged with each file's relative path.

    Files must be placed in the directory atomically.
    """
    file_system, path = files.resolve_hadoop_path(spark, folder)
    prefix_pattern = f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{file_system.makeQualified(path).depth()}}}/"
    lines_df = _create_stream_reader(spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return text_blocks(
        lines_df, F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    )


def watch_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, defaulting to the schema of the existing files."""
    schema = schema or spark.read.parquet(folder).schema
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def replay_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few files is first split into more
    files at a scratch path.
    """
    df = spark.read.parquet(path).select(*columns)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = max(1, round(len(df.inputFiles()) / num_batches))
    return watch_table(spark, path, df.schema, files_per_batch)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
