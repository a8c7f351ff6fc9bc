"""Helpers for adding columns to a caller's DataFrame without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COL = "row"


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a single struct column, alongside the given working columns."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias(ROW_COL), *aliased_cols)


def unpack_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the original columns and append ``extra_cols``, replacing any with the same name."""
    original_cols = [
        name
        for name in rows.schema[ROW_COL].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *[F.col(ROW_COL)[name].alias(name) for name in original_cols], *extra_cols
    )


def document_key(*content_cols: str) -> Column:
    """Build a compact document join key that works even if ``doc_id`` is null or not unique."""
    return F.struct("doc_id", F.xxhash64(*content_cols).alias("content"))
