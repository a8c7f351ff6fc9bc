"""Distributed prefix sums over groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.operators.joins import Lookup
from latebird.session import get_shuffle_parallelism


def with_offset(
    df: DataFrame, group_col: str, order_col: str, length: Column
) -> DataFrame:
    """Add ``offset``, the total ``length`` of the preceding rows in each group.

    ``order_col`` is a 64-bit hash whose leading bits split each group into range buckets. Only the
    bucket totals are combined in a single task, and the number of buckets does not affect the
    result. The input is scanned twice.
    """
    bits = (2 * get_shuffle_parallelism(df.sparkSession)).bit_length()
    bucketed = df.withColumns(
        {"_range": F.shiftright(order_col, 64 - bits), "_length": length}
    )
    bucket_totals = bucketed.groupBy(group_col, "_range").agg(
        F.sum("_length").alias("_length")
    )
    bucket_offsets = bucket_totals.select(
        group_col,
        "_range",
        _preceding_length_sum([group_col], "_range").alias("_start"),
    )
    return (
        Lookup.of(bucket_offsets)
        .attach(bucketed, [group_col, "_range"])
        .withColumn(
            "offset",
            F.col("_start") + _preceding_length_sum([group_col, "_range"], order_col),
        )
        .drop("_range", "_length", "_start")
    )


def _preceding_length_sum(partition_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_length").over(window) - F.col("_length")
