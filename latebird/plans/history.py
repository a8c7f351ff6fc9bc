"""A multi-year, multi-layout table of clean flights, partitioned for per-month processing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.operators.cleaning import clean
from latebird.operators.profiling import union_tables
from latebird.schema import CARRIER, SCHEDULE_COLUMNS, TARGET
from latebird.sources import tables

MONTH_PARTITION_COLUMNS = ("year", "month")


def combine_layouts(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Clean each table with the rules its schema supports, then union. Missing columns are null."""
    flights_df = union_tables(
        {layout: clean(raw_df) for layout, raw_df in raw_by_layout.items()}, "layout"
    )
    missing_columns = {
        name: dtype
        for name, dtype in SCHEDULE_COLUMNS.items()
        if name not in flights_df.columns
    }
    return flights_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )


def write_history(raw_by_layout: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Overwrite the history table and read it back."""
    return tables.write_table(
        tables.rebalance_partitions(
            combine_layouts(raw_by_layout), MONTH_PARTITION_COLUMNS
        ),
        path,
        MONTH_PARTITION_COLUMNS,
    )


def overwrite_month_partitions(
    raw_by_layout: Mapping[str, DataFrame], path: str
) -> None:
    """Overwrite only the history table's month partitions that have clean flights in the input."""
    tables.overwrite_partitions(
        tables.rebalance_partitions(
            combine_layouts(raw_by_layout), MONTH_PARTITION_COLUMNS
        ),
        path,
        MONTH_PARTITION_COLUMNS,
    )


def compute_monthly_totals(history_df: DataFrame) -> DataFrame:
    """Aggregate flights, delays, distinct carriers and routes, and miles by layout and month."""
    keys = ["layout", *MONTH_PARTITION_COLUMNS]
    # Pre-aggregate, because Spark duplicates its input rows once per distinct count.
    carrier_routes_df = history_df.groupBy(*keys, CARRIER, "origin", "dest").agg(
        F.count("*").alias("flights"),
        F.sum(TARGET).alias("delayed"),
        F.sum("distance").alias("miles"),
    )
    return carrier_routes_df.groupBy(keys).agg(
        F.sum("flights").alias("flights"),
        F.sum("delayed").alias("delayed"),
        F.count_distinct(CARRIER).alias("carriers"),
        F.count_distinct("origin", "dest").alias("routes"),
        F.sum("miles").alias("total_miles"),
    )
