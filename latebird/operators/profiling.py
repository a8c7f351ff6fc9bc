"""Single-scan data profiling: schema summaries, null counts, value counts and sketches."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.functions.arithmetic import all_of
from latebird.functions.sql_text import identifier, literal

# 2**14 registers give a standard error of 0.8%.
_SKETCH_REGISTER_BITS = 14
_SKETCH_MERGE_GROUPS = 64


def union_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables by column name, prepending a column with the source table's name."""
    tagged_dfs = [
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top N rows with their rank in ``place``. Each task keeps at most N rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(places).select(rank.alias("place"), "*")


def schema_summary(table: DataFrame) -> DataFrame:
    """Return each column's position, type and all-null flag, along with the table's shape."""
    all_null_exprs = [f"count({identifier(name)}) = 0" for name in table.columns]
    field_exprs = [
        f"({literal(name)}, {literal(data_type)})" for name, data_type in table.dtypes
    ]
    return (
        table.selectExpr(
            "count(*) AS total_rows", f"array({', '.join(all_null_exprs)}) AS verdicts"
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(field_exprs)})) AS (ordinal, declared)"
        )
        .selectExpr(
            "ordinal",
            "declared.col1 AS column_name",
            "declared.col2 AS data_type",
            "total_rows",
            "size(verdicts) AS total_columns",
            "verdicts[ordinal] AS is_empty",
        )
    )


def null_counts(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the null count and percentage for each given column, skipping missing columns."""
    entries = ", ".join(
        f"struct({literal(name)}, count(*), count(*) - count({identifier(name)}))"
        for name in columns
        if name in table.columns
    )
    entry_type = "struct<column_name string, total_rows bigint, null_rows bigint>"
    return (
        table.agg(
            F.expr(f"array({entries})").cast(f"array<{entry_type}>").alias("each")
        )
        .select(F.inline("each"))
        .withColumn("null_pct", F.try_divide(100 * F.col("null_rows"), "total_rows"))
    )


def count_flights_and_nulls(
    table: DataFrame, by: Sequence[str], nullable_cols: Iterable[str]
) -> DataFrame:
    """Count each group's ``flights`` and its ``nulls`` in each nullable column.

    With ``flights`` as the weight, several profiles can reuse this aggregate and share one scan.
    """
    nulls = F.struct(
        *[F.count_if(F.isnull(name)).alias(name) for name in nullable_cols]
    )
    return table.groupBy(*by).agg(F.count("*").alias("flights"), nulls.alias("nulls"))


def value_counts(table: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Count ``flights`` per distinct value of a column, including null and NaN.

    Each row counts as one flight unless a ``weight`` column is given.
    """
    flight_count = F.sum(weight) if weight else F.count("*")
    return table.groupBy(column).agg(flight_count.alias("flights"))


def value_shares(table: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return value counts with their ``pct`` of all rows. The total reuses the same shuffle."""
    counts_df = value_counts(table, column, weight)
    total = counts_df.agg(F.sum("flights")).scalar()
    return counts_df.withColumn("pct", 100 * F.col("flights") / total)


def top_values(
    table: DataFrame, column: str, places: int = 10, weight: str | None = None
) -> DataFrame:
    """Return the most frequent values, breaking ties by ascending value with nulls last."""
    order_by = [F.desc("flights"), F.asc_nulls_last(column)]
    return top_n_rows(value_counts(table, column, weight), order_by, places)


def class_balance(labelled_df: DataFrame, label_col: str) -> DataFrame:
    """Return the count and percentage of on-time and delayed flights."""
    label_name = F.when(F.col(label_col) == 1, "delayed").otherwise("on-time")
    return value_shares(labelled_df, label_col).select(
        F.col(label_col).alias("label"),
        label_name.alias("label_name"),
        "flights",
        "pct",
    )


def estimate_distinct_counts(
    table: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return non-null and approximate distinct counts for named single or composite keys.

    HyperLogLog sketches are merged in two stages so that no single task receives all of them.
    """
    hashes = [
        F.when(all_of(map(F.isnotnull, columns)), F.xxhash64(*columns)).alias(name)
        for name, columns in keys.items()
    ]

    def build_partial_sketch(name: str) -> Column:
        sketch = F.hll_sketch_agg(name, _SKETCH_REGISTER_BITS)
        return F.struct(F.count(name).alias("rows"), sketch.alias("sketch")).alias(name)

    def merge_sketches(name: str) -> Column:
        merged = F.hll_union_agg(F.col(name)["sketch"])
        # The estimate is only independent of row order after a union, so union it with itself.
        estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(F.col(name)["rows"]), F.lit(0)).alias("filled_rows"),
            estimate.alias("distinct_estimate"),
        )

    return (
        table.select(hashes)
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(*map(build_partial_sketch, keys))
        .agg(F.array(*map(merge_sketches, keys)).alias("each"))
        .select(F.inline("each"))
    )


def estimate_quantiles(
    table: DataFrame,
    by: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's size and named approximate quantiles, using map-side sketches.

    Each group is split into subgroups so that no single task merges all sketches of a large group.
    Subgroups are summarised by evenly spaced quantiles, which are then ranked by cumulative weight.
    """
    num_bins = round(1 / rank_error)
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_bins}D' for i in range(num_bins))})"
    )
    partial_quantiles = F.percentile_approx(value_col, midpoints, 4 * num_bins)
    weighted_values_df = (
        table.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy(by, "merger")
        .agg(F.count("*").alias("rows"), partial_quantiles.alias("all"))
        .select(by, "rows", F.explode("all").alias("stand_in"))
        .groupBy(by, "stand_in")
        .agg(F.sum("rows").alias("weight"))
    )
    group_window = Window.partitionBy(by)
    weight_sum = F.sum("weight")
    cdf = weight_sum.over(group_window.orderBy("stand_in")) / weight_sum.over(
        group_window
    )
    estimates = [
        F.min(F.when(F.col("reached") >= probability, F.col("stand_in"))).alias(name)
        for name, probability in quantiles.items()
    ]
    flight_count = F.expr(f"sum(weight) DIV {num_bins}").alias("flights")
    return (
        weighted_values_df.withColumn("reached", cdf)
        .groupBy(by)
        .agg(flight_count, *estimates)
    )
