"""Bucket mappings and collision statistics for hashed categorical features.

Flights are aggregated by value first, then the distinct values go through the same hasher that
builds the feature vectors. Spark SQL's ``hash`` cannot be used: it handles tail bytes differently.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.functions.schedule import with_derived_features
from latebird.ml.features import DEFAULT_SPEC, FeatureSpec
from latebird.sources.workspace import checkpoint


def build_hash_bucket_mapping(
    flights_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each categorical value's slot, flight count and the number of values in that slot."""
    spec = spec.limited_to(flights_df.columns)
    values_df = _distinct_values(
        _select_categorical_features(flights_df, spec).withColumn("flights", F.lit(1)),
        spec,
    )
    slot = len(spec.numeric) + _bucket_indices("hashed")[0]
    return (
        spec.hasher("hashed")
        .transform(values_df)
        .select("category", "category_value", slot.alias("slot"), "flights")
        .withColumn("values_in_slot", F.count("*").over(Window.partitionBy("slot")))
    )


def hash_collisions_by_width(
    flights_df: DataFrame, widths: Sequence[int], spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count hash collisions per width (bucket count), across all values and within flights."""
    spec = spec.limited_to(flights_df.columns)
    combinations_df = checkpoint(
        _select_categorical_features(flights_df, spec)
        .groupBy(spec.category_names)
        .agg(F.count("*").alias("flights"))
    )
    hashers = PipelineModel(
        [replace(spec, hash_slots=width).hasher(f"hashed_{width}") for width in widths]
    )
    buckets_by_width = [
        F.struct(
            F.lit(width).alias("width"),
            _bucket_indices(f"hashed_{width}").alias("buckets"),
        )
        for width in widths
    ]

    def hash_at_each_width(df: DataFrame) -> DataFrame:
        return hashers.transform(df).select("*", F.inline(F.array(*buckets_by_width)))

    value_collisions_df = (
        hash_at_each_width(_distinct_values(combinations_df, spec))
        .groupBy("width", F.col("buckets")[0])
        .agg(F.count("*").alias("texts"))
        .groupBy("width")
        .agg(
            F.sum("texts").alias("distinct_values"),
            F.count("*").alias("used_buckets"),
            F.expr("sum(texts) FILTER (WHERE texts > 1)").alias("colliding_values"),
            F.max("texts").alias("largest_bucket"),
        )
    )
    has_collision = F.size("buckets") < F.size(
        F.array_compact(F.array(*spec.category_names))
    )
    flight_collisions_df = (
        hash_at_each_width(combinations_df)
        .groupBy("width")
        .agg(F.sum(F.when(has_collision, F.col("flights"))).alias("flights_colliding"))
    )
    widths_df = flights_df.sparkSession.tvf.explode(F.lit(list(widths))).toDF("width")
    return widths_df.join(
        value_collisions_df.join(flight_collisions_df, "width"), "width", "left"
    ).fillna(0)


def _select_categorical_features(flights_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return (
        with_derived_features(flights_df)
        .select(*spec.categorical)
        .toDF(*spec.category_names)
    )


def _distinct_values(counts_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row per categorical value, with its feature column set and the others null."""
    names = spec.category_names
    masked_cols = {
        name: F.when(F.col("category") == name, F.col("category_value"))
        for name in names
    }
    return (
        counts_df.unpivot("flights", names, "category", "category_value")
        .filter(F.isnotnull("category_value"))
        .groupBy("category", "category_value")
        .agg(F.sum("flights").alias("flights"))
        .withColumns(masked_cols)
    )


def _bucket_indices(hashed_col: str) -> Column:
    return F.unwrap_udt(hashed_col)["indices"]
