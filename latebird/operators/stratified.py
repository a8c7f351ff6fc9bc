"""Exact stratified train/test split without a global sort of either class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latebird.operators.joins import Lookup
from latebird.operators.sampling import (
    DEFAULT_SAMPLER,
    LABEL_COL,
    ROLE,
    TEST,
    TRAIN,
    Sampler,
)
from latebird.session import get_shuffle_parallelism
from latebird.sources.workspace import store

_BUCKETS_PER_TASK = 4


def with_stratified_role(
    labelled_df: DataFrame, sampler: Sampler = DEFAULT_SAMPLER
) -> DataFrame:
    """Add a ``role`` that is ``test`` for exactly ``sampler.test_share`` of each class's flights.

    All rows of a flight share a role, and the flight counts as delayed if any of them is. Flights
    with the lowest hash values are held out, so the split closely matches the sampler's own.
    Hash values are uniform, so their buckets are evenly sized; a flight's rank is its rank within
    its bucket plus the sizes of all preceding buckets.
    """
    key, hash_value = sampler.key, sampler.draw(TEST)
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_parallelism(labelled_df.sparkSession)
    flight_classes_df = store(
        labelled_df.groupBy(key).agg(F.max(LABEL_COL).alias("class")), "flight-classes"
    )
    bucketed_df = flight_classes_df.withColumn(
        "band", F.floor(hash_value * num_buckets)
    )
    class_window = Window.partitionBy("class")
    test_size = F.round(F.sum("count").over(class_window) * sampler.test_share)
    bucket_offset = F.sum("count").over(class_window.orderBy("band")) - F.col("count")
    quotas_df = (
        bucketed_df.groupBy("class", "band")
        .count()
        .withColumn("places", test_size - bucket_offset)
    )

    rank = F.row_number().over(
        Window.partitionBy("class", "band").orderBy(hash_value, key)
    )
    test_keys_df = (
        bucketed_df.join(quotas_df.filter("places > 0"), ["class", "band"])
        .withColumn("rank", rank)
        .filter("rank <= places")
        .select(key, F.lit(TEST).alias(ROLE))
    )
    return (
        Lookup.of(test_keys_df).attach(labelled_df, [key], "left").fillna({ROLE: TRAIN})
    )
