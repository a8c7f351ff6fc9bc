import pytest
from pyspark.sql import functions as F

from latebird.llm import sieve
from latebird.operators.joins import Lookup
from tests.support import values


@pytest.mark.parametrize("max_blocks", [sieve.MAX_BLOCKS, 2])
def test_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, either_join, monkeypatch, max_blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    df = spark.range(3000).selectExpr("id", "IF(id < 1000, 0, nullif(id, 2999)) AS key")
    lookup = Lookup.of(spark.range(0, 4000, 10).toDF("key"))
    matching_ids = {
        row_id for row_id in range(3000) if row_id < 1000 or row_id % 10 == 0
    }
    assert sorted(values(sieve.bloom_inner_join(df, lookup, "key"), "id")) == sorted(
        matching_ids
    )
    unmatched_df = sieve.bloom_anti_join(df, lookup, "key")
    assert unmatched_df.columns == df.columns
    assert sorted(values(unmatched_df, "id")) == sorted({*range(3000)} - matching_ids)


def test_bloom_filter_has_low_false_positive_rate(spark):
    df = spark.range(100_000).select(F.struct("id").alias("key"))
    lookup = Lookup.of(df.filter("key.id < 10000"))
    assert (
        10_000
        <= sieve._probe_bloom_filter(df, lookup, "key").filter("_passes").count()
        < 10_900
    )


def test_empty_lookup_matches_nothing(spark, either_join):
    df = spark.range(5).toDF("key")
    lookup = Lookup.of(df.filter("key < 0"))
    assert sieve.bloom_inner_join(df, lookup, "key").count() == 0
    assert sieve.bloom_anti_join(df, lookup, "key").count() == 5
