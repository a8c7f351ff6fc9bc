"""Test data profiling, approximate sketches and delay rates."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from latebird.operators import delay_rates, profiling
from tests.support import INF, NAN, assert_same_rows, index_by_key, table


def test_column_with_value_only_in_last_row_is_not_empty(spark):
    df = spark.range(0, 5000, 1, 3).selectExpr(
        "id AS `odd.name`",
        "IF(id = 4999, double('nan'), NULL) AS rare",
        "string(NULL) AS nothing",
    )
    assert sorted(profiling.schema_summary(df).collect()) == [
        (0, "odd.name", "bigint", 5000, 3, False),
        (1, "rare", "double", 5000, 3, False),
        (2, "nothing", "string", 5000, 3, True),
    ]


def test_null_counts_include_only_nulls_and_skip_missing_columns(spark):
    df = table(
        spark, "a double, b string", [(NAN, ""), (None, "NA"), (1.0, "x"), (2.0, "x")]
    )
    counts_df = profiling.null_counts(df, ["a", "absent", "b"])
    assert counts_df.collect() == [("a", 4, 1, 25.0), ("b", 4, 0, 0.0)]


def test_profiling_handles_empty_table(spark):
    empty_df = table(spark, "a int", [])
    assert profiling.schema_summary(empty_df).collect() == [(0, "a", "int", 0, 1, True)]
    assert profiling.null_counts(empty_df, ["a"]).collect() == [("a", 0, 0, None)]
    assert profiling.null_counts(empty_df, ["absent"]).collect() == []
    assert profiling.estimate_distinct_counts(empty_df, {"a": ["a"]}).collect() == [
        ("a", 0, 0)
    ]
    assert profiling.value_shares(empty_df, "a").collect() == []


def test_profiles_of_preaggregated_counts_match_source_table(spark):
    df = table(
        spark, "a double, b int", [(1.0, 7), (NAN, 7), (NAN, 7), (None, None)] * 2
    )
    counts_df = profiling.count_flights_and_nulls(df, ["a", "b"], ["a"])
    for profile_fn in (
        profiling.value_counts,
        profiling.value_shares,
        profiling.top_values,
    ):
        weighted_df = profile_fn(counts_df, "a", weight="flights")
        assert weighted_df.dtypes == profile_fn(df, "a").dtypes
        assert_same_rows(weighted_df.collect(), profile_fn(df, "a").collect())
    assert sorted(counts_df.select("flights", "nulls.a").collect()) == [
        (2, 0),
        (2, 2),
        (4, 0),
    ]


def test_value_shares_group_null_and_nan_separately(spark):
    df = table(spark, "a double", [(1.0,), (NAN,), (NAN,), (None,)])
    shares = profiling.value_shares(df, "a").collect()
    assert_same_rows(shares, [(1.0, 1, 25.0), (NAN, 2, 50.0), (None, 1, 25.0)])


def test_top_values_break_ties_by_byte_order_with_nulls_last(spark):
    df = table(spark, "a string", [(code,) for code in ("z", "z", None, "a", "B")])
    top_df = profiling.top_values(df, "a", places=3)
    assert sorted(top_df.collect()) == [(1, "z", 2), (2, "B", 1), (3, "a", 1)]


def test_distinct_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id % 2 = 0, id % 700, NULL) a", "id % 3 b"
    )
    keys = {"id": ["id"], "b": ["b"], "pair": ["a", "b"]}
    baseline = index_by_key(
        profiling.estimate_distinct_counts(df.coalesce(1), keys), "column_name"
    )
    duplicated_df = df.union(df).repartition(7)
    with_duplicates = index_by_key(
        profiling.estimate_distinct_counts(duplicated_df, keys), "column_name"
    )
    expected = {"id": (60_000, 60_000), "b": (60_000, 3), "pair": (30_000, 1050)}
    for name, (non_null_count, distinct_count) in expected.items():
        assert baseline[name].filled_rows == non_null_count
        assert baseline[name].distinct_estimate == pytest.approx(
            distinct_count, rel=0.03
        )
        assert (
            with_duplicates[name].distinct_estimate == baseline[name].distinct_estimate
        )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(5)
    groups = {
        "busy": [rng.expovariate(0.05) - 9 for _ in range(30_000)],
        "tied": [4.0] * 9,
    }
    groups["single"] = [-2.0]
    df = table(spark, "a string, b double", [(a, b) for a in groups for b in groups[a]])
    quantiles = {"p50": 0.5, "p99": 0.99}
    for row in profiling.estimate_quantiles(
        df.repartition(5), "a", "b", quantiles
    ).collect():
        ordered = sorted(groups[row.a])
        assert row.flights == len(ordered)
        for name, quantile in quantiles.items():
            ranks = range(
                bisect_left(ordered, row[name]) + 1,
                bisect_right(ordered, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * row.flights) for rank in ranks)
                <= row.flights / 1000 + 1
            )


def test_low_volume_routes_count_towards_airport_rate_but_are_not_ranked(spark):
    counts = {
        ("A", "x"): (5, 5),
        ("A", "y"): (10, 10),
        ("A", "rare"): (0, 4),
        ("B", "x"): (0, 4),
    }
    labels = {
        route: [0] * on_time + [1] * delayed
        for route, (on_time, delayed) in counts.items()
    }
    rows = [(*route, label) for route in labels for label in labels[route]]
    flights_df = table(spark, "origin string, dest string, arrdel15 int", rows)
    assert sorted(delay_rates.most_delayed_routes(flights_df).collect()) == [
        ("A", 1, "y", 20, 10, 0.5, 19 / 34),
        ("A", 2, "x", 10, 5, 0.5, 19 / 34),
    ]


def test_delay_causes_count_only_valid_minutes_of_delayed_flights(spark):
    columns = ", ".join(f"{name} double" for name in delay_rates.DELAY_CAUSES.values())
    rows = [(1, 30.0, 10.0, NAN, -5.0, None), (1, 0.0, 40.0, INF), (0, 99.0, 99.0)]
    flights_df = table(spark, f"arrdel15 int, {columns}", rows).withColumns(
        {"cancelled": F.lit(0), "diverted": F.lit(0)}
    )
    assert delay_rates.delay_causes(flights_df, by=[]).collect() == [
        ("carrier", 1, 30.0, 0.375),
        ("weather", 2, 50.0, 0.625),
        ("air_traffic", 0, 0.0, 0.0),
        ("security", 0, 0.0, 0.0),
        ("late_aircraft", 0, 0.0, 0.0),
    ]
