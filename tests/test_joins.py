"""Tests for lookups, salting and as-of joins, with a hot key holding a third of the rows."""

import random

import pytest
from pyspark.sql import functions as F
from latebird.operators.departures import (
    PRECEDING_DEPARTURES_COL,
    with_preceding_departures,
)
from latebird.operators.joins import BROADCAST_BYTES_CONF_KEY, Lookup
from latebird.operators.salting import SALT_COL, Salter
from latebird.session import configured
from tests.made_up import flight, raw_table
from tests.support import NAN, physical_plan, table, values

REPORT_SCHEMA = """
    report_id bigint, airport string, observed_at timestamp_ntz,
    precipitation_mm double, wind_knots double, visibility_miles double
"""


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 60_000, 1, 16).selectExpr("id", key_expr)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_dataframe_join(spark, skewed, how):
    lookup_df = table(
        spark, "key int, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    result_df = Lookup.of(lookup_df).attach(skewed, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how).select(result_df.columns)
    checksum_exprs = [F.count("*"), F.sum(F.hash(*result_df.columns))]
    assert (
        result_df.agg(*checksum_exprs).first()
        == expected_df.agg(*checksum_exprs).first()
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    def get_join_plan(length):
        payload = F.array(F.struct(F.repeat(F.lit("x"), length)))
        lookup_df = spark.range(3).select(
            F.col("id").alias("key"), payload.alias("nested")
        )
        return physical_plan(Lookup.of(lookup_df).attach(skewed, ["key"]))

    with configured(spark, BROADCAST_BYTES_CONF_KEY, 1000):
        assert "SortMergeJoin" not in get_join_plan(10)
        assert "SortMergeJoin" in get_join_plan(1000)


def test_salting_caps_rows_per_salted_key_at_average_task_size(skewed):
    salter = Salter.of(skewed.select("key"))
    counts_df = salter.spread(skewed, ["key"]).groupBy("key", SALT_COL).count()
    assert max(values(counts_df, "count")) <= skewed.count() / 8
    assert salter.replicate(skewed.select("key").distinct(), ["key"]).count() < 2 * 501


def test_departure_history_includes_only_past_departures(spark):
    target_flight = flight(0, crsdeptime=1000, depdelay=-20.0)
    other_flights = [
        flight(1, crsdeptime=800, depdelay=30.0),
        flight(2, crsdeptime=830, depdelay=-4.0),
        flight(3, crsdeptime=900, depdelay=59.0),
        flight(4, crsdeptime=900, depdelay=60.0),
        flight(5, crsdeptime=910, depdelay=None, cancelled=1.0),
        flight(6, crsdeptime=920, depdelay=NAN),
        flight(7, crsdeptime=930, depdelay=1e300),
        flight(8, crsdeptime=940, origin="QCC"),
    ]
    departures_df = raw_table(spark, [target_flight, *other_flights])
    joined_df = with_preceding_departures(
        raw_table(spark, [target_flight]), departures_df, 3, 600
    )
    (history,) = values(joined_df, PRECEDING_DEPARTURES_COL)
    assert [step and step[1:] for step in history] == [
        None,
        (2, 0.5, 13.0),
        (1, 1.0, 59.0),
    ]


def test_struct_join_keys_match_regardless_of_field_nullability(spark, either_join):
    facts_df = spark.range(3).selectExpr("struct(id) AS key")
    lookup_df = table(
        spark, "key struct<id: bigint>, name string", [({"id": 1}, "one")]
    )
    assert values(Lookup.of(lookup_df).attach(facts_df, ["key"]), "name") == ["one"]
