"""Boundary and edge-case tests for column expressions."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from latebird.functions import sql_text
from latebird.functions.arithmetic import round_metric
from latebird.functions.json_text import is_json_object
from latebird.functions.schedule import with_derived_features
from tests.support import NAN, table, values

VALUE = "value"


def assert_expression_results(spark, data_type, expression, cases):
    df = table(spark, f"{VALUE} {data_type}", [(value,) for value in cases])
    assert dict(zip(cases, values(df, expression))) == cases


@pytest.mark.parametrize(
    ("column", "feature", "cases"),
    [
        (
            "crsdeptime int",
            "dep_hour",
            {0: 0, 59: 0, 1159: 11, 2400: 24, -1: 0, None: None},
        ),
        ("crsarrtime int", "arr_hour", {100: 1, 2359: 23, -150: -1, None: None}),
        (
            "crsdeptime int",
            "day_period",
            {
                459: "Night",
                500: "Morning",
                1159: "Morning",
                1200: "Afternoon",
                1659: "Afternoon",
            }
            | {
                1700: "Evening",
                2059: "Evening",
                2100: "Night",
                2400: "Night",
                None: "Night",
            },
        ),
        ("dayofweek int", "is_weekend", {5: 0, 6: 1, 7: 1, 8: 0, None: 0}),
        (
            "month int",
            "season",
            {
                12: "Winter",
                2: "Winter",
                3: "Spring",
                5: "Spring",
                6: "Summer",
                8: "Summer",
            }
            | {9: "Fall", 11: "Fall", 13: "Fall", None: "Fall"},
        ),
        ("distance double", "is_long_haul", {1500.0: 0, 1500.5: 1, NAN: 1, None: 0}),
    ],
)
def test_derived_features_at_boundary_values(spark, column, feature, cases):
    derived_df = with_derived_features(
        table(spark, column, [(value,) for value in cases])
    )
    assert values(derived_df, feature) == list(cases.values())


def test_route_skips_null_airports(spark):
    airport_pairs = [("A", "b "), ("A", None), (None, "B"), (None, None)]
    routes_df = with_derived_features(
        table(spark, "origin string, dest string", airport_pairs)
    )
    assert values(routes_df, "route") == ["A-b ", "A", "B", ""]


def test_parses_integers_from_strings(spark):
    valid = {"930": 930, " 0930 ": 930, "930.9": 930, "+7": 7, "-0.5": 0}
    invalid = ["NA", "", " ", "1e3", "9 30", "930\n", "٣", ".5", "2147483648", None]
    parsed = F.expr(sql_text.parse_number(VALUE, "int"))
    assert_expression_results(spark, "string", parsed, valid | dict.fromkeys(invalid))


def test_parses_doubles_from_strings(spark):
    invalid = ["NaN", "Infinity", "1d", "0x10", "9" * 400]
    parsed = F.expr(sql_text.parse_number(VALUE, "double"))
    assert_expression_results(
        spark, "string", parsed, {" 12.50": 12.5, "-3": -3.0} | dict.fromkeys(invalid)
    )


def test_identifiers_and_literals_escape_special_characters(spark):
    text = "a`b'c\\d.e"
    df = spark.range(1).toDF(text)
    assert df.selectExpr(sql_text.identifier(text), sql_text.literal(text)).first() == (
        0,
        text,
    )


def test_metrics_round_half_up(spark):
    cases = {0.12345: 0.1235, 0.12344999999999999: 0.1235, 0.123449: 0.1234, None: None}
    assert_expression_results(spark, "double", round_metric(VALUE), cases)


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    # The invalid documents are synthetic test data.
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\n']
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        "{} {}",
        '{},"x"',
        "[]",
        "7",
        "{'a': 1}",
        '{"a": NaN}',
        "",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False)
    assert_expression_results(spark, "string", is_json_object(F.col(VALUE)), cases)
