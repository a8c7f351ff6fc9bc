"""Test inbound flight features and delay propagation on synthetic flight legs."""

from datetime import datetime, timedelta

import pytest

from latebird.operators import rotations
from tests.support import NAN, assert_same_rows, table

LEGS_SCHEMA = """
    flight_id long, aircraft_id long, origin string, dest string, departs_at timestamp_ntz,
    arrived_at timestamp_ntz, crselapsedtime double, arrdelay double, arrdel15 double
"""


def make_leg(
    flight_id: int, route: str, hour: float, delay: float, **overrides: object
) -> dict:
    """Build a flight leg, by default scheduled for one hour on aircraft 1."""
    departs_at = datetime(2025, 8, 1) + timedelta(hours=hour)
    return {
        "flight_id": flight_id,
        "aircraft_id": 1,
        "origin": route[0],
        "dest": route[1],
        "departs_at": departs_at,
        "arrived_at": departs_at + timedelta(minutes=60 + delay),
        "crselapsedtime": 60.0,
        "arrdelay": delay,
        "arrdel15": float(delay >= 15),
    } | overrides


EVENING_LEGS = [
    make_leg(1, "AB", 20, -5),
    make_leg(2, "BC", 22, 50),
    make_leg(3, "CD", 23.5, 30),
    make_leg(4, "DA", 26, 0),
]


def collect_inbound_features(spark, rows: list[dict], **options: int) -> list:
    legs_df = table(spark, LEGS_SCHEMA, rows)
    result_df = rotations.with_inbound_flight(legs_df, legs_df, **options)
    return result_df.select("flight_id", *rotations.INBOUND_COLUMNS).collect()


def test_inbound_features_use_only_arrivals_known_at_prediction_time(spark):
    null_features = (None,) * 4
    stale_inbound_row = (3, 1, -5.0, 155, False)
    assert_same_rows(
        collect_inbound_features(spark, EVENING_LEGS),
        [
            (1, *null_features),
            (2, 1, -5.0, 65, True),
            stale_inbound_row,
            (4, 3, 30.0, 60, True),
        ],
    )
    assert_same_rows(
        collect_inbound_features(spark, EVENING_LEGS, lead_minutes=90),
        [
            (1, *null_features),
            (2, *null_features),
            stale_inbound_row,
            (4, 2, 50.0, 130, False),
        ],
    )
    with pytest.raises(ValueError, match="lead_minutes"):
        collect_inbound_features(spark, EVENING_LEGS, lead_minutes=-1)


def test_inbound_features_are_null_for_invalid_timestamps_or_unknown_aircraft(spark):
    rows = [
        make_leg(1, "AB", 30, -1440),
        make_leg(2, "BC", 0, 60 * 24 * 30),
        make_leg(3, "CD", 24 * 30 + 2, 0),
    ]
    rows += [
        make_leg(4, "AB", 1, 0, aircraft_id=None),
        *[make_leg(5, "BC", 3, 0, aircraft_id=None)] * 2,
    ]
    rows += [make_leg(6, "AB", 9, 0, departs_at=None)]
    assert_same_rows(
        collect_inbound_features(spark, rows),
        [(row["flight_id"], *[None] * 4) for row in rows],
    )


def test_inbound_delay_is_either_propagated_or_absorbed(spark):
    invalid_legs = [
        make_leg(5, "XB", 30, 0),
        make_leg(6, "BC", 30.5, 0),
        make_leg(7, "CA", 33, 0, arrdelay=NAN),
    ]
    summary_df = rotations.summarise_delay_propagation(
        rotations.get_turnarounds(
            table(spark, LEGS_SCHEMA, EVENING_LEGS + invalid_legs)
        )
    )
    assert_same_rows(
        summary_df.collect(),
        [
            (0, 60, 1, 1.0, 0.0, 0.0),
            (30, 30, 1, 1.0, 30.0, 20.0),
            (30, 90, 1, 0.0, 0.0, 30.0),
        ],
    )
    assert (
        rotations.summarise_delay_propagation(
            rotations.get_turnarounds(table(spark, LEGS_SCHEMA, []))
        ).count()
        == 0
    )
