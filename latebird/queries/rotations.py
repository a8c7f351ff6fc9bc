"""Aircraft rotation queries that join each flight to its inbound leg."""

from pyspark.sql import DataFrame, SparkSession

from latebird.operators import rotations
from latebird.schema import FLIGHT_ID
from latebird.sources.tables import read_table


def inbound_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each leg to its aircraft's latest arrival in the 24 hours before scheduled departure."""
    legs = read_table(spark, data_dir, "flight_rotations")
    return rotations.with_inbound_flight(legs, legs).select(
        FLIGHT_ID, *rotations.INBOUND_COLUMNS
    )


INBOUND_FLIGHT_FEATURES_SQL = """
WITH legs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, floor(epoch(departs_at) / 60)::BIGINT AS departure,
        ceil(epoch(arrived_at) / 60)::BIGINT AS landing,
        IF(isfinite(arrdelay), arrdelay, NULL) AS delay
    FROM flight_rotations),
landed AS (SELECT * FROM legs WHERE arrived_at > departs_at AND landing - departure <= 2880)
SELECT legs.flight_id, landed.flight_id AS inbound_flight_id, landed.delay AS inbound_delay,
    legs.departure - landed.landing AS ground_minutes, landed.dest = legs.origin aircraft_at_origin
FROM legs LEFT JOIN landed ON legs.aircraft_id = landed.aircraft_id
    AND landed.landing BETWEEN legs.departure - 1440 AND legs.departure
QUALIFY row_number() OVER (PARTITION BY legs.row_no
    ORDER BY landed.arrived_at DESC, landed.flight_id DESC, landed.dest DESC, landed.delay DESC) = 1
"""


def aircraft_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much inbound delay propagates to the next leg, by scheduled turnaround time."""
    return rotations.summarise_delay_propagation(
        rotations.get_turnarounds(read_table(spark, data_dir, "flight_rotations"))
    )


DELAY_PROPAGATION_SQL = """
WITH flown AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, floor(epoch(departs_at) / 60)::BIGINT AS departure,
        greatest(arrdelay, 0) AS delay
    FROM flight_rotations
    WHERE arrdel15 IN (0, 1) AND crselapsedtime BETWEEN 1 AND 1440 AND isfinite(arrdelay)),
turns AS (
    SELECT leg.arrdel15, least(leg.delay, inbound.delay) AS inherited, inbound.delay,
        leg.departure - inbound.departure - inbound.crselapsedtime AS turn,
        inbound.dest = leg.origin AS goes_on
    FROM flown leg JOIN flown inbound ON leg.aircraft_id = inbound.aircraft_id
        AND inbound.departure BETWEEN leg.departure - 1440 AND leg.departure - 1
    QUALIFY row_number() OVER (PARTITION BY leg.row_no ORDER BY inbound.departs_at DESC,
        inbound.flight_id DESC, inbound.dest DESC, inbound.delay DESC, turn) = 1)
SELECT
    list_max([low FOR low IN [0, 1, 15, 30, 60, 120] IF low <= delay]) AS inbound_delay_from,
    list_max([low FOR low IN [0, 30, 45, 60, 90, 180, 360] IF low <= turn]) AS turn_minutes_from,
    count(*) AS legs, avg(arrdel15) AS delay_rate, avg(inherited) AS inherited_minutes,
    avg(delay - inherited) AS absorbed_minutes
FROM turns WHERE goes_on AND turn >= 0 GROUP BY 1, 2
"""
