"""Delay propagation between consecutive legs flown by the same aircraft.

Legs have the schedule and outcome columns, an ``aircraft_id``, the scheduled ``departs_at`` and the
actual ``arrived_at``. They are matched with as-of joins, so a placeholder id shared by a whole
fleet is distributed across many tasks like any other skewed key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.clock import MINUTES_PER_DAY, minute_ceiling, minute_floor
from latebird.operators.as_of import with_latest_event
from latebird.schema import FLIGHT_ID, TARGET

INBOUND_COLUMNS = (
    "inbound_flight_id",
    "inbound_delay",
    "ground_minutes",
    "aircraft_at_origin",
)

# Lower bound of each band, in minutes.
INBOUND_DELAY_BANDS = (0, 1, 15, 30, 60, 120)
TURNAROUND_BANDS = (0, 30, 45, 60, 90, 180, 360)


def with_inbound_flight(
    flights_df: DataFrame,
    legs_df: DataFrame,
    lead_minutes: int = 0,
    max_age_minutes: int = MINUTES_PER_DAY,
    max_leg_minutes: int = 2 * MINUTES_PER_DAY,
) -> DataFrame:
    """Add the aircraft's latest arrival as of ``lead_minutes`` before the scheduled departure.

    ``ground_minutes`` is the time from that arrival to the scheduled departure.
    ``aircraft_at_origin`` is false if the aircraft landed elsewhere and is probably still en route.
    All added columns are null if the aircraft or time is unknown, or the arrival is older than
    ``max_age_minutes`` at the as-of time. To prevent target leakage, an arrival must follow its
    leg's scheduled departure, by at most ``max_leg_minutes``. Ties go to the highest flight id.
    """
    if lead_minutes < 0:
        raise ValueError(
            "lead_minutes must not be negative, or a flight could see its own outcome"
        )
    departure = minute_floor(F.col("departs_at"))
    arrival = minute_ceiling(F.col("arrived_at"))
    valid_legs_df = legs_df.filter(
        (F.col("arrived_at") > F.col("departs_at"))
        & (arrival - departure <= max_leg_minutes)
    )
    event = F.struct(
        "arrived_at", FLIGHT_ID, "dest", _finite_arrival_delay().alias("delay")
    )
    events_df = _deduplicate_aircraft_events(
        valid_legs_df, arrival, max_age_minutes, event
    )
    joined_df = with_latest_event(
        flights_df, departure - lead_minutes, events_df, {"_last": "aircraft_id"}
    )
    inbound_leg = F.col("_last")
    inbound_exprs = (
        inbound_leg[FLIGHT_ID],
        inbound_leg["delay"],
        departure - minute_ceiling(inbound_leg["arrived_at"]),
        inbound_leg["dest"] == F.col("origin"),
    )
    return joined_df.withColumns(
        dict(zip(INBOUND_COLUMNS, inbound_exprs, strict=True))
    ).drop("_last")


def get_turnarounds(
    legs_df: DataFrame, max_gap_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Return the legs that depart from the destination of their aircraft's previous leg.

    Adds ``inbound_delay`` and the leg's own ``delay``, both 0 if early, and the scheduled ground
    time ``turn_minutes``. Only legs with a label, a finite delay and a scheduled duration of up to
    a day are considered. The two departures must be at most ``max_gap_minutes`` apart, and legs
    with overlapping schedules do not form a turnaround.
    """
    departure = minute_floor(F.col("departs_at"))
    is_valid = F.col(TARGET).isin(0, 1) & F.col("crselapsedtime").between(
        1, MINUTES_PER_DAY
    )
    valid_legs_df = legs_df.filter(
        is_valid & _finite_arrival_delay().isNotNull() & departure.isNotNull()
    ).withColumn("delay", F.greatest("arrdelay", F.lit(0.0)))
    scheduled_arrival = (departure + F.col("crselapsedtime")).alias("due")
    event = F.struct("departs_at", FLIGHT_ID, "dest", "delay", scheduled_arrival)
    events_df = _deduplicate_aircraft_events(
        valid_legs_df, departure + 1, max_gap_minutes - 1, event
    )
    inbound_leg = F.col("_last")
    return (
        with_latest_event(valid_legs_df, departure, events_df, {"_last": "aircraft_id"})
        .withColumns(
            {
                "inbound_delay": inbound_leg["delay"],
                "turn_minutes": departure - inbound_leg["due"],
            }
        )
        .filter((inbound_leg["dest"] == F.col("origin")) & (F.col("turn_minutes") >= 0))
        .drop("_last")
    )


def summarise_delay_propagation(turnarounds_df: DataFrame) -> DataFrame:
    """Aggregate ``get_turnarounds`` output by bands of inbound delay and scheduled ground time.

    A leg inherits the smaller of the inbound delay and its own. Any other inbound delay is absorbed.
    """
    inherited_delay = F.least("inbound_delay", "delay")
    return turnarounds_df.groupBy(
        _band_lower_bound("inbound_delay", INBOUND_DELAY_BANDS).alias(
            "inbound_delay_from"
        ),
        _band_lower_bound("turn_minutes", TURNAROUND_BANDS).alias("turn_minutes_from"),
    ).agg(
        F.count("*").alias("legs"),
        F.avg(TARGET).alias("delay_rate"),
        F.avg(inherited_delay).alias("inherited_minutes"),
        F.avg(F.col("inbound_delay") - inherited_delay).alias("absorbed_minutes"),
    )


def _deduplicate_aircraft_events(
    legs_df: DataFrame, start_minute: Column, ttl_minutes: int, event: Column
) -> DataFrame:
    """Keep the maximum event struct for each aircraft and minute."""
    return (
        legs_df.groupBy(
            F.col("aircraft_id").alias("key"), start_minute.alias("first_minute")
        )
        .agg(F.max(event).alias("event"))
        .withColumn("last_minute", F.col("first_minute") + ttl_minutes)
    )


def _finite_arrival_delay() -> Column:
    return F.when(F.abs("arrdelay") < float("inf"), F.col("arrdelay"))


def _band_lower_bound(minutes_col: str, lower_bounds: Sequence[int]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col(minutes_col) >= bound, bound)
            for bound in reversed(lower_bounds)
        ]
    )
