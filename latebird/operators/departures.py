"""Point-in-time history of preceding departures from each flight's origin airport."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.clock import planned_departure
from latebird.operators.as_of import with_recent_events
from latebird.operators.consistency import DELAY_THRESHOLD_MINUTES

PRECEDING_DEPARTURES_COL = "preceding_departures"

# Exceeds the gap between any two dates, so capping delays at this value does not affect results.
_OUT_OF_RANGE_MINUTES = 1e13


def with_preceding_departures(
    flights: DataFrame, departed: DataFrame, depth: int, max_age_minutes: int
) -> DataFrame:
    """Add the latest departures from each flight's origin as of its scheduled time, oldest first.

    Each entry has the ``minute`` it became available, the number of ``flights`` for that minute,
    their ``late_share`` and their ``mean_delay``. Short histories are left-padded with nulls.
    Flights that have not yet departed are excluded, as is the flight itself, even if it left early.
    """
    events = _departure_events(departed, max_age_minutes)
    return with_recent_events(
        flights,
        planned_departure(),
        events,
        {PRECEDING_DEPARTURES_COL: "origin"},
        depth,
    )


def _departure_events(departed: DataFrame, max_age_minutes: int) -> DataFrame:
    delay = F.col("depdelay")
    event = F.struct(
        "minute",
        F.count("*").alias("flights"),
        F.avg((delay >= DELAY_THRESHOLD_MINUTES).cast("int")).alias("late_share"),
        F.avg(delay).alias("mean_delay"),
    )
    return (
        departed.select(
            F.col("origin").alias("key"),
            _available_at_minute(delay).alias("minute"),
            delay,
        )
        .filter("key IS NOT NULL AND minute IS NOT NULL")
        .groupBy("key", "minute")
        .agg(event.alias("event"))
        .selectExpr(
            "key",
            "minute AS first_minute",
            f"minute + {max_age_minutes} AS last_minute",
            "event",
        )
    )


def _available_at_minute(delay: Column) -> Column:
    """Return the first minute after both the scheduled and the actual departure time."""
    clamped_delay = F.least(F.greatest(delay, F.lit(0.0)), F.lit(_OUT_OF_RANGE_MINUTES))
    return F.when(
        F.abs(delay) < float("inf"), planned_departure() + F.ceil(clamped_delay) + 1
    )
