"""Consistency checks between columns that encode the same information."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.arithmetic import all_of, flag
from latebird.functions.clock import is_clock_time
from latebird.functions.sql_text import is_missing

# A flight is delayed if at least 15 minutes late; distances fall into 11 bands of 250 miles.
DELAY_THRESHOLD_MINUTES = 15
DISTANCE_BAND_MILES = 250
NUM_DISTANCE_BANDS = 11


def check_consistency(flights: DataFrame) -> DataFrame:
    """Count checked, failed and skipped (missing value) rows for each rule in a single pass."""
    dtypes = dict(flights.dtypes)
    results = {
        rule: F.when(
            ~F.expr(" OR ".join(is_missing(name, dtypes[name]) for name in cols)), check
        )
        for rule, (cols, check) in _build_consistency_rules().items()
    }
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(rule).alias("checked"),
            F.count_if(~F.col(rule)).alias("failed"),
            F.count_if(F.isnull(rule)).alias("skipped"),
        )
        for rule in results
    ]
    return (
        flights.select([result.alias(rule) for rule, result in results.items()])
        .agg(F.array(*counts).alias("rules"))
        .select(F.inline("rules"))
    )


def _build_consistency_rules() -> dict[str, tuple[list[str], Column]]:
    """Map each rule name to its required columns and the condition that must hold."""
    date_parts = {
        "year": F.year("flightdate"),
        "quarter": F.quarter("flightdate"),
        "month": F.month("flightdate"),
        "dayofmonth": F.dayofmonth("flightdate"),
        "dayofweek": F.weekday("flightdate") + 1,
    }
    full_bands = F.least(
        F.col("distance") / DISTANCE_BAND_MILES, F.lit(NUM_DISTANCE_BANDS - 1)
    )
    is_cancelled_or_diverted = (F.col("cancelled") != 0) | (F.col("diverted") != 0)
    return {
        "calendar": (
            ["flightdate", *date_parts],
            all_of(F.col(name) == part for name, part in date_parts.items()),
        ),
        "clock": (
            ["crsdeptime", "crsarrtime"],
            is_clock_time(F.col("crsdeptime")) & is_clock_time(F.col("crsarrtime")),
        ),
        "label": (
            ["arrdel15", "arrdelay"],
            F.col("arrdel15") == flag(F.col("arrdelay") >= DELAY_THRESHOLD_MINUTES),
        ),
        "distance_group": (
            ["distancegroup", "distance"],
            F.col("distancegroup") == F.floor(full_bands) + 1,
        ),
        "outcome": (
            ["cancelled", "diverted"],
            F.isnull("arrdel15") == is_cancelled_or_diverted,
        ),
    }
