"""Delay rates by feature, carrier and route, and a breakdown of delay causes.

Flights are pre-aggregated before any shuffle. Window functions run only on the aggregated counts,
so busy airports and carriers do not skew the window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.functions.arithmetic import is_finite, ratio_or_zero
from latebird.schema import CARRIER, TARGET

# Carrier-reported delay causes, mapped to the columns holding the minutes attributed to each.
DELAY_CAUSES = {
    "carrier": "carrierdelay",
    "weather": "weatherdelay",
    "air_traffic": "nasdelay",
    "security": "securitydelay",
    "late_aircraft": "lateaircraftdelay",
}


def has_arrived() -> Column:
    """Return a predicate for raw flights that were neither cancelled nor diverted."""
    return (F.col("cancelled") == 0) & (F.col("diverted") == 0)


def delay_rates(clean_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``flights`` and ``delayed`` counts and the ``delay_rate`` for each group."""
    flights, delayed = F.count("*"), F.sum(TARGET)
    return clean_df.groupBy(*by).agg(
        flights.alias("flights"),
        delayed.alias("delayed"),
        (delayed / flights).alias("delay_rate"),
    )


def delay_rates_by_feature(clean_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the delay rate for every value of each feature, using one scan and one shuffle."""
    string_cols = [F.col(name).cast("string").alias(name) for name in features]
    unpivoted_df = clean_df.unpivot(TARGET, string_cols, "feature", "feature_value")
    return delay_rates(unpivoted_df, ["feature", "feature_value"])


def monthly_carrier_stats(raw_df: DataFrame) -> DataFrame:
    """Compute monthly volume, disruptions and delay rate per carrier, plus the overall rate."""
    keys = [CARRIER, "year", "month"]
    is_completed = has_arrived() & F.col(TARGET).isin(0, 1)
    window = Window.partitionBy("year", "month")
    overall_rate = F.try_divide(
        F.sum("delayed").over(window), F.sum("completed").over(window)
    )
    return (
        raw_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(keys)
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"),
            F.count_if(F.col("diverted") == 1).alias("diverted_flights"),
            F.count_if(is_completed).alias("completed"),
            F.count_if(is_completed & (F.col(TARGET) == 1)).alias("delayed"),
        )
        .withColumns(
            {
                "delay_rate": F.try_divide("delayed", "completed"),
                "overall_delay_rate": overall_rate,
            }
        )
    )


def most_delayed_routes(
    clean_df: DataFrame, top_n: int = 3, min_flights: int = 5
) -> DataFrame:
    """Return each origin's top routes by delay rate, among those with at least ``min_flights``."""
    origin_window = Window.partitionBy("origin")
    rank_window = origin_window.orderBy(F.desc("delay_rate"), F.desc("flights"), "dest")
    origin_rate = F.sum("delayed").over(origin_window) / F.sum("flights").over(
        origin_window
    )
    return (
        delay_rates(clean_df, ["origin", "dest"])
        .withColumn("origin_delay_rate", origin_rate)
        .filter(F.col("flights") >= min_flights)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "origin",
            "place",
            "dest",
            "flights",
            "delayed",
            "delay_rate",
            "origin_delay_rate",
        )
    )


def delay_causes(raw_df: DataFrame, by: Sequence[str] = (CARRIER,)) -> DataFrame:
    """Compute the delayed flight count, delay minutes and share of minutes per group and cause.

    A cause counts as reported only if its minutes are positive and finite.
    """
    reported = {
        cause: F.when((F.col(column) > 0) & is_finite(column), F.col(column))
        for cause, column in DELAY_CAUSES.items()
    }
    totals = {
        cause: F.coalesce(F.sum(minutes), F.lit(0.0))
        for cause, minutes in reported.items()
    }
    causes = [
        F.struct(
            F.lit(cause).alias("cause"),
            F.count(reported[cause]).alias("flights"),
            minutes.alias("minutes"),
            ratio_or_zero(minutes, sum(totals.values())).alias("minutes_share"),
        )
        for cause, minutes in totals.items()
    ]
    delayed_df = raw_df.filter(has_arrived() & (F.col(TARGET) == 1))
    return (
        delayed_df.groupBy(*by)
        .agg(F.array(*causes).alias("each"))
        .select(*by, F.inline("each"))
    )
