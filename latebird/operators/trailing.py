"""Trailing delay rate features that avoid data leakage from a flight's own date or later."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latebird.operators.joins import Lookup
from latebird.schema import CARRIER, TARGET
from latebird.sources.workspace import checkpoint

# Grouping columns for each set of trailing features, keyed by feature name prefix.
TRAILING_GROUP_KEYS = {
    "carrier": [CARRIER],
    "origin": ["origin"],
    "dest": ["dest"],
    "route": ["origin", "dest"],
}
TRAILING_COLUMNS = [
    f"{name}_{suffix}"
    for name in TRAILING_GROUP_KEYS
    for suffix in ("flights", "delay_rate")
]


def with_trailing_rates(flights_df: DataFrame, days: int = 28) -> DataFrame:
    """Add each group's flight count and delay rate over the ``days`` days before ``flightdate``.

    The rate is null for an empty window. Flights with a null date have no history and are excluded
    from all windows. Flights are pre-aggregated by day, so each window partition has one row per
    day regardless of airport traffic.
    """
    daily_df = checkpoint(
        flights_df.filter(F.isnotnull("flightdate"))
        .groupBy(CARRIER, "origin", "dest", "flightdate")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.col(TARGET) == 1).alias("delayed"),
        )
    )
    for name, keys in TRAILING_GROUP_KEYS.items():
        window = (
            Window.partitionBy(keys)
            .orderBy(F.unix_date("flightdate"))
            .rangeBetween(-days, -1)
        )
        flight_count, delayed_count = (
            F.sum(F.sum(column)).over(window) for column in ("flights", "delayed")
        )
        rates_df = daily_df.groupBy(*keys, "flightdate").agg(
            flight_count.alias(f"{name}_flights"),
            (delayed_count / flight_count).alias(f"{name}_delay_rate"),
        )
        flights_df = Lookup.of(rates_df).attach(
            flights_df, [*keys, "flightdate"], "left"
        )
    return flights_df.fillna(0, [f"{name}_flights" for name in TRAILING_GROUP_KEYS])
