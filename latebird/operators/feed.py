"""Flight feed monitoring: message volume, data quality and unseen categories."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.clock import hour_start
from latebird.operators.cleaning import CleaningRules
from latebird.schema import FLIGHT_ID

_PROFILE_COUNTS = ("messages", "flights", "late_messages", "incomplete_messages")


def find_unseen_categories(
    feed: DataFrame, known: DataFrame, categories: Mapping[str, Column]
) -> DataFrame:
    """Find category values that appear in the feed but not in any known flight.

    ``categories`` maps each category name to a string expression. Both sides are aggregated to
    one row per value before the anti join.
    """
    keys = ["category", "category_value"]
    cols = [expr.alias(name) for name, expr in categories.items()]
    feed_counts = (
        feed.unpivot([FLIGHT_ID, "received_at"], cols, *keys)
        .filter(F.isnotnull("category_value"))
        .groupBy(keys)
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(FLIGHT_ID).alias("flights"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    # Use count() rather than dropDuplicates() so Spark does not push the join below the aggregate.
    return feed_counts.join(
        known.unpivot([], cols, *keys).groupBy(keys).count(), keys, "left_anti"
    )


def count_flight_messages(feed: DataFrame) -> DataFrame:
    """Count messages per origin, hour sent and flight.

    A message is late if it is received more than an hour after it was sent.
    """
    is_late = F.expr("received_at > sent_at + INTERVAL 1 HOUR")
    return (
        feed.filter("sent_at IS NOT NULL AND origin IS NOT NULL")
        .groupBy("origin", hour_start(F.col("sent_at")).alias("hour_start"), FLIGHT_ID)
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_late).alias("late_messages"),
            F.count_if(CleaningRules(feed).is_incomplete()).alias(
                "incomplete_messages"
            ),
        )
    )


def hourly_profile(counts: DataFrame) -> DataFrame:
    """Sum message counts and first-seen ``flights`` per origin and hour."""
    totals = [F.sum(name).alias(name) for name in _PROFILE_COUNTS]
    return counts.groupBy("origin", "hour_start").agg(*totals)
