"""Feature catalogue: descriptions, value statistics and drift metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.arithmetic import ratio_or_zero
from latebird.functions.schedule import DERIVED_FEATURES, with_derived_features
from latebird.ml.features import DEFAULT_SPEC, FeatureSpec
from latebird.operators.profiling import union_tables
from latebird.sources.tables import from_records

FEATURE_MEANINGS = {
    "month": "Calendar month, from 1",
    "dayofmonth": "Day within that month",
    "dayofweek": "Weekday, from 1 for Monday",
    "dep_hour": "Hour of the planned departure; midnight is 24",
    "arr_hour": "Hour of the planned arrival; midnight is 24",
    "crselapsedtime": "Planned minutes from gate to gate",
    "distance": "Miles between the two airports",
    "is_weekend": "1 on Saturdays and Sundays",
    "is_long_haul": "1 beyond 1,500 miles",
    "distancegroup": "Band of 250 miles, from 1 to 11",
    "reporting_airline": "Code of the carrier",
    "origin": "Airport that the flight leaves from",
    "dest": "Airport that it is bound for",
    "route": "Both airports together",
    "day_period": "Part of the day in which it is due to leave",
    "season": "Meteorological season of its month",
}

_DESCRIPTION_SCHEMA = "feature string, kind string, is_derived boolean, meaning string"


def describe_features(spec: FeatureSpec = DEFAULT_SPEC) -> list[dict[str, object]]:
    """Return each feature's name, kind and description, and whether it is a derived column."""
    return [
        {
            "feature": name,
            "kind": kind,
            "is_derived": column in DERIVED_FEATURES,
            "meaning": FEATURE_MEANINGS.get(column),
        }
        for kind, features in (
            ("numeric", spec.numeric),
            ("categorical", spec.categorical),
        )
        for column, name in features.items()
    ]


def build_feature_catalogue(
    flights: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each feature's description, cardinality, mode and the mode's share of rows."""
    spec = spec.limited_to(flights.columns)
    mode = F.min(F.struct((-F.col("count")).alias("rank"), "value"))
    stats_df = (
        _unpivot_features(flights, spec)
        .groupBy("feature", "value")
        .count()
        .groupBy("feature")
        .agg(
            F.count("*").alias("distinct_values"),
            mode["value"].alias("commonest_value"),
            (F.max("count") / F.sum("count")).alias("commonest_share"),
        )
    )
    descriptions_df = from_records(
        flights.sparkSession, describe_features(spec), _DESCRIPTION_SCHEMA
    )
    return descriptions_df.join(stats_df, "feature", "left").fillna(
        {"distinct_values": 0}
    )


def compute_feature_drift(
    baseline_df: DataFrame, current_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Measure each feature's distribution drift between baseline and current flights.

    ``total_variation`` is the share of current flights that would need a different value for the
    distributions to match, ``js_divergence`` is the Jensen-Shannon divergence in bits, and
    ``unseen_share`` is the share with a value absent from the baseline. All range from 0 to 1.
    The result is empty if either input is empty.
    """
    spec = spec.limited_to(baseline_df.columns).limited_to(current_df.columns)
    sides = {
        "known": _unpivot_features(baseline_df, spec),
        "new": _unpivot_features(current_df, spec),
    }
    counts = (
        union_tables(sides, "side")
        .groupBy("feature", "value")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
    )
    # Every flight has one value per feature, so the totals are the same for all features.
    totals = counts.agg(F.struct(*[F.sum(side).alias(side) for side in sides])).scalar()
    num_features = len(spec.numeric) + len(spec.categorical)
    baseline_prob, current_prob = (
        ratio_or_zero(F.col(side) * num_features, F.col("totals")[side])
        for side in sides
    )
    mixture_prob = (baseline_prob + current_prob) / 2

    def kl_term(prob: Column) -> Column:
        return F.when(prob > 0, prob * F.log2(prob / mixture_prob)).otherwise(0.0)

    return (
        counts.withColumn("totals", totals)
        .groupBy("feature")
        .agg(
            F.sum("known").alias("known_flights"),
            F.sum("new").alias("new_flights"),
            (F.sum(F.abs(current_prob - baseline_prob)) / 2).alias("total_variation"),
            (F.sum(kl_term(baseline_prob) + kl_term(current_prob)) / 2).alias(
                "js_divergence"
            ),
            F.sum(F.when(F.col("known") == 0, current_prob).otherwise(0.0)).alias(
                "unseen_share"
            ),
        )
        .filter("known_flights > 0 AND new_flights > 0")
    )


def _unpivot_features(flights: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Unpivot to one row per flight and ``feature``, with ``value`` cast to a string."""
    feature_names = {**spec.numeric, **spec.categorical}
    string_cols = [
        F.col(column).cast("string").alias(name)
        for column, name in feature_names.items()
    ]
    return with_derived_features(flights).unpivot([], string_cols, "feature", "value")
