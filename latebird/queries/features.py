"""Feature engineering and feature analysis queries."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.functions.arithmetic import all_of
from latebird.functions.schedule import DERIVED_FEATURES, with_derived_features
from latebird.functions.vectors import vector_size
from latebird.ml import catalogue, features, hashing
from latebird.ml.classifiers import save_model
from latebird.operators.cleaning import CleaningRules
from latebird.operators.feed import find_unseen_categories
from latebird.operators.sampling import LABEL_COL
from latebird.operators.trailing import (
    TRAILING_GROUP_KEYS,
    TRAILING_COLUMNS,
    with_trailing_rates,
)
from latebird.plans import stages
from latebird.plans.run import Run
from latebird.queries.cleaning import (
    IS_CLEAN_SQL,
    WITH_CLEAN_SQL,
    read_clean,
    create_run_from_table,
)
from latebird.schema import CARRIER, FLIGHT_ID
from latebird.sources.tables import read_table

COMPARED_HASH_WIDTHS = (features.NUM_HASH_BUCKETS, 1024, 4096, 16384)

DERIVED_FEATURES_SQL = """
    trunc(crsdeptime / 100)::INT AS dep_hour, trunc(crsarrtime / 100)::INT AS arr_hour,
    CASE WHEN crsdeptime BETWEEN 500 AND 1199 THEN 'Morning'
        WHEN crsdeptime BETWEEN 1200 AND 1699 THEN 'Afternoon'
        WHEN crsdeptime BETWEEN 1700 AND 2099 THEN 'Evening' ELSE 'Night' END AS day_period,
    IF(dayofweek IN (6, 7), 1, 0) AS is_weekend, concat_ws('-', origin, dest) AS route,
    CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month BETWEEN 3 AND 5 THEN 'Spring'
        WHEN month BETWEEN 6 AND 8 THEN 'Summer' ELSE 'Fall' END AS season,
    IF(distance > 1500, 1, 0) AS is_long_haul
"""


def derive_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, day period, weekend, route, season and long-haul features for raw flights."""
    flights_df = with_derived_features(read_table(spark, data_dir, "flights_raw"))
    return flights_df.select(FLIGHT_ID, *DERIVED_FEATURES)


DERIVE_FLIGHT_FEATURES_SQL = (
    f"SELECT flight_id, {DERIVED_FEATURES_SQL} FROM flights_raw"
)


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features of clean flights to unit variance, as scalar columns."""
    flights_df = with_derived_features(read_clean(spark, data_dir))
    scaled_columns = features.unit_variance(flights_df, list(features.NUMERIC_FEATURES))
    return flights_df.select(
        FLIGHT_ID,
        *[column.alias(f"{name}_scaled") for name, column in scaled_columns.items()],
    )


_SCALED_SQL = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0) AS {name}_scaled"
    for name in features.NUMERIC_FEATURES
)
SCALE_NUMERIC_FEATURES_SQL = f"""
{WITH_CLEAN_SQL}
SELECT flight_id, {_SCALED_SQL} FROM (SELECT *, {DERIVED_FEATURES_SQL} FROM clean)
"""


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean flights and scaled feature vectors, and return each vector's nonzero entries."""
    run = create_run_from_table(spark, data_dir)
    stages.clean(run)
    return features.with_sparse_vector_columns(stages.features(run)).select(
        FLIGHT_ID,
        LABEL_COL,
        vector_size(features.FEATURES_COL).alias("width"),
        "slots",
        "slot_values",
    )


def apply_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature pipeline on past flights, save and reload it, then encode the full feed."""
    path = Run.of_session(spark).model_path(stages.FEATURE_MODEL)
    save_model(features.fit_features(read_clean(spark, data_dir)), path)
    feed_df = read_table(spark, data_dir, "departure_feed")
    vectors_df = features.apply_model(
        PipelineModel.load(path), feed_df, features.FEATURES_COL
    )
    return features.with_sparse_vector_columns(vectors_df).select(
        FLIGHT_ID, "received_at", "nan_slots", "slots", "slot_values"
    )


def feature_slot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per unscaled vector slot to find unused and rarely used slots."""
    return features.compute_feature_statistics(read_clean(spark, data_dir))


def hash_slot_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each hash bucket to its carriers, airports, routes, day periods and seasons."""
    return hashing.build_hash_bucket_mapping(read_clean(spark, data_dir))


def hash_width_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hash collisions at the default bucket count and at larger ones."""
    return hashing.hash_collisions_by_width(
        read_clean(spark, data_dir), COMPARED_HASH_WIDTHS
    )


def unseen_feed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carriers, airports and routes in the feed that are absent from the training data."""
    categories = {name: F.col(name) for name in (CARRIER, "origin", "dest")}
    categories["route"] = F.concat("origin", F.lit("-"), "dest")
    feed_df = read_table(spark, data_dir, "departure_feed")
    return find_unseen_categories(feed_df, read_clean(spark, data_dir), categories)


UNSEEN_FEED_CATEGORIES_SQL = f"""
{WITH_CLEAN_SQL},
announced AS (
    UNPIVOT (SELECT *, origin || '-' || dest AS route FROM departure_feed)
    ON reporting_airline, origin, dest, route INTO NAME category VALUE category_value),
known AS (
    UNPIVOT (SELECT reporting_airline, origin, dest, origin || '-' || dest AS route FROM clean)
    ON COLUMNS(*) INTO NAME category VALUE category_value)
SELECT category, category_value, count(*) AS messages, count(DISTINCT flight_id) AS flights,
    min(received_at) AS first_received_at
FROM announced ANTI JOIN known USING (category, category_value)
GROUP BY ALL
"""


def feature_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature's description, cardinality and most frequent value in clean flights."""
    return catalogue.build_feature_catalogue(read_clean(spark, data_dir))


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training flights and scorable feed messages."""
    feed_df = read_table(spark, data_dir, "departure_feed")
    scorable_df = feed_df.filter(all_of(CleaningRules(feed_df).on_schedule().values()))
    return catalogue.compute_feature_drift(read_clean(spark, data_dir), scorable_df)


_FEATURES_AS_STRINGS_SQL = ", ".join(
    f"{column}::VARCHAR AS {name}"
    for column, name in (
        features.NUMERIC_FEATURES | features.CATEGORICAL_FEATURES
    ).items()
)
FEED_FEATURE_DRIFT_SQL = f"""
{WITH_CLEAN_SQL},
sides AS (
    SELECT false AS is_new, * FROM clean
    UNION ALL BY NAME
    SELECT true AS is_new, *, 0 AS cancelled, 0 AS diverted, 0 AS arrdel15
    FROM departure_feed WHERE {IS_CLEAN_SQL}),
counts AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS known, count(*) FILTER (is_new) AS fresh,
        known / sum(known) OVER (PARTITION BY feature) AS p,
        fresh / sum(fresh) OVER (PARTITION BY feature) AS q
    FROM (
        UNPIVOT (
            SELECT is_new, {_FEATURES_AS_STRINGS_SQL} FROM (SELECT *, {DERIVED_FEATURES_SQL} FROM sides))
        ON COLUMNS(* EXCLUDE is_new) INTO NAME feature VALUE value)
    GROUP BY feature, value)
SELECT feature, sum(known)::BIGINT AS known_flights, sum(fresh)::BIGINT AS new_flights,
    1 - sum(least(p, q)) AS total_variation,
    sum(IF(p > 0, p * log2(p), 0) + IF(q > 0, q * log2(q), 0) - (p + q) * log2((p + q) / 2)) / 2
        AS js_divergence,
    sum(IF(known = 0, q, 0)) AS unseen_share
FROM counts GROUP BY feature HAVING known_flights > 0 AND new_flights > 0
"""


def trailing_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trailing 28-day delay rates for each clean flight's carrier, airports and route."""
    flights_df = with_trailing_rates(read_clean(spark, data_dir, "flightdate"))
    rates_df = flights_df.select(FLIGHT_ID, "flightdate", *TRAILING_COLUMNS)
    return Run.of_session(spark).write(rates_df, "trailing_features")


def _trailing_sql(name: str, keys: list[str]) -> str:
    lookback_sql = f"""FROM clean p WHERE {" AND ".join(f"p.{key} = f.{key}" for key in keys)}
        AND f.flightdate - p.flightdate BETWEEN 1 AND 28"""
    return f"""(SELECT count(*) {lookback_sql}) AS {name}_flights,
        (SELECT avg(arrdel15) {lookback_sql}) AS {name}_delay_rate"""


TRAILING_DELAY_FEATURES_SQL = f"""
{WITH_CLEAN_SQL}
SELECT flight_id, flightdate, {", ".join(map(_trailing_sql, TRAILING_GROUP_KEYS, TRAILING_GROUP_KEYS.values()))}
FROM clean f
"""
