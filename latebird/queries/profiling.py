"""Flight data profiling queries: schemas, null counts, distributions and delay rates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.functions.arithmetic import is_finite
from latebird.functions.schedule import with_derived_features
from latebird.operators import delay_rates, profiling
from latebird.operators.cleaning import standardise_column_names
from latebird.queries.cleaning import WITH_CLEAN_SQL, read_clean
from latebird.queries.features import DERIVED_FEATURES_SQL
from latebird.schema import CARRIER, FLIGHT_ID, KEY_COLUMNS, TARGET
from latebird.sources.tables import read_table

RAW_LAYOUTS = ("flights_raw", "flights_legacy")
EXPLORED_FEATURES = (
    "reporting_airline",
    "origin",
    "dest",
    "dayofweek",
    "dep_hour",
    "day_period",
    "season",
    "is_weekend",
    "is_long_haul",
)

_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, cid::INT AS ordinal, name AS column_name,
        CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END
            AS data_type,
        (SELECT count(*) FROM {table}) AS total_rows, (count(*) OVER ())::INT AS total_columns,
        filled
    FROM pragma_table_info('{table}')
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME name VALUE filled)
        USING (name)
    """ for table in RAW_LAYOUTS)


def _profile_each_layout(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = {
        name: profile_fn(read_table(spark, data_dir, name)) for name in RAW_LAYOUTS
    }
    return profiling.union_tables(profiles, "table_name")


def raw_schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and data types of both raw tables, flagging all-null columns."""
    return _profile_each_layout(spark, data_dir, profiling.schema_summary)


RAW_SCHEMA_SUMMARY_SQL = f"""
SELECT * EXCLUDE (filled), filled = 0 AS is_empty FROM ({_COLUMN_PROFILE_SQL})
"""


def key_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the key columns present in each raw table."""
    return _profile_each_layout(
        spark, data_dir, lambda df: profiling.null_counts(df, KEY_COLUMNS)
    )


KEY_COLUMN_NULLS_SQL = f"""
SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows,
    100 * null_rows / nullif(total_rows, 0) AS null_pct
FROM ({_COLUMN_PROFILE_SQL}) WHERE column_name IN {KEY_COLUMNS}
"""


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw flights by delay label, including null labels."""
    return profiling.value_shares(read_table(spark, data_dir, "flights_raw"), TARGET)


TARGET_DISTRIBUTION_SQL = """
SELECT arrdel15, count(*) AS flights, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM flights_raw GROUP BY arrdel15
"""


def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw flights by month to reveal missing or invalid months."""
    return profiling.value_counts(read_table(spark, data_dir, "flights_raw"), "month")


MONTHLY_DISTRIBUTION_SQL = (
    "SELECT month, count(*) AS flights FROM flights_raw GROUP BY month"
)


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten carriers by flight count in each raw table."""
    top_carriers_df = _profile_each_layout(
        spark,
        data_dir,
        lambda df: profiling.top_values(standardise_column_names(df), CARRIER),
    )
    return top_carriers_df.withColumnRenamed(CARRIER, "carrier")


TOP_CARRIERS_SQL = """
SELECT table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, carrier NULLS LAST)::INT
        AS place,
    carrier, count(*) AS flights
FROM (
    SELECT 'flights_raw' AS table_name, reporting_airline AS carrier FROM flights_raw
    UNION ALL SELECT 'flights_legacy', uniquecarrier FROM flights_legacy)
GROUP BY table_name, carrier QUALIFY place <= 10
"""


def delay_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate for each value of the model features in ``EXPLORED_FEATURES``."""
    flights_df = with_derived_features(read_clean(spark, data_dir))
    return delay_rates.delay_rates_by_feature(flights_df, EXPLORED_FEATURES)


DELAY_RATE_BY_FEATURE_SQL = f"""
{WITH_CLEAN_SQL},
described AS (
    SELECT arrdel15, {", ".join(f"{name}::VARCHAR AS {name}" for name in EXPLORED_FEATURES)}
    FROM (SELECT *, {DERIVED_FEATURES_SQL} FROM clean))
SELECT feature, feature_value, count(*) AS flights, sum(arrdel15)::BIGINT AS delayed,
    avg(arrdel15) AS delay_rate
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE arrdel15) INTO NAME feature VALUE feature_value)
GROUP BY ALL
"""


def carrier_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly carrier delays, cancellations and diversions with the overall delay rate."""
    return delay_rates.monthly_carrier_stats(read_table(spark, data_dir, "flights_raw"))


CARRIER_MONTHLY_PERFORMANCE_SQL = """
WITH known AS (
    SELECT *, IF(cancelled = 0 AND diverted = 0 AND arrdel15 IN (0, 1), arrdel15, NULL) AS outcome
    FROM flights_raw WHERE reporting_airline IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL)
SELECT reporting_airline, year, month, count(*) AS flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (diverted = 1) AS diverted_flights, count(outcome) AS completed,
    count(*) FILTER (outcome = 1) AS delayed, avg(outcome) AS delay_rate, overall_delay_rate
FROM known
JOIN (SELECT year, month, avg(outcome) AS overall_delay_rate FROM known GROUP BY ALL)
    USING (year, month)
GROUP BY ALL
"""


def worst_routes_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's top three routes by delay rate, with the origin's overall rate."""
    return delay_rates.most_delayed_routes(read_clean(spark, data_dir))


WORST_ROUTES_PER_ORIGIN_SQL = f"""
{WITH_CLEAN_SQL},
routes AS (
    SELECT origin, dest, count(*) AS flights, sum(arrdel15)::BIGINT AS delayed,
        sum(arrdel15) / count(*) AS delay_rate
    FROM clean GROUP BY ALL HAVING count(*) >= 5)
SELECT origin,
    row_number() OVER (PARTITION BY origin ORDER BY delay_rate DESC, flights DESC, dest)::INT
        AS place,
    dest, flights, delayed, delay_rate, origin_delay_rate
FROM routes
JOIN (SELECT origin, avg(arrdel15) AS origin_delay_rate FROM clean GROUP BY ALL) USING (origin)
QUALIFY place <= 3
"""


def carrier_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's delay minutes by cause to show what schedules cannot predict."""
    return delay_rates.delay_causes(read_table(spark, data_dir, "flights_raw"))


CARRIER_DELAY_CAUSES_SQL = """
WITH named AS (
    SELECT reporting_airline, cause, IF(isfinite(spent) AND spent > 0, spent, 0) AS spent
    FROM (
        SELECT reporting_airline,
            unnest(['carrier', 'weather', 'air_traffic', 'security', 'late_aircraft']) AS cause,
            unnest([carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay]) spent
        FROM flights_raw WHERE cancelled = 0 AND diverted = 0 AND arrdel15 = 1))
SELECT reporting_airline, cause, count(*) FILTER (spent > 0) AS flights, sum(spent) AS minutes,
    coalesce(minutes / nullif(sum(minutes) OVER (PARTITION BY reporting_airline), 0), 0)
        AS minutes_share
FROM named GROUP BY reporting_airline, cause
"""


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct flights, aircraft, carriers, airports and routes to size the hash space."""
    keys = {
        name: [name] for name in (FLIGHT_ID, "tail_number", CARRIER, "origin", "dest")
    }
    keys["route"] = ["origin", "dest"]
    return profiling.estimate_distinct_counts(
        read_table(spark, data_dir, "flights_raw"), keys
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of arrival delay for each origin."""
    arrived_df = read_table(spark, data_dir, "flights_raw").filter(
        delay_rates.has_arrived() & F.isnotnull("origin") & is_finite("arrdelay")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return profiling.estimate_quantiles(arrived_df, "origin", "arrdelay", quantiles)
