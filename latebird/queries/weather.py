"""Queries that join flights to origin and destination weather reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latebird.ml.classifiers import save_model
from latebird.ml.weather_model import compare_with_weather
from latebird.operators.sampling import LABEL_COL, ROLE
from latebird.operators.weather import READINGS, weather_columns, with_weather
from latebird.plans.run import Run
from latebird.queries.cleaning import WITH_CLEAN_SQL, read_clean
from latebird.schema import FLIGHT_ID
from latebird.session import run_concurrently
from latebird.sources.tables import read_table


def flight_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean flights to both airports' weather as of departure, with a three-hour lookback."""
    flights = read_clean(spark, data_dir, "flightdate")
    reports = read_table(spark, data_dir, "weather_reports")
    return with_weather(flights, reports).select(FLIGHT_ID, *weather_columns())


def _latest_report_sql(airport_col: str) -> str:
    readings_sql = ", ".join(
        f"IF({col} < 0 OR isnan({col}), NULL, {col}) AS {airport_col}_{col}"
        for col in READINGS
    )
    return f"""
        SELECT row_no, report_id AS {airport_col}_report_id, {readings_sql}
        FROM departures JOIN weather_reports
            ON airport = {airport_col} AND observed_at BETWEEN departs_at - INTERVAL 3 HOUR AND departs_at
        QUALIFY row_number() OVER (
            PARTITION BY row_no ORDER BY observed_at DESC, report_id DESC) = 1
    """


FLIGHT_WEATHER_FEATURES_SQL = f"""
{WITH_CLEAN_SQL},
departures AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, flight_id, origin, dest,
        CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
            THEN flightdate + to_hours(crsdeptime // 100) + to_minutes(crsdeptime % 100)
        END AS departs_at
    FROM clean)
SELECT * EXCLUDE (row_no, origin, dest, departs_at) FROM departures
LEFT JOIN ({_latest_report_sql("origin")}) USING (row_no)
LEFT JOIN ({_latest_report_sql("dest")}) USING (row_no)
"""


def weather_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save linear models with and without weather features; score flights with both."""
    flights = read_clean(spark, data_dir, "flightdate")
    comparison = compare_with_weather(
        flights, read_table(spark, data_dir, "weather_reports")
    )
    run = Run.of_session(spark)
    models = {
        "schedule_only": comparison.schedule_model,
        "with_weather": comparison.weather_model,
    }
    save_jobs = [
        partial(save_model, models[name], run.model_path(name)) for name in models
    ]
    run_concurrently(spark, save_jobs)
    return comparison.predictions().select(
        FLIGHT_ID, LABEL_COL, ROLE, "schedule_probability", "weather_probability"
    )
