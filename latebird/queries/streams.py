"""Queries that backfill the streaming jobs by replaying tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from latebird.functions.schedule import DERIVED_FEATURES
from latebird.ml.classifiers import LOGISTIC_REGRESSION
from latebird.operators.cleaning import get_required_columns
from latebird.operators.sampling import LABEL_COL, with_label
from latebird.plans.run import Run
from latebird.queries.cleaning import SCHEDULE_SQL, WITH_CLEAN_SQL
from latebird.queries.evaluation import CELLS_SQL, WITH_PREDICTIONS_SQL
from latebird.queries.features import DERIVED_FEATURES_SQL
from latebird.queries.training import UPCOMING_COLUMNS, train_standard_model
from latebird.schema import FLIGHT_ID
from latebird.sources.tables import read_table, table_path
from latebird.sources.workspace import new_scratch_path
from latebird.streaming.cleaning import FlightCleaner
from latebird.streaming.feed_profile import FeedProfiler
from latebird.streaming.monitor import ModelMonitor
from latebird.streaming.revisions import RevisionTracker
from latebird.streaming.scoring import DepartureScorer
from latebird.streaming.sources import replay_table


def stream_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw flights in micro-batches and write them with their derived features."""
    required_columns = get_required_columns(
        read_table(spark, data_dir, "flights_raw").columns
    )
    stream = replay_table(spark, table_path(data_dir, "flights_raw"), required_columns)
    clean_flights = FlightCleaner(spark, new_scratch_path(spark, "cleaner")).catch_up(
        stream
    )
    return with_label(clean_flights).select(FLIGHT_ID, LABEL_COL, *DERIVED_FEATURES)


CLEAN_FLIGHT_FEATURES_SQL = f"""
{WITH_CLEAN_SQL}
SELECT flight_id, arrdel15::INT AS label, {DERIVED_FEATURES_SQL} FROM clean
"""


def stream_score_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model, then use it to score the departure stream."""
    run = Run.of_session(spark)
    train_standard_model(run, data_dir, LOGISTIC_REGRESSION)
    scorer = DepartureScorer(
        spark, run.output_path("scorer"), run.model_path(LOGISTIC_REGRESSION)
    )
    predictions = scorer.catch_up(
        replay_table(spark, table_path(data_dir, "departure_feed"))
    )
    return predictions.select(*UPCOMING_COLUMNS)


def stream_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flights and total, late and incomplete messages per airport and hour."""
    stream = replay_table(spark, table_path(data_dir, "departure_feed"))
    return FeedProfiler(spark, new_scratch_path(spark, "feed-profile")).catch_up(stream)


FEED_PROFILE_SQL = f"""
SELECT origin, date_trunc('hour', sent_at)::TIMESTAMP AS hour_start, count(*) AS messages,
    count(DISTINCT flight_id) AS flights,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_messages,
    count(*) FILTER ({SCHEDULE_SQL.replace(",", " IS NULL OR")} IS NULL
        OR isnan(crselapsedtime) OR isnan(distance)) AS incomplete_messages
FROM departure_feed WHERE sent_at IS NOT NULL AND origin IS NOT NULL GROUP BY ALL
"""


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's weekly confusion matrix, accuracy and recall as labels arrive."""
    required_columns = ["model", "flightdate", LABEL_COL, "prediction", "probability"]
    stream = replay_table(
        spark, table_path(data_dir, "scored_flights"), required_columns
    )
    return ModelMonitor(spark, new_scratch_path(spark, "monitor")).catch_up(stream)


WEEKLY_METRICS_SQL = f"""
{WITH_PREDICTIONS_SQL}
SELECT model, date_trunc('week', flightdate)::DATE AS week_start, {CELLS_SQL},
    (tn + tp) / count(*) AS accuracy, coalesce(tp / nullif(tp + fn, 0), 0) AS delayed_recall
FROM used WHERE flightdate IS NOT NULL GROUP BY model, week_start
"""


def stream_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each flight, even when revisions arrive out of order."""
    stream = replay_table(spark, table_path(data_dir, "flight_revisions"))
    return RevisionTracker(spark, new_scratch_path(spark, "revisions")).catch_up(stream)
