"""Queries for cleaning raw flights, auditing rejected rows and merging revisions."""

from pyspark.sql import DataFrame, SparkSession

from latebird.operators import cleaning, profiling
from latebird.operators.consistency import check_consistency
from latebird.plans import history, stages
from latebird.plans.revising import RevisedFlightTable
from latebird.plans.run import RAW_TABLE, Run
from latebird.schema import FLIGHT_ID, TARGET
from latebird.sources.tables import read_table, table_path

SCHEDULE_SQL = """year, quarter, month, dayofmonth, dayofweek, reporting_airline, origin, dest,
    crsdeptime, crsarrtime, crselapsedtime, distance, distancegroup"""

# DuckDB skips range filters that a file's min/max statistics satisfy, and those exclude NaN.
IS_CLEAN_SQL = """cancelled = 0 AND diverted = 0 AND arrdel15 IN (0, 1)
    AND NOT isnan(cancelled + diverted + arrdel15 + distance + crselapsedtime)
    AND distance > 0 AND distance < 5000 AND crselapsedtime > 0 AND crselapsedtime < 1000
    AND year IS NOT NULL AND quarter IS NOT NULL AND month IS NOT NULL
    AND dayofmonth IS NOT NULL AND dayofweek IS NOT NULL AND reporting_airline IS NOT NULL
    AND origin IS NOT NULL AND dest IS NOT NULL AND crsdeptime IS NOT NULL
    AND crsarrtime IS NOT NULL AND distancegroup IS NOT NULL"""

WITH_CLEAN_SQL = (
    f"WITH RECURSIVE clean AS (SELECT * FROM flights_raw WHERE {IS_CLEAN_SQL})"
)


def read_clean(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read and clean the raw flights table, passing through any ``extra_columns``."""
    return cleaning.clean(read_table(spark, data_dir, "flights_raw"), extra_columns)


def create_run_from_table(
    spark: SparkSession, data_dir: str, raw_table: str = "flights_raw"
) -> Run:
    """Create a run that uses ``raw_table`` in ``data_dir`` as its raw input."""
    return Run.of_session(spark, inputs={RAW_TABLE: table_path(data_dir, raw_table)})


def _clean_and_log(run: Run) -> DataFrame:
    with run.logging_to("clean"):
        return stages.clean(run)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write arrived flights with a complete, valid schedule, along with cleaning statistics."""
    return _clean_and_log(create_run_from_table(spark, data_dir))


CLEAN_FLIGHTS_SQL = f"""
{WITH_CLEAN_SQL}
SELECT flight_id, {SCHEDULE_SQL}, arrdel15::INT AS arrdel15 FROM clean
"""


def clean_legacy_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the legacy table, which has a different carrier column and string-typed numbers."""
    return _clean_and_log(create_run_from_table(spark, data_dir, "flights_legacy"))


CLEAN_LEGACY_FLIGHTS_SQL = r"""
SELECT flight_id, year, month, dayofmonth, dayofweek, uniquecarrier AS reporting_airline, origin,
    dest, TRY_CAST(trunc(n_crsdeptime) AS INT) AS crsdeptime,
    TRY_CAST(trunc(n_crsarrtime) AS INT) AS crsarrtime, n_crselapsedtime AS crselapsedtime,
    n_distance AS distance, arrdel15::INT AS arrdel15
FROM (
    SELECT *, TRY_CAST(regexp_extract(
        COLUMNS('^(crs.*|distance)$'), '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS "n_\1"
    FROM flights_legacy)
WHERE cancelled = 0 AND arrdel15 IN (0, 1) AND n_distance > 0 AND n_distance < 5000
    AND n_crselapsedtime > 0 AND n_crselapsedtime < 1000
    AND TRY_CAST(trunc(n_crsdeptime) AS INT) IS NOT NULL
    AND TRY_CAST(trunc(n_crsarrtime) AS INT) IS NOT NULL
    AND year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL AND dayofweek IS NOT NULL
    AND uniquecarrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
"""


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full rows rejected by cleaning and return their rejection reasons."""
    run = create_run_from_table(spark, data_dir)
    rejected_df = run.write(
        cleaning.get_rejected_rows(run.read(RAW_TABLE)), "flights_rejected"
    )
    return rejected_df.select(FLIGHT_ID, "reason", "missing_columns")


REJECTED_FLIGHTS_SQL = """
SELECT * FROM (
    SELECT flight_id,
        CASE WHEN cancelled IS DISTINCT FROM 0 THEN 'cancelled'
            WHEN diverted IS DISTINCT FROM 0 THEN 'diverted'
            WHEN arrdel15 IS NULL OR arrdel15 NOT IN (0, 1) THEN 'no_label'
            WHEN missing_columns <> '' THEN 'missing_value'
            WHEN distance <= 0 OR distance >= 5000 THEN 'distance'
            WHEN crselapsedtime <= 0 OR crselapsedtime >= 1000 THEN 'elapsed_time' END AS reason,
        missing_columns
    FROM (
        SELECT *, concat_ws(',',
            IF(year IS NULL, 'year', NULL), IF(quarter IS NULL, 'quarter', NULL),
            IF(month IS NULL, 'month', NULL), IF(dayofmonth IS NULL, 'dayofmonth', NULL),
            IF(dayofweek IS NULL, 'dayofweek', NULL),
            IF(reporting_airline IS NULL, 'reporting_airline', NULL),
            IF(origin IS NULL, 'origin', NULL), IF(dest IS NULL, 'dest', NULL),
            IF(crsdeptime IS NULL, 'crsdeptime', NULL), IF(crsarrtime IS NULL, 'crsarrtime', NULL),
            IF(crselapsedtime IS NULL OR isnan(crselapsedtime), 'crselapsedtime', NULL),
            IF(distance IS NULL OR isnan(distance), 'distance', NULL),
            IF(distancegroup IS NULL, 'distancegroup', NULL)) AS missing_columns
        FROM flights_raw))
WHERE reason IS NOT NULL
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, removed and output row counts for each cleaning rule."""
    return cleaning.compute_cleaning_funnel(read_table(spark, data_dir, "flights_raw"))


CLEANING_FUNNEL_SQL = f"""
WITH rejected AS ({REJECTED_FLIGHTS_SQL}),
steps AS (
    SELECT step_no, step, (SELECT count(*) FROM rejected WHERE reason = step) AS removed
    FROM (VALUES (1, 'cancelled'), (2, 'diverted'), (3, 'no_label'), (4, 'missing_value'),
        (5, 'distance'), (6, 'elapsed_time')) AS names(step_no, step)),
remaining AS (
    SELECT *, ((SELECT count(*) FROM flights_raw)
        - sum(removed) OVER (ORDER BY step_no))::BIGINT AS rows_after
    FROM steps)
SELECT step_no, step, rows_after + removed AS rows_before, rows_after, removed FROM remaining
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution, showing the imbalance that training must correct."""
    return profiling.class_balance(read_clean(spark, data_dir), TARGET)


CLASS_BALANCE_SQL = f"""
{WITH_CLEAN_SQL}
SELECT arrdel15::INT AS label, IF(arrdel15 = 1, 'delayed', 'on-time') AS label_name,
    count(*) AS flights, 100 * count(*) / (SELECT count(*) FROM clean) AS pct
FROM clean GROUP BY arrdel15
"""


def flight_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts of raw rows with inconsistent label, date, time or distance columns."""
    run = create_run_from_table(spark, data_dir)
    return run.write_output(check_consistency(run.read(RAW_TABLE)), "consistency")


FLIGHT_CONSISTENCY_CHECKS_SQL = """
WITH verdicts AS (
    SELECT 'calendar' AS rule,
        IF(year::BIGINT + quarter + month + dayofmonth + dayofweek + year(flightdate) IS NULL, NULL,
            [year, quarter, month, dayofmonth, dayofweek] = [year(flightdate), quarter(flightdate),
                month(flightdate), day(flightdate), isodow(flightdate)]) AS holds
    FROM flights_raw
    UNION ALL
    SELECT 'clock', IF(crsdeptime IS NULL OR crsarrtime IS NULL, NULL,
        least(crsdeptime, crsarrtime) >= 0 AND greatest(crsdeptime, crsarrtime) <= 2400
        AND greatest(crsdeptime % 100, crsarrtime % 100) < 60)
    FROM flights_raw
    UNION ALL
    SELECT 'label', IF(isnan(arrdel15) OR isnan(arrdelay), NULL, arrdel15 = (arrdelay >= 15)::INT)
    FROM flights_raw
    UNION ALL
    SELECT 'distance_group', IF(distance IS NULL OR isnan(distance), NULL,
        distancegroup = least(11, floor(distance / 250) + 1))
    FROM flights_raw
    UNION ALL
    SELECT 'outcome', IF(coalesce(isnan(abs(cancelled) + abs(diverted)), true), NULL,
        (arrdel15 IS NULL) = (cancelled <> 0 OR diverted <> 0))
    FROM flights_raw)
SELECT rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed,
    count(*) - count(holds) AS skipped
FROM verdicts GROUP BY rule
"""


def combine_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean current and legacy flights by year and month, and return monthly totals."""
    flights_by_layout = {
        "current": read_table(spark, data_dir, "flights_raw"),
        "legacy": read_table(spark, data_dir, "flights_legacy"),
    }
    path = Run.of_session(spark).table_path("flight_history")
    return history.compute_monthly_totals(
        history.write_history(flights_by_layout, path)
    )


COMBINE_FLIGHT_HISTORY_SQL = f"""
SELECT layout, year, month, count(*) AS flights, sum(arrdel15)::BIGINT AS delayed,
    count(DISTINCT reporting_airline) AS carriers, count(DISTINCT (origin, dest)) AS routes,
    sum(distance) AS total_miles
FROM (
    SELECT 'current' AS layout, * FROM ({CLEAN_FLIGHTS_SQL})
    UNION ALL BY NAME
    SELECT 'legacy' AS layout, * FROM ({CLEAN_LEGACY_FLIGHTS_SQL}))
GROUP BY ALL
"""


def merge_flight_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean flights, then apply each flight's latest revision as an upsert or delete."""
    table = RevisedFlightTable(spark, Run.of_session(spark).output_path("revised"))
    table.create(read_clean(spark, data_dir))
    table.merge(read_table(spark, data_dir, "flight_revisions"))
    return table.read()


LATEST_REVISIONS_SQL = f"""
SELECT flight_id, revision_id, filed_at, {SCHEDULE_SQL}, cancelled, diverted, arrdelay, arrdel15
FROM flight_revisions
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY filed_at DESC, revision_id DESC) = 1
"""

MERGE_FLIGHT_REVISIONS_SQL = f"""
{WITH_CLEAN_SQL}
SELECT flight_id, NULL::BIGINT AS revision_id, {SCHEDULE_SQL}, arrdel15::INT AS arrdel15
FROM clean WHERE flight_id NOT IN (SELECT flight_id FROM flight_revisions)
UNION ALL
SELECT flight_id, revision_id, {SCHEDULE_SQL}, arrdel15::INT
FROM ({LATEST_REVISIONS_SQL}) WHERE {IS_CLEAN_SQL}
"""
