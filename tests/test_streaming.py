"""Test that streaming jobs recover from mid-batch failures with no effect on their output."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from latebird.cli import main
from latebird.functions.schedule import with_derived_features
from latebird.operators.cleaning import clean
from latebird.sources import batches, tables
from latebird.sources.workspace import get_checkpoint_dir
from latebird.streaming import monitor
from latebird.streaming.cleaning import FlightCleaner
from latebird.streaming.feed_profile import FeedProfiler
from latebird.streaming.ingest import FileIngest
from latebird.streaming.revisions import RevisionTracker
from latebird.streaming.sources import replay_table, watch_landing, watch_table
from tests.made_up import (
    RAW_SCHEMA,
    make_csv_lines,
    make_revision,
    make_revisions_df,
    flight,
    write_landing_files,
    raw_table,
)
from tests.support import NAN, assert_same_rows, failing_after, table


def run_with_failure_and_restart(job, first_df, second_df, *patch_target):
    """Process the first batch, fail after partially writing the second, then restart the job."""
    source_path = f"{job.folder}-source"
    first_df.write.parquet(source_path)
    job.catch_up(watch_table(job.spark, source_path))
    second_df.write.parquet(source_path, mode="append")
    with failing_after(*patch_target), pytest.raises(StreamingQueryException):
        job.catch_up(watch_table(job.spark, source_path))
    return job.catch_up(watch_table(job.spark, source_path))


def test_streaming_cleaning_matches_batch_after_restart(spark, tmp_path):
    first_df = raw_table(spark, [flight(1), flight(2, cancelled=1.0)])
    second_df = raw_table(spark, [flight(1), flight(3), flight(4, distance=NAN)])
    job = FlightCleaner(spark, str(tmp_path / "job"))
    stored_df = run_with_failure_and_restart(
        job, first_df, second_df, batches, "write_batch"
    )
    assert_same_rows(
        stored_df.collect(),
        with_derived_features(clean(first_df.union(second_df))).collect(),
    )
    assert sorted(job.batch_log().collect()) == [(0, 2, 1), (1, 3, 1)]


def test_feed_profile_deduplicates_flights_across_batches(spark, tmp_path):
    noon = datetime(2025, 6, 1, 12)
    hour = timedelta(hours=1)
    earlier = datetime(2025, 5, 20, 3)

    def make_feed_df(*messages):
        schema = f"{RAW_SCHEMA}, sent_at timestamp_ntz, received_at timestamp_ntz"
        return table(spark, schema, messages)

    def make_message(flight_id, sent_at=noon, latency=hour, **overrides):
        return flight(
            flight_id,
            sent_at=sent_at,
            received_at=(sent_at or noon) + latency,
            **overrides,
        )

    first_df = make_feed_df(
        make_message(1),
        make_message(2, distance=NAN),
        make_message(3, None),
        make_message(4, origin=None),
    )
    second_df = make_feed_df(
        make_message(1, noon + hour / 2, latency=1.01 * hour),
        make_message(5, earlier, 300 * hour),
    )
    job = FeedProfiler(spark, str(tmp_path / "job"))
    profile_df = run_with_failure_and_restart(
        job, first_df, second_df, tables, "overwrite_partitions"
    )
    assert sorted(profile_df.collect()) == [
        ("QAA", earlier, 1, 1, 1, 0),
        ("QAA", noon, 3, 2, 1, 1),
    ]


def test_monitor_assigns_late_arriving_outcomes_to_flight_week(spark, tmp_path):
    monday = date(2020, 1, 6)
    next_monday = date(2020, 1, 13)

    def make_predictions_df(*rows):
        outcome_schema = "flightdate date, label int, prediction int"
        schema = f"{outcome_schema}, model string, probability array<double>"
        return table(spark, schema, [(*row, "gbt", [0.5, 0.5]) for row in rows])

    first_df = make_predictions_df((monday, 1, 1), (next_monday, 0, 0), (None, 1, 1))
    second_df = make_predictions_df((date(2020, 1, 12), 1, 0), (monday, None, 1))
    job = monitor.ModelMonitor(spark, str(tmp_path / "job"))
    assert sorted(
        run_with_failure_and_restart(
            job, first_df, second_df, batches, "write_batch"
        ).collect()
    ) == [
        ("gbt", monday, 0, 0, 1, 1, 0.5, 0.5),
        ("gbt", next_monday, 1, 0, 0, 0, 1.0, 0.0),
    ]


def test_older_revision_does_not_overwrite_newer_revision(spark, tmp_path):
    latest_revisions = [
        make_revision(1, 1, day=9, origin=None),
        make_revision(4, 2, day=1),
        make_revision(5, -(2**40), day=1),
    ]
    first_df = make_revisions_df(
        spark, [latest_revisions[0], make_revision(2, 2, day=1)]
    )
    second_df = make_revisions_df(
        spark, [make_revision(3, 1, day=8), *latest_revisions]
    )
    job = RevisionTracker(spark, str(tmp_path / "job"))
    result_df = run_with_failure_and_restart(
        job, first_df, second_df, batches, "write_batch"
    )
    assert_same_rows(
        result_df.collect(), make_revisions_df(spark, latest_revisions).collect()
    )


def test_ingest_counts_rows_by_flight_month_and_reports_rejected_files(spark, tmp_path):
    job = FileIngest(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    source_path = write_landing_files(
        landing_dir,
        {"a.csv": make_csv_lines([flight(), flight()]), "notes.txt": ["hello"]},
    )
    main(["stream", "ingest", source_path, job.folder])

    april_lines = [
        "",
        *make_csv_lines([flight(month=4), flight(arrdel15=1.0)]),
        "cut,short",
    ]
    write_landing_files(
        landing_dir, {"b.csv": april_lines, "c.csv": ["Year,Month", "2024,3"]}
    )
    with failing_after(FileIngest, "_append"), pytest.raises(StreamingQueryException):
        job.catch_up(watch_landing(spark, source_path))
    counts = job.catch_up(watch_landing(spark, source_path)).collect()

    assert_same_rows(
        counts, [(2024, 3, 3, 1, 0), (2024, 4, 1, 0, 0), (None, None, 1, 0, 1)]
    )
    assert (
        job.flights().select("flight_id").distinct().count()
        == job.flights().count()
        == 5
    )
    rejected_df = job.refused_files().select("file_name", "status")
    assert sorted(rejected_df.collect()) == [
        ("c.csv", "other_columns"),
        ("notes.txt", "not_csv"),
    ]


def test_ingest_identifies_files_by_relative_path_and_cleans_up_scratch_files(
    spark, tmp_path
):
    for year in ("2023", "2024"):
        write_landing_files(
            tmp_path / "a b" / year, {"01.csv": make_csv_lines([flight(), flight()])}
        )
    scratch_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    files_before = set(scratch_dir.rglob("part-*"))
    job = FileIngest(spark, str(tmp_path / "job"))
    job.catch_up(watch_landing(spark, str(tmp_path / "a b")))
    file_names = sorted(row.file_name for row in job.flights().collect())
    assert file_names == ["2023/01.csv"] * 2 + ["2024/01.csv"] * 2
    assert set(scratch_dir.rglob("part-*")) == files_before


@pytest.mark.parametrize(("files", "expected"), [(1, 3), (4, 4), (6, 3)])
def test_replay_table_streams_all_rows_in_multiple_batches(
    spark, tmp_path, files, expected
):
    path = str(tmp_path / "table")
    raw_table(spark, map(flight, range(30))).repartition(files).write.parquet(path)
    job = FlightCleaner(spark, str(tmp_path / "job"))
    assert job.catch_up(replay_table(spark, path)).count() == 30
    assert job.batch_log().count() == expected
