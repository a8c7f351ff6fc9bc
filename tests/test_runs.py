"""Test end-to-end pipeline runs, from CSV files to the report, and resuming interrupted runs."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from latebird.cli import main, get_builtin_jobs
from latebird.ml.classifiers import STANDARD_MODELS, tree_count
from latebird.ml.features import FeatureSpec
from latebird.operators import roc, summaries
from latebird.plans import runner, stages
from latebird.plans.run import (
    CLEAN_TABLE,
    FEATURE_TABLE,
    PREDICTION_TABLE,
    TEST_TABLE,
    Run,
    read_summaries,
)
from latebird.plans.runner import STAGES, run_stages, read_stage_status
from latebird.plans.settings import Settings
from latebird.schema import ESSENTIAL_COLUMNS
from tests.made_up import (
    make_csv_lines,
    flight,
    write_landing_files,
    make_learnable_flights,
    raw_table,
)
from tests.support import assert_same_rows, index_by_key, pairwise_auc, table, values

PREPARATION_STAGES = ["ingest", "clean", "features"]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("run")
    flights = make_learnable_flights(3000)
    files = {
        "a.csv": make_csv_lines(flights[:2000]),
        "b.csv": [
            *make_csv_lines([*flights[2000:], flights[0], flight(cancelled=1.0)]),
            "",
            "cut,short",
        ],
        "other_layout.csv": make_csv_lines(flights[:5], ESSENTIAL_COLUMNS),
    }
    write_landing_files(base_dir / "raw", files)
    main(["run", base_dir.as_uri(), "--models", '{"random_forest": {"numTrees": 10}}'])
    return Run(spark, str(base_dir))


@pytest.fixture
def small(spark, tmp_path):
    write_landing_files(
        tmp_path / "raw", {"a.csv": make_csv_lines(2 * make_learnable_flights(20))}
    )
    return Run(spark, str(tmp_path))


def test_summaries_match_stored_tables(finished):
    ingest_stats, clean_stats, train_stats, _ = map(
        finished.summary, summaries.SUMMARY_SCHEMAS
    )
    assert (ingest_stats["total_rows"], ingest_stats["total_cols"]) == (3003, 110)
    assert ingest_stats["files_by_status"] == {"ok": 2, "other_columns": 1}
    assert ingest_stats["null_counts"]["arrdel15"] == 1
    assert clean_stats["final_rows"] == finished.read(FEATURE_TABLE).count() == 3001
    assert clean_stats["removed_rows"]["cancelled"] == 2
    assert train_stats["test_count"] == finished.read(TEST_TABLE).count()
    assert (
        train_stats["train_delayed"] + train_stats["test_delayed"]
        == clean_stats["class_distribution"]["1"]
    )
    assert len(finished.summary("feature_names")["all_features"]) == 310
    audit_df = summaries.audit_summaries(read_summaries(finished.spark, finished.base))
    assert values(audit_df, "status") == ["ok"] * 4


def test_stored_metrics_match_stored_predictions(finished):
    metrics = finished.summary(summaries.ALL_METRICS)
    assert list(metrics) == list(STANDARD_MODELS)
    for model, pdf in finished.read(PREDICTION_TABLE).toPandas().groupby("model"):
        auc = pairwise_auc(pdf.label, pdf.score)
        assert auc > 0.65 and metrics[model]["auc_roc"] == pytest.approx(
            auc, abs=0.00005
        )
        assert (
            metrics[model]["confusion_matrix"]["tp"]
            == (pdf.label * pdf.prediction).sum()
        )


def test_roc_points_are_computed_once_across_outputs(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_calls(threshold):
        call_count.add(1)
        return threshold

    rows = [
        ("linear", 0, 0.2),
        ("linear", 0, 0.4),
        ("linear", 1, 0.6),
        ("linear", 1, 0.8),
    ]
    roc_df = roc.compute_roc_curve(
        table(spark, "model string, label int, score double", rows)
    )
    run = Run(spark, str(tmp_path))
    thresholds = stages._store_roc_curves(
        run, roc_df.withColumn("threshold", count_calls("threshold"))
    )
    assert (thresholds, call_count.value) == ({"linear": 0.6}, len(rows))
    assert run.read_output("roc_chart_series").count() == 101


def test_report_sample_and_logs_are_written(finished):
    report = Path(finished.report_path("report.md")).read_text()
    best_auc = max(
        metrics["auc_roc"]
        for metrics in finished.summary(summaries.ALL_METRICS).values()
    )
    assert "| Flights loaded | 3,003 |" in report and f"**{best_auc}**" in report
    assert "Not available" not in report
    (sample_path,) = Path(finished.output_path("sample_predictions.csv")).glob("*.csv")
    assert len(list(csv.DictReader(sample_path.read_text().splitlines()))) == 20
    assert finished.read_output("roc_chart_series").count() == 3 * 101
    for stage in STAGES:
        log = Path(finished.output_path("logs", f"{stage}-attempt-1.log")).read_text()
        assert log.endswith(f"INFO {stage} finished\n")


def test_saved_model_reproduces_test_scores_from_clean_table(finished, tmp_path):
    model_path = finished.model_path("random_forest")
    output_path = str(tmp_path / "scores")
    assert tree_count(PipelineModel.load(model_path).stages[-1]) == 10
    main(
        ["score", model_path, finished.table_path(CLEAN_TABLE), "--output", output_path]
    )
    scores_by_id = index_by_key(finished.spark.read.parquet(output_path), "flight_id")
    for row in (
        finished.read(PREDICTION_TABLE).where("model = 'random_forest'").collect()
    ):
        assert scores_by_id[row.flight_id].probability == pytest.approx(row.score)


def test_resuming_finished_run_is_noop(finished, capsys):
    assert (
        run_stages(
            finished, ["ingest", "clean", "features", "evaluate", "report"], True
        )
        == []
    )
    main(["status", finished.base])
    assert capsys.readouterr().out.splitlines() == [
        f"{s} finished in attempt 1" for s in STAGES
    ]


def test_run_stops_on_failure_and_resumes_from_failed_stage(
    small, monkeypatch, tmp_path
):
    def fail_after_partial_write(run):
        run.write(run.spark.range(3), CLEAN_TABLE)
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(runner.STAGES, "clean", fail_after_partial_write)
        run_stages(small, PREPARATION_STAGES)
    assert (
        "no space left"
        in Path(small.output_path("logs", "clean-attempt-1.log")).read_text()
    )
    with pytest.raises(RuntimeError, match="clean was left unfinished"):
        run_stages(small, ["features"])

    assert run_stages(
        Run(small.spark, small.base), PREPARATION_STAGES, resume=True
    ) == ["clean", "features"]
    assert [
        read_stage_status(small, stage).attempt for stage in PREPARATION_STAGES
    ] == [1, 2, 2]
    baseline_run = Run(
        small.spark, str(tmp_path / "undisturbed"), landing=small.landing_location
    )
    run_stages(baseline_run, PREPARATION_STAGES)
    vectors = [
        index_by_key(run.read(FEATURE_TABLE), "flight_id")
        for run in (small, baseline_run)
    ]
    assert len(vectors[0]) == 40 and vectors[0] == vectors[1]


def test_resume_reruns_stages_invalidated_by_new_input_or_settings(small):
    run_stages(small, PREPARATION_STAGES)
    run_stages(small, ["clean"])
    assert run_stages(small, PREPARATION_STAGES, resume=True) == ["features"]
    reconfigured_run = replace(
        small, settings=Settings(features=FeatureSpec(hash_slots=1000))
    )
    assert run_stages(reconfigured_run, PREPARATION_STAGES, resume=True) == ["features"]
    assert small.read(FEATURE_TABLE).first().features.size == 1010


def test_nonstandard_csv_layout_requires_any_layout_flag(spark, tmp_path):
    legacy_columns = [
        name.replace("reporting_airline", "uniquecarrier") for name in ESSENTIAL_COLUMNS
    ]
    write_landing_files(
        tmp_path / "raw",
        {"a.csv": make_csv_lines([flight(uniquecarrier="Z7")], legacy_columns[::-1])},
    )
    with pytest.raises(FileNotFoundError):
        main(["run", str(tmp_path)])
    main(["run", str(tmp_path), "--any-layout", "--stages", "ingest", "clean"])
    assert values(Run(spark, str(tmp_path)).read(CLEAN_TABLE), "reporting_airline") == [
        "Z7"
    ]
    assert {"tail_number", "carrierdelay"} < {
        *Run(spark, str(tmp_path)).read("flights_raw").columns
    }


def test_run_from_raw_table_without_ids_writes_partial_report(spark, tmp_path):
    raw_path = str(tmp_path / "given")
    raw_table(spark, make_learnable_flights(30)).drop(
        "flight_id", "distancegroup"
    ).write.parquet(raw_path)
    run = Run(spark, str(tmp_path / "run"))
    main(
        [
            "run",
            run.base,
            "--raw-table",
            raw_path,
            "--stages",
            "clean",
            "features",
            "report",
        ]
    )
    assert run.read(FEATURE_TABLE).count() == 30
    report = Path(run.report_path("report.md")).read_text()
    assert "| Flights loaded | n/a |" in report and "| Clean flights | 30 |" in report
    assert "| Distance |" in report and "| DistanceGroup |" not in report


def test_report_marks_missing_results_as_not_available(spark, tmp_path):
    run = Run(spark, str(tmp_path))
    run_stages(run, ["report"])
    assert Path(run.report_path("report.md")).read_text().count("Not available.") == 6


def test_rejects_unknown_stages_and_models(small):
    with pytest.raises(ValueError, match="unknown stages"):
        run_stages(small, ["polish"])
    with pytest.raises(ValueError, match="unknown models"):
        Settings(models={"forest": {}})


def test_builtin_job_runs_from_cli(spark, tmp_path):
    raw_table(spark, [flight(), flight()]).write.parquet(
        str(tmp_path / "flights_raw.parquet")
    )
    main(
        [
            "job",
            "monthly_distribution",
            str(tmp_path),
            "--output",
            str(tmp_path / "months"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "months")).collect(), [(3, 2)])


def test_every_builtin_job_is_documented():
    catalogue = (Path(__file__).parent.parent / "JOBS.md").read_text()
    for name, job in get_builtin_jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in catalogue
