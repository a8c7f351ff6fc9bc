"""Test reports built from stage summaries. The malformed JSON documents are synthetic."""

import json
from datetime import datetime

from latebird.operators import summaries
from latebird.operators.summaries import (
    ALL_METRICS,
    DATASET_SUMMARY,
    PREPROCESSING_STATS,
    TRAIN_RESULTS,
)
from tests.support import index_by_key, table

SCHEMA = "run_id bigint, artifact string, body string, written_at timestamp_ntz"


def make_summary_df(spark, artifact, document):
    return table(spark, SCHEMA, [(1, artifact, json.dumps(document, indent=2))])


def test_malformed_summary_or_value_does_not_affect_other_fields(spark):
    rows = [
        (1, DATASET_SUMMARY, '{"total_rows": "100", "total_cols": 110}'),
        (1, PREPROCESSING_STATS, '{"final_rows": 8.5, "class_distribution": {"1": 4}}'),
        (1, TRAIN_RESULTS, '{"train_count": 6, "test_count": 2'),
        (
            1,
            ALL_METRICS,
            '{"z": {"auc_roc": 0.7}, "a": {"auc_roc": 0.7, "f1_score": 0.1}, "m": 3}',
        ),
        (2, "notes", None),
    ]
    facts = index_by_key(summaries.run_facts(table(spark, SCHEMA, rows)), "run_id")
    assert facts[1][1:] == (
        None,
        110,
        None,
        0,
        4,
        100.0,
        None,
        None,
        "z",
        0.7,
        "a",
        0.1,
    )
    assert facts[2][1:] == (None, None, None, 0, 0, 0.0, *[None] * 6)


def test_metrics_within_tolerance_tie_for_best(spark):
    metrics = {
        "gbt": {"recall": 0.5, "accuracy": "high"},
        "other": {"recall": 0.4999995},
        "random_forest": {"recall": 0.499998, "accuracy": 1},
        "broken": [1],
    }
    metrics_df = summaries.metric_table(
        make_summary_df(spark, ALL_METRICS, metrics)
    ).drop("run_id", "model")
    assert sorted(metrics_df.collect()) == [
        ("accuracy", "Random Forest", 1.0, True),
        ("recall", "Gradient Boosted Trees", 0.5, True),
        ("recall", "Random Forest", 0.499998, False),
        ("recall", "other", 0.4999995, True),
    ]


def test_confusion_cells_skip_missing_and_invalid_counts(spark):
    metrics = {"a": {"confusion_matrix": {"fp": 3, "tp": "many"}}, "b": {}}
    cells_df = summaries.confusion_cells(make_summary_df(spark, ALL_METRICS, metrics))
    assert cells_df.collect() == [(1, "a", "fp", "On-time", "Delayed", 3)]


def test_training_times_include_models_with_missing_duration(spark):
    results = {
        "train_count": 6,
        "models": {"deep_NET": {"training_time_sec": 2}, "gbt": None},
    }
    times_df = summaries.training_times(make_summary_df(spark, TRAIN_RESULTS, results))
    assert times_df.collect() == [
        (1, "deep_NET", "Deep Net", 2.0, 6, None),
        (1, "gbt", "Gbt", None, 6, None),
    ]


def test_audit_flags_rerun_from_first_invalid_summary(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    rows = [
        (1, DATASET_SUMMARY, "{}", late),
        (1, PREPROCESSING_STATS, "{}", early),
        (1, TRAIN_RESULTS, "{}", late),
        (2, PREPROCESSING_STATS, "{", late),
        (2, TRAIN_RESULTS, "{}", early),
        (2, ALL_METRICS, None, early),
    ]
    audit = index_by_key(
        summaries.audit_summaries(table(spark, SCHEMA, rows)), "run_id", "artifact"
    )
    first_run, second_run = (
        [audit[run_id, name][2:] for name in summaries.SUMMARY_SCHEMAS]
        for run_id in (1, 2)
    )
    assert first_run == [
        ("ok", False),
        ("stale", True),
        ("ok", True),
        ("missing", True),
    ]
    assert [status for status, _ in second_run] == [
        "missing",
        "unreadable",
        "stale",
        "unreadable",
    ]


def test_json_encoded_string_is_not_parsed_as_object(spark):
    document = {
        "gbt": '{"auc_roc": 0.9}',
        "rf": [{"auc_roc": 0.8}],
        "lr": {"a": ":", "auc_roc": 0.6},
    }
    artifacts_df = make_summary_df(spark, ALL_METRICS, document)
    assert [row.model for row in summaries.metric_table(artifacts_df).collect()] == [
        "lr"
    ]
    assert summaries.run_facts(artifacts_df).first().best_auc_model == "lr"
