"""Test the query plan properties that determine performance at scale."""

import re
from unittest.mock import patch

import pytest

from latebird.operators import roc
from latebird.queries import cleaning, evaluation, features, profiling, reports, weather
from tests.support import physical_plan, sample_dir


def get_final_plan(spark, job):
    """Run a job and return its physical plans, including the counts used for ROC cut points."""
    with patch.object(roc, "checkpoint", wraps=roc.checkpoint) as checkpoint_spy:
        result_df = job(spark, sample_dir("sf0.001"))
    result_df.collect()
    return "\n".join(
        map(
            physical_plan,
            [result_df, *(call.args[0] for call in checkpoint_spy.mock_calls)],
        )
    )


def test_cleaning_pushes_down_filters_and_prunes_columns(spark):
    plan = physical_plan(cleaning.read_clean(spark, sample_dir("sf0.001")))
    pushed_filters, columns = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    for predicate in (
        "EqualTo(cancelled,0.0)",
        "In(arrdel15",
        "LessThan(distance",
        "IsNotNull(origin)",
    ):
        assert predicate in pushed_filters
    assert len(columns.split(",")) == 17


@pytest.mark.parametrize(
    "job",
    [
        cleaning.cleaning_funnel,
        profiling.delay_rate_by_feature,
        profiling.carrier_monthly_performance,
        profiling.worst_routes_per_origin,
        profiling.approx_category_counts,
        features.hash_slot_dictionary,
        evaluation.exact_auc,
        evaluation.roc_curve_points,
        evaluation.youden_threshold,
        evaluation.metrics_by_segment,
        evaluation.threshold_sweep,
        reports.run_artifact_audit,
    ],
    ids=lambda job: job.__name__,
)
def test_input_is_scanned_once_and_partially_aggregated_before_shuffle(spark, job):
    operators = re.findall(
        r"FileScan|(?<!Reused)Exchange|partial_", get_final_plan(spark, job)
    )
    assert operators.count("FileScan") == 1
    assert operators[operators.index("FileScan") - 1] == "partial_"


@pytest.mark.parametrize(
    "job", [features.derive_flight_features, reports.report_metric_table]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, job):
    assert not re.search("Exchange|Python", get_final_plan(spark, job))


def test_weather_join_scans_each_table_once_and_avoids_expensive_joins(spark):
    plan = get_final_plan(spark, weather.flight_weather_features)
    assert plan.count("FileScan") == 2
    assert not re.search("NestedLoop|Cartesian|SortMergeJoin|SinglePartition", plan)
