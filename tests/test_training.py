"""Tests for training data partitioning, odds ratios and feature permutation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from latebird.functions.schedule import with_derived_features
from latebird.ml import permutation, placement
from latebird.ml.classifiers import LOGISTIC_REGRESSION, STANDARD_MODELS
from latebird.ml.features import DEFAULT_SPEC, NUMERIC_FEATURES, fit_features
from latebird.ml.odds import odds_ratios
from latebird.operators.sampling import with_label
from latebird.sources.workspace import checkpoint
from tests.made_up import raw_table
from tests.support import values


@pytest.mark.parametrize("rows", [3, 600_000])
def test_training_data_uses_requested_or_default_partition_count_at_any_size(
    spark, rows
):
    df = spark.range(rows)
    assert placement.spread(df, 5).rdd.getNumPartitions() == 5
    assert placement.spread(df).rdd.getNumPartitions() == 8


def test_odds_ratios_match_newtons_method_solution(learnable):
    flights_df = learnable.withColumn("dayofmonth", F.lit(7))
    pdf = with_derived_features(flights_df).toPandas()
    features = pdf[list(NUMERIC_FEATURES)]
    X = ((features - features.mean()) / features.std()).fillna(0).assign(intercept=1.0)
    l2_penalty = np.diag([0.01] * 10 + [0])
    weights = np.zeros(11)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-X @ weights))
        gradient = X.T @ (probs - pdf.arrdel15) / len(pdf) + l2_penalty @ weights
        hessian = (X.T * (probs * (1 - probs))) @ X / len(pdf) + l2_penalty
        weights -= np.linalg.solve(hessian, gradient)
    expected = dict(zip(X.columns, np.exp(weights)))
    assert dict(odds_ratios(flights_df).collect()) == pytest.approx(expected, rel=0.001)
    assert odds_ratios(flights_df.where("arrdel15 = 1")).collect() == []


def test_permutes_feature_group_across_flights_and_preserves_other_columns(learnable):
    flights_df = with_label(learnable.union(learnable))
    pdf = permutation.permute_feature_groups(
        flights_df, {"time": ["crsdeptime"]}
    ).toPandas()
    baseline, permuted = (
        pdf[pdf.part.isna() == is_baseline]
        .drop(columns="part")
        .set_index("flight_id")
        .sort_index()
        for is_baseline in (True, False)
    )
    assert baseline.copies.sum() == flights_df.count()
    assert baseline.drop(columns="crsdeptime").equals(
        permuted.drop(columns="crsdeptime")
    )
    assert sorted(baseline.crsdeptime) == sorted(permuted.crsdeptime)
    assert abs(baseline.crsdeptime.corr(permuted.crsdeptime)) < 0.05
