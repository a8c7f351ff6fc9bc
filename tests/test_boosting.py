"""Tests comparing sparse gradient-boosted tree training with MLlib's implementation."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from latebird.ml import boosting, classifiers, placement
from latebird.ml.classifiers import BOOSTED_TREES, RANDOM_FOREST
from latebird.session import configured
from tests.support import values


def forbid_dense_fit():
    return patch.object(
        GBTClassifier, "fit", side_effect=AssertionError("rows were made dense")
    )


def fit_sparse(estimator, df):
    with configured(
        df.sparkSession, boosting.DENSE_ROWS_CONF_KEY, 0
    ), forbid_dense_fit():
        return classifiers.fit(estimator, df).classifier


def make_training_df(spark, num_rows, label_expr, *feature_exprs):
    vector = array_to_vector(
        F.array(*[F.expr(expr).cast("double") for expr in feature_exprs])
    )
    df = spark.range(num_rows, numPartitions=3)
    return df.select(
        vector.alias("features"), F.expr(label_expr).cast("int").alias("label")
    )


def assert_same_model(actual, expected, df):
    probability = classifiers.delay_probability()
    scores = [values(model.transform(df), probability) for model in (actual, expected)]
    np.testing.assert_allclose(*scores, atol=1e-10, rtol=0)
    importances = [model.featureImportances.toArray() for model in (actual, expected)]
    np.testing.assert_allclose(*importances, atol=1e-10, rtol=0)
    assert actual.treeWeights == expected.treeWeights


def test_large_input_stays_sparse_and_matches_mllib_sampled_thresholds(spark):
    features = [
        "hash(id, 1) % 1000",
        "IF(id % 5 = 0, pmod(hash(id, 2), 90), 0)",
        "id % 3",
        "7",
        "0",
    ]
    label = f"{features[0]} + 9 * {features[1]} + 200 * ({features[2]}) > hash(id, 3) % 2000"
    estimator = classifiers.estimator(BOOSTED_TREES, maxIter=2, maxDepth=5)
    with placement.cached(make_training_df(spark, 260_000, label, *features)) as df:
        batch_conf = configured(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100_000
        )
        with batch_conf, forbid_dense_fit():
            model = classifiers.fit(estimator, df).classifier
        assert_same_model(model, estimator.fit(df), df.limit(5000))


@pytest.mark.parametrize("label", ["1", "id % 4 = 0"])
def test_trees_stop_splitting_at_pure_nodes(spark, label):
    df = make_training_df(spark, 20, label, "id % 4", "0")
    estimator = classifiers.estimator(BOOSTED_TREES, maxIter=1)
    assert_same_model(fit_sparse(estimator, df), estimator.fit(df), df)


def test_rejects_non_finite_features(spark):
    df = make_training_df(spark, 20, "id % 2", "IF(id = 3, double('NaN'), id)")
    with pytest.raises(Exception, match="finite numbers"):
        fit_sparse(classifiers.estimator(BOOSTED_TREES), df)


def test_unsupported_estimators_and_params_fall_back_to_mllib(spark):
    assert boosting.supports_estimator(classifiers.estimator(BOOSTED_TREES, maxDepth=6))
    assert not boosting.supports_estimator(classifiers.estimator(RANDOM_FOREST))
    for params in ({"subsamplingRate": 0.5}, {"weightCol": "weight"}, {"maxDepth": 0}):
        assert not boosting.supports_estimator(
            classifiers.estimator(BOOSTED_TREES, **params)
        )
