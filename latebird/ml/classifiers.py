"""Training and scoring utilities for the three standard classifiers."""

import time
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.functions.vectors import get_class_value
from latebird.ml import boosting
from latebird.operators.sampling import LABEL_COL
from latebird.sources.tables import from_records

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "gbt"

# Estimator class and default hyperparameters for each standard model, in reporting order.
STANDARD_MODELS = {
    LOGISTIC_REGRESSION: (
        LogisticRegression,
        {"maxIter": 20, "regParam": 0.01, "elasticNetParam": 0.0},
    ),
    RANDOM_FOREST: (
        RandomForestClassifier,
        {
            "numTrees": 50,
            "maxDepth": 10,
            "minInstancesPerNode": 5,
            "featureSubsetStrategy": "sqrt",
            "seed": 42,
            # Cache each row's node IDs between levels. These two settings do not affect the model.
            "cacheNodeIds": True,
            "checkpointInterval": 20,
        },
    ),
    BOOSTED_TREES: (
        GBTClassifier,
        {"maxIter": 3, "maxDepth": 4, "stepSize": 0.1, "seed": 42},
    ),
}

# A flight is classified as delayed if its delay probability exceeds this threshold.
DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class FitResult:
    """A fitted classifier and its training time in seconds."""

    classifier: Model
    seconds: float

    def after(self, feature_pipeline: PipelineModel) -> PipelineModel:
        """Append the classifier to the feature pipeline so both save and load as one model."""
        return PipelineModel([*feature_pipeline.stages, self.classifier])


def estimator(name: str, **settings: object) -> Estimator:
    """Create the named standard estimator, overriding its defaults with ``settings``."""
    estimator_cls, default_settings = STANDARD_MODELS[name]
    return estimator_cls(**(default_settings | settings))


def is_tree_based(ml_estimator: Estimator) -> bool:
    """Return whether the estimator is a decision tree or tree ensemble."""
    return ml_estimator.hasParam("maxDepth")


def fit(
    ml_estimator: Estimator, train_df: DataFrame, num_classes: int = 2
) -> FitResult:
    """Fit a classifier on the ``features`` and ``label`` columns."""
    # Declaring the class count saves a pass and gives even absent classes a probability.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    annotated_df = train_df.withMetadata(LABEL_COL, label_metadata)
    start_time = time.perf_counter()
    if boosting.supports_estimator(ml_estimator):
        classifier = boosting.fit(ml_estimator, annotated_df)
    else:
        classifier = ml_estimator.fit(annotated_df)
    elapsed_seconds = time.perf_counter() - start_time
    _drop_training_summary(classifier, train_df.sparkSession)
    return FitResult(classifier, round(elapsed_seconds, 2))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing model at ``path``."""
    model.write().overwrite().save(path)


def delay_probability(probability_col: str = "probability") -> Column:
    """Extract the delay probability from a binary classifier's probability vector."""
    return get_class_value(probability_col, 1)


def predicted_label(probability_col: str) -> Column:
    """Return 1 where the delay probability exceeds the decision threshold, otherwise 0."""
    return (F.col(probability_col) > DECISION_THRESHOLD).cast("int")


def predict_with_all(
    classifiers: Mapping[str, Model],
    df: DataFrame,
    keep_cols: Sequence[str] = (LABEL_COL,),
) -> DataFrame:
    """Return ``score`` and ``prediction`` per input row and ``model``, using a single scan."""
    scores = []
    for index, (name, classifier) in enumerate(classifiers.items()):
        score = delay_probability().alias(f"score_{index}")
        df = classifier.transform(df).select(*df.columns, score)
        scores.append(
            F.struct(F.lit(name).alias("model"), F.col(f"score_{index}").alias("score"))
        )
    stacked_df = df.select(*keep_cols, F.inline(F.array(*scores)))
    return stacked_df.withColumn("prediction", predicted_label("score"))


def tree_count(classifier: Model) -> int:
    """Return the number of trees in an ensemble, or 0 for other models."""
    return getattr(classifier, "getNumTrees", 0)


def top_feature_importances(
    spark: SparkSession, ensemble: Model, slot_names: Sequence[str], top_n: int = 15
) -> DataFrame:
    """Return a tree ensemble's most important slots, labelling unnamed ones ``feature_N``."""
    importances = ensemble.featureImportances.toArray().tolist()
    used = [slot for slot, importance in enumerate(importances) if importance > 0]
    name_by_slot = dict(enumerate(slot_names))
    records = [
        {
            "place": rank,
            "slot": slot,
            "feature_name": name_by_slot.get(slot, f"feature_{slot}"),
            "importance": importances[slot],
        }
        for rank, slot in enumerate(
            sorted(used, key=lambda slot: -importances[slot])[:top_n], 1
        )
    ]
    schema = "place int, slot int, feature_name string, importance double"
    return from_records(spark, records, schema)


def _drop_training_summary(classifier: Model, spark: SparkSession) -> None:
    """Drop the training summary so it is not serialised with the model for every scoring task.

    The summary references the session, which Spark 4.1 cannot serialise once an ``Observation``
    has been used. MLlib has no public API for this, so it is a no-op if the private one is missing.
    """
    with suppress(AttributeError, Py4JError):
        if classifier.hasSummary:
            classifier._java_obj.setSummary(spark._jvm.scala.Option.empty())
