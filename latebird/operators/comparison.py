"""Performance comparison across models and flight segments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.functions.arithmetic import round_metric
from latebird.operators import confusion, roc

# Metrics recorded for each model and used for comparison.
METRICS = ("auc_roc", "accuracy", "f1_score", "precision", "recall")


def compute_model_metrics(counts_and_auc: DataFrame) -> DataFrame:
    """Return each model's confusion counts and five metrics, rounded to 4 decimal places."""
    weighted = confusion.weighted_metrics()
    values = (
        F.col("auc_roc"),
        confusion.accuracy(),
        weighted["f1"],
        weighted["precision"],
        weighted["recall"],
    )
    rounded = [
        round_metric(value).alias(name)
        for name, value in zip(METRICS, values, strict=True)
    ]
    return counts_and_auc.select("model", *confusion.CONFUSION_CELLS, *rounded)


def flag_best_models(metrics_df: DataFrame) -> DataFrame:
    """Unpivot to one row per model and metric, and flag the best models, including ties."""
    value = F.col("metric_value")
    is_best = value == F.max(value).over(Window.partitionBy("metric"))
    return metrics_df.unpivot(
        "model", list(METRICS), "metric", "metric_value"
    ).withColumn("is_best", F.coalesce(is_best, F.lit(False)))


def compute_segment_metrics(
    predictions: DataFrame, segments: Mapping[str, Column]
) -> DataFrame:
    """Compute confusion counts, accuracy and ROC AUC per model and segment value.

    ``segments`` maps each segment name to a string expression.
    """
    keys = ["model", "segment", "segment_value"]
    segment_cols = [expr.alias(name) for name, expr in segments.items()]
    segmented = predictions.unpivot(
        ["model", "label", "prediction", "score"],
        segment_cols,
        "segment",
        "segment_value",
    ).filter(F.isnotnull("segment_value"))
    return roc.counts_and_auc(
        segmented, keys, roc.fit_score_bucketizer(predictions)
    ).select(
        *keys,
        *confusion.CONFUSION_CELLS,
        confusion.accuracy().alias("accuracy"),
        "auc_roc"
    )
