"""Classification metrics derived from the confusion matrix.

The input is a table of predictions with ``model``, ``label``, ``prediction`` and ``score`` (the
probability of delay). All models are evaluated together, and delayed is the positive class.
"""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.arithmetic import ratio_or_zero
from latebird.operators.profiling import top_n_rows
from latebird.schema import FLIGHT_ID

BY_MODEL = ("model",)

# Confusion matrix cells mapped to (label, prediction), and class names indexed by label.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CLASS_NAMES = ("On-time", "Delayed")


def get_valid_predictions(scored: DataFrame) -> DataFrame:
    """Extract ``score`` from a ``probability`` vector or array and drop invalid rows."""
    probabilities = F.col("probability")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        probabilities = vector_to_array(probabilities)
    label = F.col("label")
    prediction = F.col("prediction")
    score = F.get(probabilities, 1)
    return scored.filter(
        label.isin(0, 1) & prediction.isin(0, 1) & score.between(0, 1)
    ).withColumns(
        {
            "label": label.try_cast("int"),
            "prediction": prediction.try_cast("int"),
            "score": score,
        }
    )


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, weight: str = "1"
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Also supports streaming DataFrames.

    ``weight`` may name a column holding the number of predictions each row represents.
    """
    cells = [
        F.expr(
            f"sum(IF(label = {label} AND prediction = {prediction}, {weight}, 0)) AS {cell}"
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return predictions.groupBy(*by).agg(*cells)


def unpivot_confusion_counts(
    counts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Unpivot confusion counts to four rows per group, with actual and predicted class names."""
    cells = [
        F.struct(
            F.lit(cell).alias("cell"),
            F.lit(CLASS_NAMES[label]).alias("actual"),
            F.lit(CLASS_NAMES[prediction]).alias("predicted"),
            F.col(cell).alias("flights"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return counts.select(*by, F.inline(F.array(*cells)))


def classification_report(counts: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute precision, recall and F1 from confusion counts, with one row per group and class."""
    class_structs = [
        F.struct(
            F.lit(label).alias("label"),
            *[value.alias(name) for name, value in class_metrics(label).items()],
        )
        for label in (0, 1)
    ]
    return counts.select(*by, F.inline(F.array(*class_structs)))


def total_rows() -> Column:
    """Return the sum of the four confusion matrix cells."""
    return F.expr(" + ".join(CONFUSION_CELLS))


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    return (F.col("tn") + F.col("tp")) / total_rows()


def class_metrics(label: int) -> dict[str, Column]:
    """Return row counts, precision, recall and F1 for one class. Undefined ratios are 0."""
    tp, fn, fp = map(F.col, ("tp", "fn", "fp") if label else ("tn", "fp", "fn"))
    true_rows, predicted_rows = tp + fn, tp + fp
    return {
        "true_rows": true_rows,
        "predicted_rows": predicted_rows,
        "correct_rows": tp,
        "class_precision": ratio_or_zero(tp, predicted_rows),
        "class_recall": ratio_or_zero(tp, true_rows),
        "class_f1": ratio_or_zero(2 * tp, true_rows + predicted_rows),
    }


def weighted_metrics() -> dict[str, Column]:
    """Return ``precision``, ``recall`` and ``f1`` as support-weighted averages of both classes."""
    per_class = [class_metrics(0), class_metrics(1)]

    def weighted_average(metric: str) -> Column:
        return (
            sum(stats["true_rows"] * stats[metric] for stats in per_class)
            / total_rows()
        )

    return {
        name: weighted_average(f"class_{name}")
        for name in ("precision", "recall", "f1")
    }


def score_bin(bins: int) -> Column:
    """Return the score's zero-based, equal-width bin index. A score of 1 falls in the last bin."""
    return (
        F.least(F.floor(F.col("score") * bins), F.lit(bins - 1))
        .cast("int")
        .alias("score_bin")
    )


def calibration(
    predictions: DataFrame, bins: int = 10, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the mean score, observed delay rate and Brier score for each non-empty score bin."""
    error = F.col("score") - F.col("label")
    return predictions.groupBy(*by, score_bin(bins)).agg(
        F.count("*").alias("flights"),
        F.sum("label").alias("delayed"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("delay_rate"),
        F.avg(error * error).alias("brier_score"),
    )


def sample_predictions(predictions: DataFrame, model: str, size: int = 20) -> DataFrame:
    """Return a model's first ``size`` predictions by flight ID, regardless of storage order."""
    sort_cols = [FLIGHT_ID, "score", "label", "prediction"]
    sample = top_n_rows(
        predictions.filter(F.col("model") == model).select(sort_cols), sort_cols, size
    )
    return sample.select(
        "place",
        FLIGHT_ID,
        "label",
        "prediction",
        F.bround("score", 4).alias("probability_delayed"),
    )
