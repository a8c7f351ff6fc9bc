"""Distributed ROC curves, AUC and threshold selection for test sets of any size.

A ROC curve is a cumulative sum over sorted scores, which a plain window would compute in one
task per model. Instead, rows are aggregated by score and split at quantiles into buckets of
similar size. Cumulative sums run in parallel within each bucket and are then offset using one
row of totals per bucket. Bucket boundaries affect performance but never results.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from latebird.operators.confusion import (
    BY_MODEL,
    CONFUSION_CELLS,
    class_metrics,
    confusion_counts,
)
from latebird.session import get_shuffle_parallelism
from latebird.sources.workspace import checkpoint

_SCORE_RANGE_COL = "score_range"
_SAMPLES_PER_SPLIT = 64
_SKETCHES_PER_CLASS = 64


def fit_score_bucketizer(predictions_df: DataFrame) -> Bucketizer:
    """Return a Bucketizer that splits scores into buckets with similar row counts.

    As in Spark's range partitioning, the boundaries are estimated from a fixed-size sample.
    """
    num_buckets = 2 * get_shuffle_parallelism(predictions_df.sparkSession)
    sample_size = _SAMPLES_PER_SPLIT * num_buckets
    sample_df = predictions_df.select("score").sample(
        sample_size / max(sample_size, predictions_df.count()), seed=0
    )
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    boundaries = set(
        sample_df.approxQuantile("score", probabilities, 0.25 / num_buckets)
    ) or {0.5}
    splits = [float("-inf"), *sorted(boundaries), float("inf")]
    return Bucketizer(splits=splits, inputCol="score", outputCol=_SCORE_RANGE_COL)


def counts_and_auc(
    predictions_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    ranges: Bucketizer | None = None,
    weight: str = "1",
) -> DataFrame:
    """Compute each group's confusion counts, ``distinct_scores`` and exact ``auc_roc``.

    AUC is the fraction of (delayed, on-time) pairs that are concordant, meaning the delayed row
    scores higher. Ties count as half. AUC is null if either class is absent.
    """
    positives = F.col("tp") + F.col("fn")
    negatives = F.col("tn") + F.col("fp")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in (*CONFUSION_CELLS, "distinct_scores", "pairs_won")
    ]

    def merge_partials(
        partials_df: DataFrame, keys: Sequence[str], order: str
    ) -> DataFrame:
        """Sum ordered partial aggregates, adding the concordant pairs that span two of them."""
        positives_above = (
            F.sum(positives).over(_cumulative_window(keys, order)) - positives
        )
        concordant_pairs = (
            F.col("pairs_won") + negatives.cast("double") * positives_above
        )
        return (
            partials_df.withColumn("pairs_won", concordant_pairs)
            .groupBy(*keys)
            .agg(*sum_exprs)
        )

    score_counts_df = _bucketize_scores(
        confusion_counts(predictions_df, [*by, "score"], weight), ranges
    ).withColumns({"distinct_scores": F.lit(1), "pairs_won": negatives / 2 * positives})
    totals_df = merge_partials(
        merge_partials(score_counts_df, [*by, _SCORE_RANGE_COL], "score"),
        by,
        _SCORE_RANGE_COL,
    )
    auc = F.try_divide("pairs_won", negatives.cast("double") * positives)
    return totals_df.select(
        *by, *CONFUSION_CELLS, "distinct_scores", auc.alias("auc_roc")
    )


def estimate_auc(
    predictions_df: DataFrame, by: Sequence[str] = BY_MODEL, num_bins: int = 1000
) -> DataFrame:
    """Return each group's class counts and AUC to within ``1.5 / num_bins``, in a single pass.

    Each class is summarised by evenly spaced score quantiles, which shifts its CDF by at most
    ``0.75 / num_bins`` regardless of skew or ties. Classes are sketched in independent
    subgroups so that no single task has to merge the sketches of the whole input.
    """
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_bins}D' for i in range(num_bins))})"
    )
    quantiles = F.percentile_approx("score", midpoints, 4 * num_bins)
    weighted_scores_df = (
        predictions_df.withColumn("part", F.spark_partition_id() % _SKETCHES_PER_CLASS)
        .groupBy(*by, "label", "part")
        .agg(F.count("*").alias("weight"), quantiles.alias("scores"))
        .select(*by, "label", "weight", F.explode("scores").alias("score"))
        .repartition(*by)
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    concordant_pairs = negatives * (
        F.sum(positives).over(_cumulative_window(by, "score")) - positives / 2
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        _count_classes(weighted_scores_df, [*by, "score"], weight=F.col("weight"))
        .withColumn("pairs_won", concordant_pairs)
        .groupBy(*by)
        .agg(
            F.expr(f"sum(positives) DIV {num_bins}").alias("positives"),
            F.expr(f"sum(negatives) DIV {num_bins}").alias("negatives"),
            F.try_divide(F.least(F.sum("pairs_won"), total_pairs), total_pairs).alias(
                "auc_estimate"
            ),
        )
    )


def compute_roc_curve(
    predictions_df: DataFrame, ranges: Bucketizer | None = None, **extra_aggs: Column
) -> DataFrame:
    """Compute one ROC point per model and distinct score.

    ``tp`` and ``fp`` count the rows that score at least ``threshold``, out of ``all_positives``
    and ``all_negatives``; ``tied`` counts those equal to it. ``is_corner`` is false if the next
    step is identical to this one. ``extra_aggs`` adds named aggregates over each point's tied rows.
    """
    keys = ["model", _SCORE_RANGE_COL]
    # Filter nulls up front. The join would push this filter to one side only, causing two scans.
    non_null_df = predictions_df.filter("model IS NOT NULL AND score IS NOT NULL")
    points_df = _bucketize_scores(
        _count_classes(non_null_df, ["model", "score"], **extra_aggs), ranges
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    step = F.struct(positives, negatives)

    model_window = Window.partitionBy("model")
    bucket_window = _cumulative_window(["model"], _SCORE_RANGE_COL)
    bucket_offsets_df = (
        points_df.groupBy(keys)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.struct(
                F.max_by(positives, "score").alias("positives"),
                F.max_by(negatives, "score").alias("negatives"),
            ).alias("first_step"),
        )
        .select(
            *keys,
            (F.sum(positives).over(bucket_window) - positives).alias("tp_above"),
            (F.sum(negatives).over(bucket_window) - negatives).alias("fp_above"),
            F.sum(positives).over(model_window).alias("all_positives"),
            F.sum(negatives).over(model_window).alias("all_negatives"),
            F.lead("first_step")
            .over(_descending_window(["model"], _SCORE_RANGE_COL))
            .alias("step_below"),
        )
    )

    score_window = _cumulative_window(keys, "score")
    tp = F.col("tp_above") + F.col("tp_within")
    fp = F.col("fp_above") + F.col("fp_within")
    is_first = tp + fp == positives + negatives
    matches_next_step = step.eqNullSafe(F.coalesce("next_step", "step_below"))
    within_bucket_cols = {
        "tp_within": F.sum(positives).over(score_window),
        "fp_within": F.sum(negatives).over(score_window),
        "next_step": F.lead(step).over(_descending_window(keys, "score")),
    }
    return (
        points_df.withColumns(within_bucket_cols)
        .join(bucket_offsets_df, keys)
        .select(
            "model",
            fp.alias("fp"),
            tp.alias("tp"),
            F.col("score").alias("threshold"),
            "all_positives",
            "all_negatives",
            step.alias("tied"),
            is_first.alias("is_first"),
            (is_first | ~matches_next_step).alias("is_corner"),
            *extra_aggs,
        )
    )


def corner_points(curve_df: DataFrame) -> DataFrame:
    """Return the origin and corner points needed to plot the curve, with ``fpr`` and ``tpr``."""
    points_df = _prepend_origin(curve_df.filter("is_corner")).withColumns(_roc_rates())
    return points_df.select("model", "fp", "tp", "threshold", "fpr", "tpr")


def youden_points(curve_df: DataFrame) -> DataFrame:
    """Return each model's point of maximum Youden's J, breaking ties by highest threshold.

    J (``tpr - fpr``) is compared exactly. If never positive, return the origin (null threshold).
    """

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(18, 0)")

    scaled_j = to_decimal("tp") * to_decimal("all_negatives") - to_decimal(
        "fp"
    ) * to_decimal("all_positives")
    point = F.struct("threshold", "tp", "fp", "all_positives", "all_negatives")
    return (
        _prepend_origin(_filter_both_classes_present(curve_df).filter("is_corner"))
        .groupBy("model")
        .agg(F.max_by(point, F.struct(scaled_j, -F.col("tp"))).alias("best"))
        .select("model", "best.*")
        .withColumns(_roc_rates())
        .select("model", "threshold", "tp", "fp", "tpr", "fpr")
        .withColumn("youden_j", F.col("tpr") - F.col("fpr"))
    )


def chart_series(curve_df: DataFrame) -> DataFrame:
    """Return the maximum ``tpr`` at or below each whole-percent false positive rate."""
    fpr_pct_ceiling = F.expr(
        "CAST((100 * fp + all_negatives - 1) DIV all_negatives AS INT)"
    )
    steps_df = (
        _filter_both_classes_present(curve_df)
        .groupBy("model", fpr_pct_ceiling.alias("pct"))
        .agg(F.max(_roc_rates()["tpr"]).alias("tpr"))
    )
    return _expand_to_percent_grid(steps_df, 0, 100).select(
        "model",
        F.col("pct").alias("fpr_pct"),
        F.coalesce(F.array_max("reached.tpr"), F.lit(0.0)).alias("tpr"),
        (F.col("pct") / 100).alias("baseline_tpr"),
    )


def threshold_sweep(predictions_df: DataFrame) -> DataFrame:
    """Compute confusion counts and delayed-class metrics for ``score > threshold`` at 1% to 99%."""
    score = F.col("score")
    nearest_pct = F.rint(score * 100)
    score_pct_ceiling = nearest_pct.cast("int") + (score > nearest_pct / 100).cast(
        "int"
    )
    steps_df = _count_classes(
        predictions_df.withColumn("pct", score_pct_ceiling), ["model", "pct"]
    )

    def sum_array(array_col: str) -> Column:
        return F.aggregate(array_col, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    tn = sum_array("reached.negatives")
    fn = sum_array("reached.positives")
    confusion_df = _expand_to_percent_grid(steps_df, 1, 99).select(
        "model",
        F.col("pct").alias("threshold_pct"),
        tn.alias("tn"),
        (sum_array("steps.negatives") - tn).alias("fp"),
        fn.alias("fn"),
        (sum_array("steps.positives") - fn).alias("tp"),
    )
    delayed_metrics = class_metrics(1)
    return confusion_df.withColumns(
        {
            f"delayed_{name}": delayed_metrics[f"class_{name}"]
            for name in ("precision", "recall", "f1")
        }
    )


def _descending_window(keys: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.desc(order))


def _cumulative_window(keys: Sequence[str], order: str) -> WindowSpec:
    return _descending_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _bucketize_scores(counts_df: DataFrame, ranges: Bucketizer | None) -> DataFrame:
    """Bucket aggregated scores. Default splits are fitted on the counts to avoid a second scan."""
    if ranges is None:
        counts_df = checkpoint(counts_df)
        ranges = fit_score_bucketizer(counts_df)
    return ranges.transform(counts_df)


def _count_classes(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1, **extra_aggs: Column
) -> DataFrame:
    label = F.col("label")
    return rows.groupBy(*keys).agg(
        F.sum(label * weight).alias("positives"),
        F.sum((1 - label) * weight).alias("negatives"),
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
    )


def _roc_rates() -> dict[str, Column]:
    return {
        "fpr": F.try_divide("fp", "all_negatives"),
        "tpr": F.try_divide("tp", "all_positives"),
    }


def _filter_both_classes_present(curve_df: DataFrame) -> DataFrame:
    return curve_df.filter("all_positives > 0 AND all_negatives > 0")


def _prepend_origin(curve_df: DataFrame) -> DataFrame:
    """Insert the origin (no predicted positives) before each model's first point."""
    point = F.struct("fp", "tp", "threshold")
    origin = F.expr("struct(0L AS fp, 0L AS tp, CAST(NULL AS DOUBLE) AS threshold)")
    points = F.when(F.col("is_first"), F.array(origin, point)).otherwise(F.array(point))
    return curve_df.select("model", "all_positives", "all_negatives", F.inline(points))


def _expand_to_percent_grid(
    steps_df: DataFrame, min_pct: int, max_pct: int
) -> DataFrame:
    """Return a row per model and ``pct``: all ``steps`` (max 101) and those ``reached`` by it."""
    collected_df = steps_df.groupBy("model").agg(
        F.collect_list(F.struct(*steps_df.drop("model").columns)).alias("steps")
    )
    grid_df = collected_df.withColumn(
        "pct", F.explode(F.sequence(F.lit(min_pct), F.lit(max_pct)))
    )
    steps_up_to_pct = F.filter("steps", lambda step: step["pct"] <= F.col("pct"))
    return grid_df.withColumn("reached", steps_up_to_pct)
