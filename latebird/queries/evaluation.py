"""Model evaluation queries over the predictions in the ``scored_flights`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.functions.arithmetic import round_metric
from latebird.ml import recalibration
from latebird.ml.classifiers import BOOSTED_TREES
from latebird.operators import comparison, confusion, roc, significance
from latebird.operators.sampling import DEFAULT_SAMPLER
from latebird.plans.run import Run
from latebird.schema import CARRIER
from latebird.sources.tables import export_csv, export_json, read_table
from latebird.sources.workspace import store

WITH_PREDICTIONS_SQL = """
WITH used AS (
    SELECT *, probability[2] AS score FROM scored_flights
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND score BETWEEN 0 AND 1
        AND NOT isnan(label + prediction + score))
"""

CELLS_SQL = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""

_WITH_ROC_CURVE_SQL = f"""
{WITH_PREDICTIONS_SQL},
steps AS (
    SELECT model, score, count(*) FILTER (label = 1) AS up, count(*) FILTER (label = 0) AS along
    FROM used GROUP BY ALL),
curve AS (
    SELECT model, score AS threshold, (sum(along) OVER down)::BIGINT AS fp,
        (sum(up) OVER down)::BIGINT AS tp, sum(along) OVER whole AS n, sum(up) OVER whole AS p,
        row_number() OVER down = 1
            OR [up, along] IS DISTINCT FROM lead([up, along]) OVER down AS kept
    FROM steps
    WINDOW whole AS (PARTITION BY model), down AS (PARTITION BY model ORDER BY score DESC)
    UNION ALL
    SELECT model, NULL, 0, 0, sum(along), sum(up), true FROM steps GROUP BY model)
"""

# Rank-sum (Mann-Whitney U) formula for ROC AUC. Requires each row's mean rank by score.
_AUC_SQL = """(sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""


def _mean_rank_sql(partition_keys: str) -> str:
    return f"""rank() OVER (PARTITION BY {partition_keys} ORDER BY score)
        + (count(*) OVER (PARTITION BY {partition_keys}, score) - 1) / 2 AS mean_rank"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.get_valid_predictions(
        read_table(spark, data_dir, "scored_flights")
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's four confusion matrix cells, labelled for plotting."""
    return confusion.unpivot_confusion_counts(
        confusion.confusion_counts(_read_predictions(spark, data_dir))
    )


CONFUSION_MATRICES_SQL = f"""
{WITH_PREDICTIONS_SQL}
SELECT model, cell, IF(cell IN ('fn', 'tp'), 'Delayed', 'On-time') AS actual,
    IF(cell IN ('fp', 'tp'), 'Delayed', 'On-time') AS predicted, flights
FROM (UNPIVOT (SELECT model, {CELLS_SQL} FROM used GROUP BY model)
    ON tn, fp, fn, tp INTO NAME cell VALUE flights)
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 to assess the minority (delayed) class."""
    return confusion.classification_report(
        confusion.confusion_counts(_read_predictions(spark, data_dir))
    )


PER_CLASS_METRICS_SQL = f"""
{WITH_PREDICTIONS_SQL}
SELECT model, class AS label, count(*) FILTER (used.label = class) AS true_rows,
    count(*) FILTER (prediction = class) AS predicted_rows,
    count(*) FILTER (used.label = class AND prediction = class) AS correct_rows,
    coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS class_precision,
    coalesce(correct_rows / nullif(true_rows, 0), 0) AS class_recall,
    coalesce(2 * correct_rows / nullif(true_rows + predicted_rows, 0), 0) AS class_f1
FROM (SELECT *, unnest([0, 1]) AS class FROM used) AS used GROUP BY model, class
"""


def weighted_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's confusion counts, accuracy and class-weighted metrics as JSON."""
    weighted_metrics = confusion.weighted_metrics()
    metrics_df = confusion.confusion_counts(_read_predictions(spark, data_dir)).select(
        "model",
        confusion.total_rows().alias("test_rows"),
        *confusion.CONFUSION_CELLS,
        round_metric(confusion.accuracy()).alias("accuracy"),
        *[
            round_metric(value).alias(f"weighted_{name}")
            for name, value in weighted_metrics.items()
        ],
    )
    return export_json(metrics_df, Run.of_session(spark).output_path("model_metrics"))


WEIGHTED_MODEL_METRICS_SQL = f"""
{WITH_PREDICTIONS_SQL}
SELECT * FROM (SELECT model, count(*) AS test_rows, {CELLS_SQL} FROM used GROUP BY model)
JOIN (
    SELECT model, round(sum(correct_rows) / sum(true_rows), 4) AS accuracy,
        round(sum(true_rows * class_precision) / sum(true_rows), 4) AS weighted_precision,
        round(sum(true_rows * class_recall) / sum(true_rows), 4) AS weighted_recall,
        round(sum(true_rows * class_f1) / sum(true_rows), 4) AS weighted_f1
    FROM ({PER_CLASS_METRICS_SQL}) GROUP BY model) USING (model)
"""


def exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, without binning or sampling."""
    return roc.counts_and_auc(_read_predictions(spark, data_dir)).selectExpr(
        "model",
        "fn + tp AS positives",
        "tn + fp AS negatives",
        "distinct_scores",
        "auc_roc",
    )


EXACT_AUC_SQL = f"""
{WITH_PREDICTIONS_SQL}
SELECT model, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
    count(DISTINCT score) AS distinct_scores, {_AUC_SQL} AS auc_roc
FROM (SELECT *, {_mean_rank_sql("model")} FROM used) GROUP BY model
"""


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.0015, shuffling sketches instead of scores."""
    return roc.estimate_auc(_read_predictions(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve, dropping intermediate collinear points."""
    return roc.corner_points(roc.compute_roc_curve(_read_predictions(spark, data_dir)))


ROC_CURVE_POINTS_SQL = f"""
{_WITH_ROC_CURVE_SQL}
SELECT model, fp, tp, threshold, fp / nullif(n, 0) AS fpr, tp / nullif(p, 0) AS tpr
FROM curve WHERE kept
"""


def roc_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to 1% steps of false positive rate for plotting."""
    return roc.chart_series(roc.compute_roc_curve(_read_predictions(spark, data_dir)))


ROC_CHART_SERIES_SQL = f"""
{_WITH_ROC_CURVE_SQL}
SELECT model, fpr_pct::INT AS fpr_pct, max(tp / p) AS tpr, fpr_pct / 100 AS baseline_tpr
FROM (SELECT *, unnest(range(101)) AS fpr_pct FROM curve WHERE n > 0 AND p > 0)
WHERE 100 * fp <= fpr_pct * n GROUP BY model, fpr_pct
"""


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises Youden's J (TPR - FPR) for each model."""
    return roc.youden_points(roc.compute_roc_curve(_read_predictions(spark, data_dir)))


YOUDEN_THRESHOLD_SQL = f"""
{_WITH_ROC_CURVE_SQL}
SELECT model, threshold, tp, fp, tp / p AS tpr, fp / n AS fpr, tp / p - fp / n AS youden_j
FROM curve WHERE n > 0 AND p > 0
QUALIFY row_number() OVER (
    PARTITION BY model ORDER BY tp * n - fp * p DESC, threshold DESC NULLS FIRST) = 1
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on five metrics and flag the best for each metric."""
    metrics_df = comparison.compute_model_metrics(
        roc.counts_and_auc(_read_predictions(spark, data_dir))
    )
    return comparison.flag_best_models(metrics_df)


MODEL_COMPARISON_SQL = f"""
SELECT *, coalesce(metric_value = max(metric_value) OVER (PARTITION BY metric), false) AS is_best
FROM (
    SELECT model, unnest(['auc_roc', 'accuracy', 'f1_score', 'precision', 'recall']) AS metric,
        unnest([round(auc_roc, 4), accuracy, weighted_f1, weighted_precision, weighted_recall])
            AS metric_value
    FROM ({EXACT_AUC_SQL}) JOIN ({WEIGHTED_MODEL_METRICS_SQL}) USING (model))
"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by carrier, origin and month to find underperforming segments."""
    segments = {
        CARRIER: F.col(CARRIER),
        "origin": F.col("origin"),
        "month": F.date_format("flightdate", "yyyy-MM"),
    }
    return comparison.compute_segment_metrics(
        _read_predictions(spark, data_dir), segments
    )


METRICS_BY_SEGMENT_SQL = f"""
{WITH_PREDICTIONS_SQL},
segmented AS (
    UNPIVOT (SELECT *, strftime(flightdate, '%Y-%m') AS month FROM used)
    ON reporting_airline, origin, month INTO NAME segment VALUE segment_value)
SELECT model, segment, segment_value, {CELLS_SQL}, avg((label = prediction)::INT) AS accuracy,
    {_AUC_SQL} AS auc_roc
FROM (SELECT *, {_mean_rank_sql("model, segment, segment_value")} FROM segmented)
GROUP BY model, segment, segment_value
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at thresholds from 1% to 99%."""
    return roc.threshold_sweep(_read_predictions(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
{WITH_PREDICTIONS_SQL},
flagged AS (
    SELECT model, label, threshold_pct, (score > threshold_pct / 100)::INT AS prediction
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM used))
SELECT model, threshold_pct, {CELLS_SQL},
    coalesce(tp / nullif(tp + fp, 0), 0) AS delayed_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS delayed_recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS delayed_f1
FROM flagged GROUP BY model, threshold_pct
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed delay rates in ten score bins."""
    return confusion.calibration(_read_predictions(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
{WITH_PREDICTIONS_SQL}
SELECT model, least(floor(score * 10), 9)::INT AS score_bin, count(*) AS flights,
    sum(label)::BIGINT AS delayed, avg(score) AS mean_score, avg(label) AS delay_rate,
    avg(pow(score - label, 2)) AS brier_score
FROM used GROUP BY ALL
"""


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a score calibration per model, then evaluate it on held-out flights."""
    predictions_df = _read_predictions(spark, data_dir)
    is_test = DEFAULT_SAMPLER.is_test()
    calibration_df = store(
        recalibration.fit_calibration(predictions_df.filter(~is_test)), "calibration"
    )
    calibrated_df = recalibration.apply_calibration(
        predictions_df.filter(is_test), calibration_df
    )
    return recalibration.calibration_gain(calibrated_df)


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 20 GBT predictions by flight ID as CSV for manual inspection."""
    sample_df = confusion.sample_predictions(
        _read_predictions(spark, data_dir), BOOSTED_TREES
    )
    return export_csv(sample_df, Run.of_session(spark).output_path("prediction_sample"))


PREDICTION_SAMPLE_SQL = f"""
{WITH_PREDICTIONS_SQL}
SELECT row_number() OVER (ORDER BY flight_id, score, label, prediction)::INT AS place, flight_id,
    label::INT AS label, prediction::INT AS prediction, round_even(score, 4) AS probability_delayed
FROM used WHERE model = 'gbt' QUALIFY place <= 20
"""


def model_auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DeLong's test for a difference in ROC AUC on the flights each model pair shares."""
    return significance.compare_auc(_read_predictions(spark, data_dir))


def _placement_value_sql(score_col: str) -> str:
    """Build SQL for the fraction of the opposite class scoring lower, counting ties as half."""
    cumulative_window = f"(PARTITION BY model_a, model_b ORDER BY {score_col})"
    tie_window = f"(PARTITION BY model_a, model_b, {score_col})"
    on_time_fraction, delayed_fraction = (
        f"(sum({indicator}) OVER {cumulative_window} - sum({indicator}) OVER {tie_window} / 2) / nullif(sum({indicator}) OVER pair, 0)"
        for indicator in ("1 - label", "label")
    )
    return f"IF(label = 1, {on_time_fraction}, {delayed_fraction})"


MODEL_AUC_SIGNIFICANCE_SQL = f"""
{WITH_PREDICTIONS_SQL},
cases AS (SELECT flight_id, label, model, max(score) AS score FROM used GROUP BY ALL),
shared AS (
    SELECT a.model AS model_a, b.model AS model_b, label, a.score AS score_a, b.score AS score_b
    FROM cases a JOIN cases b USING (flight_id, label) WHERE a.model < b.model),
placed AS (
    SELECT *, {_placement_value_sql("score_a")} AS a, {_placement_value_sql("score_b")} AS b
    FROM shared WINDOW pair AS (PARTITION BY model_a, model_b))
SELECT model_a, model_b, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(a - b) FILTER (label = 1) / positives
        + var_samp(a - b) FILTER (label = 0) / negatives) AS std_error,
    abs(auc_a - auc_b) > 1.96 * std_error AS is_significant
FROM placed GROUP BY model_a, model_b
"""
