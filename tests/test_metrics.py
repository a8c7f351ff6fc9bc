"""Tests comparing metrics with reference implementations, MLlib evaluators and known values."""

import random
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from latebird.ml import recalibration
from latebird.operators import comparison, confusion, roc
from latebird.sources.workspace import checkpoint
from tests.support import (
    NAN,
    assert_same_rows,
    index_by_key,
    pairwise_auc,
    table,
    values,
)

SCHEMA = "model string, label int, score double"


def _make_outcomes() -> dict[str, list[tuple[int, float]]]:
    rng = random.Random(11)
    smooth = [(int(rng.random() < n / 500), n / 400) for n in range(401)]
    return {
        "smooth": smooth,
        "tied": [(label, round(score, 1)) for label, score in smooth]
        + [(0, 0.5)] * 200,
        "crowded": [(label, 0.3 + score * 1e-12) for label, score in smooth],
        "backwards": [(1, 0.1), (0, 0.9), (0, 0.29), (1, 0.07)],
        "constant": [(0, 0.2), (0, 0.2), (1, 0.2)],
        "one_class": [(1, 0.0), (1, 0.57), (1, 1.0)],
    }


OUTCOMES = _make_outcomes()
MODELS_WITH_BOTH_CLASSES = [model for model in OUTCOMES if model != "one_class"]


def reference_roc_curve(model: str) -> list[tuple[int, int, float | None]]:
    """Return ``(fp, tp, threshold)`` for each threshold, starting with no predicted positives."""
    rows = OUTCOMES[model]
    points = [(0, 0, None)]
    for threshold in sorted({score for _, score in rows}, reverse=True):
        labels = [label for label, score in rows if score >= threshold]
        points.append((labels.count(0), labels.count(1), threshold))
    return points


@pytest.fixture(scope="module")
def predictions(spark):
    df = table(
        spark, SCHEMA, [(model, *row) for model in OUTCOMES for row in OUTCOMES[model]]
    )
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


@pytest.fixture(scope="module")
def curve(predictions):
    return checkpoint(roc.compute_roc_curve(predictions))


def test_filters_out_invalid_predictions(spark):
    valid = [(0.0, 1.0, [0.0, 1.0]), (1.0, 0.0, [1.0, 0.0, 7.0])]
    invalid = [(None, 0.0, [0.5, 0.5]), (2.0, 0.0, [0.5, 0.5]), (0.0, NAN, [0.5, 0.5])]
    invalid += [
        (0.0, 0.0, probs)
        for probs in (None, [], [0.5], [0.5, NAN], [0.5, None], [0.0, 1.1])
    ]
    schema = "label double, prediction double, probability array<double>"
    vectors_df = table(spark, schema, valid).withColumn(
        "probability", array_to_vector("probability")
    )
    for scored_df in (table(spark, schema, valid + invalid), vectors_df):
        assert values(confusion.get_valid_predictions(scored_df), "score") == [1, 0]


def test_metrics_of_known_confusion_matrices(spark):
    # Confusion matrices and AUC of the three standard models on a quarter's 271,329 test flights.
    recorded = [
        ("logistic_regression", 128570, 85578, 22746, 34435, 0.6433),
        ("random_forest", 121741, 92407, 20006, 37175, 0.6608),
        ("gbt", 123641, 90507, 21776, 35405, 0.6369),
    ]
    schema = "model string, tn bigint, fp bigint, fn bigint, tp bigint, auc_roc double"
    metrics_df = comparison.compute_model_metrics(table(spark, schema, recorded))
    assert metrics_df.select(
        "accuracy", "f1_score", "precision", "recall"
    ).collect() == [
        (0.6008, 0.6372, 0.7311, 0.6008),
        (0.5857, 0.6239, 0.7383, 0.5857),
        (0.5862, 0.6243, 0.7303, 0.5862),
    ]
    best = dict(
        comparison.flag_best_models(metrics_df)
        .filter("is_best")
        .select("metric", "model")
        .collect()
    )
    rf_best = dict.fromkeys(["auc_roc", "precision"], "random_forest")
    assert best == rf_best | dict.fromkeys(
        ["accuracy", "f1_score", "recall"], "logistic_regression"
    )


@pytest.mark.parametrize("model", ["tied", "constant"])
def test_metrics_match_mllib(predictions, model):
    df = predictions.filter(F.col("model") == model)
    metrics = comparison.compute_model_metrics(roc.counts_and_auc(df)).first()
    df = df.withColumn("prediction", F.col("prediction").cast("double"))
    evaluators = [
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0),
        *[
            MulticlassClassificationEvaluator(metricName=name)
            for name in ("accuracy", "f1", "weightedPrecision", "weightedRecall")
        ],
    ]
    expected = [evaluator.evaluate(df) for evaluator in evaluators]
    assert [metrics[name] for name in comparison.METRICS] == pytest.approx(
        expected, abs=0.00005
    )


def test_exact_auc_matches_pairwise_auc(predictions):
    expected = [
        (model, len({score for _, score in rows}), pairwise_auc(*zip(*rows)))
        for model, rows in OUTCOMES.items()
    ]
    auc_df = roc.counts_and_auc(predictions).select(
        "model", "distinct_scores", "auc_roc"
    )
    assert_same_rows(auc_df.collect(), expected)


def test_weights_are_equivalent_to_duplicate_rows(predictions):
    counts_df = predictions.groupBy(predictions.columns).agg(
        F.count("*").alias("copies")
    )
    weighted_df = roc.counts_and_auc(counts_df, weight="copies")
    assert_same_rows(weighted_df.collect(), roc.counts_and_auc(predictions).collect())


def test_estimated_auc_is_within_tolerance_across_score_distributions(predictions):
    estimates = index_by_key(roc.estimate_auc(predictions), "model")
    for model, rows in OUTCOMES.items():
        labels, scores = zip(*rows)
        expected_auc = pytest.approx(pairwise_auc(labels, scores), abs=0.0015)
        assert estimates[model][1:] == (labels.count(1), labels.count(0), expected_auc)
    assert estimates["constant"].auc_estimate == 0.5


def test_estimated_auc_is_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(0, 200_000, 1, 3).selectExpr(
        "'a' AS model",
        "int(id * 7919 % 1000 < id / 400) AS label",
        "pow(id / 2e5, 9) AS score",
    )
    exact_auc = (
        roc.counts_and_auc(df.withColumn("prediction", F.lit(0))).first().auc_roc
    )
    assert roc.estimate_auc(df).first().auc_estimate == pytest.approx(
        exact_auc, abs=0.0015
    )


def test_score_buckets_are_balanced_for_tightly_clustered_scores(spark):
    df = spark.range(50_000).selectExpr("0.3 + id * 1e-15 AS score")
    bucketizer = roc.fit_score_bucketizer(df)
    counts_df = bucketizer.transform(df).groupBy(bucketizer.getOutputCol()).count()
    assert max(values(counts_df, "count")) <= 50_000 / 8


def test_corner_points_drop_only_points_between_identical_steps(curve):
    expected = []
    for model in OUTCOMES:
        points = reference_roc_curve(model)
        negatives, positives, _ = points[-1]
        steps = [(b[0] - a[0], b[1] - a[1]) for a, b in zip(points, points[1:])]
        for i, (fp, tp, threshold) in enumerate(points):
            if i in (0, 1, len(steps)) or steps[i - 1] != steps[i]:
                fpr = fp / negatives if negatives else None
                expected.append((model, fp, tp, threshold, fpr, tp / positives))
    assert_same_rows(roc.corner_points(curve).collect(), expected)


def test_youden_point_is_first_maximum_of_j_statistic(curve):
    def find_best(model):
        points = reference_roc_curve(model)
        negatives, positives, _ = points[-1]
        return max(
            points, key=lambda p: Fraction(p[1], positives) - Fraction(p[0], negatives)
        )

    result_df = roc.youden_points(curve).select("model", "fp", "tp", "threshold")
    assert_same_rows(
        result_df.collect(),
        [(model, *find_best(model)) for model in MODELS_WITH_BOTH_CLASSES],
    )
    assert find_best("constant") == find_best("backwards") == (0, 0, None)


def test_chart_series_reports_max_tpr_within_each_fpr_limit(curve):
    expected = []
    for model in MODELS_WITH_BOTH_CLASSES:
        points = reference_roc_curve(model)
        negatives, positives, _ = points[-1]
        for pct in range(101):
            max_tp = max(tp for fp, tp, _ in points if 100 * fp <= pct * negatives)
            expected.append((model, pct, max_tp / positives, pct / 100))
    assert_same_rows(roc.chart_series(curve).collect(), expected)


def test_sweep_predicts_positive_only_strictly_above_threshold(predictions):
    expected = []
    for model, rows in OUTCOMES.items():
        for pct in range(1, 100):
            outcomes = [(label, int(score > pct / 100)) for label, score in rows]
            expected.append(
                (model, pct, *map(outcomes.count, confusion.CONFUSION_CELLS.values()))
            )
    assert_same_rows(
        [row[:6] for row in roc.threshold_sweep(predictions).collect()], expected
    )


def test_null_segment_value_excludes_row_from_that_segment_only(predictions):
    segments = {"all": F.lit("x"), "high": F.when(F.col("score") > 0.2, "x")}
    result_df = comparison.compute_segment_metrics(
        predictions.filter("model = 'backwards'"), segments
    )
    assert sorted(row[1:] for row in result_df.collect()) == [
        ("all", "x", 1, 1, 2, 0, 0.25, 0.0),
        ("high", "x", 1, 1, 0, 0, 0.5, None),
    ]


def test_sample_gives_duplicates_distinct_row_numbers_and_rounds_half_to_even(spark):
    rows = [
        *[("a", 0, 0.03125, 0, 2)] * 2,
        ("a", 1, 0.09375, 0, 1),
        ("b", 0, 0.0, 0, 0),
    ]
    scored_df = table(spark, f"{SCHEMA}, prediction int, flight_id bigint", rows)
    assert sorted(confusion.sample_predictions(scored_df, "a").collect()) == [
        (1, 1, 1, 0, 0.0938),
        (2, 2, 0, 0, 0.0312),
        (3, 2, 0, 0, 0.0312),
    ]


def test_calibration_pools_bins_that_violate_monotonicity(spark):
    labels = {0.1: [0, 0, 0, 1], 0.4: [1, 1], 0.6: [0, 0, 0, 1], 1.0: [1]}
    train_df = table(
        spark,
        SCHEMA,
        [("a", label, score) for score in labels for label in labels[score]],
    )
    expected = {0.0: 0.25, 0.39: 0.25, 0.4: 0.5, 0.6: 0.5, 0.99: 0.5, 1.0: 1.0}
    test_df = table(
        spark, SCHEMA, [*[("a", 0, score) for score in expected], ("unknown", 0, 0.5)]
    )
    calibrated_df = recalibration.apply_calibration(
        test_df, recalibration.fit_calibration(train_df)
    )
    assert dict(calibrated_df.select("score", "calibrated").collect()) == expected | {
        0.5: None
    }


def test_calibration_corrects_overestimated_scores_on_held_out_rows(spark):
    rng = random.Random(2)
    scores = [rng.random() for _ in range(20_000)]
    rows = [("a", int(rng.random() < score**3), score) for score in scores]
    calibration = recalibration.fit_calibration(table(spark, SCHEMA, rows[:10_000]))
    calibrated_df = recalibration.apply_calibration(
        table(spark, SCHEMA, rows[10_000:]), calibration
    )
    gain = recalibration.calibration_gain(calibrated_df).first()
    assert gain.mean_after == pytest.approx(gain.delay_rate, abs=0.015)
    assert gain.brier_after < 0.65 * gain.brier_before
