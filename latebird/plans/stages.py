"""The five pipeline stages, from CSV ingestion to model evaluation.

Each stage reads upstream outputs from the run's storage and overwrites its own, so it can be run
independently and rerun safely. Stages collect only one row per rule, column or model to the driver.
"""

from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.functions.arithmetic import round_metric
from latebird.ml import classifiers, placement
from latebird.ml.classifiers import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    STANDARD_MODELS,
    FitResult,
)
from latebird.ml.features import FEATURES_COL, FeatureSpec, apply_model, fit_features
from latebird.operators import cleaning, confusion, csv_lines, profiling, roc, summaries
from latebird.operators.comparison import METRICS, compute_model_metrics
from latebird.operators.sampling import LABEL_COL, ClassCounts, with_label
from latebird.plans.run import (
    CLEAN_TABLE,
    FEATURE_TABLE,
    IMPORTANCE_TABLE,
    PREDICTION_TABLE,
    RAW_TABLE,
    TEST_TABLE,
    Run,
)
from latebird.schema import CARRIER, FLIGHT_ID, KEY_COLUMNS, SOURCE_COLUMNS, TARGET
from latebird.session import run_concurrently
from latebird.sources import tables
from latebird.sources.landing import read_landing
from latebird.sources.workspace import checkpoint, store, temporary

FEATURE_NAMES = "feature_names"
FEATURE_MODEL = "features"


def ingest(run: Run) -> DataFrame:
    """Audit the landed files, load the valid ones into the raw table, and profile it."""
    lines_df = read_landing(run.spark, run.landing_location)
    audit_df = run.write_output(csv_lines.audit_files(lines_df), "landed_files")
    file_counts = dict(audit_df.groupBy("status").count().collect())
    run.log.info("landed files by status: %s", file_counts)
    if run.settings.any_layout and file_counts.keys() - {"not_csv", "empty"}:
        flights_df = csv_lines.parse_by_header(lines_df, SOURCE_COLUMNS)
    elif "ok" in file_counts:
        flights_df = csv_lines.parse_flights(
            csv_lines.accepted_lines(lines_df, audit_df)
        )
    else:
        raise FileNotFoundError(
            f"no CSV file with a usable header in {run.landing_location}"
        )

    raw_df = run.write(flights_df, RAW_TABLE)
    summary = _profile_raw_flights(run, raw_df.drop(FLIGHT_ID, "file_name")) | {
        "files_by_status": file_counts
    }
    run.log.info("loaded %(total_rows)d rows of %(total_cols)d columns", summary)
    run.write_summary(summaries.DATASET_SUMMARY, summary)
    return raw_df


def clean(run: Run) -> DataFrame:
    """Write the flights that pass cleaning, keeping only their schedule and target columns."""
    raw_df = run.read(RAW_TABLE)
    policy = run.settings.cleaning

    def write_and_count() -> tuple[DataFrame, ClassCounts]:
        clean_df = run.write(cleaning.clean(raw_df, policy=policy), CLEAN_TABLE)
        return clean_df, ClassCounts.of(with_label(clean_df, policy.target))

    (flights_df, class_counts), steps = run_concurrently(
        run.spark,
        [
            write_and_count,
            lambda: cleaning.compute_cleaning_funnel(raw_df, policy).collect(),
        ],
    )
    for step in steps:
        run.log.info(
            "%s: removed %d rows, %d left", step.step, step.removed, step.rows_after
        )
    run.write_summary(
        summaries.PREPROCESSING_STATS,
        {
            "final_rows": class_counts.total,
            "feature_columns": [
                name for name in flights_df.columns if name in policy.columns
            ],
            "target": policy.target,
            "class_distribution": {
                "0": class_counts.on_time,
                "1": class_counts.delayed,
            },
            "removed_rows": {step.step: step.removed for step in steps},
        },
    )
    return flights_df


def features(run: Run) -> DataFrame:
    """Fit and save the feature pipeline, and write each clean flight's scaled vector and label."""
    flights_df = with_label(run.read(CLEAN_TABLE), run.settings.cleaning.target)
    if FLIGHT_ID not in flights_df.columns:
        flights_df = flights_df.withColumn(
            FLIGHT_ID, F.xxhash64(*flights_df.drop(LABEL_COL).columns)
        )
    spec = run.settings.features.limited_to(flights_df.columns)
    feature_model = fit_features(flights_df, spec)
    label = F.col(LABEL_COL).cast("double")
    features_df = apply_model(feature_model, flights_df, FEATURES_COL).select(
        FLIGHT_ID, label, FEATURES_COL
    )
    written_df, _ = run_concurrently(
        run.spark,
        [
            partial(run.write, features_df, FEATURE_TABLE),
            partial(
                classifiers.save_model, feature_model, run.model_path(FEATURE_MODEL)
            ),
        ],
    )
    run.log.info("stored vectors of %d slots", len(spec.slot_names))
    store_feature_names(run, spec)
    return written_df


def store_feature_names(run: Run, spec: FeatureSpec) -> None:
    """Write the names of the numeric features, hashed categorical features and all vector slots."""
    feature_names = {
        "numerical": list(spec.numeric.values()),
        "categorical_hashed": spec.category_names,
        "all_features": spec.slot_names,
    }
    run.write_summary(FEATURE_NAMES, feature_names)


def train(run: Run) -> dict[str, Model]:
    """Write the test set, balance the training set, and fit and save the standard models."""
    features_df = run.read(FEATURE_TABLE)
    sampler = run.settings.sampler
    feature_model, train_class_counts, test_class_counts = run_concurrently(
        run.spark,
        [
            lambda: PipelineModel.load(run.model_path(FEATURE_MODEL)),
            lambda: sampler.training_counts(features_df),
            lambda: ClassCounts.of(
                run.write(features_df.filter(sampler.is_test()), TEST_TABLE)
            ),
        ],
    )
    train_filter = ~sampler.is_test() & sampler.survives_balancing(train_class_counts)
    placement.require_rows(train_class_counts.expected_balanced)
    balanced_df = placement.spread(
        features_df.filter(train_filter), run.settings.fit_partitions
    )

    # Fit sequentially so that each model's training time is measured in isolation.
    fit_results: dict[str, FitResult] = {}
    with placement.cached(
        placement.sort_partitions_by_features(
            balanced_df.select(FEATURES_COL, LABEL_COL)
        )
    ) as train_df:
        train_count = train_df.count()
        for name in STANDARD_MODELS:
            fit_results[name] = classifiers.fit(run.settings.estimator(name), train_df)
            run.log.info("fitted %s in %.2f s", name, fit_results[name].seconds)
    save_jobs = [
        partial(
            classifiers.save_model,
            result.after(feature_model.copy()),
            run.model_path(name),
        )
        for name, result in fit_results.items()
    ]
    run_concurrently(run.spark, save_jobs)
    run.write_summary(
        summaries.TRAIN_RESULTS,
        {
            "train_count": train_count,
            "train_delayed": train_class_counts.delayed,
            "test_count": test_class_counts.total,
            "test_delayed": test_class_counts.delayed,
            "clean_rows": train_class_counts.total + test_class_counts.total,
            "clean_delayed": train_class_counts.delayed + test_class_counts.delayed,
            "models": {
                name: {"training_time_sec": result.seconds}
                for name, result in fit_results.items()
            },
        },
    )
    return {name: result.classifier for name, result in fit_results.items()}


def evaluate(run: Run) -> None:
    """Score the test set with the saved models; write metrics, curves, importances and a sample."""
    models = _load_classifiers(run)
    scored_df = classifiers.predict_with_all(
        models, run.read(TEST_TABLE), [FLIGHT_ID, LABEL_COL]
    )
    predictions_df = run.write(
        scored_df.withColumn(LABEL_COL, F.col(LABEL_COL).cast("int")), PREDICTION_TABLE
    )
    bucketizer = roc.fit_score_bucketizer(predictions_df)
    sample_df = confusion.sample_predictions(predictions_df, BOOSTED_TREES)
    thresholds, metric_rows, *_ = run_concurrently(
        run.spark,
        [
            partial(
                _store_roc_curves,
                run,
                roc.compute_roc_curve(predictions_df, bucketizer),
            ),
            lambda: compute_model_metrics(
                roc.counts_and_auc(predictions_df, ranges=bucketizer)
            ).collect(),
            partial(store_importances, run, models[RANDOM_FOREST]),
            partial(
                tables.export_csv, sample_df, run.output_path("sample_predictions.csv")
            ),
        ],
    )
    all_metrics = {
        row.model: {
            **{metric: row[metric] for metric in METRICS},
            "youden_threshold": thresholds.get(row.model),
            "confusion_matrix": {cell: row[cell] for cell in confusion.CONFUSION_CELLS},
        }
        for row in sorted(metric_rows, key=lambda row: list(models).index(row.model))
    }
    for name, metrics in all_metrics.items():
        run.log.info("%s: %s", name, metrics)
    run.write_summary(summaries.ALL_METRICS, all_metrics)


def store_importances(run: Run, forest: Model) -> DataFrame:
    """Write the random forest's top feature importances, using the run's saved feature names."""
    slot_names = run.summary(FEATURE_NAMES).get("all_features", [])
    importances_df = classifiers.top_feature_importances(run.spark, forest, slot_names)
    return run.write_output(importances_df, IMPORTANCE_TABLE)


def _profile_raw_flights(run: Run, raw_df: DataFrame) -> dict[str, object]:
    """Write the label, month and carrier distributions; return shape, null counts and schema."""
    counts_df = checkpoint(
        profiling.count_flights_and_nulls(
            raw_df, [TARGET, "month", CARRIER], KEY_COLUMNS
        )
    )
    distributions = {
        "target_distribution": profiling.value_shares(
            counts_df, TARGET, weight="flights"
        ),
        "monthly_distribution": profiling.value_counts(
            counts_df, "month", weight="flights"
        ),
        "top_carriers": profiling.top_values(counts_df, CARRIER, weight="flights"),
    }
    write_jobs = [
        partial(run.write_output, df, name) for name, df in distributions.items()
    ]
    totals_df = (
        counts_df.select("flights", "nulls.*")
        .groupBy()
        .sum()
        .toDF("flights", *KEY_COLUMNS)
    )
    (total_rows, *null_counts), *_ = run_concurrently(
        run.spark, [totals_df.fillna(0).first, *write_jobs]
    )
    return {
        "total_rows": total_rows,
        "total_cols": len(raw_df.columns),
        "null_counts": dict(zip(KEY_COLUMNS, null_counts, strict=True)),
        "schema": dict(raw_df.dtypes),
    }


def _load_classifiers(run: Run) -> dict[str, Model]:
    """Load the saved models without their feature stages; the test set is already transformed."""
    load_jobs = [
        partial(PipelineModel.load, run.model_path(name)) for name in STANDARD_MODELS
    ]
    pipelines = zip(
        STANDARD_MODELS, run_concurrently(run.spark, load_jobs), strict=True
    )
    return {name: pipeline.stages[-1] for name, pipeline in pipelines}


def _store_roc_curves(run: Run, full_curve: DataFrame) -> dict[str, float | None]:
    """Write ROC points and downsampled chart series; return each model's Youden threshold."""
    with temporary(run.spark):
        # A checkpoint would sort and sum the scores twice and prevent column pruning on read.
        curve_df = store(full_curve, "roc-curve")
        jobs = [
            roc.youden_points(curve_df)
            .select("model", round_metric("threshold"))
            .collect,
            partial(run.write_output, roc.corner_points(curve_df), "roc_points"),
            partial(run.write_output, roc.chart_series(curve_df), "roc_chart_series"),
        ]
        thresholds, *_ = run_concurrently(run.spark, jobs)
    return dict(thresholds)
