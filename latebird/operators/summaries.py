"""Build report tables from the JSON summaries written by pipeline runs.

The input has one row per ``run_id`` and ``artifact``, with ``written_at`` and the JSON ``body``.
A malformed body is treated as empty and does not affect other rows. Bodies are parsed before any
shuffle, so only the few extracted values are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.arithmetic import any_of
from latebird.functions.json_text import is_json_object, parse_members, parse_object
from latebird.operators.comparison import METRICS
from latebird.operators.confusion import CONFUSION_CELLS, unpivot_confusion_counts

DATASET_SUMMARY = "dataset_summary"
PREPROCESSING_STATS = "preprocessing_stats"
TRAIN_RESULTS = "train_results"
ALL_METRICS = "all_metrics"

# Schema of the fields the reports read from each summary, in stage order.
SUMMARY_SCHEMAS = {
    DATASET_SUMMARY: "total_rows bigint, total_cols bigint",
    PREPROCESSING_STATS: "final_rows bigint, class_distribution struct<`0`: bigint, `1`: bigint>",
    TRAIN_RESULTS: "train_count bigint, test_count bigint, models map<string, string>",
    ALL_METRICS: "map<string, string>",
}

# Display names of the standard models in the comparison table.
MODEL_LABELS = {
    "logistic_regression": "Logistic Regression",
    "random_forest": "Random Forest",
    "gbt": "Gradient Boosted Trees",
}

# Metric values that differ by less than this are treated as tied.
TIE_TOLERANCE = 1e-6

_METRICS_SCHEMA = ", ".join(f"{metric} double" for metric in METRICS)


def run_facts(artifacts: DataFrame) -> DataFrame:
    """Return the dataset size, class distribution, split sizes and best models of each run."""
    models = parse_members(F.col(ALL_METRICS), _METRICS_SCHEMA)
    parsed_df = artifacts.select(
        "run_id",
        *[
            F.when(_is_artifact(name), _parse_summary(name)).alias(name)
            for name in SUMMARY_SCHEMAS
        ],
    ).withColumn("models", models)

    # Each value comes from a single summary, so max() just selects the run's non-null value.
    on_time, delayed = (
        F.coalesce(F.max(f"{PREPROCESSING_STATS}.class_distribution.{label}"), F.lit(0))
        for label in (0, 1)
    )
    labelled_count = on_time.cast("double") + delayed
    best_auc = F.max(_best_model("auc_roc"))
    best_f1 = F.max(_best_model("f1_score"))
    return parsed_df.groupBy("run_id").agg(
        F.max(f"{DATASET_SUMMARY}.total_rows").alias("raw_rows"),
        F.max(f"{DATASET_SUMMARY}.total_cols").alias("raw_columns"),
        F.max(f"{PREPROCESSING_STATS}.final_rows").alias("clean_rows"),
        on_time.alias("on_time"),
        delayed.alias("delayed"),
        F.when(labelled_count > 0, 100.0 * delayed / labelled_count)
        .otherwise(0.0)
        .alias("delayed_pct"),
        F.max(f"{TRAIN_RESULTS}.train_count").alias("train_count"),
        F.max(f"{TRAIN_RESULTS}.test_count").alias("test_count"),
        best_auc["model"].alias("best_auc_model"),
        best_auc["value"].alias("best_auc"),
        best_f1["model"].alias("best_f1_model"),
        best_f1["value"].alias("best_f1"),
    )


def metric_table(artifacts: DataFrame) -> DataFrame:
    """Return one row per run, model and recorded metric, flagging each run's best values."""
    best_values = F.struct(
        *[F.array_max(f"models.record.{name}").alias(name) for name in METRICS]
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(f"record.{name}").alias("metric_value"),
            (F.col(f"best.{name}") - F.col(f"record.{name}") < TIE_TOLERANCE).alias(
                "is_best"
            ),
        )
        for name in METRICS
    ]
    label_exprs = [
        F.when(F.col("model") == model, label) for model, label in MODEL_LABELS.items()
    ]
    return (
        _select_summaries(artifacts, ALL_METRICS)
        .select(
            "run_id", parse_members(F.col("summary"), _METRICS_SCHEMA).alias("models")
        )
        .withColumn("best", best_values)
        .select("run_id", "best", F.inline_outer("models").alias("model", "record"))
        .select("run_id", "model", F.inline(F.array(*metric_structs)))
        .filter(F.isnotnull("metric_value"))
        .withColumn("model_label", F.coalesce(*label_exprs, "model"))
        .select("run_id", "model", "metric", "model_label", "metric_value", "is_best")
    )


def confusion_cells(artifacts: DataFrame) -> DataFrame:
    """Return one labelled row per run, model and recorded confusion matrix cell."""
    matrix_schema = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
    models = parse_members(
        F.col("summary"), f"confusion_matrix struct<{matrix_schema}>"
    )
    counts_df = (
        _select_summaries(artifacts, ALL_METRICS)
        .select("run_id", F.inline(models).alias("model", "record"))
        .select("run_id", "model", "record.confusion_matrix.*")
    )
    return unpivot_confusion_counts(counts_df, ["run_id", "model"]).filter(
        F.isnotnull("flights")
    )


def training_times(artifacts: DataFrame) -> DataFrame:
    """Return the training time in seconds and the split sizes for each run and trained model."""
    models = parse_members(F.col("summary.models"), "training_time_sec double")
    return (
        _select_summaries(artifacts, TRAIN_RESULTS)
        .select("run_id", "summary", F.inline(models).alias("model", "record"))
        .select(
            "run_id",
            "model",
            _title_case(F.col("model")).alias("model_label"),
            "record.training_time_sec",
            "summary.train_count",
            "summary.test_count",
        )
    )


def audit_summaries(artifacts: DataFrame) -> DataFrame:
    """Return the status of each run's four summaries and whether their stages must be rerun."""
    validated_df = artifacts.withColumn("readable", is_json_object(F.col("body")))
    upstream_timestamps: list[Column] = []
    rerun_conditions: list[Column] = []
    audit_results: list[Column] = []
    for name in SUMMARY_SCHEMAS:
        written_at = F.max(F.when(_is_artifact(name), F.col("written_at")))
        status = (
            F.when(written_at.isNull(), "missing")
            .when(~F.bool_or(_is_artifact(name) & F.col("readable")), "unreadable")
            .when(
                any_of(timestamp > written_at for timestamp in upstream_timestamps),
                "stale",
            )
            .otherwise("ok")
        )
        upstream_timestamps.append(written_at)
        rerun_conditions.append(status != "ok")
        audit_results.append(
            F.struct(
                F.lit(name).alias("artifact"),
                status.alias("status"),
                any_of(rerun_conditions).alias("must_rerun"),
            )
        )
    runs_df = validated_df.groupBy("run_id").agg(
        F.array(*audit_results).alias("verdicts")
    )
    return runs_df.select("run_id", F.inline_outer("verdicts"))


def _is_artifact(artifact: str) -> Column:
    return F.col("artifact") == artifact


def _parse_summary(artifact: str) -> Column:
    return parse_object(F.col("body"), SUMMARY_SCHEMAS[artifact])


def _select_summaries(artifacts: DataFrame, artifact: str) -> DataFrame:
    return artifacts.filter(_is_artifact(artifact)).select(
        "run_id", _parse_summary(artifact).alias("summary")
    )


def _best_model(metric: str) -> Column:
    """Return the model with the highest metric, treating null as 0. Ties go to the first listed."""

    def to_sort_key(model: Column, index: Column) -> Column:
        value = F.coalesce(model["record"][metric], F.lit(0.0))
        return F.struct(
            value.alias("value"), (-index).alias("order"), model["name"].alias("model")
        )

    return F.array_max(F.transform("models", to_sort_key))


def _title_case(name: Column) -> Column:
    """Convert a name to title case, splitting words on underscores and spaces only."""
    words = F.transform(
        F.split(name, "[_ ]"),
        lambda word: F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        ),
    )
    return F.array_join(words, " ")
