"""Multi-stage pipeline runs, where each stage reads the previous stage's persisted output."""

from pyspark.sql import DataFrame, SparkSession

from latebird.ml import classifiers, placement
from latebird.operators.confusion import CONFUSION_CELLS
from latebird.operators.roc import counts_and_auc
from latebird.operators.summaries import ALL_METRICS, TRAIN_RESULTS
from latebird.plans import stages
from latebird.plans.run import TEST_TABLE, Run
from latebird.plans.runner import run_stages
from latebird.queries.cleaning import create_run_from_table
from latebird.queries.landing import landing_table
from latebird.sources.tables import from_records

_CONFUSION_CELLS_SCHEMA = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)


def train_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, build features and train three models; return their sizes, row counts and test AUC."""
    run = create_run_from_table(spark, data_dir)
    run_stages(run, ["clean", "features"])
    models = stages.train(run)
    with placement.cached(
        classifiers.predict_with_all(models, run.read(TEST_TABLE))
    ) as predictions:
        auc_by_model = dict(
            counts_and_auc(predictions).select("model", "auc_roc").collect()
        )

    train_summary = run.summary(TRAIN_RESULTS)
    records = [
        {
            **train_summary,
            "model": name,
            "feature_count": model.numFeatures,
            "tree_count": classifiers.tree_count(model),
            "test_auc": auc_by_model.get(name),
        }
        for name, model in models.items()
    ]
    schema = """
        model string, clean_rows bigint, clean_delayed bigint, feature_count int, tree_count int,
        train_count bigint, train_delayed bigint, test_count bigint, test_delayed bigint,
        test_auc double
    """
    return from_records(spark, records, schema)


def evaluate_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages from cleaning to evaluation and return each saved model's test metrics."""
    run = create_run_from_table(spark, data_dir)
    run_stages(run, ["clean", "features", "train", "evaluate"])
    schema = f"""
        model string, test_rows bigint, {_CONFUSION_CELLS_SCHEMA}, auc_roc double, accuracy double,
        weighted_f1 double, weighted_precision double, weighted_recall double,
        youden_threshold double
    """
    return from_records(spark, _read_model_metrics(run), schema)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from landing files to report and return one summary row per model."""
    run = Run.of_session(spark, landing=landing_table(data_dir))
    run_stages(run)
    run_facts = spark.read.parquet(run.report_path("run_facts.parquet")).first()
    records = [
        {
            **record,
            **run_facts.asDict(),
            "clean_delayed": run_facts.delayed,
            "has_best_auc": record["model"] == run_facts.best_auc_model,
        }
        for record in _read_model_metrics(run)
    ]
    schema = f"""
        model string, raw_rows bigint, clean_rows bigint, clean_delayed bigint, train_count bigint,
        test_count bigint, {_CONFUSION_CELLS_SCHEMA}, auc_roc double, weighted_f1 double, has_best_auc boolean
    """
    return from_records(spark, records, schema)


def _read_model_metrics(run: Run) -> list[dict]:
    """Read the saved metrics and flatten them to one record per model."""
    return [
        {
            **metrics,
            **metrics["confusion_matrix"],
            "model": model_name,
            "test_rows": sum(metrics["confusion_matrix"].values()),
            "weighted_f1": metrics["f1_score"],
            "weighted_precision": metrics["precision"],
            "weighted_recall": metrics["recall"],
        }
        for model_name, metrics in run.summary(ALL_METRICS).items()
    ]
