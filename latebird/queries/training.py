"""Queries for train/test splits and for training, inspecting and validating individual models."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from latebird.ml import classifiers, training, validation
from latebird.ml.classifiers import BOOSTED_TREES, LOGISTIC_REGRESSION, RANDOM_FOREST
from latebird.ml.features import DEFAULT_SPEC
from latebird.ml.odds import odds_ratios
from latebird.ml.permutation import permutation_importance
from latebird.ml.sequence_model import train_sequence_model
from latebird.ml.training import WEIGHT, Split, Trained
from latebird.operators.profiling import union_tables
from latebird.operators.sampling import (
    DEFAULT_SAMPLER,
    LABEL_COL,
    ROLE,
    TEST,
    TRAIN,
    with_label,
)
from latebird.operators.stratified import with_stratified_role
from latebird.operators.summaries import TRAIN_RESULTS
from latebird.plans import stages
from latebird.plans.run import Run
from latebird.queries.cleaning import read_clean
from latebird.schema import FLIGHT_ID
from latebird.session import run_concurrently
from latebird.sources.tables import read_table

UPCOMING_COLUMNS = (
    FLIGHT_ID,
    "received_at",
    "crsdeptime",
    "status",
    "probability",
    "prediction",
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the clean flights 80/20 and write the training and test sets."""
    flights = with_label(read_clean(spark, data_dir))
    is_test = DEFAULT_SAMPLER.is_test()
    run = Run.of_session(spark)
    split_filters = {TRAIN: ~is_test, TEST: is_test}
    writes = [
        partial(run.write, flights.filter(condition), f"{name}_set")
        for name, condition in split_filters.items()
    ]
    splits = dict(zip(split_filters, run_concurrently(spark, writes), strict=True))
    return union_tables(splits, "split").select(FLIGHT_ID, LABEL_COL, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each class (on-time and delayed)."""
    flights = with_stratified_role(with_label(read_clean(spark, data_dir)))
    return flights.select(FLIGHT_ID, LABEL_COL, ROLE)


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all delayed flights and randomly undersample on-time flights to about the same count."""
    balanced_flights = DEFAULT_SAMPLER.undersample(
        with_label(read_clean(spark, data_dir))
    )
    return balanced_flights.select(FLIGHT_ID, LABEL_COL, "keep_ratio")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test rows before and after class balancing."""
    return DEFAULT_SAMPLER.split_sizes(with_label(read_clean(spark, data_dir)))


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear baseline on balanced flights, and score all clean flights."""
    return _score_flights(
        train_standard_model(Run.of_session(spark), data_dir, LOGISTIC_REGRESSION)
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest on balanced flights, and score all clean flights."""
    return _score_flights(
        train_standard_model(Run.of_session(spark), data_dir, RANDOM_FOREST)
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted trees on balanced flights, and score all clean flights."""
    return _score_flights(
        train_standard_model(Run.of_session(spark), data_dir, BOOSTED_TREES)
    )


def cost_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model that upweights the delayed class instead of undersampling."""
    trained = training.train_weighted(read_clean(spark, data_dir))
    _save_trained_model(Run.of_session(spark), "cost_weighted", trained)
    return _score_flights(trained, WEIGHT)


def delay_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a delay severity classifier, and return its four class probabilities."""
    trained = training.train_severity(read_clean(spark, data_dir, "arrdelay"))
    _save_trained_model(Run.of_session(spark), "severity", trained)
    return training.predict_severity(trained.model, trained.flights).selectExpr(
        FLIGHT_ID,
        f"{LABEL_COL} AS severity",
        ROLE,
        "p0",
        "p1",
        "p2",
        "p3",
        "prediction",
    )


def sequence_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a recurrent model on each airport's recent departures, and score all flights.

    ``schedule_probability`` is the linear model's prediction without the departure history.
    """
    raw_flights = read_table(spark, data_dir, "flights_raw")
    model, flights = train_sequence_model(
        read_clean(spark, data_dir, "flightdate"), raw_flights
    )
    model.save(spark, Run.of_session(spark).model_path("sequence"))
    prediction_columns = ["schedule_probability", "probability", "prediction"]
    return model.predict(flights).select(
        FLIGHT_ID, LABEL_COL, ROLE, "preceding_flights", *prediction_columns
    )


def schedule_part_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's permutation importance (test AUC drop) per feature group."""
    split = Split.balanced(read_clean(spark, data_dir))
    trained = split.train(classifiers.estimator(LOGISTIC_REGRESSION))
    return permutation_importance(trained.model, split.held_out())


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and return the top 15 features by impurity-based importance."""
    run = Run.of_session(spark)
    forest = Split.balanced(read_clean(spark, data_dir)).train(
        classifiers.estimator(RANDOM_FOREST)
    )
    stages.store_feature_names(run, DEFAULT_SPEC.limited_to(forest.flights.columns))
    return stages.store_importances(run, forest.model.stages[-1])


def score_upcoming_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the boosted trees pipeline, then write departure feed predictions."""
    run = Run.of_session(spark)
    train_standard_model(run, data_dir, BOOSTED_TREES)
    model = PipelineModel.load(run.model_path(BOOSTED_TREES))
    predictions = training.predict_upcoming(
        model, read_table(spark, data_dir, "departure_feed")
    )
    return run.write(predictions.select(*UPCOMING_COLUMNS), "upcoming_predictions")


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay odds ratio for each numeric feature."""
    return odds_ratios(read_clean(spark, data_dir))


def forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model on each quarter, training only on earlier quarters."""
    return validation.backtest(read_clean(spark, data_dir))


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on five configurations; refit the best on all folds and save."""
    tuning = validation.cross_validate(read_clean(spark, data_dir))
    if tuning.best_model:
        classifiers.save_model(
            tuning.best_model, Run.of_session(spark).model_path("tuned")
        )
    return tuning.results


def train_standard_model(run: Run, data_dir: str, model_name: str) -> Trained:
    """Train a standard model on balanced clean flights from ``data_dir`` and save it to the run."""
    trained = Split.balanced(read_clean(run.spark, data_dir)).train(
        classifiers.estimator(model_name)
    )
    _save_trained_model(run, model_name, trained)
    return trained


def _save_trained_model(run: Run, model_name: str, trained: Trained) -> None:
    classifiers.save_model(trained.model, run.model_path(model_name))
    run.write_summary(
        TRAIN_RESULTS, {"models": {model_name: {"training_time_sec": trained.seconds}}}
    )


def _score_flights(trained: Trained, *extra_columns: str) -> DataFrame:
    predictions = training.predict_delay(trained.model, trained.flights)
    return predictions.select(
        FLIGHT_ID, LABEL_COL, ROLE, *extra_columns, "probability", "prediction"
    )
