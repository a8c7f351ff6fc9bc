"""Delay prediction from schedule features and the sequence of preceding departures.

Delays are correlated in time, e.g. when weather or congestion affects consecutive flights. The
linear model uses only schedule features; a recurrent network adjusts its log-odds based on the
airport's recent departures. Both are trained on the same class-balanced sample.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.functions.clock import planned_departure
from latebird.functions.vectors import get_class_value
from latebird.ml import classifiers, placement
from latebird.ml.features import apply_model
from latebird.ml.recurrent import RecurrentNetwork
from latebird.ml.training import Split
from latebird.operators.departures import (
    PRECEDING_DEPARTURES_COL,
    with_preceding_departures,
)
from latebird.operators.sampling import DEFAULT_SAMPLER, LABEL_COL, Sampler
from latebird.sources import files
from latebird.sources.workspace import store

STEPS_COL = "steps"

_INPUTS_PER_STEP = 4


@dataclass(frozen=True)
class Lookback:
    """Lookback window: the last ``depth`` minutes with departures, within ``max_age_minutes``."""

    depth: int = 8
    max_age_minutes: int = 12 * 60


@dataclass(frozen=True)
class SequenceModel:
    """A linear schedule model, a recurrent network that adjusts it, and the lookback window."""

    schedule_model: PipelineModel
    network: RecurrentNetwork
    lookback: Lookback

    def predict(self, sequences: DataFrame) -> DataFrame:
        """Add ``schedule_probability``, the adjusted ``probability`` and its ``prediction``."""
        log_odds = F.col("log_odds")
        probabilities = {
            "schedule_probability": 1 / (1 + F.exp(-log_odds)),
            "probability": self.network.probability(STEPS_COL, log_odds),
        }
        return (
            apply_model(self.schedule_model, sequences, _log_odds())
            .withColumns(probabilities)
            .withColumn("prediction", classifiers.predicted_label("probability"))
            .drop("log_odds")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all model artifacts under ``path``, overwriting existing ones."""
        classifiers.save_model(self.schedule_model, files.join(path, "schedule"))
        params = vars(self.network) | {"weights": self.network.weights.tolist()}
        files.write_json(spark, files.join(path, "network.json"), params)
        files.write_json(spark, files.join(path, "lookback.json"), vars(self.lookback))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SequenceModel":
        """Load a saved model from ``path``."""
        schedule_model = PipelineModel.load(files.join(path, "schedule"))
        params = files.read_json(spark, files.join(path, "network.json"))
        network = RecurrentNetwork(
            params["inputs"], params["hidden"], np.array(params["weights"])
        )
        lookback = Lookback(**files.read_json(spark, files.join(path, "lookback.json")))
        return cls(schedule_model, network, lookback)


def with_sequences(
    flights: DataFrame, departed: DataFrame, lookback: Lookback
) -> DataFrame:
    """Add the network's input sequence, ``steps``, and its count of ``preceding_flights``.

    Both DataFrames require ``flightdate``, and ``departed`` also requires ``depdelay``. Short
    sequences are left-padded with zeros.
    """

    def encode_step(departure: Column) -> list[Column]:
        age = F.col("due") - departure["minute"]
        inputs = [
            1 - F.log1p(age) / F.log1p(F.lit(lookback.max_age_minutes)),
            F.tanh(departure["flights"] / 2),
            departure["late_share"],
            F.tanh(departure["mean_delay"] / 60),
        ]
        return [F.coalesce(value, F.lit(0.0)).cast("float") for value in inputs]

    departures = [
        F.col(PRECEDING_DEPARTURES_COL)[index] for index in range(lookback.depth)
    ]
    steps = F.array(
        *[value for departure in departures for value in encode_step(departure)]
    )
    flight_count = sum(
        F.coalesce(departure["flights"], F.lit(0)) for departure in departures
    )
    return (
        with_preceding_departures(
            flights, departed, lookback.depth, lookback.max_age_minutes
        )
        .withColumn("due", planned_departure())
        .withColumns({STEPS_COL: steps, "preceding_flights": flight_count})
        .drop(PRECEDING_DEPARTURES_COL, "due")
    )


def train_sequence_model(
    clean_df: DataFrame,
    departed: DataFrame,
    sampler: Sampler = DEFAULT_SAMPLER,
    hidden_size: int = 8,
    epochs: int = 4,
    lookback: Lookback = Lookback(),
    fit_partitions: int | None = None,
) -> tuple[SequenceModel, DataFrame]:
    """Train and return the model, plus all flights with their ``label``, ``role`` and sequences."""
    sequences = store(with_sequences(clean_df, departed, lookback), "sequences")
    split = replace(Split.balanced(sequences, sampler), fit_partitions=fit_partitions)
    with split.vectors(keep=[sampler.key, STEPS_COL]) as (features, vectors):
        linear = classifiers.fit(
            classifiers.estimator(classifiers.LOGISTIC_REGRESSION), vectors
        )
        examples = (
            linear.classifier.transform(vectors)
            .select(sampler.key, STEPS_COL, _log_odds(), LABEL_COL)
            .sortWithinPartitions(sampler.draw("order"))
        )
        with placement.cached(examples):
            untrained = RecurrentNetwork.untrained(
                _INPUTS_PER_STEP, hidden_size, sampler.seed
            )
            network = untrained.fit(examples, epochs)
    return SequenceModel(linear.after(features), network, lookback), split.flights


def _log_odds() -> Column:
    return get_class_value("rawPrediction", 1).alias("log_odds")
