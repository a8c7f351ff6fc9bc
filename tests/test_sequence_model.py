"""Test the recurrent network and the predictive lift from an airport's recent departures."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from latebird.ml.recurrent import RecurrentNetwork
from latebird.ml.sequence_model import SequenceModel, train_sequence_model
from latebird.operators.cleaning import clean
from tests.made_up import AIRPORTS, flight, raw_table
from tests.support import assert_same_rows, held_out_auc, pairwise_auc, table, values


def make_flights_with_delay_bursts(burst_probability: float) -> list[dict]:
    """Generate flights with a 10% delay rate that rises to 90% on an airport's burst days."""
    rng, flights = random.Random(17), []
    for day in range(738_000, 738_060):
        for origin in AIRPORTS:
            delay_probability = 0.9 if rng.random() < burst_probability else 0.1
            for hour in range(5, 23):
                is_delayed = rng.random() < delay_probability
                outcome = {
                    "depdelay": 40.0 if is_delayed else -5.0,
                    "arrdel15": float(is_delayed),
                }
                schedule = {
                    "on": date.fromordinal(day),
                    "origin": origin,
                    "crsdeptime": 100 * hour,
                }
                flights.append(flight(len(flights), **schedule, **outcome))
    return [*flights, flight(-1, crsdeptime=2575), flight(-1, crsdeptime=2575)]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = RecurrentNetwork.untrained(inputs=2, hidden=3, seed=0)
    weights = rng.normal(size=len(network.weights))
    sequences = rng.normal(size=(6, 4, 2))
    log_odds = rng.normal(size=6)
    labels = np.arange(6) % 2

    def loss(params):
        logits = log_odds + replace(network, weights=params).forward(sequences)[0]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    expected = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    gradient = replace(network, weights=weights).gradient(sequences, log_odds, labels)
    np.testing.assert_allclose(gradient, expected, atol=1e-7)


def test_distributed_training_learns_order_dependent_pattern(spark):
    sequences = np.random.default_rng(2).normal(size=(21_000, 3))
    rows = [(steps.tolist(), 0.0, int(steps[0] > steps[2])) for steps in sequences]
    schema = "steps array<float>, log_odds double, label int"
    test_df = table(spark, schema, rows[:1000])
    train_df = table(spark, schema, rows[1000:])
    partitioned_df = train_df.repartition(4).union(table(spark, schema, []))
    network = RecurrentNetwork.untrained(1, 4, seed=0).fit(partitioned_df, epochs=5)
    scores = values(test_df, network.probability("steps", "log_odds"))
    assert pairwise_auc(values(test_df, "label"), scores) > 0.95


def test_model_learns_delay_bursts_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    raw_df = raw_table(spark, make_flights_with_delay_bursts(0.25))
    model, flights_df = train_sequence_model(clean(raw_df, ["flightdate"]), raw_df)
    scored_pdf = model.predict(flights_df).toPandas()
    assert len(scored_pdf) == raw_df.count()
    assert scored_pdf[scored_pdf.flight_id == -1].preceding_flights.tolist() == [0, 0]
    assert held_out_auc(scored_pdf, "schedule_probability") < 0.7
    assert held_out_auc(scored_pdf, "probability") > 0.8

    model.save(spark, str(tmp_path))
    loaded = SequenceModel.load(spark, str(tmp_path))
    assert loaded.lookback == model.lookback
    assert_same_rows(
        loaded.predict(flights_df).collect(), model.predict(flights_df).collect()
    )


def test_departure_history_has_no_target_leakage(spark):
    raw_df = raw_table(spark, make_flights_with_delay_bursts(0))
    model, flights_df = train_sequence_model(clean(raw_df, ["flightdate"]), raw_df)
    auc = held_out_auc(model.predict(flights_df).toPandas(), "probability")
    assert auc == pytest.approx(0.5, abs=0.08)
