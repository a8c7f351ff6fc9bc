"""A small recurrent neural network with batched training and inference inside Spark tasks.

The cell has one update gate (Collins, Sohl-Dickstein and Sussillo, "Capacity and Trainability in
Recurrent Neural Networks", 2017). Its final hidden state corrects another model's log-odds. In each
epoch, every task trains a copy of the weights on its partition, and Spark averages the results
(McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Mini-batches start small so that small partitions still get many gradient updates.
_FIRST_UPDATE_ROWS, _MOST_UPDATE_ROWS = 16, 256
# Initial learning rate and the standard Adam decay rates (Kingma and Ba, 2015).
_STEP_SIZE = 0.02
_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.999


@dataclass(frozen=True)
class RecurrentNetwork:
    """A gated RNN defined by its input size, hidden size and flattened weights.

    Each input sequence is also a flat array, with time steps concatenated oldest first.
    """

    inputs: int
    hidden: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, inputs: int, hidden: int, seed: int) -> "RecurrentNetwork":
        """Initialise random cell weights and a zero readout, so the initial correction is 0."""
        fan_in = inputs + hidden + 1
        cell_weights = np.random.default_rng(seed).normal(
            0, fan_in**-0.5, fan_in * 2 * hidden
        )
        return cls(inputs, hidden, np.concatenate([cell_weights, np.zeros(hidden + 1)]))

    def fit(self, train_df: DataFrame, epochs: int) -> "RecurrentNetwork":
        """Train on ``steps``, ``log_odds`` and ``label``, in random order within each partition."""
        network = self
        for epoch in range(1, epochs + 1):
            train_partition = partial(network._improve, _STEP_SIZE / epoch)
            mean_weights = (
                train_df.mapInArrow(
                    train_partition, "position bigint, weight double, rows bigint"
                )
                .groupBy("position")
                .agg(F.expr("sum(weight * rows) / sum(rows)"))
                .collect()
            )
            if mean_weights:
                network = replace(
                    network, weights=np.array([w for _, w in sorted(mean_weights)])
                )
        return network

    def probability(
        self, steps_col: Column | str, log_odds_col: Column | str
    ) -> Column:
        """Return the positive-class probability after correcting the base log-odds."""

        @F.arrow_udf("double")
        def predict(sequences: pa.Array, base_log_odds: pa.Array) -> pa.Array:
            correction, _ = self.forward(self._unpack(sequences))
            return pa.array(_sigmoid(np.asarray(base_log_odds) + correction))

        return predict(steps_col, log_odds_col)

    def forward(
        self, sequences: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return corrections and per-step activations for a (rows, steps, inputs) array."""
        cell_weights, readout, bias = self._layers()
        state = np.zeros((len(sequences), self.hidden))
        ones = np.ones((len(sequences), 1))
        activations = []
        for step in sequences.swapaxes(0, 1):
            cell_input = np.hstack([state, step, ones])
            gate, candidate = np.hsplit(cell_input @ cell_weights, 2)
            gate = _sigmoid(gate)
            candidate = np.tanh(candidate)
            state_delta = gate * (candidate - state)
            state = state + state_delta
            activations.append((cell_input, gate, candidate, state_delta, state))
        return state @ readout + bias, activations

    def gradient(
        self, sequences: np.ndarray, log_odds: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean log loss using backpropagation through time."""
        cell_weights, readout, _ = self._layers()
        correction, activations = self.forward(sequences)
        grad_logits = (_sigmoid(log_odds + correction) - labels) / len(labels)
        grad_state = np.outer(grad_logits, readout)
        grad_cell = np.zeros_like(cell_weights)
        for cell_input, gate, candidate, state_delta, _ in reversed(activations):
            grad_gate = grad_state * state_delta * (1 - gate)
            grad_preact = np.hstack([grad_gate, grad_state * gate * (1 - candidate**2)])
            grad_cell += cell_input.T @ grad_preact
            grad_state = (
                grad_state * (1 - gate) + grad_preact @ cell_weights[: self.hidden].T
            )
        final_state = activations[-1][-1]
        return np.concatenate(
            [grad_cell.ravel(), grad_logits @ final_state, [grad_logits.sum()]]
        )

    def _improve(
        self, learning_rate: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run one epoch of Adam over a partition, holding one batch in memory at a time."""
        network = self
        first_moment = 0.0
        second_moment = 0.0
        row_count = 0
        for step, minibatch in enumerate(_iter_growing_minibatches(batches), start=1):
            log_odds = np.asarray(minibatch["log_odds"])
            labels = np.asarray(minibatch["label"])
            grad = network.gradient(self._unpack(minibatch["steps"]), log_odds, labels)
            first_moment = _MOMENTUM_DECAY * first_moment + (1 - _MOMENTUM_DECAY) * grad
            second_moment = _SCALE_DECAY * second_moment + (1 - _SCALE_DECAY) * grad**2
            grad_rms = np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-8
            update = (
                learning_rate * first_moment / (1 - _MOMENTUM_DECAY**step) / grad_rms
            )
            network = replace(network, weights=network.weights - update)
            row_count += len(minibatch)
        if row_count:
            size = len(network.weights)
            yield pa.record_batch(
                {
                    "position": range(size),
                    "weight": network.weights,
                    "rows": [row_count] * size,
                }
            )

    def _layers(self) -> tuple[np.ndarray, np.ndarray, float]:
        cell_weights = self.weights[: -self.hidden - 1]
        readout = self.weights[-self.hidden - 1 : -1]
        return cell_weights.reshape(-1, 2 * self.hidden), readout, self.weights[-1]

    def _unpack(self, sequences: pa.ListArray) -> np.ndarray:
        return np.asarray(sequences.flatten()).reshape(len(sequences), -1, self.inputs)


def _iter_growing_minibatches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_size = _FIRST_UPDATE_ROWS
    for remaining in batches:
        while len(remaining):
            yield remaining.slice(0, batch_size)
            remaining = remaining[batch_size:]
            batch_size = min(batch_size + 2, _MOST_UPDATE_ROWS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
