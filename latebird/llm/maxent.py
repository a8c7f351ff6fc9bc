"""A hashed maximum-entropy model for next-symbol prediction, trained by iterative parameter mixing.

A two-level softmax predicts a symbol's class and then its index within that class (Goodman,
"Classes for Fast Maximum Entropy Training", 2001). N-gram and skip-gram features of the context are
hashed to rows of a single weight table (Mikolov et al., "Strategies for Training Large Scale Neural
Network Language Models", 2011). In each round, tasks run SGD on their own shards starting from the
same weights, and Spark averages the updates (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.llm.batches import iter_slices
from latebird.llm.words import GOLDEN_RATIO_64

# Context lags for each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_CONTEXT_LENGTH = max(map(max, FEATURES))
_PADDING_SYMBOL = np.iinfo(np.uint16).max
_SYMBOLS_PER_BATCH = 1024
_STEP_SIZE = 0.5
_ROWS_PER_BLOCK = 4096
_MERGED_AT_ONCE = 64
_UPDATE_SCHEMA = "block int, shard int, uses binary, change binary"


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model with ``width`` classes of ``width`` symbols each.

    ``bias`` holds the log priors: one row for the classes, then one for each class's symbols.
    ``weights`` has the same number of rows for each feature, and ``uses`` counts examples per row.
    """

    bias: np.ndarray
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, row_bits: int) -> "MaxEnt":
        """Create a zero-weight model with priors proportional to the square matrix ``masses``."""
        masses = np.maximum(masses, 1e-12)
        bias = np.vstack([masses.sum(axis=1), masses])
        weights = np.zeros((len(FEATURES) << row_bits, len(masses)), np.float32)
        log_priors = np.log(bias / bias.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(log_priors, weights, np.zeros(len(weights), np.float32))

    def log10_probabilities(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log10 probability of each symbol in each sequence, given those before it."""
        stream, positions = _pad_and_concatenate(sequences)
        results = []
        for start in range(0, len(positions), _SYMBOLS_PER_BATCH):
            rows, bias_rows, targets = self._examples(
                stream, positions[start:][:_SYMBOLS_PER_BATCH]
            )
            probs = self._softmax(self.weights, rows, bias_rows)[
                np.arange(len(bias_rows)), targets
            ]
            results.append(np.log10(probs, dtype=np.float64).reshape(2, -1).sum(axis=0))
        return np.concatenate(results)

    def improved(self, sequences: DataFrame, shards: int) -> "MaxEnt":
        """Return the model after one pass over ``symbols`` (uint16 bytes), sharded by ``order``.

        Updates to each weight row are averaged, weighted by how often each shard used that row.
        A tree aggregation bounds the number of updates merged at once.
        """
        changes = (
            sequences.repartitionById(
                shards, F.pmod("order", F.lit(shards)).cast("int")
            )
            .sortWithinPartitions("order")
            .select("symbols", F.spark_partition_id().alias("shard"))
            .mapInArrow(self._train_shard, _UPDATE_SCHEMA)
        )
        for _ in range(math.ceil(math.log(shards, _MERGED_AT_ONCE) + 1e-9)):
            rekeyed = changes.withColumn(
                "shard", (F.col("shard") / _MERGED_AT_ONCE).cast("int")
            )
            changes = rekeyed.groupBy("block", "shard").applyInArrow(
                _average_updates, _UPDATE_SCHEMA
            )

        weights = self.weights.copy()
        uses = self.uses.copy()
        for block, _, new_uses, change in changes.collect():
            rows = slice(block, block + _ROWS_PER_BLOCK)
            weights[rows] += np.frombuffer(change, np.float16).reshape(
                weights[rows].shape
            )
            uses[rows] += np.frombuffer(new_uses, np.float32) / shards
        return replace(self, weights=weights, uses=uses)

    def _train_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weights = self.weights.copy()
        uses = self.uses.astype(np.float64)
        shard = None
        rng = np.random.default_rng(0)
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for chunk in iter_slices(batch["symbols"]):
                stream, positions = _pad_and_concatenate(
                    [np.frombuffer(encoded, np.uint16) for encoded in chunk.to_pylist()]
                )
                rng.shuffle(positions)
                for start in range(0, len(positions), _SYMBOLS_PER_BATCH):
                    self._step(
                        weights, uses, stream, positions[start:][:_SYMBOLS_PER_BATCH]
                    )
        if shard is not None:
            new_uses = uses - self.uses
            change = weights - self.weights
            for block in range(0, len(weights), _ROWS_PER_BLOCK):
                rows = slice(block, block + _ROWS_PER_BLOCK)
                yield _build_update_batch(block, shard, new_uses[rows], change[rows])

    def _step(
        self,
        weights: np.ndarray,
        uses: np.ndarray,
        stream: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        """Apply one gradient step in place.

        Each row's learning rate decays with use, and no weight changes by more than 1 per step.
        """
        rows, bias_rows, targets = self._examples(stream, positions)
        gradient = self._softmax(weights, rows, bias_rows)
        gradient[np.arange(len(bias_rows)), targets] -= 1
        uses_before = uses[rows]
        np.add.at(uses, rows.ravel(), 1.0)
        uses_after = uses[rows]
        rates = (
            -1 / (np.sqrt(uses_after + 16) / _STEP_SIZE + uses_after - uses_before)
        ).astype(np.float32)
        # View float pairs as complex numbers to add two at once. The view also avoids a NumPy
        # code path that is ten times slower for arrays whose dtype object was unpickled.
        weight_pairs = weights.view(np.complex64)
        for feature_rows, feature_rates in zip(rows, rates, strict=True):
            indices = feature_rows[:, None] * weight_pairs.shape[1] + np.arange(
                weight_pairs.shape[1]
            )
            deltas = (feature_rates[:, None] * gradient).view(np.complex64)
            np.add.at(weight_pairs.ravel(), indices.ravel(), deltas.ravel())

    def _examples(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-feature weight rows, bias rows and targets for both softmax levels."""
        classes, class_offsets = np.divmod(
            stream[positions].astype(np.intp), self.weights.shape[1]
        )
        bias_rows = np.concatenate([np.zeros_like(classes), classes + 1])
        rows_per_feature = len(self.weights) // len(FEATURES)
        rows = np.empty((len(FEATURES), len(bias_rows)), np.intp)
        for feature, lags in enumerate(FEATURES):
            context = np.zeros(len(positions), np.int64)
            for lag in lags:
                context = context << 16 | stream[positions - lag]
            keys = (np.tile(context, 2) * len(self.bias) + bias_rows).view(np.uint64)
            rows[feature] = (
                keys * GOLDEN_RATIO_64 >> (65 - rows_per_feature.bit_length())
            ) + feature * rows_per_feature
        return rows, bias_rows, np.concatenate([classes, class_offsets])

    def _softmax(
        self, weights: np.ndarray, rows: np.ndarray, bias_rows: np.ndarray
    ) -> np.ndarray:
        scores = self.bias.take(bias_rows, axis=0)
        for feature_rows in rows:
            scores += weights.take(feature_rows, axis=0)
        np.exp(scores.clip(-40, 40, out=scores), out=scores)
        scores /= np.einsum("ij->i", scores)[:, None]
        return scores


def _pad_and_concatenate(
    sequences: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad and concatenate the sequences; return the stream and its non-padding positions."""
    padding = np.full(_CONTEXT_LENGTH, _PADDING_SYMBOL, np.uint16)
    stream = np.concatenate(
        [part for sequence in sequences for part in (padding, sequence)]
    )
    return stream, np.flatnonzero(stream != _PADDING_SYMBOL)


def _build_update_batch(
    block: int, shard: int, uses: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "shard": pa.array([shard], pa.int32()),
            "uses": [uses.astype(np.float32).tobytes()],
            "change": [change.astype(np.float16).tobytes()],
        }
    )


def _average_updates(changes: pa.Table) -> pa.Table:
    total_uses, weighted_sum = 0.0, 0.0
    for row in changes.to_pylist():
        uses = np.frombuffer(row["uses"], np.float32).astype(np.float64)[:, None]
        total_uses += uses
        weighted_sum += uses * np.frombuffer(row["change"], np.float16).reshape(
            len(uses), -1
        )
    return pa.table(
        _build_update_batch(
            row["block"],
            row["shard"],
            total_uses,
            weighted_sum / np.maximum(total_uses, 1),
        )
    )
