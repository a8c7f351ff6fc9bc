"""Score texts with a maximum-entropy language model over exact word counts.

Each text is tokenised into ASCII-lowercased words plus an end-of-text token. The most frequent
tokens get dedicated symbols, and the rest are bucketed into shared symbols by their last two bytes.
``maxent`` predicts each symbol from the preceding ones, and a symbol's probability is divided among
its tokens in proportion to their add-one smoothed counts. Every shared symbol reserves a count of
one for out-of-vocabulary words.

Counts cover all training tokens, identified by 64-bit keys. A bounded lookup table of frequent
tokens is sent to every task, which removes the hot keys; only rare tokens are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.llm import batches
from latebird.llm.maxent import MaxEnt
from latebird.llm.words import GOLDEN_RATIO_64, word_hashes
from latebird.sources.workspace import store

# The low bits of a token's key hash its last two bytes; the high bits hash the whole token.
_SUFFIX_BITS = 10
_NUM_SUFFIXES = 2**_SUFFIX_BITS
_END_OF_TEXT = 0
_SLICES_PER_COUNT_BATCH = 32


@dataclass(frozen=True)
class Training:
    """Model size and training configuration, independent of the cluster.

    The model has ``width ** 2`` symbols, where ``width`` is even and below 256, and
    ``2 ** row_bits`` weight rows per feature. Each text is used once, in one of ``rounds`` rounds.
    Each round has at least ``min_shards`` shards of up to about ``shard_tokens`` tokens.
    """

    width: int = 32
    row_bits: int = 15
    common_tokens: int = 2**18
    rounds: int = 2
    min_shards: int = 4
    shard_tokens: int = 2**22


@dataclass(frozen=True)
class FrequentTokens:
    """Keys and counts of the most frequent tokens, by descending count, and the symbol count."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: int

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in this table."""
        ranks = self._index.get_indexer(keys)
        is_dedicated = (ranks >= 0) & (ranks < self.symbols // 2)
        symbols = np.where(is_dedicated, ranks, self._shared_symbol(keys))
        return symbols.astype(np.uint16), self._counts_or_zero[ranks]

    def masses(self, suffix_totals: np.ndarray) -> np.ndarray:
        """Return each symbol's total add-one smoothed count, given all tokens' totals by suffix."""
        n_dedicated = self.symbols // 2
        masses = np.bincount(
            self._shared_symbol(np.arange(_NUM_SUFFIXES)), suffix_totals, self.symbols
        )
        np.subtract.at(
            masses,
            self._shared_symbol(self.keys[:n_dedicated]),
            self.counts[:n_dedicated] + 1,
        )
        masses[: min(n_dedicated, len(self.keys))] = self.counts[:n_dedicated] + 1
        masses[n_dedicated:] += 1
        return masses

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a sequence of uint16 symbols, serialised to bytes."""
        keys, offsets = _tokens(texts)
        symbols, _ = self.look_up(keys)
        return pa.array(
            [sequence.tobytes() for sequence in np.split(symbols, offsets[1:])]
        )

    def _shared_symbol(self, keys: np.ndarray) -> np.ndarray:
        n_dedicated = self.symbols // 2
        return n_dedicated + (
            (keys & (_NUM_SUFFIXES - 1)) * (self.symbols - n_dedicated) >> _SUFFIX_BITS
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def _counts_or_zero(self) -> np.ndarray:
        return np.append(self.counts, 0)


@dataclass(frozen=True)
class LanguageModel:
    """A materialised ``count`` per token ``key``, corpus totals and the symbol-level model."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: FrequentTokens
    masses: np.ndarray
    maxent: MaxEnt


def train(docs: DataFrame, config: Training = Training()) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates and treating null as empty.

    ``doc_id`` is only used to distribute duplicates across shards. If the input is empty, all
    tokens are out of vocabulary.
    """
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("order"),
        batches.encode_utf8("text").alias("text"),
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "key long, count long"
    )
    counts = store(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "token-counts"
    )

    suffix_totals = np.zeros(_NUM_SUFFIXES)
    n_tokens = 0
    n_distinct = 0
    suffix_stats = counts.groupBy(F.pmod("key", F.lit(_NUM_SUFFIXES))).agg(
        F.sum("count"), F.count("*")
    )
    for suffix, token_count, distinct_count in suffix_stats.collect():
        suffix_totals[suffix] = token_count + distinct_count
        n_tokens = n_tokens + token_count
        n_distinct = n_distinct + distinct_count
    common = _collect_frequent_tokens(counts, config)
    masses = common.masses(suffix_totals)

    maxent = MaxEnt.untrained(masses.reshape(config.width, -1), config.row_bits)
    n_shards = max(
        config.min_shards, math.ceil(n_tokens / config.rounds / config.shard_tokens)
    )
    symbols = batches.apply_arrow_udf(common.encode, F.col("text"), "binary").alias(
        "symbols"
    )
    for round_index in range(config.rounds):
        round_texts = texts.where(
            F.pmod(F.xxhash64("order"), F.lit(config.rounds)) == round_index
        )
        maxent = maxent.improved(round_texts.select("order", symbols), n_shards)
    return LanguageModel(counts, n_tokens, n_distinct, common, masses, maxent)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the same
    under an add-one smoothed unigram model. A null or empty text has only the end-of-text token.
    Rows are scored independently, so IDs may be null or duplicated, and empty input produces empty
    output. Other columns are ignored.
    """
    schema = "n_tokens long, log_counts double, log_shares double, rare array<long>"
    score_fn = partial(
        _score_texts, model.common, np.log10(model.masses.clip(1)), model.maxent
    )
    partial_scores = batches.expand_struct(
        batches.apply_arrow_udf(score_fn, batches.encode_utf8("text"), schema)
    )
    indexed = docs.select("doc_id", partial_scores).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    scored = store(indexed, "text-scores")
    rare_stats = (
        scored.select("row_no", F.explode("rare").alias("key"))
        .join(model.counts, "key")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return (
        scored.withColumn("n_common", F.col("n_tokens") - F.size("rare"))
        .join(rare_stats, "row_no", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_shares")).alias("score"),
        )
    )


def _collect_frequent_tokens(counts: DataFrame, config: Training) -> FrequentTokens:
    """Collect up to ``common_tokens`` most frequent tokens, taking only whole log-count buckets."""
    count_bucket = F.floor(16 * F.log2("count")).alias("level")
    min_bucket = math.inf
    remaining = config.common_tokens
    for bucket, bucket_size in sorted(
        counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if bucket_size > remaining:
            break
        min_bucket = bucket
        remaining = remaining - bucket_size
    common = counts.where(count_bucket >= min_bucket).toArrow()
    ordered = common.sort_by([("count", "descending"), ("key", "ascending")])
    return FrequentTokens(
        ordered["key"].to_numpy(), ordered["count"].to_numpy(), config.width**2
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts into a flat array of token keys and the start offset of each text."""
    raw_texts = texts.to_pylist()
    hashes = [word_hashes(text) for text in raw_texts]
    data = np.frombuffer(b" %b " % b" ".join(raw_texts).lower(), np.uint8)
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    word_ends = np.flatnonzero(is_space[1:] > is_space[:-1])
    suffixes = (data[word_ends - 1] * ~is_space[word_ends - 1]).astype(
        np.uint64
    ) << 8 | data[word_ends]
    keys = np.concatenate(hashes) << _SUFFIX_BITS | suffixes * GOLDEN_RATIO_64 >> (
        64 - _SUFFIX_BITS
    )
    word_counts = np.array([len(text_hashes) for text_hashes in hashes])
    offsets = np.cumsum(word_counts + 1) - word_counts - 1
    return np.insert(keys.view(np.int64), np.cumsum(word_counts), _END_OF_TEXT), offsets


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = (
        _tokens(texts)[0]
        for batch in rows
        for texts in batches.iter_slices(batch["text"])
    )
    for key_batch in batched(keys, _SLICES_PER_COUNT_BATCH):
        distinct_keys, counts = np.unique(np.concatenate(key_batch), return_counts=True)
        yield pa.record_batch({"key": distinct_keys, "count": counts})


def _score_texts(
    common: FrequentTokens, log_masses: np.ndarray, maxent: MaxEnt, texts: pa.Array
) -> pa.Array:
    """Return each text's partial scores and the ``rare`` tokens whose counts require a join."""
    keys, offsets = _tokens(texts)
    symbols, counts = common.look_up(keys)
    log_shares = (
        maxent.log10_probabilities(np.split(symbols, offsets[1:])) - log_masses[symbols]
    )
    rare_idx = np.flatnonzero(counts == 0)
    return batches.to_struct_array(
        n_tokens=np.diff(offsets, append=len(keys)),
        log_counts=np.add.reduceat(np.log10(counts + 1), offsets),
        log_shares=np.add.reduceat(log_shares, offsets),
        rare=batches.to_list_array(
            np.split(keys[rare_idx], rare_idx.searchsorted(offsets[1:]))
        ),
    )
