"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are read in hash order until its target word count is reached, wrapping
around for multiple epochs if needed, and split into an exact quota of blocks. A binary tree over
the output shards splits the quotas: each node samples its left subtree's blocks without
replacement, so every shard is as well mixed as after a global shuffle and quotas are met exactly.
A keyed permutation maps the shards' disjoint draw ranges to blocks, and each shard is shuffled
independently. Nodes are seeded by position, so a task finds a shard's blocks by traversing only
the path from the root to that shard.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.llm.offsets import with_offset
from latebird.llm.rows import document_key, pack_rows, unpack_rows
from latebird.llm.words import GOLDEN_RATIO_64, word_count
from latebird.session import get_shuffle_parallelism
from latebird.sources.workspace import store

# Capped because every tree node holds one count per source.
MAX_SOURCES = 250_000

_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights, word budget, and block and shard sizes for a data mixture.

    ``weights`` is either a mapping from source to weight (0 if absent; None is the null source) or
    a sequence assigned cyclically to the sources in code point order, nulls last. A total of
    ``budget`` times the corpus word count is split by weight. Each source is capped at
    ``max_repeats`` times its own size, and the excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 2**12
    shard_words: int = 2**21
    seed: int = 0

    def targets(self, sources: Sequence[str | None], sizes: np.ndarray) -> np.ndarray:
        """Return the target word count for each of the sorted sources."""
        if isinstance(self.weights, Mapping):
            weights = np.array(
                [self.weights.get(source, 0) for source in sources], float
            )
        else:
            weights = np.resize(np.array(self.weights, float), len(sources))
        if (weights < 0).any():
            raise ValueError("source weights must not be negative")
        caps = np.where(weights > 0, self.max_repeats * sizes, 0).astype(float)
        is_uncapped = weights > 0
        while is_uncapped.any():
            remaining = self.budget * sizes.sum() - caps[~is_uncapped].sum()
            targets = np.where(
                is_uncapped, remaining * weights / weights[is_uncapped].sum(), caps
            )
            if (targets <= caps).all():
                return targets
            is_uncapped &= targets <= caps
        return caps


@dataclass(frozen=True)
class ShardAllocationTree:
    """Allocates each source's block quota to shards whose sizes differ by at most one block."""

    quotas: np.ndarray
    shards: int
    seed: int

    def draws(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's starting draw index and draw count for each source."""
        starts = np.zeros_like(self.quotas)
        counts = self.quotas
        total = int(self.quotas.sum())
        low, high = 0, self.shards
        while high - low > 1:
            mid = (low + high) // 2
            sample_size = total * mid // self.shards - total * low // self.shards
            left_counts = _sample_multivariate_hypergeometric(
                np.random.default_rng([self.seed, low, high]), counts, sample_size
            )
            if shard < mid:
                counts, high = left_counts, mid
            else:
                starts = starts + left_counts
                counts = counts - left_counts
                low = mid
        return starts, counts

    def blocks(
        self, shard_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the source and block number of every block allocated to the given shards."""
        for batch in shard_batches:
            for shard in batch["id"].to_pylist():
                starts, counts = self.draws(shard)
                sources = np.repeat(np.arange(len(counts)), counts)
                draws = (
                    np.arange(len(sources))
                    + (starts + counts - counts.cumsum())[sources]
                )
                columns = [
                    sources,
                    self._permuted(sources, draws),
                    np.full(len(sources), shard),
                ]
                yield pa.record_batch(columns, ["source_no", "block", "shard"])

    def _permuted(self, sources: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Map draws one-to-one to blocks within the quota using a cycle-walking Feistel network."""
        quotas = self.quotas[sources].astype(np.uint64)
        blocks = draws.astype(np.uint64)
        half_bits = np.ceil(np.log2(quotas + 1) / 2).astype(np.uint64)
        rng = np.random.default_rng(self.seed)
        round_keys = rng.integers(
            2**63, size=(_FEISTEL_ROUNDS, len(self.quotas)), dtype=np.uint64
        )
        pending = np.arange(len(blocks))
        while len(pending):
            bits = half_bits[pending]
            left = blocks[pending] >> bits
            right = blocks[pending] & ((1 << bits) - 1)
            for key in round_keys[:, sources[pending]]:
                mixed = (right ^ key) * GOLDEN_RATIO_64
                left, right = right, left ^ (
                    (mixed ^ (mixed >> 32)) * GOLDEN_RATIO_64 >> (64 - bits)
                )
            blocks[pending] = left << bits | right
            pending = pending[blocks[pending] >= quotas[pending]]
        return blocks.astype(np.int64)


def compute_document_usage(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how ``mix`` samples each document, without shuffling any text.

    Returns one row per input row: ``doc_id``, its ``size`` in words, its source's ``source_size``
    and ``target``, the words ``taken`` including repeats, and the ``shards`` of its copies.
    """
    return (
        _assign_shards(docs, config)
        .groupBy("row_no", "key.doc_id", "size", "source_size", "target")
        .agg(
            (F.count("shard") * F.col("size")).alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        .drop("row_no")
    )


def mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return every sampled document copy with its ``shard`` and ``position`` within the shard.

    Documents are never split, so a source misses its target by at most half a document. The same
    input and config produce the same mixture on any cluster. Null is treated as a regular source.
    Null texts and texts with no words are never sampled. Rows with the same ``doc_id``, ``source``
    and ``text`` are counted separately but are interchangeable. Empty input produces empty output.
    Existing ``shard`` and ``position`` columns are replaced.
    """
    copies = (
        _assign_shards(docs, config)
        .filter("shard IS NOT NULL")
        .select("key", "shard", "middle")
    )
    packed = pack_rows(docs, key=document_key("source", "text")).dropDuplicates(["key"])
    shard_window = Window.partitionBy("shard").orderBy(F.xxhash64("key", "middle"))
    mixture = packed.join(copies, "key").withColumn(
        "position", F.row_number().over(shard_window) - 1
    )
    return unpack_rows(mixture, "shard", "position")


def _assign_shards(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Assign a ``shard`` to each sampled copy. Unsampled documents get one row with a null shard."""
    spark = docs.sparkSession
    word_counts = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        document_key("source", "text").alias("key"),
        "source",
        word_count("text").alias("size"),
    )
    doc_sizes = store(word_counts, "document-sizes").withColumns(
        {
            "source_key": F.xxhash64("source"),
            "order": F.xxhash64(F.lit(config.seed), "key"),
        }
    )
    sources = _compute_source_quotas(doc_sizes, config)
    n_shards = max(
        1, math.ceil(sources["target"].to_numpy().sum() / config.shard_words)
    )
    tree = ShardAllocationTree(sources["quota"].to_numpy(), n_shards, config.seed)
    blocks = spark.range(
        n_shards, numPartitions=min(n_shards, get_shuffle_parallelism(spark))
    ).mapInArrow(tree.blocks, "source_no long, block long, shard long")

    # Sample a copy if its midpoint is below the target; the midpoint also determines its block.
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(config.max_repeats - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("offset")
        + F.col("size") / 2,
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    return (
        with_offset(doc_sizes.drop("source"), "source_key", "order", F.col("size"))
        .join(F.broadcast(spark.createDataFrame(sources)), "source_key")
        .withColumn("middle", F.explode_outer(sampled))
        .withColumn("block", _midpoint_block_id())
        .join(blocks, ["source_no", "block"], "left")
    )


def _midpoint_block_id() -> Column:
    """Return the block at a copy's midpoint. Unsampled rows get unique negative IDs to avoid skew."""
    block = F.least(F.floor(F.expr("middle / target * quota")), F.col("quota") - 1)
    return F.when(F.col("middle").isNotNull(), block).otherwise(-1 - F.col("row_no"))


def _compute_source_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> pa.Table:
    """Return each source's key, index, size, target word count and block quota."""
    totals = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"a mixture has {MAX_SOURCES} sources at most; group them more coarsely"
        )
    targets = config.targets(
        sources["source"].to_pylist(), sources["source_size"].to_numpy()
    )
    return pa.table(
        {
            "source_key": sources["source_key"],
            "source_no": np.arange(len(sources)),
            "source_size": sources["source_size"],
            "target": targets,
            "quota": np.ceil(targets / config.block_words).astype(np.int64),
        }
    )


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy rejects populations of a billion or more, so these are first halved by a random binomial
    split. The sample then either falls within the selected half or contains all of it.
    """
    sampled = np.zeros_like(counts)
    while counts.sum() >= 10**9:
        half = rng.binomial(counts, 0.5)
        if half.sum() >= sample_size:
            counts = half
        else:
            sampled = sampled + half
            counts = counts - half
            sample_size = sample_size - half.sum()
    return sampled + rng.multivariate_hypergeometric(counts, sample_size)
