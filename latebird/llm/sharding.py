"""Shard assignment by weighted rendezvous hashing, using built-in Spark functions.

Each shard is scored by hashing it with the record's key, and the highest score wins. Scaling the
log of the hash by weight gives each shard a proportional share (Schindelhauer and Schomaker,
"Weighted Distributed Hash Tables", 2005). Scores are independent across shards, so adding,
removing or reweighting a shard only moves records into or out of that shard.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.llm.offsets import with_offset
from latebird.llm.rows import pack_rows, unpack_rows
from latebird.sources.tables import write_table


def uniform_shard_weights(count: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``count - 1``."""
    return dict.fromkeys(range(count), 1.0)


def shard_for_key(key: Column | str, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key. Null is a valid key; zero-weight shards are never selected."""
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("shard weights must not be negative, and one must be positive")
    shards = [shard for shard, weight in weights.items() if weight]

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / 2**52
        return F.struct((F.log(uniform) / weight).alias("draw"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(shards), F.lit([float(weights[shard]) for shard in shards]), score_shard
    )
    return F.array_max(scores)["shard"]


def assign(
    records: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    content: str = "text",
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based position within that shard.

    The shard depends only on the key. Slots are ordered by a hash of key and content, so the order
    is pseudorandom but deterministic, and neither a large shard nor a hot key is numbered by a
    single task. Duplicate rows get consecutive slots, content may be null or of any length, and
    empty input gives empty output. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    sharded_df = pack_rows(
        records, shard=shard_for_key(key, weights), order=F.xxhash64(key, content)
    )
    indexed_df = with_offset(sharded_df, "shard", "order", F.lit(1))
    return unpack_rows(indexed_df.withColumnRenamed("offset", "slot"), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by shard, with a sorted slot range per file, and read it back."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_df, path, ["shard"])
