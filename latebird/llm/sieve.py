"""Bloom filter joins that avoid shuffling the text of documents with no match in a lookup table.

A table too large to broadcast is summarised as a size-bounded blocked Bloom filter, in which a
key sets one bit in each word of one block (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Only rows that pass the filter reach the exact, salted join.
The false positive rate is under 1% for up to 8 million keys, about 10% at 25 million and nearly
100% beyond 150 million. False positives affect performance but never the result.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.arithmetic import all_of
from latebird.operators.joins import Lookup

# Maximum number of filter rows to broadcast, at five longs per row.
MAX_BLOCKS = 2**19

_KEYS_PER_BLOCK = 16
_BLOOM_WORD_COLS = [f"_word_{i}" for i in range(4)]
_BLOCK, _PASSES = "_block", "_passes"


def bloom_inner_join(rows: DataFrame, lookup: Lookup, key: str) -> DataFrame:
    """Inner join the rows with the lookup, applying a Bloom filter first if the lookup is large."""
    if not lookup.is_small:
        rows = _probe_bloom_filter(rows, lookup, key).filter(_PASSES).drop(_PASSES)
    return lookup.attach(rows, [key])


def bloom_anti_join(rows: DataFrame, lookup: Lookup, key: str) -> DataFrame:
    """Return the rows whose key is not in the lookup."""
    if lookup.is_small:
        return lookup.attach(rows, [key], "left_anti")
    probed_df = _probe_bloom_filter(rows, lookup, key)
    false_positives_df = lookup.attach(probed_df.filter(_PASSES), [key], "left_anti")
    return (
        probed_df.filter(~F.col(_PASSES)).unionByName(false_positives_df).drop(_PASSES)
    )


def _probe_bloom_filter(rows: DataFrame, lookup: Lookup, key: str) -> DataFrame:
    """Flag the rows whose key may be in the lookup."""
    num_blocks = min(MAX_BLOCKS, math.ceil((lookup.row_count + 1) / _KEYS_PER_BLOCK))
    key_hash = F.xxhash64(key)
    block_id = F.shiftrightunsigned(key_hash, 6 * len(_BLOOM_WORD_COLS)) % num_blocks
    masks = {
        word: _bit_mask(F.shiftright(key_hash, 6 * i))
        for i, word in enumerate(_BLOOM_WORD_COLS)
    }
    bloom_df = lookup.rows.groupBy(block_id.alias(_BLOCK)).agg(
        *[F.bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    might_contain = all_of(
        F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()
    )
    return (
        rows.join(F.broadcast(bloom_df), block_id == F.col(_BLOCK), "left")
        .withColumn(_PASSES, might_contain.eqNullSafe(True))
        .drop(_BLOCK, *_BLOOM_WORD_COLS)
    )


def _bit_mask(place: Column) -> Column:
    """Return a long with one bit set, at the index given by the lowest six bits of ``place``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int")
    )
