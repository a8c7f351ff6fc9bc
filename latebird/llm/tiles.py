"""Tiled pairwise comparison within groups, with bounded task size.

Host rows are compared with every other member of their group, while guest rows (``is_guest``)
are compared only with hosts. Large groups are split into slices, and each tile pairs two slices.
Every required pair is compared in exactly one tile, within a task, so pairs are never
materialised as rows.
"""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.operators.joins import Lookup
from latebird.session import get_shuffle_parallelism

# Within a tile, rows on the same side are not compared unless that side is BOTH.
LEFT, BOTH, RIGHT = 0, 1, 2

_TILES_PER_BATCH = 64


def split(members: DataFrame, weight: Column, slice_weight: int) -> DataFrame:
    """Replicate each row once per tile it belongs to, adding ``tile`` and ``side``.

    The input needs ``group``, ``node`` and ``is_guest`` columns. Hosts and guests are hashed by
    node into slices with a total weight of at most roughly ``slice_weight``.
    """
    is_guest = F.col("is_guest")

    def count_slices(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight)) / slice_weight)

    large_groups_df = (
        members.groupBy("group")
        .agg(
            count_slices(~is_guest).alias("hosts"),
            count_slices(is_guest).alias("guests"),
        )
        .filter("hosts > 1 OR guests > 1")
    )
    host_slices = F.coalesce("hosts", F.lit(1))
    guest_slices = F.coalesce("guests", F.lit(1))
    bucket = F.pmod(
        F.xxhash64("node"), F.when(is_guest, guest_slices).otherwise(host_slices)
    )
    other_id = F.col("met")
    num_tiles = F.when(is_guest, host_slices).otherwise(host_slices + guest_slices - 1)
    # The first guest slice reuses the diagonal tiles, which compare a host slice with itself.
    slice_id = (
        F.when(~is_guest, bucket)
        .when(bucket == 0, other_id)
        .otherwise(host_slices + bucket - 1)
    )
    side = (
        F.when(is_guest | (slice_id > other_id), RIGHT)
        .when(slice_id == other_id, BOTH)
        .otherwise(LEFT)
    )
    tile = F.greatest(slice_id, other_id) * host_slices + F.least(slice_id, other_id)
    return (
        Lookup.of(large_groups_df)
        .attach(members, ["group"], "left")
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns({"tile": tile, "side": side})
        .drop("is_guest", "hosts", "guests", "met")
    )


def apply(
    tiled: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply a function to the rows of each tile, sorted by side and node."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(None, map(function, _iter_complete_tiles(batches)))
        return map(pa.concat_batches, batched(results, _TILES_PER_BATCH))

    return (
        tiled.repartition(get_shuffle_parallelism(tiled.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile", "side", "node")
        .mapInArrow(process_partition, schema)
    )


def candidate_pair_mask(sides: np.ndarray) -> np.ndarray:
    """Return a symmetric boolean matrix of the pairs to compare in a tile."""
    mask = (sides[:, None] != sides) | (sides == BOTH)
    np.fill_diagonal(mask, False)
    return mask


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_tile = None
    for batch in batches:
        rows = (
            batch if partial_tile is None else pa.concat_batches([partial_tile, batch])
        )
        key_changes = np.diff(rows["group"].to_numpy()) | np.diff(
            rows["tile"].to_numpy()
        )
        starts = [0, *(np.flatnonzero(key_changes) + 1)]
        for start, end in pairwise(starts):
            yield rows.slice(start, end - start)
        partial_tile = rows.slice(starts[-1])
    if partial_tile:
        yield partial_tile
