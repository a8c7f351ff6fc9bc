"""Histogram-based regression tree training on sparse rows, aggregated with Spark.

A cell is one bin of one feature slot, and cells are indexed consecutively across all slots. Only
nonzero values are stored and aggregated; the zero bin is derived from the node's totals.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block layout: each row's label as -1 or 1, the row count per cell, and row indices sorted by cell.
_BLOCK_FIELDS = {"signs": np.int8, "sizes": np.int32, "rows": np.uint16}
_MAX_ROWS_PER_BLOCK = 2**16
# Gains within this tolerance differ only by floating-point error.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Node:
    """A tree node with its target count, sum and sum of squares. Cells <= ``cell`` go left."""

    sums: np.ndarray
    cell: int | None = None
    gain: float = -1.0
    left: int = -1
    right: int = -1


@dataclass(frozen=True)
class Tree:
    """A regression tree with nodes in breadth-first order, and its weight in the ensemble."""

    nodes: Sequence[Node]
    depth: int
    weight: float

    def votes(self) -> np.ndarray:
        """Return each node's margin contribution: its mean target times the tree weight."""
        return (
            np.array([node.sums[1] / node.sums[0] for node in self.nodes]) * self.weight
        )


class Bins:
    """Histogram cells defined by per-slot thresholds, with their ``slots`` and upper ``bounds``."""

    def __init__(self, thresholds: Sequence[Sequence[float]]):
        bins_per_slot = np.array([len(splits) + 1 for splits in thresholds])
        self.slots = np.repeat(np.arange(len(bins_per_slot)), bins_per_slot)
        self.bounds = np.concatenate([[*splits, np.inf] for splits in thresholds])
        self.starts = np.concatenate([[0], bins_per_slot.cumsum()])
        self.zeros = self.cells(
            np.arange(len(bins_per_slot)), np.zeros(len(bins_per_slot))
        )

    def cells(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Map (slot, value) pairs to cells, using complex numbers for lexicographic ordering."""
        edges, search_keys = (
            np.column_stack(pair).view(complex).ravel()
            for pair in ((self.slots, self.bounds), (slots, values))
        )
        return np.searchsorted(edges, search_keys)

    def blocks(self, df: DataFrame) -> DataFrame:
        """Pack ``label``, ``slots`` and ``values`` into a byte per row and two bytes per value."""
        return df.mapInArrow(
            self._pack, ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
        )

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_ROWS_PER_BLOCK):
                yield self._block(batch.slice(start, _MAX_ROWS_PER_BLOCK))

    def _block(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        labels = np.asarray(batch["label"])
        slots, values = (
            np.asarray(batch[name].flatten()) for name in ("slots", "values")
        )
        is_valid = np.isin(labels, (0, 1)).all() and np.isfinite(values).all()
        if not is_valid or batch["values"].null_count:
            raise ValueError(
                "trees need labels of 0 or 1 and vectors of finite numbers"
            )
        row_ids = np.repeat(np.arange(len(batch)), batch["values"].value_lengths())
        cells = self.cells(slots, values).astype(np.min_scalar_type(len(self.slots)))
        in_nonzero_bin = cells != self.zeros[slots]
        row_ids = row_ids[in_nonzero_bin]
        cells = cells[in_nonzero_bin]
        fields = {
            "signs": 2 * labels - 1,
            "sizes": np.bincount(cells, minlength=len(self.slots)),
            "rows": row_ids[np.argsort(cells, kind="stable")],
        }
        return pa.record_batch(
            {
                name: [fields[name].astype(dtype).tobytes()]
                for name, dtype in _BLOCK_FIELDS.items()
            }
        )


def grow_tree(
    blocks_df: DataFrame,
    bins: Bins,
    earlier: Sequence[Tree],
    max_depth: int,
    weight: float,
) -> Tree:
    """Fit a tree to the log-loss pseudo-residuals of ``earlier`` trees, or to the labels if none.

    Each level takes one pass, collecting the count, sum and sum of squares per node and cell.
    """
    nodes, first = [Node(np.zeros(3))], 0
    for level in range(max_depth):
        histograms = _compute_level_histograms(
            blocks_df, bins, earlier, Tree(nodes, level, weight), first
        )
        level_nodes = range(first, len(nodes))
        first = len(nodes)
        for index, histogram in zip(level_nodes, histograms, strict=True):
            node, *children = _find_best_split(bins, histogram[:-1], histogram[-1])
            if children:
                node = replace(node, left=len(nodes), right=len(nodes) + 1)
            nodes[index] = node
            nodes.extend(children)
        if first == len(nodes):
            return Tree(nodes, level, weight)
    return Tree(nodes, max_depth, weight)


def _compute_level_histograms(
    blocks_df: DataFrame, bins: Bins, earlier: Sequence[Tree], tree: Tree, first: int
) -> np.ndarray:
    """Compute histograms for nodes from index ``first`` on. An extra cell holds node totals."""
    schema = "node bigint, cell bigint, rows double, total double, squares double"
    aggregates = (
        blocks_df.mapInArrow(
            partial(_compute_partial_histograms, bins, earlier, tree, first), schema
        )
        .groupBy("node", "cell")
        .sum("rows", "total", "squares")
        .toArrow()
    )
    nodes, cells, *stats = map(np.asarray, aggregates.columns)
    histograms = np.zeros((len(tree.nodes) - first, len(bins.slots) + 1, 3))
    histograms[nodes, cells] = np.column_stack(stats)
    return histograms


def _compute_partial_histograms(
    bins: Bins,
    earlier: Sequence[Tree],
    tree: Tree,
    first: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Rows that reached a leaf at a shallower level accumulate at position 0, which is discarded.
    num_positions = len(tree.nodes) - first + 1
    histograms = np.zeros((3, len(bins.slots) + 1, num_positions))
    tree_outputs = [earlier_tree.votes() for earlier_tree in earlier]
    for signs, sizes, row_ids in _unpack(batches):
        *leaves, node_ids = _traverse_trees(
            bins, [*earlier, tree], len(signs), sizes, row_ids
        )
        targets = signs.astype(float)
        if earlier:
            margins = sum(
                outputs[leaf]
                for outputs, leaf in zip(tree_outputs, leaves, strict=True)
            )
            targets = 4 * targets / (1 + np.exp(2 * targets * margins))
        positions = np.maximum(node_ids - first + 1, 0)
        keys = np.repeat(np.arange(len(sizes)) * num_positions, sizes)
        keys += positions[row_ids]
        entry_targets = targets[row_ids]
        weights = [
            (None, None),
            (entry_targets, targets),
            (entry_targets * entry_targets, targets * targets),
        ]
        for stat, (entry_weights, row_weights) in zip(histograms, weights, strict=True):
            stat[:-1] += np.bincount(
                keys, entry_weights, len(sizes) * num_positions
            ).reshape(-1, num_positions)
            stat[-1] += np.bincount(positions, row_weights, num_positions)
    cells, nodes = np.nonzero(histograms[0, :, 1:])
    column_names = ["node", "cell", "rows", "total", "squares"]
    yield pa.record_batch(
        [nodes, cells, *histograms[:, cells, nodes + 1]], column_names
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for index in range(len(batch)):
            yield [
                np.frombuffer(batch[name][index].as_buffer(), dtype).astype(np.intp)
                for name, dtype in _BLOCK_FIELDS.items()
            ]


def _traverse_trees(
    bins: Bins,
    trees: Sequence[Tree],
    row_count: int,
    sizes: np.ndarray,
    row_ids: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each tree, yield the index of the node that each row in the block reaches."""
    split_slots = np.unique(
        bins.slots[[node.cell or 0 for tree in trees for node in tree.nodes]]
    )
    cells = np.empty((len(split_slots), row_count), np.min_scalar_type(len(bins.slots)))
    entry_cells = np.repeat(np.arange(len(sizes), dtype=cells.dtype), sizes)
    slot_starts = np.concatenate([[0], sizes.cumsum()])[bins.starts]
    for slot_cells, slot in zip(cells, split_slots, strict=True):
        slot_entries = slice(slot_starts[slot], slot_starts[slot + 1])
        slot_cells[:] = bins.zeros[slot]
        slot_cells[row_ids[slot_entries]] = entry_cells[slot_entries]

    all_row_ids = np.arange(row_count)
    cells = cells.ravel()
    for tree in trees:
        # Treat a leaf as its own left child and route all rows left, so they stay in the leaf.
        transitions = [
            (
                (0, len(sizes), index)
                if node.cell is None
                else (node.cell, node.cell, node.left)
            )
            for index, node in enumerate(tree.nodes)
        ]
        split_cells, thresholds, left_ids = np.array(transitions).T.copy()
        offsets = np.searchsorted(split_slots, bins.slots[split_cells]) * row_count
        node_ids = np.zeros(row_count, np.intp)
        for _ in range(tree.depth):
            node_ids = left_ids[node_ids] + (
                cells[offsets[node_ids] + all_row_ids] > thresholds[node_ids]
            )
        yield node_ids


def _find_best_split(
    bins: Bins, histogram: np.ndarray, totals: np.ndarray
) -> list[Node]:
    """Return the node and children for the split with the largest variance reduction.

    Ties resolve to the lowest cell index. If no split reduces variance, only a leaf is returned.
    """
    histogram, totals = histogram.copy(), totals.copy()
    histogram[bins.zeros] = totals - np.add.reduceat(histogram, bins.starts[:-1])
    left = np.concatenate(
        [hist.cumsum(axis=0) for hist in np.split(histogram, bins.starts[1:-1])]
    )
    (cells,) = np.nonzero((left[:, 0] > 0) & (left[:, 0] < totals[0]))
    left, right = left[cells], totals - left[cells]
    mean_diffs = left[:, 1] / left[:, 0] - right[:, 1] / right[:, 0]
    gains = left[:, 0] * right[:, 0] * (mean_diffs / totals[0]) ** 2
    if gains.max(initial=0) <= _ROUNDING_TOLERANCE:
        return [Node(totals)]
    best = np.argmax(gains >= gains.max() - _ROUNDING_TOLERANCE)
    children = [Node(side[best].copy()) for side in (left, right)]
    return [Node(totals, int(cells[best]), float(gains[best])), *children]
