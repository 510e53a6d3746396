"""Tree-growing logic shared by Spark aggregations and single-task training.

Each node uses the split with the highest `gain` among its candidate features. Ties are broken by
the node's feature order, then by the higher threshold. All randomness is hash-based: bootstrap
sampling hashes the row and tree, and feature sampling hashes the node's path.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from statloom.functions.randomness import POISSON_CDF
from statloom.models.arrays import column_to_matrix
from statloom.models.splits import Splits

Sums = TypeVar("Sums", np.ndarray, Column)

# Trees are processed in bundles of about this many sampled rows, so that they fit in CPU cache.
BUNDLE_ROWS = 2**15

# Hard limit on the rows used to grow a tree in one task, regardless of the session config.
MAX_ENTRIES = 2**21 - 1

# A histogram cell ID encodes the node and feature rank, then the inverted bin in this many bits.
_BIN_BITS = 8

# Size limits for factorising cell IDs with a dense lookup table: per input cell, and in total.
_MARKS_PER_CELL, _MOST_MARKS = 32, 2**22

_FEATURE_ORDERS = 2**12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A row's draw count is the number of thresholds its 53-bit hash reaches; it rarely exceeds four.
_POISSON_THRESHOLDS = np.ceil(np.array(POISSON_CDF) * 2.0**53).astype(np.uint64)
_USUAL_DRAWS = 4


def gain(weight: Sums, total: Sums, right_weight: Sums, right_total: Sums) -> Sums:
    """Return the squared error reduction times the node weight (Gini for classification)."""
    left_weight = weight - right_weight
    mean_diff = right_total / right_weight - (total - right_total) / left_weight
    return mean_diff * mean_diff * right_weight * left_weight


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.uint64)
    for _ in range(3):
        values ^= values >> 32
        values *= _HASH_MULTIPLIER
        values += 1
    return values


class Trees(NamedTuple):
    """Node arrays, roots first: binned `Splits`, ancestry, hash key, weight and outcome sum."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    parent: np.ndarray
    root: np.ndarray
    key: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    @classmethod
    def of_leaves(
        cls, key: np.ndarray, weight: np.ndarray, total: np.ndarray
    ) -> "Trees":
        return cls(*np.full((4, len(key)), -1), np.arange(len(key)), key, weight, total)

    @property
    def splits(self) -> Splits:
        return Splits(*self[:3])

    def leading_to(self, nodes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the given nodes and their ancestors."""
        mask = np.zeros(len(self.key), bool)
        while len(nodes := nodes[nodes >= 0]):
            mask[nodes] = True
            nodes = np.unique(self.parent[nodes])
        return mask

    def children(self, cuts: "Cuts") -> "Trees":
        """Create the left and right child leaves of each split."""
        key, weight, total = (values[cuts.node] for values in self[-3:])
        leaves = Trees.of_leaves(
            mix_bits(np.array([key, ~key]).ravel("F")),
            np.array([weight - cuts.right_weight, cuts.right_weight]).ravel("F"),
            np.array([total - cuts.right_total, cuts.right_total]).ravel("F"),
        )
        parents = np.repeat(cuts.node, 2)
        return leaves._replace(parent=parents, root=self.root[parents])


class Cuts(NamedTuple):
    """Selected splits in ascending node order, with the sums for each right child."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    right_weight: np.ndarray
    right_total: np.ndarray


def grow_trees(
    trees: Trees,
    can_split: Callable[[Trees, np.ndarray], np.ndarray],
    find_best_cuts: Callable[[Trees, np.ndarray], Cuts],
    max_depth: float = math.inf,
) -> Trees:
    """Grow all trees together, breadth-first, splitting the eligible nodes at each level."""
    frontier, depth = np.arange(len(trees.key)), 0
    while depth < max_depth and len(nodes := frontier[can_split(trees, frontier)]):
        cuts = find_best_cuts(trees, nodes)
        frontier = len(trees.key) + np.arange(2 * len(cuts.node))
        depth = depth + 1
        for values, updates in zip(
            trees.splits, (cuts.feature, cuts.threshold, frontier[::2])
        ):
            values[cuts.node] = updates
        trees = Trees(*map(np.concatenate, zip(trees, trees.children(cuts))))
    return trees


class FeatureOrders:
    """Per-node evaluation order of a resample's features, shuffled if a ``seed`` is given."""

    def __init__(self, feature_mask: np.ndarray, seed: int | None) -> None:
        self.features = np.flatnonzero(feature_mask)[None]
        if seed is not None:
            copies = np.repeat(self.features, _FEATURE_ORDERS, axis=0)
            self.features = np.random.default_rng(seed % 2**64).permuted(copies, axis=1)
        # The last column is the `SparseRows` padding, ranked so that it is never evaluated.
        self.width = len(feature_mask) + 1
        self.turns = np.full((len(self.features), self.width), self.width, np.int32)
        np.put_along_axis(
            self.turns, self.features, np.arange(self.features.shape[1]), axis=1
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32).astype(np.int64) % len(self.features)


class Bootstrap:
    """Poisson bootstrap that samples each of a row's ``copies`` independently."""

    def __init__(self, key: np.ndarray, copies: np.ndarray) -> None:
        self.firsts = np.cumsum(copies) - copies
        self.keys = (
            np.repeat(key - self.firsts, copies) + np.arange(copies.sum())
        ).view(np.uint64)

    def counts(self, tree_keys: np.ndarray) -> np.ndarray:
        """Return the draw counts as an array of shape (trees, rows)."""
        bits = mix_bits(self.keys ^ tree_keys[:, None]) >> 11
        capped = sum(
            (bits >= bound).view(np.uint8)
            for bound in _POISSON_THRESHOLDS[:_USUAL_DRAWS]
        )
        counts = capped.astype(np.int64)
        tail_idx = np.flatnonzero(capped == _USUAL_DRAWS)
        counts.put(
            tail_idx, np.searchsorted(_POISSON_THRESHOLDS, bits.take(tail_idx), "right")
        )
        if len(self.keys) == len(self.firsts):
            return counts
        return np.add.reduceat(counts, self.firsts, axis=1)


class Entries(NamedTuple):
    """Row-to-node assignments: the row index, its current node and its draw count."""

    row: np.ndarray
    node: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> "Entries":
        if mask.all():
            return self
        indices = np.flatnonzero(mask)
        return Entries(*(values.take(indices) for values in self))


class Histogram(NamedTuple):
    """Non-empty bins above bin 0, sorted by slot and descending bin, with cumulative sums.

    A slot is the node index times the `FeatureOrders` width, plus the feature's rank in that node.
    """

    slot: np.ndarray
    bin: np.ndarray
    weight_so_far: np.ndarray
    total_so_far: np.ndarray


@dataclass(frozen=True)
class SparseRows:
    """Binned rows, with a per-row sparse index of the features whose bin is non-zero."""

    points: np.ndarray
    key: np.ndarray
    copies: np.ndarray
    outcome: np.ndarray
    listed: np.ndarray
    listed_bins: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "SparseRows":
        bins = np.pad(column_to_matrix(table).astype(np.uint8), [(0, 0), (0, 1)])
        columns = (table[name].to_numpy() for name in ("key", "copies", "outcome"))
        width = bins.shape[1] - 1
        max_nonzero = np.count_nonzero(bins, axis=1).max()
        if 2 * max_nonzero > width:
            # A sparse index would save little here, so list every feature.
            all_features = np.broadcast_to(np.arange(width), (len(bins), width))
            return cls(bins, *columns, all_features, bins[:, :width])
        feature_idx = np.sort(np.where(bins > 0, np.arange(width + 1), width))
        feature_idx = np.ascontiguousarray(feature_idx[:, :max_nonzero])
        return cls(
            bins, *columns, feature_idx, np.take_along_axis(bins, feature_idx, axis=1)
        )

    def drawn(self, tree_keys: np.ndarray | None) -> Entries:
        """Assign each tree's Poisson bootstrap sample to its root. Without keys, use all rows."""
        counts = self.copies[None]
        if tree_keys is not None:
            counts = Bootstrap(self.key, self.copies).counts(tree_keys)
        node, row = np.nonzero(counts)
        return Entries(row, node, counts[node, row])

    def sums(self, entries: Entries, n_nodes: int) -> np.ndarray:
        """Sum the weights and weighted outcomes by node."""
        sums = np.zeros((2, n_nodes), np.int64)
        np.add.at(sums[0], entries.node, entries.weight)
        np.add.at(sums[1], entries.node, entries.weight * self.outcome[entries.row])
        return sums

    def histogram(
        self,
        entries: Entries,
        node_keys: np.ndarray,
        orders: FeatureOrders,
        mtrys: np.ndarray,
    ) -> Histogram:
        """Build a histogram of the first ``mtrys`` features in each node's feature order."""
        n_ranks = max(int(mtrys.max()), 1)
        find_cells = (
            self._by_turn if mtrys.max() <= self.listed.shape[1] else self._by_list
        )
        cells, entry_idx = find_cells(entries, node_keys, orders, mtrys)
        cells += entries.node[entry_idx] * (n_ranks << _BIN_BITS)
        cells, inverse = _factorize(cells, len(node_keys) * n_ranks << _BIN_BITS)

        entry_stats = entries.weight, entries.weight * self.outcome.take(entries.row)
        sums = np.zeros((2, len(cells)), np.int64)
        for acc, values in zip(sums, entry_stats):
            for cell_idx in inverse:
                np.add.at(acc, cell_idx, values[entry_idx])
        bins = ~cells.astype(np.uint8)
        nonempty = np.flatnonzero((sums[0] > 0) & (bins > 0))
        slots = cells.take(nonempty) >> _BIN_BITS
        slots += slots // n_ranks * (orders.width - n_ranks)
        return Histogram(
            slots, bins.take(nonempty), *(acc.take(nonempty).cumsum() for acc in sums)
        )

    def _by_turn(
        self,
        entries: Entries,
        node_keys: np.ndarray,
        orders: FeatureOrders,
        mtrys: np.ndarray,
    ) -> tuple[np.ndarray, slice]:
        """Return node-relative cell IDs and each column's entry index, using dense lookups.

        This is faster than `_by_list` when there are few candidate features.
        """
        ranks = np.arange(mtrys.max())[:, None]
        features = orders.features[orders.of(node_keys), ranks]
        features[ranks >= mtrys] = orders.width - 1
        flat_idx = features.take(entries.node, axis=1)
        flat_idx += entries.row * orders.width
        return np.add(
            ranks << _BIN_BITS, ~self.points.take(flat_idx), out=flat_idx
        ), slice(None)

    def _by_list(
        self,
        entries: Entries,
        node_keys: np.ndarray,
        orders: FeatureOrders,
        mtrys: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_by_turn`, but scan each row's sparse feature index, which omits bin 0."""
        row, node, _ = entries
        flat_idx = self.listed.take(row, axis=0)
        flat_idx += (orders.of(node_keys) * orders.width).take(node)[:, None]
        ranks = orders.turns.take(flat_idx)
        selected = np.flatnonzero(ranks < mtrys.astype(np.int32).take(node)[:, None])
        ranks <<= _BIN_BITS
        ranks |= ~self.listed_bins.take(row, axis=0)
        return ranks.take(selected).astype(np.int64)[None], selected // max(
            ranks.shape[1], 1
        )


def _factorize(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted IDs below ``size`` that include all ``cells``, and each cell's index in them.

    Sorting is the slowest strategy, so it is reserved for levels with many small nodes, where
    nearly all cells are empty.
    """
    if size <= cells.size:
        return np.arange(size), cells
    if size > min(_MARKS_PER_CELL * cells.size, _MOST_MARKS):
        return _factorize_by_sorting(cells)
    is_used = np.zeros(size, bool)
    is_used[cells.ravel()] = True
    uniques = np.flatnonzero(is_used)
    lookup = np.empty(size, np.int32)
    lookup[uniques] = np.arange(len(uniques), dtype=np.int32)
    return uniques, lookup.take(cells).astype(np.intp)


def _factorize_by_sorting(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = cells.size.bit_length()
    if int(cells.max(initial=0)).bit_length() + shift > 63:
        return np.unique(cells, return_inverse=True)
    packed = cells.ravel() << shift | np.arange(cells.size)
    packed.sort()
    sorted_cells = packed >> shift
    inverse = np.empty(cells.size, np.intp)
    is_run_start = run_starts(sorted_cells)
    inverse[packed & (1 << shift) - 1] = is_run_start.cumsum() - 1
    return sorted_cells.compress(is_run_start), inverse.reshape(cells.shape)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts
