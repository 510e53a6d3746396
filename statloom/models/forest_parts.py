"""Distribute random forest training between Spark aggregations and individual tasks.

Nodes with more rows than a task can hold are split with Spark aggregations; the rows of each
smaller node are shuffled to a task. If the roots already fit in a task, many trees share one copy
of the rows. Rows are shuffled as packets: a single Spark row holds all of a block's data for one
node, and is reused for every ``mtry`` whose tree contains that node.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.models.arrays import first_occurrence_indices, to_list_array
from statloom.models.ballots import make_vote_record, to_vote_table
from statloom.models.binning import Binned
from statloom.models.blocks import Block, map_blocks, pack, unpack
from statloom.models.cells import CELL_KEYS
from statloom.models.growth import (
    BUNDLE_ROWS,
    MAX_ENTRIES,
    FeatureOrders,
    SparseRows,
    Trees,
    grow_trees,
    mix_bits,
)
from statloom.models.level_splits import LevelSplitter, Roots
from statloom.models.splits import Splits
from statloom.models.subtrees import grow_subtrees
from statloom.operators.counting import count_by
from statloom.operators.resampling import RESAMPLE
from statloom.settings import CELL_ROWS

SUBTREE_SCHEMA = "resample int, _cell long, _share int, nodes array<binary>, roots long"

# For training rows, ``_values`` holds the outcome, copies and optional key. For scoring rows, it
# holds their delta-encoded positions in the ``_block``, all of which are less than ``_places``.
_PACKET_SCHEMA = (
    "resample int, _cell long, _rows long, features binary, _values array<binary>, "
    "_block int, _places long"
)
_PACKETS_PER_BATCH = 64

# Yields a cell ID, its row indices in a block and, for training, the whole block's ``_values``.
Cells = Iterator[tuple[int, np.ndarray, list[np.ndarray]]]

# Approximate number of upper-level nodes per batch of trees grown by Spark. These are broadcast.
_TOP_NODES = 2**19

# Target `_entries` per core for each part. A part has at least one tree or small resample.
_PART_ENTRIES = 2**25

# Target rows * trees for a task that grows whole trees, provided there are enough trees.
_SHARE_ENTRIES = 2**22

# Several mtry values are trained together as long as their count * rows stays below this limit.
_SHARED_ROWS = 2**18


class Candidate(Protocol):
    """Forest hyperparameters. Candidates trained together have the same ``trees`` and ``seed``."""

    trees: int
    min_n: int
    seed: int

    def tries(self, width: int) -> int:
        """Return mtry, the number of features considered per split out of ``width``."""


class _Bundle(NamedTuple):
    """Batched subtrees, roots first. ``values`` has a row per node and a column per candidate."""

    candidates: np.ndarray
    splits: Splits
    values: np.ndarray
    roots: int

    def packed(self) -> list[bytes]:
        """Serialise the bundle. Assumes a single candidate and nodes ordered by parent."""
        feature, threshold, _ = self.splits
        return list(
            map(pack, (feature + 1, threshold[feature >= 0], self.values[feature < 0]))
        )

    @classmethod
    def unpacked(cls, nodes: list[bytes], n_roots: int) -> "_Bundle":
        feature, thresholds, leaf_values = map(unpack, nodes)
        is_split, (threshold, values) = feature > 0, np.zeros(
            (2, len(feature)), np.int64
        )
        threshold[is_split], values[~is_split] = thresholds, leaf_values
        left = n_roots + 2 * (is_split.cumsum() - 1)
        return cls(
            np.array([0]),
            Splits(feature - 1, threshold, left),
            values[:, None],
            n_roots,
        )

    def votes(self, features: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            features, 1 + len(features) * self.roots // BUNDLE_ROWS
        )
        leaves = (self.splits.leaves(batch, self.roots) for batch in batches)
        return np.vstack([self.values[leaf_ids].sum(axis=0) for leaf_ids in leaves])


@dataclass(frozen=True)
class ForestPart(ABC):
    """A batch of trees from some resamples, with the logic run by each of a cell's ``shares``.

    ``sizes`` and ``means`` map each resample to its row count and mean outcome.
    """

    candidates: Sequence[Candidate]
    present: np.ndarray
    sizes: dict[int, int]
    means: dict[int, int]
    shares: int

    def deal(self, df: DataFrame, training: bool) -> DataFrame:
        """Pack the rows these trees need into packets, each tagged with its target ``_cell``."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(_PACKET_SCHEMA))

        def pack_block(block: Block) -> Iterator[pa.RecordBatch]:
            packets = (
                _make_packet(block, *route) for route in self._cells(block, training)
            )
            while batch := list(islice(packets, _PACKETS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch, arrow_schema)

        return map_blocks(df, self.sizes, pack_block, _PACKET_SCHEMA)

    def cell_sizes(self, df: DataFrame, training: bool) -> DataFrame:
        """Return the number of rows ``n`` that `deal` routes to each cell."""

        def count_rows(block: Block) -> Iterator[pa.RecordBatch]:
            counts = [
                (cell, len(row_idx))
                for cell, row_idx, _ in self._cells(block, training)
            ]
            resamples = np.full(len(counts), block.resample, np.int32)
            columns = [resamples, *np.array(counts, np.int64).reshape(-1, 2).T]
            yield pa.record_batch(columns, [*CELL_KEYS, "n"])

        block_counts = map_blocks(
            df, self.sizes, count_rows, "resample int, _cell long, n long"
        )
        return count_by(block_counts, CELL_KEYS, "n")

    def grow_and_vote(
        self, train_packets: pa.Table, score_packets: pa.Table
    ) -> pa.Table:
        return self._ballots(self._grown(train_packets), train_packets, score_packets)

    def grow_and_store(self, train_packets: pa.Table, key: pa.Table) -> pa.Table:
        key_columns = {name: key[name] for name in (*CELL_KEYS, "_share")}
        return pa.concat_tables(
            pa.table(
                key_columns | {"nodes": [bundle.packed()], "roots": [bundle.roots]}
            )
            for bundle in self._grown(train_packets)
        )

    def vote_stored(self, stored: pa.Table, score_packets: pa.Table) -> pa.Table:
        bundles = map(
            _Bundle.unpacked, stored["nodes"].to_pylist(), stored["roots"].to_pylist()
        )
        return self._ballots(bundles, stored, score_packets)

    def settings(self, resample: int, mtry: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and effective ``min_n`` of the candidates with this ``mtry``."""
        width = int(self.present[resample].sum())
        candidate_idx = np.flatnonzero(
            [c.tries(width) == mtry for c in self.candidates]
        )
        min_ns = np.array([self.candidates[i].min_n for i in candidate_idx])
        # A bootstrap sample can exceed the row count by chance, which must not enable a split.
        return candidate_idx, np.where(min_ns > self.sizes[resample], 2**62, min_ns)

    def _grown(self, train_packets: pa.Table) -> Iterator[_Bundle]:
        if not len(train_packets):
            return
        resample, cell, share = (
            train_packets[name][0].as_py() for name in (*CELL_KEYS, "_share")
        )
        rows = _training_rows(train_packets)
        get_settings = cache(partial(self.settings, resample))
        orders = FeatureOrders(self.present[resample], self.candidates[0].seed)
        for mtrys, tree_keys, node_keys in self._starts(
            resample, cell, share, len(rows.key)
        ):
            settings, n_roots = [get_settings(mtry) for mtry in mtrys], len(node_keys)
            min_weights = np.array([min_ns.min() for _, min_ns in settings])
            subtrees = grow_subtrees(
                rows, tree_keys, node_keys, orders, mtrys, min_weights
            )
            for trees, (indices, min_ns) in zip(subtrees, settings):
                root_preds = self._top_values(trees, n_roots, resample, cell, min_ns)
                yield _Bundle(
                    indices,
                    trees.splits,
                    _node_values(trees, root_preds, min_ns),
                    n_roots,
                )

    @abstractmethod
    def _cells(self, block: Block, training: bool) -> Cells:
        """Route the rows of a block to cells."""

    @abstractmethod
    def _starts(
        self, resample: int, cell: int, share: int, n_rows: int
    ) -> Iterator[tuple]:
        """Yield the mtry values, tree keys and root node keys for each bundle of a task."""

    @abstractmethod
    def _top_values(
        self, trees: Trees, n_roots: int, resample: int, cell: int, min_ns: np.ndarray
    ) -> np.ndarray:
        """Return a bundle's root predictions, either shared by all candidates or per candidate."""

    def _as_leaf(self, resample: int, cell: int) -> list[_Bundle]:
        """Return fallback bundles for an unsplittable cell, which receives no training rows."""
        return []

    def _ballots(
        self, bundles: Iterator[_Bundle], source: pa.Table, packets: pa.Table
    ) -> pa.Table:
        """Return one vote record per scoring packet."""
        if not len(packets):
            return to_vote_table([])
        features = _unpack_features(packets)
        cell_key = [packets[c][0].as_py() for c in CELL_KEYS]
        n_trees = np.zeros(len(self.candidates), np.int64)
        votes = np.zeros((len(features), len(n_trees)), np.int64)
        for bundle in bundles if len(source) else self._as_leaf(*cell_key):
            votes[:, bundle.candidates] += bundle.votes(features)
            n_trees[bundle.candidates] += bundle.roots
        active, records = np.flatnonzero(n_trees), []
        votes_by_packet = np.split(
            votes[:, active], packets["_rows"].to_numpy().cumsum()[:-1]
        )
        for packet, sums in zip(
            packets.drop_columns("features").to_pylist(), votes_by_packet
        ):
            indices = (
                unpack(*packet["_values"]).cumsum()[:, None] * len(n_trees) + active
            )
            size = packet["_places"] * len(n_trees)
            counts = np.tile(n_trees[active], len(sums))
            records.append(
                make_vote_record(packet["_block"], size, indices.ravel(), counts, sums)
            )
        return to_vote_table(records)


class _WholeTrees(ForestPart):
    """Trees for resamples that fit in a single task. Each task grows a subset of the trees."""

    def _cells(self, block: Block, training: bool) -> Cells:
        names = ("outcome", "copies", "key") if training else ()
        yield 0, np.arange(block.bins.shape[1]), [block.columns[name] for name in names]

    def _starts(
        self, resample: int, cell: int, share: int, n_rows: int
    ) -> Iterator[tuple]:
        params = self.candidates[0]
        grid = _distinct_mtrys(self.candidates, self.present[resample])
        keys = _tree_keys(
            params.seed, resample, np.arange(share, params.trees, self.shares)
        )
        for mtrys in _batch_mtrys(grid, n_rows):
            n_bundles = min(
                len(keys),
                1 + len(keys) * n_rows * math.isqrt(len(mtrys)) // BUNDLE_ROWS,
            )
            yield from (
                (mtrys, batch, batch) for batch in np.array_split(keys, n_bundles)
            )

    def _top_values(
        self, trees: Trees, n_roots: int, resample: int, cell: int, min_ns: np.ndarray
    ) -> np.ndarray:
        return _means(trees, slice(n_roots), self.means[resample])[:, None]


@dataclass(frozen=True)
class _SplitTrees(ForestPart):
    """The ``own`` subset of the trees whose upper levels (``tops``) were grown by Spark.

    Each cell is a leaf of ``tops``, and equivalent leaves share one cell. ``cells`` maps each node
    to its cell, or to -1 for an internal node.
    """

    roots: Roots
    own: np.ndarray
    tops: Broadcast
    cells: Broadcast
    task_rows: int

    def _cells(self, block: Block, training: bool) -> Cells:
        """Replicate each row per cell. For training, route only in-bag rows to unfinished cells."""
        tops = Trees(*self.tops.value)
        needs_rows = (tops.weight <= self.task_rows) | (not training)
        node_mask = tops.leading_to(
            self.cells.value[needs_rows & np.isin(tops.root, self.own)]
        )
        if training:
            outcome = block.columns["outcome"]
            samples = self.roots.draws(block, node_mask)
            inputs = (
                (tree, np.flatnonzero(draws > 0), [outcome, draws])
                for tree, draws in samples
            )
        else:
            trees = np.flatnonzero(self.roots.resample == block.resample)
            inputs = (
                (tree, np.arange(block.bins.shape[1]), [])
                for tree in trees[node_mask[trees]]
            )
        for tree, row_idx, values in inputs:
            for cell, members in tops.splits.members(
                block.bins, row_idx, tree, node_mask
            ):
                yield cell, members, values

    def _starts(
        self, resample: int, cell: int, share: int, n_rows: int
    ) -> Iterator[tuple]:
        key = Trees(*self.tops.value).key[[cell]]
        yield from (
            (mtrys, None, key) for mtrys in _batch_mtrys(self._mtrys_at(cell), n_rows)
        )

    def _top_values(
        self, trees: Trees, n_roots: int, resample: int, cell: int, min_ns: np.ndarray
    ) -> np.ndarray:
        return self._leaf_values(resample, cell, min_ns)

    def _as_leaf(self, resample: int, cell: int) -> list[_Bundle]:
        leaf = Splits(*(values[[cell]] for values in Trees(*self.tops.value).splits))
        settings = (self.settings(resample, mtry) for mtry in self._mtrys_at(cell))
        candidate_idx, min_ns = map(np.concatenate, zip(*settings))
        return [
            _Bundle(candidate_idx, leaf, self._leaf_values(resample, cell, min_ns), 1)
        ]

    def _mtrys_at(self, cell: int) -> np.ndarray:
        return self.roots.mtry[Trees(*self.tops.value).root[self.cells.value == cell]]

    def _leaf_values(self, resample: int, cell: int, min_ns: np.ndarray) -> np.ndarray:
        """Return, per min_n, the mean of the first unsplit node on the path from root to cell."""
        tops = Trees(*self.tops.value)
        ancestor = cell
        leaves = np.full(len(min_ns), cell)
        while (ancestor := tops.parent[ancestor]) >= 0:
            leaves[tops.weight[ancestor] < min_ns] = ancestor
        return _means(tops, leaves, self.means[resample])[None]


def forest_parts(
    candidates: Sequence[Candidate], binned: Binned, scored: dict[int, int]
) -> Iterator[ForestPart]:
    """Yield batches of trees, first for the small resamples and then for the large ones.

    ``scored`` maps each resample to the number of rows its trees will score.
    """
    spark = binned.rows.sparkSession
    params = candidates[0]
    limit = min(CELL_ROWS.get(spark), MAX_ENTRIES)
    cores = spark.sparkContext.defaultParallelism
    mean_expr = expr("sum(outcome * copies) div sum(copies)")
    means = dict(binned.rows.groupBy(RESAMPLE).agg(mean_expr).collect())
    small = {
        r: scale.n for r, scale in enumerate(binned.scales) if 0 < scale.held <= limit
    }
    large = {r: scale.n for r, scale in enumerate(binned.scales) if scale.held > limit}
    if small:
        n_train = max(binned.scales[r].held for r in small)
        shares = min(
            params.trees, max(math.ceil(params.trees * n_train / _SHARE_ENTRIES), cores)
        )
        per_share = _entries(
            binned, n_train, max(scored.get(r, 0) for r in small), len(candidates)
        )
        per_part, pending = max(1, _PART_ENTRIES * cores // (shares * per_share)), iter(
            small
        )
        while sizes := {r: small[r] for r in islice(pending, per_part)}:
            yield _WholeTrees(candidates, binned.present, sizes, means, shares)
    if not large:
        return
    min_weight = max(limit + 1, min(c.min_n for c in candidates))
    step = max(1, _TOP_NODES * limit // (4 * max(large.values())))
    forests = [
        (r, mtry)
        for r in large
        for mtry in _distinct_mtrys(candidates, binned.present[r])
    ]
    votes_per_row = len(candidates) * len(large) / len(forests)
    per_tree = max(
        _entries(binned, n, scored.get(r, 0), votes_per_row) for r, n in large.items()
    )
    per_part = max(1, _PART_ENTRIES * cores // per_tree)
    resamples, mtrys = np.repeat(forests, params.trees, axis=0).T
    tree_ids = np.arange(len(resamples)) % params.trees
    # Keep trees with the same bootstrap sample adjacent so they can share nodes within a part.
    keys = _tree_keys(params.seed, resamples, tree_ids)
    order = np.lexsort([tree_ids, resamples])
    for start in range(0, len(keys), step):
        roots = Roots(
            *(
                values[order[start : start + step]]
                for values in (resamples, mtrys, keys)
            )
        )
        splitter = LevelSplitter(binned, roots, params.seed)
        tops = grow_trees(
            splitter.unsplit(),
            lambda t, i: t.weight[i] >= min_weight,
            splitter.best_cuts,
        )
        parts = np.array_split(
            np.arange(len(roots.key)), math.ceil(len(roots.key) / per_part)
        )
        tops_bc = spark.sparkContext.broadcast(tuple(tops))
        cells_bc = spark.sparkContext.broadcast(_shared_cells(roots, tops, parts))
        for part in parts:
            sizes = {
                resample: large[resample] for resample in roots.resample[part].tolist()
            }
            yield _SplitTrees(
                candidates,
                binned.present,
                sizes,
                means,
                1,
                roots,
                part,
                tops_bc,
                cells_bc,
                limit,
            )


def _shared_cells(roots: Roots, tops: Trees, parts: list[np.ndarray]) -> np.ndarray:
    """Map each leaf to the first equivalent leaf in the same part, and internal nodes to -1."""
    leaves = np.flatnonzero(tops.feature < 0)
    cells = np.full(len(tops.key), -1, np.int32)
    part_ids = np.repeat(np.arange(len(parts)), list(map(len, parts)))
    cells[leaves] = leaves[
        first_occurrence_indices(roots.twins(tops)[leaves], part_ids[tops.root[leaves]])
    ]
    return cells


def _batch_mtrys(mtrys: np.ndarray, n_rows: int) -> list[np.ndarray]:
    return np.array_split(mtrys, math.ceil(len(mtrys) / max(_SHARED_ROWS // n_rows, 1)))


def _entries(binned: Binned, n_train: int, scored: int, n_votes: float) -> int:
    """Estimate the shuffle size of one copy of the rows; a unit is an outcome, vote or 8 bins."""
    return math.ceil(
        n_train + scored * n_votes + (n_train + scored) * binned.present.shape[1] / 8
    )


def _make_packet(
    block: Block, cell: int, row_idx: np.ndarray, values: list[np.ndarray]
) -> dict:
    packet = {RESAMPLE: block.resample, "_cell": cell, "_rows": len(row_idx)}
    packet["features"] = pack(block.bins.take(row_idx, axis=1))
    if values:
        return packet | {"_values": [pack(column.take(row_idx)) for column in values]}
    positions = block.columns["_place"]
    deltas = np.diff(positions.take(row_idx), prepend=0)
    block_metadata = {
        "_block": int(block.columns["_block"][0]),
        "_places": int(positions[-1]) + 1,
    }
    return packet | block_metadata | {"_values": [pack(deltas)]}


def _unpack_features(packets: pa.Table) -> np.ndarray:
    packed = zip(packets["features"].to_pylist(), packets["_rows"].to_pylist())
    return np.hstack(
        [unpack(bins, "u1").reshape(-1, n_rows) for bins, n_rows in packed]
    ).T.copy()


def _training_rows(packets: pa.Table) -> SparseRows:
    """Deserialise training packets. Rows sampled before the shuffle do not need a key."""
    bins = _unpack_features(packets)
    packed = zip(*packets["_values"].to_pylist())
    values = (np.concatenate(list(map(unpack, chunks))) for chunks in packed)
    columns = {"key": np.zeros(len(bins), np.int64)}
    columns |= zip(("outcome", "copies", "key"), values)
    features = to_list_array(bins.ravel(), np.full(len(bins), bins.shape[1]))
    return SparseRows.of(pa.table(columns | {"features": features}))


def _distinct_mtrys(
    candidates: Sequence[Candidate], feature_mask: np.ndarray
) -> np.ndarray:
    return np.unique(
        [candidate.tries(int(feature_mask.sum())) for candidate in candidates]
    )


def _tree_keys(
    seed: int, resample: np.ndarray | int, tree_ids: np.ndarray
) -> np.ndarray:
    return mix_bits(resample << 32 | tree_ids) ^ mix_bits(
        np.array([seed % 2**64], np.uint64)
    )


def _means(trees: Trees, nodes: np.ndarray | slice, default: int) -> np.ndarray:
    """Return each node's mean outcome, or ``default`` if the node is empty.

    Only a root can be empty, when the bootstrap of a very small dataset samples no rows.
    """
    weight = trees.weight[nodes]
    return np.where(weight > 0, trees.total[nodes] // np.maximum(weight, 1), default)


def _node_values(
    trees: Trees, root_preds: np.ndarray, min_ns: np.ndarray
) -> np.ndarray:
    """Return, per node and min_n, the node's mean or that of the ancestor where it is pruned."""
    values = np.repeat(_means(trees, slice(None), 0)[:, None], len(min_ns), axis=1)
    nodes, values[: len(root_preds)] = np.arange(len(root_preds)), root_preds
    while len(min_ns) > 1 and len(nodes := nodes[trees.feature[nodes] >= 0]):
        parents = np.tile(nodes, 2)
        nodes = np.r_[trees.left[nodes], trees.left[nodes] + 1]
        is_pruned = trees.weight[parents, None] < min_ns
        values[nodes] = np.where(is_pruned, values[parents], values[nodes])
    return values
