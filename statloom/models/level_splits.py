"""Level-wise split finding for many trees, using one Spark aggregation over all rows.

Training rows are never shuffled. Each block emits partial sums by node, feature and bin, a window
accumulates them for every candidate split, and only each node's best split is collected. A node
shared by trees with different ``mtry`` values is aggregated once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, least, shiftright, struct

from statloom.functions.expressions import constant
from statloom.models.arrays import first_occurrence_indices
from statloom.models.binning import MAX_BINS, Binned
from statloom.models.blocks import Block, map_blocks
from statloom.models.growth import Bootstrap, Cuts, FeatureOrders, Trees, gain
from statloom.storage import materialize_and_release

_NODE_COLUMNS = ["node", "node_weight", "node_total"]
_CELL_COLUMNS = [*_NODE_COLUMNS, "turn", "feature", "bin"]

Draws = Iterator[tuple[int, np.ndarray]]


class Roots(NamedTuple):
    """Each tree's resample, number of candidate features per split, and root hash."""

    resample: np.ndarray
    mtry: np.ndarray
    key: np.ndarray

    def draws(
        self, block: Block, active_mask: np.ndarray, use_bootstrap: bool = True
    ) -> Draws:
        """Yield each active tree in the block's resample with its per-row sample counts."""
        copies = block.columns["copies"]
        bootstrap = Bootstrap(block.columns["key"], copies) if use_bootstrap else None
        trees = np.flatnonzero(
            (self.resample == block.resample) & active_mask[: len(self.key)]
        )
        for key, tree_group in groupby(trees, self.key.take):
            counts = bootstrap.counts(np.array([key]))[0] if use_bootstrap else copies
            yield from ((tree, counts) for tree in tree_group)

    def twins(self, trees: Trees) -> np.ndarray:
        """Map each node to its canonical node: the first with the same bootstrap and split path."""
        nodes = np.arange(len(self.key))
        canonical = np.empty(len(trees.key), np.int64)
        canonical[nodes] = first_occurrence_indices(self.resample, self.key)
        while len(parents := nodes[trees.feature[nodes] >= 0]):
            first = first_occurrence_indices(
                canonical[parents], trees.feature[parents], trees.threshold[parents]
            )
            children = trees.left[parents, None] + [0, 1]
            nodes, canonical[children] = children.ravel(), children[first]
        return canonical


@dataclass(frozen=True)
class LevelSplitter:
    """Finds splits for the trees in ``roots``, with at least ``min_leaf`` samples per child.

    With a ``seed``, rows and features are sampled at random. Otherwise all of them are used.
    """

    binned: Binned
    roots: Roots
    seed: int | None = None
    min_leaf: int = 1

    def unsplit(self) -> Trees:
        """Return root-only trees with their sample weights and outcome totals."""

        def compute_root_sums(block: Block, samples: Draws) -> Iterator[np.ndarray]:
            outcome = block.columns["outcome"]
            yield np.transpose(
                [(tree, counts.sum(), counts @ outcome) for tree, counts in samples]
            )

        table = self._summed(
            compute_root_sums, ["node"], np.ones(len(self.roots.key), bool)
        ).toArrow()
        sums = np.zeros((2, len(self.roots.key)), np.int64)
        sums[:, table["node"].to_numpy()] = (
            table["weight"].to_numpy(),
            table["total"].to_numpy(),
        )
        return Trees.of_leaves(self.roots.key, *sums)

    def best_cuts(self, trees: Trees, nodes: np.ndarray) -> Cuts:
        """Return each node's best split among its first ``mtry`` candidate features.

        This is the last of its canonical node's running-best splits within that limit.
        """
        canonical = self.roots.twins(trees)[nodes]
        mtrys = self.roots.mtry[trees.root[nodes]]
        max_mtry = np.zeros(len(trees.key), np.int64)
        np.maximum.at(max_mtry, canonical, mtrys)
        candidates, positions = self._records(trees, max_mtry)
        sort_keys = candidates.node * mtrys.max() + positions
        starts = canonical * mtrys.max()
        first, end = np.searchsorted(sort_keys, [starts, starts + mtrys])
        has_split = first < end
        return Cuts(
            nodes[has_split], *(values[end[has_split] - 1] for values in candidates[1:])
        )

    def _records(self, trees: Trees, max_mtry: np.ndarray) -> tuple[Cuts, np.ndarray]:
        """Find the splits that are best for some ``mtry``, up to each node's ``max_mtry``.

        Returns the splits and their positions in the node's feature order (the ``turn`` column),
        sorted by node and position.
        """
        roots = self.roots
        seed = self.seed
        present = self.binned.present
        active_mask = trees.leading_to(np.flatnonzero(max_mtry))
        broadcast = self.binned.rows.sparkSession.sparkContext.broadcast(
            (tuple(trees), active_mask, max_mtry)
        )

        def compute_bin_sums(block: Block, samples: Draws) -> Iterator[np.ndarray]:
            forest, active_mask, max_mtry = (
                Trees(*broadcast.value[0]),
                *broadcast.value[1:],
            )
            orders = FeatureOrders(present[block.resample], seed)
            for tree, counts in samples:
                bin_sums, rows = [], np.flatnonzero(counts > 0)
                for node, node_rows in forest.splits.members(
                    block.bins, rows, tree, active_mask
                ):
                    features = orders.features[
                        orders.of(forest.key[node]), : max_mtry[node]
                    ]
                    sums = _build_histograms(
                        block, node_rows, counts.take(node_rows), features
                    )
                    position, bin_index = np.nonzero(sums[0])
                    keys = (
                        node,
                        forest.weight[node],
                        forest.total[node],
                        position,
                        features[position],
                        bin_index,
                    )
                    bin_sums.append(
                        np.vstack(
                            [*np.broadcast_arrays(*keys), *sums[:, position, bin_index]]
                        )
                    )
                if bin_sums:
                    yield np.hstack(bin_sums)

        histogram_df = self._summed(
            compute_bin_sums, _CELL_COLUMNS, active_mask[: len(roots.key)]
        )
        best = materialize_and_release(self._best(histogram_df)).toArrow()
        broadcast.unpersist()
        best = best.sort_by([("node", "ascending"), ("turn", "ascending")])
        return (
            Cuts(*(best[name].to_numpy() for name in Cuts._fields)),
            best["turn"].to_numpy(),
        )

    def _summed(
        self,
        compute_partial_sums: Callable[[Block, Draws], Iterator[np.ndarray]],
        keys: list[str],
        active_mask: np.ndarray,
    ) -> DataFrame:
        """Sum the per-block weights and totals of the active trees, grouped by ``keys``."""
        roots = self.roots
        use_bootstrap = self.seed is not None
        names = [*keys, "weight", "total"]

        def aggregate_block(block: Block) -> Iterator[pa.RecordBatch]:
            for columns in compute_partial_sums(
                block, roots.draws(block, active_mask, use_bootstrap)
            ):
                yield pa.record_batch(list(columns), names)

        resamples = np.unique(roots.resample[active_mask]).tolist()
        schema = ", ".join(f"{name} long" for name in names)
        # Blocks are already aggregated by key, and split finding needs each node in one partition.
        partial_df = map_blocks(
            self.binned.rows, resamples, aggregate_block, schema
        ).repartition("node")
        return partial_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in names[-2:])
        )

    def _best(self, histogram_df: DataFrame) -> DataFrame:
        """Select each node's highest-gain split for every ``mtry`` value.

        Thresholds lie midway between a non-empty bin and the next non-empty bin below it.
        """
        bin_window = Window.partitionBy("node", "turn").orderBy(desc("bin"))
        lower_bin = lead("bin", default=0).over(bin_window)
        candidates_df = histogram_df.withColumns(
            {
                "threshold": shiftright(col("bin") + lower_bin - 1, 1),
                "right_weight": F.sum("weight").over(bin_window),
                "right_total": F.sum("total").over(bin_window),
            }
        )
        child_weights = col("right_weight"), col("node_weight") - col("right_weight")
        score = gain(
            *map(col, ["node_weight", "node_total", "right_weight", "right_total"])
        )
        sort_key = struct(
            score.alias("gain"), -col("turn"), "bin", "turn", *Cuts._fields[1:]
        )
        # Bucket together the feature positions that are covered by the same mtry values.
        mtrys = np.unique(self.roots.mtry)
        positions = np.arange(self.roots.mtry.max())
        buckets = constant(
            np.searchsorted(mtrys, positions, "right").tolist(), "array<int>"
        )
        valid_df = candidates_df.where(least(*child_weights) >= self.min_leaf)
        by_bucket = valid_df.groupBy("node", buckets[col("turn")].alias("stretch"))
        running_best = F.max("cut").over(Window.partitionBy("node").orderBy("stretch"))
        best_df = by_bucket.agg(F.max(sort_key).alias("cut")).withColumn(
            "best", running_best
        )
        return best_df.where("cut.turn = best.turn AND cut.gain > 0").select(
            "node", "cut.*"
        )


def _build_histograms(
    block: Block, rows: np.ndarray, counts: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Sum the rows' weights and weighted outcomes by feature and bin, zeroing the first bin."""
    row_stats = counts, counts * block.columns["outcome"].take(rows)
    sums = np.zeros((2, len(features), MAX_BINS), np.int64)
    for position, feature in enumerate(features):
        bins = block.bins[feature].take(rows)
        is_sparse = 3 * np.count_nonzero(bins) < len(bins)
        selected = np.flatnonzero(bins > 0) if is_sparse else slice(None)
        bins = bins[selected].astype(np.intp)
        for histogram, values in zip(sums[:, position], row_stats):
            np.add.at(histogram, bins, values[selected])
    sums[:, :, 0] = 0
    return sums
