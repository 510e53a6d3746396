"""Classification trees with cost-complexity pruning (Breiman et al. 1984).

Trees for all resamples are trained together, with one Spark aggregation over all rows per level.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_repeat, col, lit, when

from statloom.functions.expressions import constant
from statloom.models.base import Model
from statloom.models.binning import MAX_BINS, Binned
from statloom.models.growth import Trees, grow_trees
from statloom.models.level_splits import LevelSplitter, Roots
from statloom.recipes import Design
from statloom.recipes.transforms import lookup_by_resample
from statloom.storage import TooLargeError, create_small_table

_MAX_NODES = 2**20


@dataclass(frozen=True)
class Node:
    """A tree node with its row and event counts. Rows at or below the threshold go left."""

    n: int
    events: int
    feature: int | None = None
    threshold: float | None = None
    children: tuple["Node", ...] = ()

    @property
    def errors(self) -> int:
        """The number of rows misclassified by predicting the node's majority class."""
        return min(self.events, self.n - self.events)

    def walk(self, node_id: int = 1) -> Iterator[tuple[int, "Node"]]:
        """Yield (ID, node) pairs in preorder. The children of node k have IDs 2k and 2k + 1."""
        yield node_id, self
        for side, child in enumerate(self.children):
            yield from child.walk(2 * node_id + side)

    def pruned(self, penalty: float) -> "Node":
        """Return a copy without branches that reduce errors by less than ``penalty`` per split."""
        branch = replace(
            self, children=tuple(child.pruned(penalty) for child in self.children)
        )
        leaves = [node for _, node in branch.walk() if not node.children]
        improvement = self.errors - sum(leaf.errors for leaf in leaves)
        return (
            branch
            if improvement >= penalty * (len(leaves) - 1)
            else Node(self.n, self.events)
        )


@dataclass(frozen=True)
class DecisionTree(Model):
    """A decision tree using Gini impurity. A node needs at least ``min_n`` rows to be split.

    A branch is kept only if its error reduction per split is at least ``cost_complexity`` times
    the root's error count.
    """

    cost_complexity: float = 0.01
    min_n: int = 20
    max_depth: int = 30
    max_bins: int = MAX_BINS

    def fit(self, train: Design) -> "FittedTree":
        binned = Binned.learn(train, self.max_bins)
        scales = {
            resample: scale for resample, scale in enumerate(binned.scales) if scale.n
        }
        nodes = {
            r: Node(scale.n, int(scale.n * scale.low)) for r, scale in scales.items()
        }
        if impure_resamples := [
            r for r, scale in scales.items() if scale.low < scale.high
        ]:
            trees = self._grow(binned, impure_resamples)
            for root, resample in enumerate(impure_resamples):
                steps = binned.scales[resample].steps
                unpruned = _build_node(trees, root, binned.cuts.value[resample], steps)
                nodes[resample] = unpruned.pruned(
                    self.cost_complexity * unpruned.errors
                )
        return FittedTree(train.rows.sparkSession, train.names, nodes)

    def _grow(self, binned: Binned, resamples: list[int]) -> Trees:
        """Grow one tree per resample.

        Nodes with fewer errors than the split penalty are not split, as they would be pruned anyway.
        """
        num_trees = len(resamples)
        width = binned.present.shape[1]
        roots = Roots(
            np.array(resamples),
            np.full(num_trees, width),
            np.zeros(num_trees, np.uint64),
        )
        steps = np.array([binned.scales[resample].steps for resample in resamples])

        def is_splittable(trees: Trees, nodes: np.ndarray) -> np.ndarray:
            def count_errors(indices: np.ndarray) -> np.ndarray:
                events = trees.total[indices] // steps[trees.root[indices]]
                return np.minimum(events, trees.weight[indices] - events)

            if len(trees.key) > _MAX_NODES:
                raise TooLargeError(
                    f"more than {_MAX_NODES} nodes; raise cost_complexity"
                )
            penalty = np.maximum(
                self.cost_complexity * count_errors(trees.root[nodes]), 1
            )
            return (trees.weight[nodes] >= self.min_n) & (
                count_errors(nodes) >= penalty
            )

        splitter = LevelSplitter(binned, roots, min_leaf=max(1, (self.min_n + 1) // 3))
        return grow_trees(
            splitter.unsplit(), is_splittable, splitter.best_cuts, self.max_depth
        )


@dataclass(frozen=True)
class FittedTree:
    """A fitted model holding one pruned tree per resample."""

    spark: SparkSession
    names: list[str]
    roots: dict[int, Node]

    def predict(self, design: Design) -> DataFrame:
        """Predict the event rate of each row's leaf. All trees are encoded in one array literal."""
        nodes = {
            (r, k): node for r, root in self.roots.items() for k, node in root.walk()
        }
        positions = {key: position for position, key in enumerate(nodes)}
        entries = [
            {
                "feature": node.feature,
                "threshold": node.threshold,
                "left": positions.get((r, 2 * k)),
                "right": positions.get((r, 2 * k + 1), positions[r, k]),
                "share": node.events / node.n,
            }
            for (r, k), node in nodes.items()
        ]
        schema = "array<struct<feature:int,threshold:double,left:int,right:int,share:double>>"
        node_array = constant(entries, schema)

        def descend(position: Column, _: Column) -> Column:
            node = node_array[position]
            goes_left = col("features")[node["feature"]] <= node["threshold"]
            return when(goes_left, node["left"]).otherwise(node["right"])

        depth = max((k.bit_length() - 1 for _, k in nodes), default=0)
        start = lookup_by_resample(
            [positions.get((r, 1)) for r in range(design.resamples.stop)], "int"
        )
        leaf = node_array[aggregate(array_repeat(lit(0), depth), start, descend)]
        pred = when(col("complete"), leaf["share"])
        return design.rows.select(*design.carried, pred.alias("pred"))

    def rules(self, resample: int = 0) -> DataFrame:
        """Return one row per ``node``, numbered as in `Node.walk`.

        Leaves have a null feature and threshold.
        """
        nodes = self.roots[resample].walk() if resample in self.roots else ()
        names = dict(enumerate(self.names))
        rows = [(k, names.get(v.feature), v.threshold, v.n, v.events) for k, v in nodes]
        schema = (
            "node bigint, feature string, threshold double, n bigint, n_events bigint"
        )
        return create_small_table(self.spark, rows, schema)


def _build_node(trees: Trees, idx: int, bin_edges: np.ndarray, steps: int) -> Node:
    n = int(trees.weight[idx])
    events = int(trees.total[idx]) // steps
    feature = trees.feature[idx]
    if feature < 0:
        return Node(n, events)
    children = tuple(
        _build_node(trees, trees.left[idx] + side, bin_edges, steps) for side in (0, 1)
    )
    return Node(
        n,
        events,
        int(feature),
        float(bin_edges[feature, trees.threshold[idx]]),
        children,
    )
