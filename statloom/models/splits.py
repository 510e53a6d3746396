"""Binary trees of threshold splits as flat arrays, for use inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPLITS_SCHEMA = "feature array<int>, threshold array<double>, left array<int>"

# About this many of a node's points are enough to place a cut near their median.
_ROWS_PER_SPLIT = 512


class Splits(NamedTuple):
    """Node i sends a point to ``left[i]`` if its ``feature[i]`` is at most ``threshold[i]``.

    Any other point goes to ``left[i] + 1``. A leaf has feature -1.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def from_row(cls, table: pa.Table, row: int) -> "Splits":
        return cls(*(table[name][row].values.to_numpy() for name in cls._fields))

    def to_row(self) -> dict[str, pa.Array]:
        """One row of `SPLITS_SCHEMA`."""
        typed = map(np.astype, self, (np.int32, np.float64, np.int32))
        return {name: pa.array([values]) for name, values in zip(self._fields, typed)}

    def leaves(self, points: np.ndarray, roots: int = 1) -> np.ndarray:
        """The leaf of each point (columns) when it starts at each of the first nodes (rows)."""
        nodes, rows = np.indices((roots, len(points))).reshape(2, -1)
        return self.walk(points, rows, nodes).reshape(roots, len(points))

    def walk(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """The leaf that each of these rows of ``points`` reaches from its node."""
        leaves, flat = nodes.copy(), points.ravel()
        moving = np.flatnonzero(self.feature.take(leaves) >= 0)
        while len(moving):
            nodes = leaves.take(moving)
            values = flat.take(
                rows.take(moving) * points.shape[1] + self.feature.take(nodes)
            )
            nodes = leaves[moving] = self.left.take(nodes) + (
                values > self.threshold.take(nodes)
            )
            moving = moving[self.feature.take(nodes) >= 0]
        return leaves

    def members(
        self, by_feature: np.ndarray, rows: np.ndarray, root: int, wanted: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that some of the ``rows`` reach through ``wanted`` nodes, with those rows."""
        waiting = [(root, rows)]
        while waiting:
            node, rows = waiting.pop()
            if not (wanted[node] and len(rows)):
                continue
            if self.feature[node] < 0:
                yield int(node), rows
                continue
            goes_right = (
                by_feature[self.feature[node]].take(rows) > self.threshold[node].item()
            )
            left = self.left[node]
            waiting += [
                (left + 1, rows.compress(goes_right)),
                (left, rows.compress(~goes_right)),
            ]

    def other_leaves(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a leaf, not its own, whose box comes within the point's radius."""
        low, high = self._regions(points.shape[1])
        rows = np.arange(len(points))
        nodes = np.zeros_like(rows)
        gaps = np.zeros(len(points))
        home = self.leaves(points)[0]
        pairs = [np.empty((2, 0), dtype=int)]
        while len(rows):
            inner = self.feature[nodes] >= 0
            arrived = ~inner & (nodes != home[rows])
            pairs.append(np.stack([rows[arrived], nodes[arrived]]))
            rows = rows[inner]
            nodes = nodes[inner]
            gaps = gaps[inner]

            axis = self.feature[nodes]
            value = points[rows, axis]
            overshoot = value - self.threshold[nodes]
            outside = value - np.clip(value, low[nodes, axis], high[nodes, axis])
            far_gaps = gaps - outside**2 + overshoot**2
            crosses = far_gaps <= radius[rows] ** 2
            near = self.left[nodes] + (overshoot > 0)
            far = self.left[nodes] + (overshoot <= 0)
            rows = np.r_[rows, rows[crosses]]
            nodes = np.r_[near, far[crosses]]
            gaps = np.r_[gaps, far_gaps[crosses]]
        return tuple(np.hstack(pairs))

    def _regions(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The lower and upper corner of each node's box."""
        low = np.full((len(self.feature), width), -np.inf)
        high = -low
        for node in np.flatnonzero(self.feature >= 0):
            left, axis = self.left[node], self.feature[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, axis] = low[left + 1, axis] = self.threshold[node]
        return low, high


def build_median_splits(points: np.ndarray, leaf_rows: float) -> Splits:
    """Cut at medians until no leaf has more than ``leaf_rows`` points, or only equal ones.

    Each cut uses the feature that parts the points most widely.
    """
    members, nodes = [np.arange(len(points))], []
    for rows in members:
        cut = None
        if len(rows) > leaf_rows:
            some = rows[:: 1 + len(rows) // _ROWS_PER_SPLIT]
            cut = _find_best_median_split(points[some]) or _find_best_median_split(
                points[rows]
            )
        if cut is None:
            nodes.append((-1, 0.0, 0))
            continue
        nodes.append((*cut, len(members)))
        goes_left = points[rows, cut[0]] <= cut[1]
        members += [rows[goes_left], rows[~goes_left]]
    return Splits(*map(np.array, zip(*nodes)))


def between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """A threshold that parts two values: their midpoint, unless they are adjacent doubles."""
    middle = lower / 2 + upper / 2
    return np.where(middle < upper, middle, lower)


def _find_best_median_split(points: np.ndarray) -> tuple[int, float] | None:
    n = len(points)
    median = np.partition(points, n // 2, axis=0)[n // 2]
    below, through = points < median, points <= median
    left = np.where(
        n / 2 - below.sum(axis=0) < through.sum(axis=0) - n / 2, below, through
    )
    sizes = left.sum(axis=0)
    smaller_side = np.minimum(sizes, n - sizes)
    if not smaller_side.any():
        return None
    shift = ((points - points.mean(axis=0)) * left).sum(axis=0)
    separation = shift**2 / np.maximum(sizes * (n - sizes), 1)
    balanced = smaller_side >= min(n / 16, smaller_side.max())
    axis = int(np.argmax(np.where(balanced, separation, -1)))
    values, goes_left = points[:, axis], left[:, axis]
    return axis, float(between(values[goes_left].max(), values[~goes_left].min()))
