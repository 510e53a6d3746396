"""Local subtree training for nodes with few enough rows to fit in a single task.

A node evaluates features in the same order for every ``mtry``, so trees with different ``mtry``
values are identical until a later feature improves on all earlier ones. Shared nodes are built once.
"""

from collections.abc import Iterator

import numpy as np

from statloom.models.arrays import keep_freed_memory
from statloom.models.growth import (
    Cuts,
    Entries,
    FeatureOrders,
    Histogram,
    SparseRows,
    Trees,
    gain,
    run_starts,
)


def grow_subtrees(
    rows: SparseRows,
    tree_keys: np.ndarray | None,
    node_keys: np.ndarray,
    orders: FeatureOrders,
    mtrys: np.ndarray,
    min_ns: np.ndarray,
) -> Iterator[Trees]:
    """Yield the subtrees of the given nodes for each (``mtry``, ``min_n``) pair.

    All rows must reach these nodes. Without ``tree_keys`` there is a single node, and the rows'
    copy counts are its bootstrap counts.
    """
    keep_freed_memory()
    entries = rows.drawn(tree_keys)
    low, high = rows.outcome.min(), rows.outcome.max()
    levels = [Trees.of_leaves(node_keys, *rows.sums(entries, len(node_keys)))]
    level_splits = []
    offset = 0
    mtry_mask = np.ones((len(node_keys), len(mtrys)), bool)
    while len((level := levels[-1]).key):
        is_impure = (level.total > level.weight * low) & (
            level.total < level.weight * high
        )
        mtry_mask &= is_impure[:, None] & (level.weight[:, None] >= min_ns)
        max_mtry = (mtry_mask * mtrys).max(axis=1)
        entries = entries.where(np.append(max_mtry > 0, False).take(entries.node))
        splits, ranks = _records(
            rows.histogram(entries, level.key, orders, max_mtry), level, orders
        )
        next_ranks = np.where(
            np.diff(splits.node, append=-1) == 0, np.roll(ranks, -1), orders.width
        )
        mtry_mask = (
            mtry_mask[splits.node]
            & (ranks[:, None] < mtrys)
            & (mtrys <= next_ranks[:, None])
        )
        is_used = mtry_mask.any(axis=1)
        splits, mtry_mask = (
            Cuts(*(values[is_used] for values in splits)),
            mtry_mask[is_used],
        )

        left = offset + len(level.key) + 2 * np.arange(len(mtry_mask))
        level_splits.append(
            (mtry_mask, offset + splits.node, splits.feature, splits.threshold, left)
        )
        levels.append(level.children(splits))
        entries = _route_to_children(rows, entries, splits, len(level.key))
        mtry_mask = np.repeat(mtry_mask, 2, axis=0)
        offset += len(level.key)

    unsplit = Trees(*map(np.concatenate, zip(*levels)))
    mtry_mask, nodes, *split_fields = map(np.concatenate, zip(*level_splits))
    for is_selected in mtry_mask.T:
        tree_splits = np.full((3, offset), -1)
        tree_splits[:, nodes[is_selected]] = [
            values[is_selected] for values in split_fields
        ]
        yield Trees(*tree_splits, *unsplit[3:])


def _records(
    hist: Histogram, level: Trees, orders: FeatureOrders
) -> tuple[Cuts, np.ndarray]:
    """Return each node's splits that improve on the gain of all previously evaluated features.

    Also return the rank of each split's feature in the node's evaluation order.
    """
    is_start = run_starts(hist.slot)
    starts = np.flatnonzero(is_start)
    run = is_start.astype(np.intp).cumsum() - 1
    nodes, ranks = np.divmod(hist.slot.take(starts), orders.width)
    right_weight, right_total = (
        cumulative - (cumulative.take(starts - 1) * (starts > 0)).take(run)
        for cumulative in (hist.weight_so_far, hist.total_so_far)
    )
    weight = level.weight.take(nodes).astype(float)
    total = level.total.take(nodes)
    # A split with an empty left child has NaN gain and is never selected.
    with np.errstate(invalid="ignore"):
        gains = gain(
            weight.take(run), total.take(run), right_weight.astype(float), right_total
        )
    max_gains = np.zeros(len(starts))
    np.fmax.at(max_gains, run, gains)
    prefix_max = np.zeros((ranks.max(initial=0) + 2, len(level.key)))
    prefix_max[ranks + 1, nodes] = max_gains
    for previous, current in zip(prefix_max[1:], prefix_max[2:-1]):
        np.maximum(previous, current, out=current)
    max_gains[max_gains <= prefix_max[ranks, nodes]] = -1
    best = np.flatnonzero(gains == max_gains.take(run))
    best = best.compress(run_starts(run.take(best)))

    nodes = nodes.take(run.take(best))
    ranks = ranks.take(run.take(best))
    features = orders.features[orders.of(level.key[nodes]), ranks]
    lower_bins = hist.bin.take(best + 1, mode="wrap") * ~is_start.take(
        best + 1, mode="wrap"
    )
    thresholds = (hist.bin[best].astype(np.int64) + lower_bins - 1) >> 1
    return (
        Cuts(nodes, features, thresholds, right_weight[best], right_total[best]),
        ranks,
    )


def _route_to_children(
    rows: SparseRows, entries: Entries, splits: Cuts, num_nodes: int
) -> Entries:
    """Route each entry to a child using its node's split, or to node -1 if there is no split."""
    if not run_starts(splits.node).all():
        return _replicate_to_children(rows, entries, splits, num_nodes)
    left = np.full(num_nodes, -1)
    feature = np.zeros(num_nodes, np.intp)
    threshold = np.full(num_nodes, 255, np.uint8)
    left[splits.node] = 2 * np.arange(len(splits.node))
    feature[splits.node], threshold[splits.node] = splits.feature, splits.threshold
    row, node, weight = entries
    values = rows.points.take(row * rows.points.shape[1] + feature.take(node))
    return Entries(row, left.take(node) + (values > threshold.take(node)), weight)


def _replicate_to_children(
    rows: SparseRows, entries: Entries, splits: Cuts, num_nodes: int
) -> Entries:
    """Replicate each entry once per split of its node and route each copy to the matching child."""
    splits_per_node = np.bincount(splits.node, minlength=num_nodes)
    copies = splits_per_node.take(entries.node)
    entry = np.repeat(np.arange(len(copies)), copies)
    split = (splits_per_node.cumsum().take(entries.node) - copies.cumsum()).take(entry)
    split += np.arange(len(entry))
    row = entries.row.take(entry)
    values = rows.points.take(row * rows.points.shape[1] + splits.feature.take(split))
    return Entries(
        row,
        2 * split + (values > splits.threshold.take(split)),
        entries.weight.take(entry),
    )
