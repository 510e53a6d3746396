"""Exact nearest-neighbour search and classification without comparing all pairs.

Each query row is first compared with the training rows in its own cell. The k-th distance there
is an upper bound for its true neighbours, so only cells within that radius are searched next.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    collect_list,
    explode_outer,
    get,
    lit,
    nvl2,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from statloom.models.arrays import to_list_array, column_to_matrix, group_indices
from statloom.models.base import Model
from statloom.models.cells import Cells, apply_by_cell
from statloom.models.splits import build_median_splits
from statloom.operators.ordering import top_rows
from statloom.operators.resampling import RESAMPLE
from statloom.recipes import Design
from statloom.recipes.transforms import lookup_by_resample
from statloom.storage import materialize

# Distances are rounded to this many decimals. Ties are broken by ascending id.
_DECIMALS = 9
_TIE_TOLERANCE = 2 * 10.0**-_DECIMALS

# Within a task: the number of points per index leaf and of query rows per batch.
_LEAF_ROWS = 512
_BATCH_ROWS = 2**14

# Query indices, neighbour indices, and the distances between them.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_PAIRS = (np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))


@dataclass(frozen=True)
class NearestNeighbours(Model):
    """A rank-weighted vote of the ``k`` nearest training rows by Euclidean distance.

    A ``slack`` above 1 skips cells that could improve a distance by no more than that factor.
    """

    k: int = 5
    slack: float = 1.0

    def __post_init__(self) -> None:
        if self.k < 1 or self.slack < 1:
            raise ValueError("k and slack must be at least 1")

    def fit(self, train: Design) -> "FittedNeighbours":
        train_df = train.fit_rows().select(RESAMPLE, *train.ids, "truth", "features")
        # Only the first k duplicates of a point can be neighbours, or k + 1 with skip_self.
        # The leading hash only speeds up the sort.
        duplicate_keys = [xxhash64(RESAMPLE, "features"), RESAMPLE, "features"]
        train_df = top_rows(
            train_df, self.k + 1, train.ids, duplicate_keys, name="_copy"
        )
        feature_counts = train.present().sum(axis=1).tolist()
        return FittedNeighbours(
            self, Cells.build(train_df.drop("_copy")), train.ids, feature_counts
        )


@dataclass(frozen=True)
class FittedNeighbours:
    """The indexed training rows and the number of features in each resample."""

    model: NearestNeighbours
    cells: Cells
    ids: tuple[str, ...]
    widths: list[int]

    def predict(self, design: Design, skip_self: bool = False) -> DataFrame:
        """Predict the neighbours' weighted mean outcome, using all training rows if under ``k``."""
        k = self.model.k
        weights = lookup_by_resample(
            [compute_rank_weights(k, d).tolist() for d in self.widths], "array<double>"
        )
        votes = [get("neighbours", rank)["truth"] for rank in range(k)]
        weighted_sum = sum(
            coalesce(vote * weights[i], lit(0.0)) for i, vote in enumerate(votes)
        )
        total_weight = sum(
            nvl2(vote, weights[i], lit(0.0)) for i, vote in enumerate(votes)
        )
        neighbours_df = self.neighbours(design, skip_self)
        return neighbours_df.select(
            *design.carried, try_divide(weighted_sum, total_weight).alias("pred")
        )

    def neighbours(self, design: Design, skip_self: bool = False) -> DataFrame:
        """Find each row's ``neighbours``, nearest first, with ``distance``, ids and ``truth``.

        With ``skip_self``, a training row is not its own neighbour. Incomplete rows get null.
        """
        query_df = design.rows.where("complete").drop("complete")
        neighbours_df = self._search(query_df, design.carried, self.model.k + skip_self)
        if skip_self:
            query_id = struct(*self.ids)
            without_self = F.filter(
                "neighbours", lambda n: struct(*(n[i] for i in self.ids)) != query_id
            )
            neighbours_df = neighbours_df.withColumn(
                "neighbours", F.slice(without_self, 1, self.model.k)
            )
        return neighbours_df.unionByName(
            design.incomplete_rows(), allowMissingColumns=True
        )

    def _search(
        self, query_df: DataFrame, passthrough_cols: list[str], k: int
    ) -> DataFrame:
        assigned_df = self.cells.home(query_df.withColumn("_radius", lit(np.inf)))
        if not self.cells.levels:
            return self._search_cells(assigned_df, passthrough_cols, k)

        local_df = materialize(
            self._search_cells(assigned_df, [*passthrough_cols, "features"], k)
        )
        kth_distance = coalesce(get("neighbours", k - 1)["distance"], lit(np.inf))
        bounded_df = local_df.withColumn(
            "_radius", kth_distance / self.model.slack + _TIE_TOLERANCE
        )
        nearby_df = self._search_cells(
            self.cells.nearby(bounded_df.drop("neighbours")), passthrough_cols, k
        )

        candidates_df = local_df.drop("features").unionByName(
            nearby_df.where(size("neighbours") > 0)
        )
        pairs_df = candidates_df.select(
            *passthrough_cols, explode_outer("neighbours").alias("_neighbour")
        )
        top_k_df = top_rows(
            pairs_df, k, [asc_nulls_last("_neighbour")], passthrough_cols, name="_place"
        )
        sorted_neighbours = sort_array(collect_list("_neighbour"))
        return top_k_df.groupBy(*passthrough_cols).agg(
            sorted_neighbours.alias("neighbours")
        )

    def _search_cells(
        self, query_df: DataFrame, passthrough_cols: list[str], k: int
    ) -> DataFrame:
        entry = struct(lit(0.0).alias("distance"), *self.ids, "truth")
        neighbours_schema = self.cells.rows.select(
            array(entry).alias("neighbours")
        ).schema.toNullable()
        schema = query_df.select(*passthrough_cols).schema.add(
            neighbours_schema["neighbours"]
        )
        search_fn = partial(_search_chunk, list(self.ids), k, self.model.slack)
        return apply_by_cell(self.cells.rows, query_df, search_fn, schema)


def compute_rank_weights(k: int, width: int) -> np.ndarray:
    """Compute optimal weights for k nearest neighbours in ``width`` dimensions (Samworth 2012)."""
    d = max(width, 1)
    increments = np.diff(np.arange(k + 1) ** (1 + 2 / d))
    return (1 + d / 2 - d / (2 * k ** (2 / d)) * increments) / k


def _search_chunk(
    ids: list[str], k: int, slack: float, known: pa.Table, chunk: pa.Table
) -> pa.Table:
    """Find neighbours for the queries in ``chunk`` among one cell's training rows, ``known``.

    The cell is partitioned into leaves, which are searched in the same two phases as cells.
    """
    known = known.sort_by(
        [(name, "ascending") for name in ids], null_placement="at_start"
    )
    points = column_to_matrix(known)
    queries = column_to_matrix(chunk)
    radius = chunk["_radius"].to_numpy()
    pairs = [_EMPTY_PAIRS]
    if len(points):
        leaf_index = _LeafIndex(points, k)
        for start in range(0, len(queries), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            query_idx, *rest = leaf_index.nearest(queries[batch], radius[batch], slack)
            pairs.append((query_idx + start, *rest))
    query_idx, neighbour_idx, distances = map(np.concatenate, zip(*pairs))
    entries = (
        known.select([*ids, "truth"])
        .take(neighbour_idx)
        .add_column(0, "distance", [distances])
    )
    flat = pa.StructArray.from_arrays(
        [c.combine_chunks() for c in entries], entries.column_names
    )
    lengths = np.bincount(query_idx, minlength=len(chunk))
    return chunk.append_column("neighbours", to_list_array(flat, lengths))


class _LeafIndex:
    """A spatial index that partitions one cell's points, sorted by id, into small leaves."""

    def __init__(self, points: np.ndarray, k: int) -> None:
        self.points, self.k = points, k
        self.splits = build_median_splits(points, _LEAF_ROWS)
        self.members = dict(group_indices(self.splits.leaves(points)[0]))

    def nearest(self, queries: np.ndarray, radius: np.ndarray, slack: float) -> Pairs:
        """Return each query's k nearest points within its radius, nearest first."""
        all_idx = np.arange(len(queries))
        local_pairs, kth_bound = self._compare(
            queries, all_idx, self.splits.leaves(queries)[0], radius
        )
        query_idx, leaves = self.splits.other_leaves(
            queries, np.minimum(radius, kth_bound / slack)
        )
        nearby_pairs, _ = self._compare(
            queries, query_idx, leaves, np.minimum(radius, kth_bound)
        )

        query_idx, neighbour_idx, distances = map(
            np.concatenate, zip(_EMPTY_PAIRS, *local_pairs, *nearby_pairs)
        )
        order = np.lexsort((neighbour_idx, distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < self.k]
        return query_idx[top_k], neighbour_idx[top_k], distances[top_k]

    def _compare(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        leaves: np.ndarray,
        radius: np.ndarray,
    ) -> tuple[list[Pairs], np.ndarray]:
        """Return candidate neighbours and a bound on the k-th distance for each (query, leaf) pair.

        A matrix product filters candidates, with a margin for floating-point error. Distances are
        then computed exactly for those that remain.
        """
        pairs = []
        kth_bound = np.full(len(query_idx), np.inf)
        for leaf, positions in group_indices(leaves):
            leaf_query_idx = query_idx[positions]
            point_idx = self.members[leaf]
            centre = self.points[point_idx[0]]
            a = queries[leaf_query_idx] - centre
            b = self.points[point_idx] - centre
            a_squares = (a * a).sum(axis=1)
            b_squares = (b * b).sum(axis=1)
            partial_sq_dist = a @ (-2 * b.T) + b_squares
            error = 1e-12 * (a_squares + b_squares.max())
            if len(point_idx) >= self.k:
                kth_sq_dist = (
                    np.partition(partial_sq_dist, self.k - 1, axis=1)[:, self.k - 1]
                    + a_squares
                )
                kth_bound[positions] = (
                    np.sqrt(np.maximum(kth_sq_dist, 0) + error) + _TIE_TOLERANCE
                )
            threshold = (
                np.minimum(kth_bound[positions], radius[leaf_query_idx]) ** 2
                + error
                - a_squares
            )
            i, j = np.nonzero(partial_sq_dist <= threshold[:, None])
            i, j = leaf_query_idx[i], point_idx[j]
            distances = np.linalg.norm(queries[i] - self.points[j], axis=1)
            pairs.append((i, j, distances.round(_DECIMALS)))
        return pairs, kth_bound
