"""Exact top-k inner product search using branch and bound over one ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks; each task searches one shard for
one block. Shards are searched in rounds of increasing size. After each round, every query's
current k-th best score becomes the threshold for pruning tree nodes in the remaining shards.
"""

import heapq
import io
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from statloom.llm.batches import materialize
from statloom.llm.ragged import Ragged
from statloom.operators.ordering import top_rows

_HIT_SCHEMA = "query_key long, query_id long, vec_id long, score long"
_QUERY_KEYS = ["query_key", "query_id"]
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_WAVE_GROWTH = 8

# Relative safety margin for bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; null if non-finite or outside int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 2**13,
    block_rows: int = 2**12,
    leaf_rows: int = 64,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id, and rows with the query's own id are excluded. Duplicate vector rows count as
    separate hits, while queries are deduplicated by id and vector. Shorter vectors are zero-padded.
    Rows are skipped if the id, vector or any component is null, or if the vector's norm is so
    large that a score could overflow int64. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct().toDF("query_id", "vector")
    queries = materialize(
        queries.withColumn("query_key", xxhash64("query_id", "vector"))
    )
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    queries = queries.withColumn("block", pmod("query_key", lit(n_blocks)).cast("int"))
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    trees = materialize(_build_shard_trees(vectors, n_shards, k, leaf_rows))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows = ids = scores = np.empty(0, np.int64)
        if len(shard) and len(block):
            tree = BallTree.from_bytes(shard["tree"][0].as_py())
            query_ids = block["query_id"].to_numpy()
            thresholds = block["floor"].to_numpy()
            rows, ids, scores = tree.search(_to_matrix(block), query_ids, thresholds, k)
        key_cols = {name: block[name].take(rows) for name in _QUERY_KEYS}
        return pa.table(key_cols | {"vec_id": ids, "score": scores})

    top_k = vectors.sparkSession.createDataFrame([], f"{_HIT_SCHEMA}, rank int").limit(
        0
    )
    start = 0
    while start < n_shards:
        end = min(n_shards, max(1, start * _WAVE_GROWTH))
        thresholds = top_k.where(col("rank") == k).select(
            *_QUERY_KEYS, col("score").alias("floor")
        )
        shard_queries = queries.join(thresholds, _QUERY_KEYS, "left").withColumns(
            {
                "floor": coalesce("floor", lit(_LOWEST)),
                "shard": _explode_range(start, end),
            }
        )
        round_trees = trees.where(col("shard").between(start, end - 1))
        round_trees = round_trees.withColumn("block", _explode_range(0, n_blocks))
        cogrouped = round_trees.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(search_shard, _HIT_SCHEMA).unionByName(
            top_k.drop("rank")
        )
        top_k = materialize(
            top_rows(hits, k, [desc("score"), "vec_id"], _QUERY_KEYS, name="rank")
        )
        start = end
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class BallTree:
    """Ball tree: node ``i`` covers rows ``spans[i]``, with children ``left[i]`` and ``left[i] + 1``."""

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    left: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "BallTree":
        """Build the tree by median splits along the axis between two distant points of a node."""
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        left = []
        centres = []
        radii = []
        for start, end in spans:
            members = points[order[start:end]].astype(float)
            centres.append(members.mean(axis=0))
            distances = np.linalg.norm(members - centres[-1], axis=1)
            radii.append(
                distances.max() * (1 + _TOLERANCE)
                + np.linalg.norm(centres[-1]) * _TOLERANCE
            )
            left.append(len(spans) if end - start > leaf_rows else -1)
            if end - start > leaf_rows:
                pivot_a = members[distances.argmax()]
                pivot_b = members[np.linalg.norm(members - pivot_a, axis=1).argmax()]
                order[start:end] = order[start:end][
                    np.argsort(members @ (pivot_b - pivot_a))
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order], points[order], *map(np.array, (spans, left, centres, radii))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(-int(np.abs(self.points).max(initial=0)) - 1)
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self) | {"points": self.points.astype(min_dtype)})
        return buffer.getvalue()

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, id and score of each query's top ``k`` hits that meet its threshold.

        Nodes are visited best-first by the upper bound ``q . centre + |q| * radius``. A node is
        pruned for any query whose bound is below its current k-th best score.
        """
        n_dims = min(queries.shape[1], self.points.shape[1])
        queries, points, centres = (
            m[:, :n_dims] for m in (queries, self.points, self.centres)
        )
        float_queries = queries.astype(float)
        thresholds = thresholds.copy()
        norms = np.linalg.norm(float_queries, axis=1)
        # Doubles multiply much faster, and are exact while every partial sum stays below 2^53.
        if norms.max() * np.linalg.norm(points, axis=1).max() < 2**52:
            queries = float_queries
        scores = np.full((len(queries), k), _LOWEST)
        ids = np.full((len(queries), k), _HIGHEST)
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= thresholds[active]]
            if len(active) and self.left[node] >= 0:
                for child in (self.left[node], self.left[node] + 1):
                    bounds = (
                        float_queries[active] @ centres[child]
                        + norms[active] * self.radii[child]
                    )
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
            elif len(active):
                leaf = slice(*self.spans[node])
                leaf_scores = (
                    queries[active] @ points[leaf].T.astype(queries.dtype)
                ).astype(np.int64)
                is_self_match = query_ids[active, None] == self.ids[leaf]
                leaf_scores[
                    is_self_match | (leaf_scores < thresholds[active, None])
                ] = _LOWEST
                has_hits = (leaf_scores > _LOWEST).any(axis=1)
                _keep_best(
                    scores, ids, active[has_hits], leaf_scores[has_hits], self.ids[leaf]
                )
                np.maximum(thresholds, scores[:, -1], out=thresholds)
        is_hit = scores > _LOWEST
        return np.nonzero(is_hit)[0], ids[is_hit], scores[is_hit]


def _keep_best(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    found: np.ndarray,
    found_ids: np.ndarray,
) -> None:
    all_scores = np.hstack([scores[rows], found])
    all_ids = np.hstack([ids[rows], np.broadcast_to(found_ids, found.shape)])
    top_indices = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
    scores[rows] = np.take_along_axis(all_scores, top_indices, axis=1)
    ids[rows] = np.take_along_axis(all_ids, top_indices, axis=1)


def _build_shard_trees(
    vectors: DataFrame, n_shards: int, k: int, leaf_rows: int
) -> DataFrame:
    """Build one tree row per shard. Duplicates are capped at ``k``, the most a query can return."""

    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.take(
            np.repeat(np.arange(len(rows)), np.minimum(rows["count"].to_numpy(), k))
        )
        tree = BallTree.build(rows["vec_id"].to_numpy(), _to_matrix(rows), leaf_rows)
        return pa.table({"shard": rows["shard"][:1], "tree": [tree.to_bytes()]})

    shard = pmod(xxhash64("vector", "vec_id"), lit(n_shards)).cast("int")
    vector_counts = (
        vectors.groupBy("vec_id", "vector").count().withColumn("shard", shard)
    )
    return vector_counts.groupBy("shard").applyInArrow(
        build_tree, "shard int, tree binary"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.where(
        col("vec_id").isNotNull() & (squared_norm < 2.0**63 * (1 - _TOLERANCE))
    )


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end - 1)))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    vectors = Ragged.of_lists(rows["vector"].combine_chunks())
    matrix = np.zeros((len(vectors), vectors.lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix
