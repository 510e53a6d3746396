"""Connected components using union-find within tasks and iterative contraction across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode, size

from statloom.llm.batches import Columns, map_groups, materialize

EDGE_SCHEMA = "node long, root long"

_EDGE_BATCH_BYTES = 2**23


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Input edges must have ``node > root``. Each iteration contracts bounded batches of edges into
    star graphs, then applies pointer jumping. Edges are grouped by their larger endpoint so that
    the centre of a star does not become a hot key.
    """
    while True:
        stars = map_groups(edges, "node", _contract, EDGE_SCHEMA, _EDGE_BATCH_BYTES)
        adjacency = materialize(
            stars.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        parents = adjacency.select(
            col("node").alias("root"), array_min("roots").alias("above")
        )
        edges = adjacency.select(
            "node", explode("roots").alias("root"), size("roots").alias("n")
        )
        joined = edges.join(parents, "root", "left")
        if joined.where(col("above").isNotNull() | (col("n") > 1)).count() == 0:
            return edges.drop("n")
        edges = joined.select("node", coalesce("above", "root").alias("root"))


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents


def star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Reduce a graph to one edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique([left, right], return_inverse=True)
    roots = nodes[union_find(len(nodes), *indices.reshape(2, -1))]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _contract(edges: pa.RecordBatch) -> Iterator[Columns]:
    yield star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
