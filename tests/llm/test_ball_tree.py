"""Tests for top-k search against a brute-force reference that uses exact Python integers."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from statloom.llm import ball_tree
from statloom.llm.ball_tree import BallTree, quantize, top_inner_products
from tests.helpers import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_neighbours(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        result += [
            (query_id, n, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("spread, shard_rows", [(2, 40), (10**9, 1000)])
def test_matches_brute_force_with_ties_and_large_scores(table, spread, shard_rows):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.integers(-spread, spread, (400, 4)).tolist()))
    queries = rows[::9] + [(1000, []), (1001, [0, 0, 0, 0]), (1002, [1, -1, 1, 1, 7])]
    rows += [(500, [spread] * 4)] * 7 + [(501, [3]), (502, [1, 1, 1, 1, 9]), (503, [])]
    invalid = [(None, [9] * 4), (600, None), (601, [9, None, 9, 9]), (602, [2**62] * 4)]
    vectors_df = table(
        f"{VECTORS_SCHEMA}, shard int, score int",
        [(*row, 0, 0) for row in rows + invalid],
    )
    queries_df = table(VECTORS_SCHEMA, queries + queries[:2] + invalid)
    result = top_inner_products(
        vectors_df, queries_df, 5, shard_rows, block_rows=20, leaf_rows=4
    )
    assert collect_sorted_rows(result) == brute_force_neighbours(rows, queries, 5)


def test_handles_empty_inputs_and_fewer_than_k_vectors(table):
    df = table(VECTORS_SCHEMA, [(1, [1, 2]), (2, [-3, 0])])
    empty = table(VECTORS_SCHEMA, [])
    assert collect_sorted_rows(top_inner_products(df, df, 5)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        top_inner_products(empty, df, 5).count()
        == top_inner_products(df, empty, 5).count()
        == 0
    )


def test_quantize_floors_components_and_maps_non_finite_to_null(table):
    df = table("x array<float>", [([0.5, -0.001, math.nan, math.inf, None],)])
    assert df.select(quantize(col("x"))).first()[0] == [128, -1, None, None, None]


def test_bounds_and_score_threshold_prune_most_leaves(monkeypatch):
    points = np.random.default_rng(1).integers(-1000, 1000, (4096, 2))
    tree = BallTree.build(np.arange(4096), points, 16)
    visited = []
    keep_best = ball_tree._keep_best
    monkeypatch.setattr(
        ball_tree, "_keep_best", lambda *args: visited.append(keep_best(*args))
    )
    query = np.array([[3, 4]])
    query_ids = np.array([-1])
    _, _, scores = tree.search(query, query_ids, np.array([-(2**63)]), 5)
    assert scores.tolist() == sorted(points @ query[0], reverse=True)[:5]
    assert 0 < len(visited) < 10
    visited.clear()
    assert (
        len(tree.search(query, query_ids, np.array([10**5]), 5)[0]) == len(visited) == 0
    )
