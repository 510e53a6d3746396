"""Test nearest neighbour search against brute force, with single and multiple cells."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.models.neighbours import NearestNeighbours, compute_rank_weights
from tests.helpers import collect_predictions, session_settings


def make_edge_case_points(rng, n):
    """Generate continuous and discrete features, with a third of rows identical and one outlier."""
    points = np.column_stack([rng.normal(size=n).round(1), rng.integers(0, 4, (n, 3))])
    points[rng.permutation(n)[: n // 3]] = [0, 1, 1, 1]
    points[-1] = 1e4
    return points


def brute_force_knn(points, queries, k, skip_self=False):
    distances = np.linalg.norm(queries[:, None] - points, axis=2).round(9)
    if skip_self:
        np.fill_diagonal(distances, np.inf)
    neighbour_ids = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return neighbour_ids, np.take_along_axis(distances, neighbour_ids, axis=1)


def collect_neighbours(neighbours_df):
    rows = (
        neighbours_df.orderBy("id")
        .select("neighbours.id", "neighbours.distance")
        .collect()
    )
    return tuple(map(np.array, zip(*rows)))


def test_rank_weights():
    assert compute_rank_weights(5, 2) == pytest.approx([0.36, 0.28, 0.2, 0.12, 0.04])


def test_search_is_exact_and_breaks_ties_by_id(design, rng, any_size):
    points = make_edge_case_points(rng, 1500)
    queries = make_edge_case_points(rng, 600) * [1.5, 1, 1, 1]
    fit = NearestNeighbours().fit(design(points, np.zeros(1500)))
    ids, distances = collect_neighbours(fit.neighbours(design(queries, np.zeros(600))))
    expected_ids, expected_distances = brute_force_knn(points, queries, 5)
    np.testing.assert_array_equal(ids, expected_ids)
    np.testing.assert_allclose(distances, expected_distances)


def test_skip_self_excludes_query_row_but_not_its_duplicates(design, rng, any_size):
    points = make_edge_case_points(rng, 900)
    outcome = rng.integers(0, 2, 900)
    train = design(points, outcome)
    predictions_df = NearestNeighbours().fit(train).predict(train, skip_self=True)
    neighbour_ids, _ = brute_force_knn(points, points, 5, skip_self=True)
    np.testing.assert_allclose(
        collect_predictions(predictions_df),
        outcome[neighbour_ids] @ compute_rank_weights(5, 4),
    )


def test_slack_bounds_approximation_error_at_every_rank(design, rng, any_size):
    points = rng.normal(size=(2000, 6))
    queries = rng.normal(size=(300, 6))
    fit = NearestNeighbours(slack=1.5).fit(design(points, np.zeros(2000)))
    ids, distances = collect_neighbours(fit.neighbours(design(queries, np.zeros(300))))
    np.testing.assert_allclose(
        distances, np.linalg.norm(queries[:, None] - points[ids], axis=2)
    )
    assert (distances <= 1.5 * brute_force_knn(points, queries, 5)[1] + 1e-8).all()


def test_search_is_exact_with_broadcast_splits(spark, design, rng):
    points = rng.normal(size=(1200, 3))
    train = design(
        np.tile(points, (2, 1)), np.zeros(2400), resample=np.repeat([0, 1], 1200)
    )
    with session_settings(spark, {"spark.statloom.cellRows": "100"}):
        ids, _ = collect_neighbours(NearestNeighbours().fit(train).neighbours(train))
    expected, _ = brute_force_knn(points, points, 5)
    np.testing.assert_array_equal(ids, np.vstack([expected, expected + 1200]))


def test_search_is_exact_with_recursively_split_cells(
    design, rng, as_if_large, monkeypatch
):
    monkeypatch.setattr("statloom.models.cells._SAMPLE_ROWS", 50)
    points = rng.normal(size=(2000, 3))
    queries = rng.normal(size=(300, 3))
    fit = NearestNeighbours().fit(design(points, np.zeros(2000)))
    assert len(fit.cells.levels) > 1
    ids, _ = collect_neighbours(fit.neighbours(design(queries, np.zeros(300))))
    np.testing.assert_array_equal(ids, brute_force_knn(points, queries, 5)[0])


def test_cell_size_is_bounded_with_many_duplicate_rows(design, rng, as_if_large):
    cells = (
        NearestNeighbours()
        .fit(design(make_edge_case_points(rng, 3000), np.zeros(3000)))
        .cells
    )
    sizes_df = cells.rows.groupBy("_cell").count()
    assert sizes_df.agg(F.max("count")).first()[0] <= 128


def test_searches_resamples_independently_and_predicts_null_for_unscorable_rows(
    design, any_size
):
    fit = NearestNeighbours().fit(
        design([0, 1, 0, 1], [0, 0, 1, 1], resample=[1, 1, 2, 2])
    )
    test = design([0, 0, 0, np.nan], [0] * 4, resample=[0, 1, 2, 2])
    np.testing.assert_array_equal(
        collect_predictions(fit.predict(test)), [np.nan, 0, 1, np.nan]
    )
