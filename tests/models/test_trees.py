"""Test decision tree and random forest splits against brute force, and accuracy on held-out rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from statloom.models.cells import apply_by_cell
from statloom.models.forest import RandomForest
from statloom.models.growth import FeatureOrders, SparseRows, mix_bits
from statloom.models.subtrees import grow_subtrees
from statloom.models.tree import DecisionTree
from statloom.models.workflow import Workflow
from statloom.recipes import Outcome, Recipe
from tests.helpers import (
    reference_roc_auc,
    collect_predictions,
    collect_sorted_rows,
    session_settings,
)


def make_mixed_features(rng, n):
    """Generate two continuous features, one discrete, three dummies of one factor and a constant."""
    indicators = np.identity(4)[rng.integers(0, 4, n), 1:]
    return np.column_stack(
        [rng.normal(size=(n, 2)), rng.integers(0, 5, n), indicators, np.ones(n)]
    )


def compute_signal(points):
    return 2 * (points[:, 0] > 0) + np.abs(points[:, 1]) + 2 * points[:, 3]


def labels(rng, points):
    return (compute_signal(points) + rng.normal(size=len(points)) / 2 > 2.3).astype(
        float
    )


def test_tree_predictions_match_rules_and_branches_meet_pruning_threshold(design, rng):
    points = make_mixed_features(rng, 2000)
    outcome = labels(rng, points)
    train = design(points, outcome)
    fit = DecisionTree().fit(train)
    rules = {r.node: r for r in fit.rules().collect()}
    pred = collect_predictions(fit.predict(train))
    split_penalty = 0.01 * min(outcome.sum(), (1 - outcome).sum())

    def check_subtree(node_id, mask):
        rule = rules[node_id]
        assert (rule.n, rule.n_events) == (mask.sum(), outcome[mask].sum())
        node_errors = min(rule.n_events, rule.n - rule.n_events)
        if rule.feature is None:
            np.testing.assert_allclose(pred[mask], outcome[mask].mean())
            return np.array([node_errors, 0])
        left_mask = points[:, train.names.index(rule.feature)] <= rule.threshold
        errors_and_splits = check_subtree(2 * node_id, mask & left_mask)
        errors_and_splits += check_subtree(2 * node_id + 1, mask & ~left_mask) + [0, 1]
        assert (
            rule.n >= 20
            and node_errors - errors_and_splits[0]
            >= split_penalty * errors_and_splits[1]
        )
        return errors_and_splits

    errors, splits = check_subtree(1, np.ones(2000, dtype=bool))
    assert errors < 400 and splits > 1


def test_tree_handles_pure_small_and_empty_resamples(design):
    points = [*range(30), *range(10), np.nan]
    outcome = [1] * 30 + [0] * 6 + [1] * 5
    fit = DecisionTree().fit(design(points, outcome, resample=[1] * 30 + [2] * 11))
    test = design([0, 0, 0, np.nan], [0] * 4, resample=[0, 1, 2, 2])
    np.testing.assert_array_equal(
        collect_predictions(fit.predict(test)), [np.nan, 1, 0.4, np.nan]
    )


def test_tree_finds_best_root_split_regardless_of_row_order(design, rng):
    points = make_mixed_features(rng, 12_000)
    outcome = labels(rng, points)
    forward_fit, reversed_fit = (
        DecisionTree().fit(design(points[::s], outcome[::s])) for s in (1, -1)
    )
    assert forward_fit.roots == reversed_fit.roots
    assert (
        forward_fit.roots[0].feature == 0 and abs(forward_fit.roots[0].threshold) < 0.02
    )


def test_spark_job_count_does_not_scale_with_resamples(spark, design, rng):
    points = make_mixed_features(rng, 100)
    outcome, job_counts = labels(rng, points), []
    for num_resamples in (2, 12):
        resample = np.repeat(np.arange(num_resamples), 100)
        train = design(
            np.tile(points, (num_resamples, 1)),
            np.tile(outcome, num_resamples),
            resample,
        )
        spark.sparkContext.setJobGroup(f"{num_resamples} trees", "")
        assert len(set(DecisionTree(max_depth=3).fit(train).roots.values())) == 1
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"{num_resamples} trees"
                )
            )
        )
    assert job_counts[1] <= job_counts[0] + 2


@pytest.mark.parametrize("classes", [True, False])
def test_forest_splits_are_optimal_for_sampled_rows_and_features(rng, classes):
    raw_features = make_mixed_features(rng, 150)
    outcome = (
        labels(rng, raw_features)
        if classes
        else compute_signal(raw_features) + rng.normal(size=150)
    )
    outcome = (outcome * 2**20).astype(np.int64)
    points = np.column_stack(
        [np.unique(column, return_inverse=True)[1] for column in raw_features.T]
    )
    columns = {"key": np.arange(150), "copies": np.ones(150, int), "outcome": outcome}
    sparse = SparseRows.of(pa.table({"features": points.tolist()} | columns))
    keys = mix_bits(np.arange(3))
    orders = FeatureOrders(np.ones(7, bool), seed=1)
    _, trees, _ = grow_subtrees(
        sparse, keys, keys, orders, np.array([1, 3, 7]), np.array([9, 6, 2])
    )
    draws = sparse.drawn(keys)

    def compute_sse(rows):
        return outcome[rows].var() * len(rows) if len(rows) else 0

    def compute_split_sse(rows, j, cutpoint):
        return compute_sse(rows[points[rows, j] <= cutpoint]) + compute_sse(
            rows[points[rows, j] > cutpoint]
        )

    def check_subtree(node, rows):
        feature, threshold, left = (values[node] for values in trees.splits)
        sampled_features = orders.features[orders.of(trees.key[node]), :3]
        best_sse = min(
            compute_split_sse(rows, j, cutpoint)
            for j in sampled_features
            for cutpoint in np.unique(points[rows, j])
        )
        assert (trees.weight[node], trees.total[node]) == (
            len(rows),
            outcome[rows].sum(),
        )
        if feature < 0:
            assert len(rows) < 6 or best_sse == pytest.approx(compute_sse(rows))
        else:
            assert len(rows) >= 6 and feature in sampled_features
            assert compute_split_sse(rows, feature, threshold) == pytest.approx(
                best_sse
            )
            check_subtree(left, rows[points[rows, feature] <= threshold])
            check_subtree(left + 1, rows[points[rows, feature] > threshold])

    for root in range(3):
        in_bag = draws.where(draws.node == root)
        assert 75 < len(in_bag.row) < 115
        check_subtree(root, np.repeat(in_bag.row, in_bag.weight))


@pytest.mark.parametrize("classes", [True, False])
def test_predictions_are_independent_of_cell_size(spark, design, rng, classes):
    points = make_mixed_features(rng, 400)
    test_points = make_mixed_features(rng, 60)
    resample = [0] * 320 + [1] * 80
    outcome = (
        labels(rng, points)
        if classes
        else compute_signal(points) + rng.normal(size=400)
    )
    train = design(points, outcome, resample)
    test = design(test_points, compute_signal(test_points), [0, 1] * 30)
    candidates = [
        RandomForest(5, mtry, min_n) for mtry, min_n in [(2, 12), (2, 150), (5, 30)]
    ]

    def predict_with_cell_size(cell_rows):
        with session_settings(spark, {"spark.statloom.cellRows": str(cell_rows)}):
            return collect_sorted_rows(
                RandomForest.predict_grid(candidates, train, test)
            )

    assert predict_with_cell_size(1000) == predict_with_cell_size(100 if classes else 1)


def test_min_n_above_row_count_predicts_constant_on_large_table(spark):
    df = spark.range(70_000).selectExpr("id", "id / 7 AS x", "double(id div 7000) AS y")
    workflow = Workflow(
        Recipe(Outcome("y"), ["x"], ["id"]), RandomForest(8, min_n=70_001)
    )
    (pred,) = set(
        collect_predictions(workflow.fit_predict(df, df.where("id % 1000 = 0")))
    )
    assert pred == pytest.approx(4.5, abs=0.02)


def test_regression_forest_learns_nonlinear_signal(design, rng, any_size):
    points = make_mixed_features(rng, 2000)
    test_points = make_mixed_features(rng, 700)
    outcome = compute_signal(points) + rng.normal(size=2000) / 4
    forest = RandomForest(40, mtry=4)
    pred = collect_predictions(
        forest.fit_predict(
            design(points, outcome), design(test_points, compute_signal(test_points))
        )
    )
    assert (
        np.sqrt(np.mean((pred - compute_signal(test_points)) ** 2))
        < 0.25 * compute_signal(test_points).std()
    )
    assert outcome.min() <= pred.min() and pred.max() <= outcome.max()


def test_fitted_forest_predictions_match_fit_predict(design, rng, any_size):
    points = make_mixed_features(rng, 900)
    test_points = np.tile(make_mixed_features(rng, 200), (2, 1))
    truth = labels(rng, test_points)
    train = design(points, labels(rng, points))
    test = design(test_points, truth)
    forest = RandomForest(30)
    pred = collect_predictions(forest.fit(train).predict(test))
    repartitioned = replace(train, rows=train.rows.repartition(5))
    np.testing.assert_allclose(
        collect_predictions(forest.fit_predict(repartitioned, test)), pred
    )
    np.testing.assert_array_equal(pred[:200], pred[200:])
    assert reference_roc_auc(truth, pred) > 0.85


def test_candidates_sharing_trees_respect_their_hyperparameters(design, rng):
    points = make_mixed_features(rng, 400)
    outcome = compute_signal(points) + rng.normal(size=400)
    train = design(points, outcome)
    param_grid = [(3, 2), (3, 60), (3, 401), (1, 60)]
    candidates = [RandomForest(100, mtry, min_n) for mtry, min_n in param_grid]
    grid_pred = RandomForest.predict_grid(candidates, train, train).toPandas()
    deep, shallow, root_only, low_mtry = grid_pred.pivot(
        index="candidate", columns="id", values="pred"
    ).values
    np.testing.assert_allclose(
        deep, collect_predictions(candidates[0].fit_predict(train, train))
    )
    standalone = collect_predictions(candidates[1].fit_predict(train, train))
    assert np.abs(shallow - standalone).mean() < 0.1 < np.abs(shallow - low_mtry).mean()
    np.testing.assert_allclose(root_only, outcome.mean(), atol=0.05)


def test_identical_feature_rows_are_all_counted_without_exceeding_cell_size(
    design, rng, as_if_large
):
    points = np.r_[np.zeros(2000), rng.normal(size=1000)]
    outcome = np.r_[rng.normal(5, 1, 2000), points[2000:]]
    fit = RandomForest(16).fit(design(points, outcome))
    ((part, _),) = fit.parts
    batch_counts_df = part.deal(fit.binned.rows, training=True).groupBy("_cell").count()
    assert (
        max(row["count"] for row in batch_counts_df.collect()) <= 128
        and fit.binned.rows.count() == 3000
    )
    row_counts_df = (
        part.deal(fit.binned.rows, training=True).groupBy("_cell").sum("_rows")
    )
    assert max(num_rows for _, num_rows in row_counts_df.collect()) <= 128
    assert collect_predictions(fit.predict(design([0], [0]))) == pytest.approx(
        5, abs=0.1
    )


def test_forest_handles_constant_and_empty_resamples(design):
    train = design([1, 1, 2, 3], [0, 1, 0.1, 0.1], resample=[1, 1, 2, 2])
    test = design([5, 5, 5, np.nan], [0] * 4, resample=[0, 1, 2, 2])
    for predictions_df in (
        RandomForest().fit(train).predict(test),
        RandomForest().fit_predict(train, test),
    ):
        np.testing.assert_allclose(
            collect_predictions(predictions_df), [np.nan, 0.5, 0.1, np.nan], rtol=0.15
        )


def test_rows_are_shuffled_to_subtrees_in_few_compact_batches(spark, design, rng):
    points = make_mixed_features(rng, 3000)
    with session_settings(spark, {"spark.statloom.cellRows": "2000"}):
        fit = RandomForest(10, mtry=7).fit(design(points, compute_signal(points)))
    ((part, _),) = fit.parts
    batches = part.deal(fit.binned.rows, training=True).toArrow()
    assert len(batches) < 100
    num_sampled_rows = batches["_rows"].to_numpy().sum()
    assert num_sampled_rows == pytest.approx(10 * 3000 * (1 - np.exp(-1)), rel=0.03)
    assert batches.nbytes < 12 * num_sampled_rows


def test_histogram_reads_only_sampled_features_for_low_mtry(rng):
    columns = {
        "key": np.arange(200),
        "copies": np.ones(200, int),
        "outcome": np.arange(200),
    }
    rows = SparseRows.of(
        pa.table({"features": rng.integers(0, 9, (200, 6)).tolist()} | columns)
    )
    keys = mix_bits(np.arange(3))
    orders = FeatureOrders(np.ones(6, bool), seed=1)
    entries = rows.drawn(keys)
    mtrys = np.array([2, 0, 1])
    actual = replace(rows, listed_bins=None).histogram(entries, keys, orders, mtrys)
    expected = np.zeros((3 * orders.width, 9), int)
    for row, node, weight in zip(*entries):
        for offset, feature in enumerate(
            orders.features[orders.of(keys[node]), : mtrys[node]]
        ):
            expected[node * orders.width + offset, rows.points[row, feature]] += weight
    assert len(actual.slot) == np.count_nonzero(expected[:, 1:])
    np.testing.assert_array_equal(
        actual.weight_so_far, expected[actual.slot, actual.bin].cumsum()
    )


def test_training_trees_in_batches_preserves_predictions(
    spark, design, rng, monkeypatch
):
    points = make_mixed_features(rng, 300)
    train = design(points, compute_signal(points))
    forest = RandomForest(3, mtry=7)
    expected = collect_sorted_rows(forest.fit(train).predict(train))
    monkeypatch.setattr("statloom.models.forest_parts._PART_ENTRIES", 0)
    with session_settings(spark, {"spark.statloom.cellRows": "250"}):
        fit = forest.fit(train)
        assert (
            len(fit.parts) == 3 and collect_sorted_rows(fit.predict(train)) == expected
        )


def test_fitted_forest_uses_under_one_byte_per_row_per_tree(design, rng):
    points = make_mixed_features(rng, 2000)
    ((_, subtrees_df),) = (
        RandomForest(16).fit(design(points, labels(rng, points))).parts
    )
    assert subtrees_df.toArrow().nbytes < 16 * 2000


@pytest.fixture
def turns(monkeypatch):
    """Record each ``apply_by_cell`` call, made whenever a forest part shuffles its rows."""
    calls = []

    def apply_by_cell_spy(*args):
        calls.append(len(calls))
        return apply_by_cell(*args)

    monkeypatch.setattr("statloom.models.forest.apply_by_cell", apply_by_cell_spy)
    return calls


def test_larger_scoring_set_reduces_trees_per_batch(
    spark, design, rng, monkeypatch, turns
):
    points = make_mixed_features(rng, 300)
    test_points = make_mixed_features(rng, 3000)
    train = design(points, compute_signal(points))
    test = design(test_points, compute_signal(test_points))
    forest = RandomForest(3)
    entries_per_core = 8000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr("statloom.models.forest_parts._PART_ENTRIES", entries_per_core)
    with session_settings(spark, {"spark.statloom.cellRows": "250"}):
        actual = collect_sorted_rows(forest.fit_predict(train, test))
    assert len(turns) == 3 and actual == collect_sorted_rows(
        forest.fit_predict(train, test)
    )


def test_deduplicated_rows_that_fit_one_task_are_shuffled_once_for_all_trees(
    spark, design, rng
):
    points = make_mixed_features(rng, 200)
    distinct_train = design(points, compute_signal(points))
    forest = RandomForest(5, mtry=7)
    train = replace(distinct_train, rows=distinct_train.rows.union(distinct_train.rows))
    with session_settings(spark, {"spark.statloom.cellRows": "200"}):
        fit = forest.fit(train)
    ((part, _),) = fit.parts
    assert (
        part.deal(fit.binned.rows, training=True).groupBy().sum("_rows").first()[0]
        == 200
    )
    with session_settings(spark, {"spark.statloom.cellRows": "199"}):
        assert collect_sorted_rows(fit.predict(distinct_train)) == collect_sorted_rows(
            forest.fit(train).predict(distinct_train)
        )


def test_small_resamples_are_processed_in_batches(design, rng, monkeypatch, turns):
    points = make_mixed_features(rng, 300)
    train = design(points, compute_signal(points), [0, 1, 2] * 100)
    forest = RandomForest(3)
    expected = collect_sorted_rows(forest.fit_predict(train, train))
    monkeypatch.setattr("statloom.models.forest_parts._PART_ENTRIES", 0)
    assert (
        collect_sorted_rows(forest.fit_predict(train, train)) == expected
        and len(turns) == 1 + 3
    )
