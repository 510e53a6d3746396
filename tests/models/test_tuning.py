"""Tests for parameter grids, cross-validation workflows and model selection."""

import numpy as np
import pytest

from statloom.models import tuning
from statloom.models.forest import RandomForest
from statloom.models.lasso import Lasso
from statloom.models.linear import LinearRegression
from statloom.models.neighbours import NearestNeighbours
from statloom.models.workflow import ResampledDesign, Workflow
from statloom.operators.metrics import RMSE, RSQ
from statloom.operators.resampling import Resamples, assign_folds, train_test_split
from statloom.recipes import Normalize, Outcome, RankLevels, Recipe
from tests.helpers import collect_sorted_rows

RECIPE = Recipe(Outcome("y"), ["x", "f"], ["id"], [RankLevels(), Normalize()])


@pytest.fixture
def rows(table, rng):
    x, noise = rng.normal(size=(2, 300))
    records = [
        (n, x[n], "abc"[n % 3], 2 * x[n] + n % 3 + noise[n] / 2) for n in range(300)
    ]
    return table("id int, x double, f string, y double", records)


def test_regular_grids():
    assert tuning.evenly_spaced_integers(10, 40, 5) == [10, 17, 25, 32, 40]
    assert tuning.evenly_spaced_integers(2, 8, 5) == [2, 3, 5, 6, 8]
    assert tuning.log_spaced_values(-2, 0, 3) == pytest.approx([0.01, 0.1, 1])
    grid = tuning.regular_grid({"a": [1, 2], "b": [3, 4]})
    assert [tuple(point.values()) for point in grid] == [(1, 3), (2, 3), (1, 4), (2, 4)]


def test_space_filling_grid_has_one_point_per_parameter_bin():
    values = {
        "a": tuning.bin_midpoints(0, 99, 10),
        "b": tuning.bin_midpoints(100, 119, 10),
    }
    grid = tuning.space_filling_grid(values, 10, seed=1)
    assert sorted(point["a"] // 10 for point in grid) == list(range(10))
    assert sorted(point["b"] // 2 for point in grid) == list(range(50, 60))
    assert (
        len(
            tuning.space_filling_grid({"a": tuning.bin_midpoints(1, 3, 10)}, 10, seed=1)
        )
        == 3
    )


def test_out_of_fold_predictions_have_no_target_leakage(rows):
    models = {
        "lm": LinearRegression(),
        "knn": NearestNeighbours(),
        "rf": RandomForest(8),
    }
    folds_df = assign_folds(rows, ["id"], 1, folds=3)
    corrupted_df = folds_df.selectExpr(
        "id", "x", "f", "if(fold = 1, -9 * y, y) AS y", "fold"
    )

    def predict_out_of_fold(df):
        predictions = ResampledDesign.prepare(
            RECIPE, Resamples.from_folds(df, 3)
        ).predict(models)
        return predictions.toPandas().sort_values(["model", "id"], ignore_index=True)

    before = predict_out_of_fold(folds_df)
    after = predict_out_of_fold(corrupted_df)
    in_corrupted_fold = before["resample"] == 1
    np.testing.assert_allclose(
        after.pred[in_corrupted_fold], before.pred[in_corrupted_fold]
    )
    assert not np.allclose(
        after.pred[~in_corrupted_fold], before.pred[~in_corrupted_fold]
    )


def test_tuning_ranks_candidates_by_metric_direction(rows):
    split_df = train_test_split(rows, ["id"], 1)
    folds = Resamples.from_folds(
        assign_folds(split_df.where("subset = 'train'"), ["id"], 1, 3), 3
    )
    grid = tuning.regular_grid({"penalty": [9.0, 0.001, 1.0]})
    estimates = ResampledDesign.prepare(RECIPE, folds).tune(
        [Lasso(**p) for p in grid], [RMSE, RSQ]
    )
    summary = tuning.summarise_grid(estimates, grid, [RMSE, RSQ])
    assert collect_sorted_rows(summary.where("candidate = 1"), "metric", "n") == [
        ("rmse", 3),
        ("rsq", 0),
    ]
    for metric in (RMSE, RSQ):
        assert [row.penalty for row in tuning.show_best(summary, metric).collect()] == [
            0.001,
            1,
            9,
        ]

    test_metrics = dict(
        Workflow(RECIPE, Lasso(0.001)).last_fit(split_df, [RMSE, RSQ]).collect()
    )
    assert test_metrics["rmse"] < 0.6 and test_metrics["rsq"] > 0.9
