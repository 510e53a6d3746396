"""Test lasso fits against the KKT conditions, and tuning against refits on bootstrap samples."""

from dataclasses import replace

import numpy as np
import pytest

from statloom.models.lasso import Lasso, solve_path, tune_lasso
from statloom.models.moments import Moments
from statloom.models.tuning import log_spaced_values
from statloom.operators.resampling import add_bootstrap_draws

PENALTIES = log_spaced_values(-10, 0, 50)


def compute_moments(points, outcome):
    values = np.column_stack([points, outcome])
    shifted = np.column_stack([np.ones(len(values)), values - values[0]])
    return Moments(shifted.T @ shifted, values[0])


def test_fit_matches_worked_example(design):
    fit = Lasso(0.1).fit(design([[x, 7] for x in range(1, 6)], [2, 4, 5, 4, 5]))
    assert fit.estimates[0] == pytest.approx([2.412132, 0.529289, 0], abs=1e-6)
    slope = pytest.approx(0.529289 * 2.5**0.5, abs=1e-5)
    assert [row.estimate for row in fit.coefficients().collect()] == [4, slope, None]
    assert list(map(tuple, fit.importance().collect())) == [
        ("x0", slope, slope, "POS"),
        ("x1", 0, 0, None),
    ]


@pytest.mark.parametrize("seed", range(8))
@pytest.mark.parametrize("shape", ["tall", "collinear", "wide", "sparse flags"])
def test_solution_path_satisfies_kkt_conditions(shape, seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(15, 40) if shape == "wide" else (100, 12))
    if shape == "collinear":
        points = np.column_stack(
            [points, points[:, :3], points[:, :4] @ rng.normal(size=(4, 5))]
        )
    if shape == "sparse flags":
        points = np.identity(12)[:, rng.integers(0, 12, (30, 2))].max(axis=2)
    outcome = points[:, :3].sum(axis=1) + rng.normal(size=len(points))

    path = solve_path(compute_moments(points, outcome), PENALTIES)
    sd = points.std(axis=0)
    for penalty, (intercept, *slopes) in zip(PENALTIES, path):
        residuals = outcome - intercept - points @ slopes
        subgradient = (
            (points - points.mean(axis=0)).T @ residuals / sd / len(points) / penalty
        )
        assert np.abs(subgradient).max() < 1.005
        np.testing.assert_allclose(
            subgradient * np.sign(slopes), np.abs(np.sign(slopes)), atol=0.005
        )
    assert (np.diff(np.abs(path[:, 1:] * sd).sum(axis=1)) < 1e-6).all()


def test_tuning_matches_refitting_on_bootstrap_samples(design, rng):
    points = rng.normal(size=(80, 4))
    outcome = points[:, 0] / 2 + rng.normal(size=80) / 4
    train = design(points, outcome)
    penalties = [1e-4, 0.1, 5.0]
    bootstrap_df = add_bootstrap_draws(train.rows, ["id"], 1, times=3)
    draws = np.array([row.draws for row in bootstrap_df.orderBy("id").collect()])
    tuning_results = tune_lasso(
        replace(train, rows=bootstrap_df), 3, penalties
    ).collect()
    actual = {
        (row.resample, row.penalty, row.metric): row.estimate for row in tuning_results
    }

    for resample, counts in enumerate(draws.T, start=1):
        in_bag = np.repeat(np.arange(80), counts)
        out_of_bag = counts == 0
        path = solve_path(compute_moments(points[in_bag], outcome[in_bag]), penalties)
        for penalty, coefs in zip(penalties, path):
            pred = coefs[0] + points[out_of_bag] @ coefs[1:]
            truth = outcome[out_of_bag]
            rmse = np.sqrt(np.mean((pred - truth) ** 2))
            rsq = (
                pytest.approx(np.corrcoef(pred, truth)[0, 1] ** 2)
                if coefs[1:].any()
                else None
            )
            assert actual[resample, penalty, "rmse"] == pytest.approx(rmse)
            assert actual[resample, penalty, "rsq"] == rsq
