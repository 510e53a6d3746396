"""Test logistic models against worked examples, each other and a grid-approximated posterior."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from statloom.models.level_odds import LevelOdds
from statloom.models.logistic import LogisticRegression, StudentPrior
from statloom.recipes import Dummy, Outcome, Recipe
from tests.helpers import collect_predictions, collect_sorted_rows

T_CRITICAL_95_DF_6 = 2.446912


@pytest.fixture
def levels(table):
    """Return a factory that builds a DataFrame from per-level (event, non-event) counts."""

    def build(counts):
        outcomes = [
            (f, y)
            for f, (n_pos, n_neg) in counts.items()
            for y in [1.0] * n_pos + [0.0] * n_neg
        ]
        return table(
            "id int, f string, y double", [(i, *row) for i, row in enumerate(outcomes)]
        )

    return build


def fit_level_odds(df):
    return LevelOdds.fit(df, "f", col("y") == 1)


def test_fit_matches_worked_example(design):
    train = design([0] * 4 + [1] * 4, [1, 0, 0, 0, 1, 1, 1, 0])
    fit = LogisticRegression().fit(train)
    intercept, slope = fit.coefficients().collect()
    assert intercept[1:3] == pytest.approx((-1.098612, 1.154701), abs=1e-6)
    assert slope[1:] == pytest.approx(
        (2.197225, 1.632993, 1.345520, 0.178457), abs=1e-6
    )
    np.testing.assert_allclose(
        collect_predictions(fit.predict(train)), [0.25] * 4 + [0.75] * 4
    )
    bounds = (
        fit.predict_interval(train)
        .where("id = 0")
        .select("pred_lower", "pred_upper")
        .first()
    )
    half_width = T_CRITICAL_95_DF_6 * 1.154701
    assert bounds == pytest.approx(
        1 / (1 + 3 * np.exp([half_width, -half_width])), 1e-5
    )


def test_each_resample_converges_to_its_maximum_likelihood_estimate(design, rng):
    points = rng.normal(size=(900, 2)) * [1, 100] + [0, 2000]
    resample = np.arange(900) % 3
    outcome = rng.random(900) < 1 / (1 + np.exp(-points[:, 0] * (resample - 1)))
    train = design(np.column_stack([points, 2 * points[:, 0]]), outcome, resample)
    fit = LogisticRegression().fit(train)
    residuals = outcome - collect_predictions(fit.predict(train))
    for resample_id in range(3):
        mask = resample == resample_id
        np.testing.assert_allclose(points[mask].T @ residuals[mask], 0, atol=1e-6)
        assert fit.modes[resample_id].converged
        assert np.isnan(fit.estimates[resample_id]).tolist() == [
            False,
            False,
            False,
            True,
        ]


@pytest.mark.parametrize(
    "outcome", [[0, 0, 1, 1], [1, 1, 1, 1]], ids=["separated", "one class"]
)
def test_prior_shrinks_predictions_when_no_finite_mle_exists(design, outcome):
    train = design([1, 2, 3, 4], outcome)
    np.testing.assert_allclose(
        collect_predictions(LogisticRegression().fit_predict(train, train)),
        outcome,
        atol=1e-6,
    )
    bayes_pred = collect_predictions(
        LogisticRegression(StudentPrior()).fit_predict(train, train)
    )
    assert ((bayes_pred > 1e-3) & (bayes_pred < 1 - 1e-4)).all()


def test_level_odds_matches_logistic_regression(levels):
    df = levels({"a": (30, 10), "b": (5, 25), "c": (12, 12)})
    train = Recipe(Outcome("y"), ["f"], ["id"], [Dummy()]).prep(df).juice(["f"])
    logistic_coefs = (
        LogisticRegression().fit(train).coefficients().toPandas().set_index("term")
    )
    level_coefs = fit_level_odds(df).coefficients().toPandas().set_index("term")
    np.testing.assert_allclose(
        level_coefs.loc[logistic_coefs.index], logistic_coefs, rtol=1e-6
    )

    intervals_df = LogisticRegression(StudentPrior()).fit(train).predict_interval(train)
    expected_df = intervals_df.select(
        "f", "pred", "pred_lower", "pred_upper"
    ).distinct()
    actual_df = fit_level_odds(df).credible_intervals(StudentPrior()).drop("n")
    for actual, expected in zip(
        collect_sorted_rows(actual_df), collect_sorted_rows(expected_df), strict=True
    ):
        assert actual[0] == expected[0] and actual[1:] == pytest.approx(
            expected[1:], rel=1e-6
        )


def test_single_class_level_is_not_baseline_and_other_levels_remain_estimable(levels):
    odds = fit_level_odds(levels({"a": (4, 0), "b": (1, 3), "c": (2, 6), None: (9, 9)}))
    assert collect_sorted_rows(odds.coefficients(), "term", "estimate") == [
        ("(intercept)", pytest.approx(np.log(1 / 3))),
        ("f=a", None),
        ("f=c", 0),
    ]
    single_class, mixed, _ = collect_sorted_rows(odds.confidence_intervals())
    assert single_class == ("a", 4, 1, None, None)
    t_critical_95_df_13 = 2.160369
    assert mixed[3] == pytest.approx(
        1 / (1 + 3 * np.exp(t_critical_95_df_13 * (4 / 3) ** 0.5))
    )
    for _, _, pred, lower, upper in odds.credible_intervals(
        StudentPrior(), 0.95, True
    ).collect():
        assert 0 < lower < pred < upper < 1


def test_credible_intervals_approximate_numerically_integrated_posterior(levels):
    odds = fit_level_odds(levels({"a": (50, 70), "b": (200, 50)}))
    actual = collect_sorted_rows(
        odds.credible_intervals(StudentPrior(), posterior_mean=True)
    )

    grid = np.linspace(-3, 3, 2001)
    p = 1 / (1 + np.exp(-grid))
    priors = (
        (1 + grid[:, None] ** 2 / 12.5) * (1 + (grid - grid[:, None]) ** 2 / 12.5)
    ) ** -1.5
    posterior = priors * np.outer(p**50 * (1 - p) ** 70, p**200 * (1 - p) ** 50)
    for row, marginal in zip(actual, (posterior.sum(axis=1), posterior.sum(axis=0))):
        marginal /= marginal.sum()
        expected = [p @ marginal, *np.interp([0.025, 0.975], np.cumsum(marginal), p)]
        assert row[2:] == pytest.approx(expected, abs=0.004)
