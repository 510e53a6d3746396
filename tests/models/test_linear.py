"""Test least squares regression against worked examples and NumPy."""

import numpy as np
import pytest

from statloom.models import lines
from statloom.models.linear import LinearRegression, leave_group_out
from statloom.models.workflow import Workflow
from statloom.recipes import Dummy, Outcome, Recipe
from tests.helpers import collect_predictions, collect_sorted_rows

X = [1.0, 2.0, 3.0, 4.0, 5.0]
Y = [2.0, 4.0, 5.0, 4.0, 5.0]


def test_fit_matches_worked_example(design):
    fit = LinearRegression().fit(design(X, Y))
    intercept, slope = fit.coefficients().collect()
    assert intercept[:3] == ("(intercept)", pytest.approx(2.2), pytest.approx(0.938083))
    assert slope[1:] == pytest.approx((0.6, 0.282843, 2.121320, 0.124027), abs=1e-6)
    assert fit.summary().first()[1:] == pytest.approx(
        (5, 3, 0.8**0.5, 0.6, 7 / 15, 4.5)
    )


def test_origin_fit_matches_regression_without_intercept(design, table):
    fit = LinearRegression(intercept=False).fit(design(X, Y))
    model_stats = fit.coefficients().first().asDict() | fit.summary().first().asDict()
    origin_stats = (
        lines.summarise_origin_fit(table("x double, y double", zip(X, Y)), "x", "y")
        .first()
        .asDict()
    )
    assert origin_stats == pytest.approx(
        {name: model_stats[name] for name in origin_stats}
    )
    actual = [
        origin_stats[name] for name in ("estimate", "std_error", "p_value", "r_squared")
    ]
    assert actual == pytest.approx([1.2, 0.175810, 0.002409, 0.920930], abs=1e-6)


def test_collinear_terms_are_dropped_in_column_order(design, rng):
    a, b, noise = rng.normal(size=(3, 200))
    points = np.column_stack([a, np.full(200, 0.1), b, a - 2 * b])
    train = design(points, 1 + a + b + noise)
    fit = LinearRegression().fit(train)
    assert collect_sorted_rows(
        fit.coefficients().where("estimate IS NULL"), "term"
    ) == [("x1",), ("x3",)]
    design_matrix = np.column_stack([np.ones(200), a, b])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, 1 + a + b + noise)[0]
    np.testing.assert_allclose(collect_predictions(fit.predict(train)), expected)


def test_large_mean_does_not_cause_catastrophic_cancellation(design, rng):
    x, noise = rng.normal(size=(2, 500))
    fit = LinearRegression().fit(design(1e9 + x, 3 * x + noise))
    assert fit.estimates[0, 1] == pytest.approx(
        np.polyfit(x, 3 * x + noise, 1)[0], rel=1e-6
    )


def test_fits_resamples_independently_and_predicts_null_for_incomplete_rows(design):
    train = design([1, 2, 1, 2, np.nan], [1, 2, 10, 20, 5], resample=[1, 1, 2, 2, 2])
    fit = LinearRegression().fit(train)
    np.testing.assert_allclose(
        collect_predictions(fit.predict(train)), [1, 2, 10, 20, np.nan]
    )
    assert fit.coefficients(resample=0).isEmpty()
    assert fit.coefficients(resample=1).first().std_error is None


def test_leave_group_out_matches_separate_refits(table, rng):
    levels = ["a"] * 5 + [rng.choice(["b", "c", "d"]) for _ in range(85)]
    records = [(n, 2000 + n // 30, levels[n], *rng.normal(size=2)) for n in range(90)]
    df = table("id int, year int, f string, x double, y double", records)
    roles = (Outcome("y"), ["f", "year", "x"], ["id"])
    workflow = Workflow(
        Recipe(*roles, [Dummy(unseen_is_missing=True)]), LinearRegression()
    )
    expected = [
        collect_predictions(
            workflow.fit_predict(df.where(f"year != {y}"), df.where(f"year = {y}"))
        )
        for y in (2000, 2001, 2002)
    ]
    actual = collect_predictions(leave_group_out(df, Recipe(*roles), "year"))
    np.testing.assert_allclose(actual, np.concatenate(expected))
    assert np.isnan(actual).sum() == 5
    single_year_df = leave_group_out(df.where("year = 2000"), Recipe(*roles), "year")
    assert np.isnan(collect_predictions(single_year_df)).all()


def test_weights_match_repeated_rows_and_degenerate_groups_return_nulls(table):
    weighted = [
        ("weighted", 1.0, 1.0, 2),
        ("weighted", 2.0, 5.0, 1),
        ("weighted", 9.0, 0.0, 0),
    ]
    repeated = [
        ("repeated", 1.0, 1.0, 1),
        ("repeated", 1.0, 1.0, 1),
        ("repeated", 2.0, 5.0, 1),
    ]
    degenerate = [("exact", 0.1, 0.3, 1), ("exact", 0.7, 2.1, 1)]
    degenerate += [("lone", 2.0, 1.0, 1), ("zero", 0.0, 1.0, 2)]
    df = table("g string, x double, y double, w int", weighted + repeated + degenerate)
    fits_df = lines.fit_through_origin(df, "x", "y", ["g"], weight="w")
    actual = {
        g: stats
        for g, *stats in collect_sorted_rows(
            fits_df, "g", "n", "estimate", "std_error", "statistic"
        )
    }
    assert actual["weighted"] == pytest.approx(actual["repeated"])
    assert actual["exact"] == [2, pytest.approx(3), 0, None]
    assert (actual["lone"], actual["zero"]) == (
        [1, 0.5, None, None],
        [2, None, None, None],
    )


def test_cooks_distance_matches_leave_one_out_refits(table):
    df = table("x double, y double", zip(X, Y))
    x = np.array(X)
    y = np.array(Y)
    actual = lines.augment(
        df, lines.fit_through_origin(df, "x", "y"), "x", "y"
    ).toPandas()
    slope = x @ y / (x @ x)
    loo_slopes = (x @ y - x * y) / (x @ x - x * x)
    variance = ((y - slope * x) ** 2).sum() / 4
    np.testing.assert_allclose(
        actual.cooks_distance, (slope - loo_slopes) ** 2 * (x @ x) / variance
    )
    assert actual.leverage.sum() == pytest.approx(1)


def test_trend_band_matches_worked_example(table):
    df = table("x double, y double", zip(X, Y))
    first, middle, _ = lines.trend_band(df, "x", "y", points=3).collect()
    assert first[:4] == pytest.approx((1, 1, 2.8, 0.48**0.5))
    assert middle[1:] == pytest.approx(
        (3, 4, 0.4, 4 - 0.4 * 3.182446, 4 + 0.4 * 3.182446)
    )
    assert lines.trend_band(df.where("x < 3"), "x", "y").isEmpty()
    assert lines.trend_band(df.selectExpr("0.1 AS x", "y"), "x", "y").isEmpty()
