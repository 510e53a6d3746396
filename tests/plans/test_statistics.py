"""Check fitted coefficients and intervals against NumPy, using inputs prepared by DuckDB."""

import numpy as np
import pandas as pd
import pytest

from statloom.functions.distributions import critical_value
from statloom.plans.brewing import queries as brewing
from statloom.plans.colleges import queries as colleges
from statloom.plans.episodes import queries as episodes
from statloom.plans.vaccination import queries as vaccination
from tests.helpers import run_sql_to_pandas

WEEK_COLUMNS = [
    "team_name",
    "season_year",
    "week_no",
    "margin_of_victory",
    "strength_of_schedule",
]


def drop_non_finite_rows(df):
    return df.replace([np.inf, -np.inf], np.nan).dropna()


def build_attendance_design_matrix(weeks, levels_df):
    terms = {"(intercept)": np.ones(len(weeks))}
    for name in [*WEEK_COLUMNS, "playoffs"]:
        if name in ("team_name", "playoffs"):
            terms |= {
                f"{name}={v}": weeks[name] == v
                for v in sorted(set(levels_df[name]))[1:]
            }
        else:
            terms[name] = weeks[name]
    return pd.DataFrame(terms, dtype=float)


def scores(truth, pred):
    rmse = np.sqrt(np.mean((truth - pred) ** 2))
    return {"rmse": rmse, "rsq": np.corrcoef(truth, pred)[0, 1] ** 2}


@pytest.fixture
def weeks(folder):
    return drop_non_finite_rows(
        run_sql_to_pandas(
            folder, "SELECT * EXCLUDE team FROM attendance_with_standings"
        )
    )


def test_college_coefficients_maximize_likelihood(spark, folder):
    long = run_sql_to_pandas(folder, "SELECT * FROM college_recipe_features")
    wide = long.pivot(
        index=["diversity_id", "school_id", "diversity"], columns="feature"
    ).scaled
    design = np.column_stack([np.ones(len(wide)), wide])
    actual = colleges.college_logit_coefficients(spark, folder).toPandas()
    assert actual.term.tolist() == ["(intercept)", *wide.columns]

    p = 1 / (1 + np.exp(-design @ actual.estimate.fillna(0)))
    is_low = wide.index.get_level_values("diversity") == "low"
    np.testing.assert_allclose(design.T @ (is_low - p), 0, atol=1e-7)
    if p.min() > 1e-6 and p.max() < 1 - 1e-6:
        covariance = np.linalg.inv((design.T * p * (1 - p)) @ design)
        np.testing.assert_allclose(
            actual.std_error, np.sqrt(np.diag(covariance)), rtol=1e-7
        )


def test_vaccination_models(spark, folder):
    counts = run_sql_to_pandas(
        folder,
        """SELECT state, count(*) FILTER (mmr > 95) AS a, count(*) FILTER (mmr <= 95) AS b
        FROM schools WHERE state IS NOT NULL AND isfinite(mmr) AND mmr > 0 GROUP BY 1 ORDER BY 1""",
    ).set_index("state")
    mixed = counts[(counts > 0).all(axis=1)]
    log_odds = np.log(mixed.a / mixed.b)
    variance = 1 / mixed.a + 1 / mixed.b

    terms = vaccination.vaccination_logit_coefficients(spark, folder).toPandas()
    contrasts = log_odds.iloc[0] - log_odds.iloc[1:]
    assert len(terms) == len(counts)
    np.testing.assert_allclose(
        terms.estimate.dropna(), [-log_odds.iloc[0], *contrasts], atol=1e-9
    )

    intervals = vaccination.vaccination_coverage_job(spark, folder)
    by_model = intervals.toPandas().set_index(["model", "state"])
    margin = critical_value(0.95, counts.values.sum() - len(counts)) * np.sqrt(variance)
    glm = by_model.loc["glm"]
    bayes = by_model.loc["bayes"]
    np.testing.assert_allclose(
        glm.upper_above[mixed.index], 1 / (1 + np.exp(-log_odds - margin))
    )
    assert glm.lower_above.count() == len(mixed) and len(bayes) == len(counts)
    assert bayes.eval("0 < lower_above < pred_above < upper_above < 1").all()
    large_states = mixed.index[(mixed >= 50).all(axis=1)]
    np.testing.assert_allclose(
        bayes.loc[large_states], glm.loc[large_states], atol=0.01
    )


def test_brewing_fit_and_confidence_band(spark, folder):
    x, y = run_sql_to_pandas(folder, "SELECT x, y FROM malt_sugar_pairs").T.values
    (slope,), (rss,), *_ = np.linalg.lstsq(x[:, None], y)
    fit = brewing.brewing_origin_fit(spark, folder).first()
    r_squared = 1 - rss / (y @ y)
    assert (fit.n, fit.estimate, fit.r_squared) == pytest.approx(
        (len(x), slope, r_squared)
    )

    coefficients, covariance = np.polyfit(x, y, 1, cov=True)
    grid = np.vander(np.linspace(x.min(), x.max(), 80), 2)
    band = brewing.brewing_trend_band(spark, folder).toPandas()
    np.testing.assert_allclose(band.fitted, grid @ coefficients)
    np.testing.assert_allclose(
        band.std_error, np.sqrt(((grid @ covariance) * grid).sum(axis=1))
    )


def test_brewing_bootstrap_matches_sandwich_standard_error(spark, medium):
    x, y = run_sql_to_pandas(medium, "SELECT x, y FROM malt_sugar_pairs").T.values
    slope = x @ y / (x @ x)
    std_error = np.linalg.norm(x * (y - slope * x)) / (x @ x)

    fits = brewing.brewing_bootstrap_fits(spark, medium).toPandas()
    fits = fits.set_index("resample").sort_index()
    assert fits.index.tolist() == list(range(1001)) and fits.is_apparent.sum() == 1
    assert (fits.estimate[0], fits.n_draws[0]) == pytest.approx((slope, len(x)))
    assert ((fits.n_draws - len(x)).abs() < 6 * len(x) ** 0.5).all()
    assert fits.estimate[1:].std() == pytest.approx(std_error, rel=0.15)

    interval = brewing.brewing_bootstrap_job(spark, medium).first()
    assert interval[3:] == pytest.approx(
        tuple(fits.estimate[1:].quantile([0.025, 0.975]))
    )
    normal_approx = (slope, slope - 1.96 * std_error, slope + 1.96 * std_error)
    assert interval[2:] == pytest.approx(normal_approx, abs=0.25 * std_error)

    lines = brewing.brewing_bootstrap_lines(spark, medium).toPandas()
    score_terms = (lines.draws * lines.malt_and_malt_products * lines.residual).groupby(
        lines["resample"]
    )
    assert score_terms.ngroups == 200 and score_terms.sum().abs().max() < 1e-9 * (x @ y)


def test_episode_lasso_satisfies_optimality_conditions(spark, folder):
    finite_filter = "isfinite(season + episode + imdb_rating)"
    rows = run_sql_to_pandas(
        folder, f"SELECT * FROM episode_feature_table WHERE {finite_filter}"
    )
    arrays = [np.stack(rows[name]) for name in ("speaker_lines", "creator_flags")]
    raw = np.column_stack([rows.season, rows.episode, *arrays])
    raw = raw[:, raw.std(axis=0) > 0]
    design = (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1)
    rating, n = rows.imdb_rating, len(rows)

    intercept, *slopes = (
        episodes.episode_lasso_coefficients(spark, folder).toPandas().estimate
    )
    subgradient = (
        design.T
        @ (rating - intercept - design @ slopes)
        / n
        / (0.1 * np.sqrt((n - 1) / n))
    )
    assert (
        intercept == pytest.approx(rating.mean())
        and np.abs(subgradient).max() < 1 + 1e-9
    )
    np.testing.assert_allclose(subgradient * np.sign(slopes), np.abs(np.sign(slopes)))

    path = episodes.episode_lasso_path(spark, folder).toPandas()
    ols_pred = intercept + design @ np.linalg.lstsq(design, rating - intercept)[0]
    assert path.rmse[0] == pytest.approx(scores(rating, ols_pred)["rmse"])
    assert (
        len(path) == 50
        and path.rmse.diff().min() > -1e-9
        and path.l1_norm.diff().max() < 1e-9
    )
