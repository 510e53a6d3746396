"""Check model reports and chart data against NumPy and pandas reference calculations."""

import numpy as np
import pandas as pd
import pytest

from statloom.functions.distributions import critical_value
from statloom.plans.colleges import queries as colleges
from statloom.plans.episodes import queries as episodes
from statloom.plans.hotels import queries as hotels
from statloom.plans.stories import queries as stories
from statloom.plans.vaccination import queries as vaccination
from tests.helpers import (
    reference_roc_auc,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    session_settings,
    run_sql_to_pandas,
)


def assert_kernel_density(
    values: pd.Series, grid: pd.Series, density: pd.Series
) -> None:
    values = values[np.isfinite(values)]
    robust_std = (values.quantile(0.75) - values.quantile(0.25)) / 1.34 or np.inf
    bandwidth = 0.9 * min(values.std(), robust_std) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid.values[:, None] - values.values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert len(grid) == 512
    np.testing.assert_allclose(density, expected, atol=1e-3 * expected.max())


def compute_bin_index(values: pd.Series, axis: pd.Series) -> pd.Series:
    return (np.floor(100 * (values - axis.min()) / (axis.max() - axis.min())) + 1).clip(
        1, 100
    )


def logit(probability: pd.Series) -> pd.Series:
    return np.log(probability / (1 - probability))


def test_hotel_charts(spark, folder):
    stays = run_sql_to_pandas(folder, "SELECT * FROM hotel_stays")
    curves = hotels.hotel_rate_density(spark, folder).toPandas()
    panels = hotels.hotel_pairs_panel(spark, folder).toPandas()
    for name, group in stays.groupby("children"):
        curve = curves[curves.children == name]
        panel = panels[panels.subset == name]
        assert_kernel_density(group.adr, curve.adr, curve.density)
        valid = group[np.isfinite(group.adr)]
        correlation = panel.value[panel.statistic == "correlation"].item()
        assert correlation == pytest.approx(
            valid.adr.corr(valid.total_of_special_requests)
        )
        by_parking = panel[panel.column_a == "parking"].set_index("level_a")
        counts = by_parking.value[by_parking.column_b == "parking"]
        assert counts.to_dict() == group.parking.value_counts().to_dict()
        medians = by_parking.query("column_b == 'adr' and statistic == 'median'").value
        assert medians.to_dict() == pytest.approx(
            valid.groupby("parking").adr.median().to_dict()
        )


def test_approx_school_profile_is_within_tolerance(spark, folder):
    schools = run_sql_to_pandas(folder, "SELECT * FROM schools")
    for row in vaccination.approx_school_profile(spark, folder).collect():
        values = schools[row.column_name][np.isfinite(schools[row.column_name])]
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.02)
        for prob, quartile in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
            assert (
                (values < quartile).mean() - 0.01
                <= prob
                <= (values <= quartile).mean() + 0.01
            )


def test_school_scores_match_state_estimates_for_both_classes(spark, folder):
    schools = run_sql_to_pandas(
        folder, "SELECT school_id, state, mmr FROM schools ORDER BY school_id"
    )
    above = (
        (schools.mmr > 95)
        .astype(float)
        .where(np.isfinite(schools.mmr) & (schools.mmr > 0))
    )
    share, size = (
        above.groupby(schools.state).transform(name) for name in ("mean", "count")
    )
    actual = (
        vaccination.vaccination_school_scoring_job(spark, folder)
        .orderBy("row_no")
        .toPandas()
    )
    assert actual.school_id.equals(schools.school_id) and actual.row_no.iloc[-1] == len(
        schools
    )
    assert actual.truth.map({"Above": 1.0, "Below": 0.0}).equals(above)
    assert (actual.pred_class == "Above").equals(share >= 0.5)
    np.testing.assert_allclose(
        [actual.pred_above, actual.pred_below], [share, 1 - share]
    )
    by_state = above.groupby(schools.state).agg(["mean", "count"]).dropna()
    mixed_share = share.where((share > 0) & (share < 1))
    std_error = (size * mixed_share * (1 - mixed_share)) ** -0.5
    margin = critical_value(0.95, (by_state["count"] - 1).sum()) * std_error
    for name, log_odds in (
        ("above", logit(mixed_share)),
        ("below", -logit(mixed_share)),
    ):
        np.testing.assert_allclose(logit(actual[f"lower_{name}"]), log_odds - margin)
        np.testing.assert_allclose(logit(actual[f"upper_{name}"]), log_odds + margin)

    bayes = (
        vaccination.vaccination_bayes_intervals(spark, folder)
        .toPandas()
        .set_index("state")
    )
    assert sorted(bayes.index) == sorted(by_state.index)
    assert (0 < bayes.lower_above).all() and (bayes.upper_above < 1).all()
    large = bayes.join(by_state).query("count >= 20 and 0 < mean < 1")
    assert (
        len(large) and large["mean"].between(large.lower_above, large.upper_above).all()
    )
    np.testing.assert_allclose(large.pred_above, large["mean"], atol=0.05)


def test_college_intervals_contain_calibrated_probabilities(spark, folder):
    rows = colleges.college_logit_intervals(spark, folder).toPandas()
    is_high = run_sql_to_pandas(
        folder, "SELECT diversity = 'high' FROM complete_colleges"
    ).iloc[:, 0]
    assert len(rows) == len(is_high) and rows.pred_high.mean() == pytest.approx(
        is_high.mean()
    )
    assert rows.pred_high.between(rows.lower_high, rows.upper_high).all()
    complement = rows[["pred_low", "upper_low", "lower_low"]].values
    np.testing.assert_allclose(
        rows[["pred_high", "lower_high", "upper_high"]] + complement, 1
    )


def test_college_cv_metrics_and_roc_curves_match_held_out_predictions(spark, dirty):
    predictions = colleges.college_cv_predictions(spark, dirty).toPandas()
    predictions["is_high"] = predictions.truth == "high"
    metrics = colleges.college_cv_metrics(spark, dirty).toPandas()
    metrics = metrics.pivot(
        index=["model", "fold"], columns="metric", values="estimate"
    )
    assert metrics.shape == (30, 3)
    for key, group in predictions.groupby(["model", "fold"]):
        recall = (group.pred_class == group.truth).groupby(group.truth).mean()
        expected = [
            reference_roc_auc(group.is_high, group.pred_high),
            recall["high"],
            recall["low"],
        ]
        np.testing.assert_allclose(
            metrics.loc[key, ["roc_auc", "sens", "spec"]], expected
        )

    curves = (
        colleges.college_cv_roc_curves(spark, dirty).orderBy("threshold").toPandas()
    )
    for model, group in predictions.groupby("model"):
        curve = curves[curves.model == model]
        assert (curve.n_high.sum(), curve.n_low.sum()) == (
            group.is_high.sum(),
            (~group.is_high).sum(),
        )
        auc = np.trapezoid(curve.sensitivity, curve.specificity)
        assert auc == pytest.approx(reference_roc_auc(group.is_high, group.pred_high))


def test_confusion_matrix_counts_all_assessment_rows(spark, medium):
    cells = hotels.hotel_cv_confusion_matrix(spark, medium).toPandas()
    (class_size,) = set(cells.class_size)
    counts = cells.pivot(index="truth", columns="pred_class", values="n").values
    assert counts.sum(axis=1).tolist() == [25 * (class_size - class_size * 9 // 10)] * 2
    assert (np.diag(counts) > counts.sum(axis=1) / 2).all()


def test_wide_table_and_forecasts_match_episode_features(spark, medium):
    sort_cols = ["rating_id", "season", "episode"]
    rows = run_sql_to_pandas(medium, "SELECT * FROM episode_feature_table").sort_values(
        sort_cols
    )
    counts = np.hstack([np.stack(rows.speaker_lines), np.stack(rows.creator_flags)])
    wide = episodes.episode_wide_table(spark, medium).toPandas().sort_values(sort_cols)
    np.testing.assert_array_equal(wide.iloc[:, 5:], counts)

    design = np.column_stack([rows.season, rows.episode, counts])
    is_complete = np.isfinite(design.sum(axis=1) + rows.imdb_rating.values)
    rows = rows[is_complete].copy()
    design = design[is_complete][:, design[is_complete].std(axis=0) > 0]
    intercept, *slopes = (
        episodes.episode_lasso_coefficients(spark, medium).toPandas().estimate
    )
    rows["pred"] = (
        intercept + (design - design.mean(axis=0)) / design.std(axis=0, ddof=1) @ slopes
    )
    key_cols = ["season", "episode", "episode_key"]
    aggregations = {"rating_id": "size", "imdb_rating": "mean", "pred": "mean"}
    actual = (
        episodes.episode_rating_forecast_job(spark, medium)
        .toPandas()
        .sort_values(key_cols)
    )
    rated = actual[actual.n_ratings > 0].drop(columns=key_cols)
    np.testing.assert_allclose(
        rated, rows.groupby(key_cols, dropna=False).agg(aggregations)
    )
    assert len(rated) < len(actual) and not actual.duplicated(key_cols).any()
    assert actual.pred.isna().equals(actual.season.isna() | actual.episode.isna())


def test_long_format_results_are_not_limited_by_max_levels(spark, medium):
    with session_settings(spark, {"spark.statloom.maxLevels": "2"}):
        for query in (episodes.episode_speaker_counts, episodes.episode_creator_flags):
            expected = run_sql(medium, f"SELECT * FROM {query.__name__}")
            assert_same_rows(query(spark, medium).toArrow(), expected)
        assert vaccination.vaccination_logit_coefficients(spark, medium).count() > 2


def test_learned_topic_labels_match_word_weights(spark, small):
    weights = stories.topic_word_weights(spark, small).toPandas()
    weights["lift"] = weights.beta * (weights.corpus_n.sum() / 6) / weights.corpus_n
    labels = (
        stories.learned_topic_labels(spark, small).orderBy("topic", "place").toPandas()
    )
    assert len(labels) == 6 * 4 * 7
    for measure, weight_col in (("prob", "beta"), ("lift", "lift")):
        expected = weights.groupby("topic")[weight_col].nlargest(7)
        np.testing.assert_allclose(
            labels.weight[labels.measure == measure], expected, rtol=1e-6
        )


def test_book_text_is_shuffled_once(spark, small):
    lines = stories.story_lines(spark, small)
    lines.collect()
    plan = get_physical_plan(lines).split("Initial Plan")[0].splitlines()
    shuffles = [line for line in plan if "Exchange" in line and "Reused" not in line]
    assert (
        sum("REPARTITION_BY_COL" in line or "text#" in line for line in shuffles) == 1
    )
