"""Tests for the modelling jobs on sample tables, covering split sizes and holdout accuracy."""

import numpy as np
import pytest
from statloom.plans.colleges import queries as colleges
from statloom.plans.episodes import queries as episodes
from statloom.plans.hotels import queries as hotels
from statloom.plans.stories.job import StoryJob
from tests.helpers import reference_roc_auc, run_sql_to_pandas


def test_story_topic_model_finds_six_distinct_topics(spark, medium):
    job = StoryJob.from_folder(spark, medium)
    story_topics = job.story_topics.toPandas().pivot(
        index=["book_id", "story"], columns="topic"
    )
    word_counts = run_sql_to_pandas(
        medium, "SELECT sum(n) FROM story_tf_idf GROUP BY book_id, story"
    )
    assert sorted(story_topics.n_words[1]) == sorted(word_counts.iloc[:, 0])
    np.testing.assert_allclose(story_topics.gamma.sum(axis=1), 1)
    assert (story_topics.gamma.max(axis=1) > 0.5).mean() > 0.9
    assert (
        story_topics.gamma.idxmax(axis=1).value_counts(normalize=True) > 0.1
    ).sum() == 6

    topic_words = job.topic_words.toPandas()
    np.testing.assert_allclose(topic_words.groupby("topic").beta.sum(), 1)
    ranks = topic_words.groupby("topic").beta.rank(method="min", ascending=False)
    assert (topic_words.in_top_ten == (ranks <= 10)).all()
    assert topic_words.word[topic_words.in_top_ten].nunique() > 50


def test_hotel_classifiers_beat_chance_in_validation(spark, medium):
    summary = hotels.hotel_children_job(spark, medium).toPandas()
    assert sorted(summary.n) == [1, 25, 25, 25, 25]
    assert (summary["mean"][summary.metric == "roc_auc"] > 0.65).all()


def test_hotel_classifiers_fit_on_balanced_subset_and_score_all_rows(spark, medium):
    for _, predictions in (
        hotels.hotel_classifier_predictions(spark, medium).toPandas().groupby("model")
    ):
        test_set = predictions[predictions.subset == "test"]
        assert len(predictions) - len(test_set) == len(predictions) * 3 // 4
        assert (
            predictions.truth[predictions.subset == "fit"].value_counts().nunique() == 1
        )
        assert set(predictions.truth[predictions.subset == "unused"]) == {"none"}
        assert (
            (predictions.pred_children >= 0.5) == (predictions.pred_class == "children")
        ).all()
        assert (
            reference_roc_auc(test_set.truth == "children", test_set.pred_children)
            > 0.65
        )


def test_hotel_tree_has_consistent_node_counts_and_beats_chance(spark, medium):
    nodes = hotels.hotel_tree_rules(spark, medium).toPandas().set_index("node")
    internal_node_ids = nodes.index[nodes.feature.notna()]
    leaves = nodes[nodes.feature.isna()]
    assert all(
        nodes.n[k] == nodes.n[2 * k] + nodes.n[2 * k + 1] for k in internal_node_ids
    )
    n_correct = leaves.n_children.where(
        leaves.pred_class == "children", leaves.n - leaves.n_children
    )
    assert n_correct.sum() > 0.65 * nodes.n[1]


def test_approximate_hotel_neighbours_are_within_ten_percent_of_exact_distance(
    spark, folder
):
    features = run_sql_to_pandas(
        folder, "SELECT * FROM hotel_recipe_bake JOIN hotel_stays USING (booking_id)"
    )
    points = features.pivot(
        index="booking_id", columns="feature", values="scaled"
    ).dropna()
    year = features.groupby("booking_id").arrival_date_year.first()[points.index]
    candidates = points[year < 2019]
    queries = points[year >= 2019]
    exact_distances = [
        np.sort(np.linalg.norm(candidates.values - point, axis=1))[:5]
        for point in queries.values
    ]

    actual = (
        hotels.approx_hotel_neighbours(spark, folder)
        .orderBy("booking_id", "place")
        .toPandas()
    )
    offsets = (
        queries.loc[actual.booking_id].values
        - candidates.loc[actual.neighbour_id].values
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(offsets, axis=1), atol=1e-8
    )
    assert (actual.distance <= 1.1 * np.ravel(exact_distances) + 1e-8).all()
    assert not actual.duplicated(["booking_id", "neighbour_id"]).any()


def test_college_classifiers_beat_chance_in_validation(spark, medium):
    summary = colleges.college_diversity_job(spark, medium).toPandas()
    assert sorted(summary.n) == [1] + [10] * 9
    assert (summary["mean"][summary.metric == "roc_auc"] > 0.65).all()


def test_college_classifiers_use_same_folds(spark, medium):
    predictions = colleges.college_cv_predictions(spark, medium).toPandas()
    fold_counts = predictions.groupby(["diversity_id", "school_id"]).fold.agg(
        ["size", "nunique"]
    )
    assert (fold_counts == [3, 1]).all(axis=None)
    assert len(fold_counts) == len(
        run_sql_to_pandas(medium, "SELECT 1 FROM complete_colleges")
    )
    for _, model_predictions in predictions.groupby("model"):
        assert (
            reference_roc_auc(
                model_predictions.truth == "high", model_predictions.pred_high
            )
            > 0.65
        )


def test_tuned_lasso_has_positive_coefficient_for_lead_speaker(spark, medium):
    terms = episodes.episode_lasso_job(spark, medium).toPandas().set_index("term")
    lead_speaker = run_sql_to_pandas(
        medium, "SELECT mode(speaker) FROM episode_lines"
    ).iloc[0, 0]
    rating_sd = run_sql_to_pandas(
        medium, "SELECT stddev(imdb_rating) FROM episode_feature_table"
    ).iloc[0, 0]
    assert terms.direction[f"speaker={lead_speaker}"] == "POS"
    assert (terms.test_rmse < 0.8 * rating_sd).all()


def test_lasso_tuning_flags_lowest_rmse_as_best(spark, medium):
    summary = episodes.episode_lasso_tuning(spark, medium).toPandas()
    rmse = summary[summary.metric == "rmse"].set_index("penalty_no").sort_index()
    assert summary.penalty_no[summary.is_best].tolist() == [rmse["mean"].idxmin()] * 2
    assert (rmse.n == 25).all() and rmse["mean"].min() < 0.8 * rmse["mean"][50]
