"""Tests for evaluation metrics against worked examples and brute-force pairwise counts."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators import metrics
from tests.helpers import reference_roc_auc, collect_sorted_rows

PREDICTIONS_SCHEMA = "g string, truth double, pred double"


def estimates(df):
    return {tuple(row[:-1]): row.estimate for row in df.collect()}


def test_rsq_is_squared_correlation_and_null_for_constant_predictions(table):
    records = [("a", x, 2.0 * x) for x in (1.0, 2.0, 3.0)] + [("a", 9.0, None)]
    df = table(
        PREDICTIONS_SCHEMA, records + [("flat", x / 10, 0.1) for x in (0, 2) * 30]
    ).repartition(7)
    assert estimates(metrics.evaluate(df, [metrics.RMSE, metrics.RSQ], by=["g"])) == {
        ("a", "rmse"): pytest.approx(2.160247),
        ("a", "rsq"): pytest.approx(1),
        ("flat", "rmse"): pytest.approx(0.1),
        ("flat", "rsq"): None,
    }


def test_evaluate_combines_classification_and_custom_metrics(table):
    positives = (0.9, 0.6, 0.4)
    negatives = (0.6, 0.3, 0.1)
    df = table(
        PREDICTIONS_SCHEMA,
        [(None, 1.0, p) for p in positives] + [(None, 0.0, p) for p in negatives],
    )
    max_error = metrics.Metric(
        "worst", lambda truth, pred: F.max(F.abs(truth - pred)), False
    )
    class_metrics = [
        metrics.ACCURACY,
        metrics.SENSITIVITY,
        metrics.SPECIFICITY,
        metrics.BRIER,
    ]
    actual = dict(
        metrics.evaluate(df, [*class_metrics, metrics.ROC_AUC, max_error]).collect()
    )
    expected_rates = {"accuracy": 4 / 6, "sens": 2 / 3, "spec": 2 / 3}
    assert actual == pytest.approx(
        expected_rates | {"brier": 0.165, "roc_auc": 5 / 6, "worst": 0.6}
    )


def test_roc_curve_and_auc_match_brute_force(table, any_size):
    rng = np.random.default_rng(0)
    truth = rng.random(400) < 0.3
    score = (rng.normal(size=400) + truth).round(1)
    records = [(None, float(t), s) for t, s in zip(truth, score)] + [
        ("one class", 1.0, 0.5)
    ]
    df = table(PREDICTIONS_SCHEMA, records + [(None, 1.0, math.nan)])

    assert collect_sorted_rows(metrics.roc_auc(df, "truth", "pred", ["g"])) == [
        (
            None,
            truth.sum(),
            (~truth).sum(),
            pytest.approx(reference_roc_auc(truth, score)),
        ),
        ("one class", 1, 0, None),
    ]
    thresholds = [-math.inf, *np.unique(score), math.inf]
    positives, negatives = score[truth], score[~truth]
    expected = [
        (None, t, (positives >= t).mean(), (negatives < t).mean()) for t in thresholds
    ]
    expected += [
        ("one class", t, float(t < 1), None) for t in (-math.inf, 0.5, math.inf)
    ]
    assert (
        collect_sorted_rows(metrics.roc_curve(df, "truth", "pred", ["g"])) == expected
    )


def test_confusion_matrix_includes_empty_cells(table):
    df = table("truth string, pred_class string", [("a", "b"), ("a", "b"), ("b", "b")])
    assert [
        row[2] for row in collect_sorted_rows(metrics.confusion_matrix(df, ["a", "b"]))
    ] == [0, 2, 0, 1]


def test_summarise_resamples_skips_null_estimates(table):
    records = [("a", 1.0), ("a", 3.0), ("a", None), ("b", 5.0)]
    df = table("metric string, estimate double", records)
    assert collect_sorted_rows(metrics.summarise_resamples(df)) == [
        ("a", 2, 2, 1),
        ("b", 1, 5, None),
    ]


def test_percentile_interval_interpolates(table):
    interval_df = metrics.percentile_interval(
        table("estimate int", [[1], [2], [4], [10], [None]])
    )
    assert tuple(interval_df.first()) == pytest.approx((4.25, 1.075, 9.55))
