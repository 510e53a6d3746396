"""Model metrics as grouped aggregates, so all models and resamples are evaluated in one pass.

``truth`` is numeric. For a classifier it is 1 for the event (positive class) and 0 otherwise, and
``pred`` is the predicted event probability. Rows missing either value are excluded.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from statloom.functions.expressions import ColumnOrName, column
from statloom.functions.numbers import correlation, finite, sample_sd
from statloom.operators.ordering import add_running_totals
from statloom.operators.quantiles import compute_distribution, interpolated_quantile

# Probabilities at or above this threshold are classified as positive.
EVENT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Metric:
    """A named metric of truth and prediction. Only the rank-based `ROC_AUC` has no aggregate."""

    name: str
    aggregate: Callable[[Column, Column], Column] | None
    higher_is_better: bool = True


def _is_correct(truth: Column, pred: Column) -> Column:
    return ((pred >= EVENT_THRESHOLD) == (truth == 1)).cast("double")


def _mean_squared_error(truth: Column, pred: Column) -> Column:
    return avg((truth - pred) * (truth - pred))


RMSE = Metric("rmse", lambda truth, pred: sqrt(_mean_squared_error(truth, pred)), False)
RSQ = Metric("rsq", lambda truth, pred: correlation(truth, pred) ** 2)
BRIER = Metric("brier", _mean_squared_error, False)
ACCURACY = Metric("accuracy", lambda truth, pred: avg(_is_correct(truth, pred)))
SENSITIVITY = Metric(
    "sens", lambda truth, pred: avg(when(truth == 1, _is_correct(truth, pred)))
)
SPECIFICITY = Metric(
    "spec", lambda truth, pred: avg(when(truth == 0, _is_correct(truth, pred)))
)
ROC_AUC = Metric("roc_auc", None)


def evaluate(
    df: DataFrame,
    metrics: Sequence[Metric],
    truth: ColumnOrName = "truth",
    pred: ColumnOrName = "pred",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``metric`` with its ``estimate``, which is null if undefined."""
    agg_metrics = [metric for metric in metrics if metric.aggregate]
    results = (
        [(measure(df, agg_metrics, truth, pred, by), agg_metrics)]
        if agg_metrics
        else []
    )
    if ROC_AUC in metrics:
        results.append((roc_auc(df, truth, pred, by), [ROC_AUC]))
    long_dfs = (
        result_df.unpivot(
            list(by), [metric.name for metric in result_metrics], "metric", "estimate"
        )
        for result_df, result_metrics in results
    )
    return reduce(DataFrame.union, long_dfs)


def measure(
    df: DataFrame,
    metrics: Sequence[Metric],
    truth: ColumnOrName = "truth",
    pred: ColumnOrName = "pred",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with the scored row count ``n`` and a column for each metric."""
    predictions_df = _select_truth_and_pred(df, truth, pred, by)
    # Mask rather than filter, since a pushed-down filter would recompute each prediction.
    is_scored = col("_truth").isNotNull() & col("_pred").isNotNull()
    masked_cols = when(is_scored, col("_truth")), when(is_scored, col("_pred"))
    agg_exprs = (
        metric.aggregate(*masked_cols).alias(metric.name) for metric in metrics
    )
    return predictions_df.groupBy(*by).agg(count_if(is_scored).alias("n"), *agg_exprs)


def summarise_resamples(estimates_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean and standard error of non-null estimates per group and metric."""
    estimate = col("estimate")
    return estimates_df.groupBy(*by, "metric").agg(
        count(estimate).cast("int").alias("n"),
        avg(estimate).alias("mean"),
        try_divide(sample_sd(estimate), sqrt(count(estimate))).alias("std_err"),
    )


def percentile_interval(
    estimates_df: DataFrame,
    value: str = "estimate",
    confidence: float = 0.95,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``mean`` and percentile confidence interval of resampled estimates."""
    tail_prob = (1 - confidence) / 2
    return (
        compute_distribution(estimates_df, value, by)
        .groupBy(*by)
        .agg(
            (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean"),
            interpolated_quantile(tail_prob).alias("lower_bound"),
            interpolated_quantile(1 - tail_prob).alias("upper_bound"),
        )
    )


def roc_curve(
    df: DataFrame,
    truth: ColumnOrName,
    score: ColumnOrName,
    by: Sequence[str] = (),
    counts: bool = False,
) -> DataFrame:
    """Compute sensitivity and specificity using each distinct score, -inf and +inf as thresholds.

    ``counts`` adds ``n_events`` and ``n_non_events``, the class counts exactly at the threshold.
    """
    positives = col("events_total")
    negatives = col("others_total")
    positives_below = col("events_running") - col("events")
    negatives_below = col("others_running") - col("others")

    def build_point(
        threshold: Column, false_negatives: Column, true_negatives: Column
    ) -> Column:
        is_at_threshold = (threshold == col("_pred")).cast("long")
        count_cols = {"n_events": "events", "n_non_events": "others"} if counts else {}
        return struct(
            threshold.alias("threshold"),
            *(
                (is_at_threshold * col(source_col)).alias(name)
                for name, source_col in count_cols.items()
            ),
            try_divide(positives - false_negatives, positives).alias("sensitivity"),
            try_divide(true_negatives, negatives).alias("specificity"),
        )

    is_lowest = positives_below + negatives_below == 0
    is_highest = col("events_running") + col("others_running") == positives + negatives
    points = array(
        when(is_lowest, build_point(lit(-math.inf), positives_below, negatives_below)),
        build_point(col("_pred"), positives_below, negatives_below),
        when(is_highest, build_point(lit(math.inf), positives, negatives)),
    )
    curve_df = _count_classes_by_score(df, truth, score, by).select(
        *by, explode(points).alias("_point")
    )
    return curve_df.where(col("_point").isNotNull()).select(*by, "_point.*")


def roc_auc(
    df: DataFrame, truth: ColumnOrName, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the class counts and exact ROC AUC per group, giving ties half weight."""
    outranked_negatives = col("others_running") - col("others") / 2
    num_pairs = F.sum("events").cast("double") * F.sum("others")
    return (
        _count_classes_by_score(df, truth, score, by)
        .groupBy(*by)
        .agg(
            F.sum("events").alias("n_events"),
            F.sum("others").alias("n_non_events"),
            try_divide(F.sum(col("events") * outranked_negatives), num_pairs).alias(
                ROC_AUC.name
            ),
        )
    )


def confusion_matrix(
    df: DataFrame,
    classes: Sequence[str],
    truth: str = "truth",
    pred_class: str = "pred_class",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` of every true and predicted class pair per group, including zeros."""
    cells = [
        struct(
            lit(actual).alias(truth),
            lit(predicted).alias(pred_class),
            count_if(
                (column(truth) == actual) & (column(pred_class) == predicted)
            ).alias("n"),
        )
        for actual, predicted in product(classes, classes)
    ]
    return (
        df.groupBy(*by).agg(array(*cells).alias("_cells")).select(*by, inline("_cells"))
    )


def _select_truth_and_pred(
    df: DataFrame, truth: ColumnOrName, pred: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    return df.select(*by, finite(truth).alias("_truth"), finite(pred).alias("_pred"))


def _count_classes_by_score(
    df: DataFrame, truth: ColumnOrName, score: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    """Count positives (``events``) and negatives (``others``) per score, with running totals."""
    is_event = col("_truth") == 1
    counts = (
        _select_truth_and_pred(df, truth, score, by)
        .dropna(subset=["_truth", "_pred"])
        .groupBy(*by, "_pred")
        .agg(count_if(is_event).alias("events"), count_if(~is_event).alias("others"))
    )
    return add_running_totals(counts, ["events", "others"], ["_pred"], by)
