"""Lasso regression fitted from moments.

The moments are sufficient statistics for the fit and for its holdout RMSE and squared correlation,
so a single pass over the data covers every penalty and bootstrap resample.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from statloom.models.arrays import column_to_matrix
from statloom.models.base import Model
from statloom.models.coefficients import INTERCEPT, LinearPredictor
from statloom.models.moments import (
    Moments,
    Selection,
    compute_moments_by_group,
    compute_weighted_moments,
)
from statloom.operators.metrics import RMSE, RSQ
from statloom.operators.resampling import RESAMPLE
from statloom.recipes import Design
from statloom.storage import create_small_table


@dataclass(frozen=True)
class Lasso(Model):
    """Minimises ``RSS / 2n + penalty * sum(|slope|)``, on features scaled to unit variance."""

    penalty: float

    def fit(self, train: Design) -> "FittedLasso":
        shape = (train.resamples.stop, len(train.features) + 1)
        estimates = np.full(shape, np.nan)
        standardised = {}
        for resample, moments in compute_moments_by_group(
            train.fit_rows(), RESAMPLE
        ).items():
            (estimates[resample],) = solve_path(moments, [self.penalty])
            standardised[resample] = _standardise_coefficients(
                moments, estimates[resample]
            )
        return FittedLasso(
            estimates, train.rows.sparkSession, train.names, standardised
        )


@dataclass(frozen=True)
class FittedLasso(LinearPredictor):
    """Coefficients per resample, for both raw and standardised features (mean 0, sample SD 1)."""

    spark: SparkSession
    names: list[str]
    standardised: dict[int, np.ndarray]

    def coefficients(self, resample: int = 0) -> DataFrame:
        """Return each term's standardised ``estimate``, which is null for a constant feature.

        ``importance`` is the absolute value of each slope.
        """
        rows = zip([INTERCEPT, *self.names], self.standardised.get(resample, ()))
        df = create_small_table(self.spark, rows, "term string, estimate double")
        return df.withColumn(
            "importance", when(col("term") != INTERCEPT, F.abs("estimate"))
        )

    def importance(self, resample: int = 0) -> DataFrame:
        """Return slopes and their ``direction`` by descending magnitude; unused features get 0."""
        slopes = self.coefficients(resample).where(col("term") != INTERCEPT).fillna(0.0)
        direction = when(col("estimate") > 0, "POS").when(col("estimate") < 0, "NEG")
        return slopes.withColumn("direction", direction).orderBy(
            desc("importance"), "term"
        )


def lasso_path(train: Design, penalties: Sequence[float]) -> DataFrame:
    """Return the training ``rmse`` and the ``l1_norm`` of the standardised slopes per penalty."""
    rows = [
        (
            i,
            penalty,
            moments.score(coefs)[0],
            np.nansum(np.abs(_standardise_coefficients(moments, coefs)[1:])),
        )
        for moments in compute_moments_by_group(train.fit_rows(), RESAMPLE).values()
        for i, (penalty, coefs) in enumerate(
            zip(penalties, solve_path(moments, penalties)), 1
        )
    ]
    schema = "penalty_no int, penalty double, rmse double, l1_norm double"
    return create_small_table(train.rows.sparkSession, rows, schema)


def tune_lasso(
    train: Design, n_resamples: int, penalties: Sequence[float]
) -> DataFrame:
    """Compute the out-of-bag RMSE and R-squared for each bootstrap resample and penalty.

    ``train`` must have the ``draws`` column from `add_bootstrap_draws`, which avoids duplicating
    rows per resample.
    """

    def split_resamples(batch: pa.RecordBatch) -> Iterable[Selection]:
        for resample, draws in enumerate(column_to_matrix(batch, "draws").T, start=1):
            yield resample, np.flatnonzero(draws), draws[draws > 0]
            yield -resample, np.flatnonzero(draws == 0), 1.0

    moments = compute_weighted_moments(train.fit_rows(), "draws", split_resamples)
    rows = []
    for resample in range(1, n_resamples + 1):
        scores = np.full((len(penalties), 2), np.nan)
        if resample in moments and -resample in moments:
            in_bag, out_of_bag = moments[resample], moments[-resample]
            scores = [
                out_of_bag.score(coefs) for coefs in solve_path(in_bag, penalties)
            ]
        for i, (penalty, values) in enumerate(zip(penalties, scores), start=1):
            rows += [
                (resample, i, penalty, m.name, v) for m, v in zip((RMSE, RSQ), values)
            ]
    schema = (
        "resample int, penalty_no int, penalty double, metric string, estimate double"
    )
    return create_small_table(train.rows.sparkSession, rows, schema)


def solve_path(moments: Moments, penalties: Sequence[float]) -> np.ndarray:
    """Return the intercept and slopes on the original feature scale, one row per penalty."""
    covariance = moments.scatter / moments.n
    nonconstant = np.flatnonzero(np.diag(covariance)[:-1])
    sd = np.sqrt(np.diag(covariance)[nonconstant])
    gram = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(sd, sd)
    target = covariance[nonconstant, -1] / sd

    path = np.zeros((len(penalties), len(covariance)))
    slopes = np.zeros(len(nonconstant))
    for i in np.argsort(penalties)[::-1]:
        slopes = _minimise(gram, target, penalties[i], slopes)
        path[i, nonconstant + 1] = slopes / sd
    path[:, 0] = moments.mean[-1] - path[:, 1:] @ moments.mean[:-1]
    return path


def _standardise_coefficients(moments: Moments, coefs: np.ndarray) -> np.ndarray:
    sd = np.sqrt(np.diag(moments.scatter)[:-1] / max(moments.n - 1, 1))
    return np.r_[moments.mean[-1], np.where(sd > 0, coefs[1:] * sd, np.nan)]


def _minimise(
    gram: np.ndarray, target: np.ndarray, penalty: float, initial_slopes: np.ndarray
) -> np.ndarray:
    """Minimise ``b'Gb/2 - t'b + penalty*|b|`` by the active-set method of Osborne et al. (2000).

    Unlike coordinate descent, it converges to the exact minimum even for tiny penalties with
    collinear features, or with more features than rows.
    """
    slopes = initial_slopes.copy()
    for _ in range(100 * len(slopes)):
        active = np.flatnonzero(slopes)
        active_gram = gram[np.ix_(active, active)]
        optimum = np.linalg.solve(
            active_gram, target[active] - penalty * np.sign(slopes[active])
        )
        if _step_active_set(slopes, active, optimum - slopes[active], 1.0) < 1:
            continue

        neg_gradient = np.where(slopes == 0, target - gram @ slopes, 0)
        entering = np.argmax(np.abs(neg_gradient))
        violation = abs(neg_gradient[entering]) - penalty
        sign = np.sign(neg_gradient[entering])
        if violation <= 1e-9 * penalty + 1e-15 * np.abs(slopes).sum():
            break
        # Grow the entering coefficient and adjust the active ones to compensate. If the entering
        # feature is collinear with the active features, it replaces one of them.
        projection = np.linalg.solve(active_gram, gram[active, entering])
        resid_var = 1 - gram[active, entering] @ projection
        step = _step_active_set(
            slopes, active, -sign * projection, violation / max(resid_var, 1e-14)
        )
        slopes[entering] = sign * step
    return slopes


def _step_active_set(
    slopes: np.ndarray, active: np.ndarray, direction: np.ndarray, max_step: float
) -> float:
    """Update the active slopes in place, stopping if one reaches zero, and return the step size."""
    current = slopes[active]
    shrinking = current * direction < 0
    step_to_zero = np.where(
        shrinking, -current / np.where(shrinking, direction, 1), np.inf
    )
    step = step_to_zero.min(initial=max_step)
    slopes[active] = np.where(step_to_zero <= step, 0.0, current + step * direction)
    return step
