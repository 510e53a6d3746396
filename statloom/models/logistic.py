"""Logistic regression with Wald tests, confidence intervals and optional heavy-tailed priors.

Each Newton step aggregates the gradient and information matrix for all resamples in one pass.
MLlib needs separate passes per resample, supports no such prior and does not expose the covariance.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    lit,
    sqrt,
    transform,
    zip_with,
)

from statloom.functions.distributions import critical_value
from statloom.functions.numbers import inverse_logit
from statloom.models.arrays import column_to_matrix, group_indices, sum_arrays
from statloom.models.base import Model
from statloom.models.coefficients import INTERCEPT, LinearPredictor, coefficient_table
from statloom.models.moments import find_independent_columns
from statloom.operators.resampling import RESAMPLE
from statloom.recipes import Design
from statloom.recipes.transforms import lookup_by_resample
from statloom.storage import materialize

# Newton's method has converged once a step is shorter than this many standard errors.
_TOLERANCE = 1e-6


class Curvature(NamedTuple):
    """The value, gradient and negative Hessian of a log density at given coefficients."""

    height: float
    gradient: np.ndarray
    information: np.ndarray


@dataclass(frozen=True)
class StudentPrior:
    """Independent zero-centred Student t priors on all coefficients (Gelman et al. 2008)."""

    degrees: float = 2
    scale: float = 2.5

    def posterior(self, likelihood: Curvature, coefs: np.ndarray) -> Curvature:
        """Add the log prior to the log likelihood.

        Where the prior's tails make the sum non-concave, fall back to a positive definite
        approximation of the information matrix.
        """
        spread = self.degrees * self.scale**2
        power = self.degrees + 1
        precision = power / (spread + coefs**2)
        exact = likelihood.information + np.diag(
            precision * (spread - coefs**2) / (spread + coefs**2)
        )
        is_concave = np.linalg.eigvalsh(exact)[0] > 0
        return Curvature(
            likelihood.height - power / 2 * np.log1p(coefs**2 / spread).sum(),
            likelihood.gradient - precision * coefs,
            exact if is_concave else likelihood.information + np.diag(precision),
        )


@dataclass(frozen=True)
class Mode:
    """Coefficient estimates at the mode (NaN for collinear terms) and their covariance.

    ``converged`` is false if the iteration limit was reached, e.g. under perfect separation.
    """

    estimates: np.ndarray
    covariance: np.ndarray
    converged: bool


def find_modes(
    likelihood: Callable[[Mapping[int, np.ndarray]], Mapping[int, Curvature]],
    masks_by_model: Mapping[int, np.ndarray],
    prior: StudentPrior | None,
    max_steps: int,
) -> dict[int, Mode]:
    """Run Newton's method on many models together, calling ``likelihood`` once per iteration."""
    pending = {key: np.zeros(len(mask)) for key, mask in masks_by_model.items()}
    term_indices, accepted, modes = {}, {}, {}
    for _ in range(max_steps):
        current, pending = pending, {}
        for key, (log_likelihood, gradient, information) in likelihood(current).items():
            if key not in term_indices:
                gram = np.identity(len(gradient)) if prior else information
                term_indices[key] = find_independent_columns(gram, masks_by_model[key])
            independent = term_indices[key]
            coefs = current[key]
            curvature = Curvature(
                log_likelihood,
                gradient[independent],
                information[np.ix_(independent, independent)],
            )
            curvature = (
                prior.posterior(curvature, coefs[independent]) if prior else curvature
            )

            best_log_density, best_coefs = accepted.get(key, (-np.inf, coefs))
            if curvature.height < best_log_density - 1e-9 * abs(best_log_density):
                pending[key] = (coefs + best_coefs) / 2
                continue
            accepted[key] = (curvature.height, coefs)
            modes[key] = _newton_step(curvature, coefs, independent)
            if not modes[key].converged:
                pending[key] = np.nan_to_num(modes[key].estimates)
        if not pending:
            break
    return modes


def binomial_curvature(
    design_matrix: np.ndarray,
    events: np.ndarray,
    trials: np.ndarray | int,
    coefs: np.ndarray,
) -> Curvature:
    """Compute the binomial log likelihood and its derivatives from per-row events and trials."""
    log_odds = design_matrix @ coefs
    log_event = -np.logaddexp(0, -log_odds)
    log_non_event = -np.logaddexp(0, log_odds)
    return Curvature(
        (events * log_event + (trials - events) * log_non_event).sum(),
        design_matrix.T
        @ (events * np.exp(log_non_event) - (trials - events) * np.exp(log_event)),
        (design_matrix.T * (trials * np.exp(log_event + log_non_event)))
        @ design_matrix,
    )


@dataclass(frozen=True)
class LogisticRegression(Model):
    """Logistic regression by maximum likelihood, or by MAP estimation if ``prior`` is set."""

    prior: StudentPrior | None = None
    max_steps: int = 25

    def fit(self, train: Design) -> "FittedLogistic":
        train_df = materialize(train.fit_rows().select(RESAMPLE, "truth", "features"))
        term_mask = np.column_stack(
            [np.ones(train.resamples.stop, dtype=bool), train.present()]
        )
        masks_by_model = {resample: term_mask[resample] for resample in train.resamples}
        modes = find_modes(
            lambda coefs: _compute_curvatures(train_df, coefs),
            masks_by_model,
            self.prior,
            self.max_steps,
        )
        estimates = np.full(term_mask.shape, np.nan)
        for resample, mode in modes.items():
            estimates[resample] = mode.estimates
        terms = np.array([INTERCEPT, *train.names], dtype=object)
        return FittedLogistic(
            estimates, train_df, terms, term_mask, modes, self.prior is not None
        )


@dataclass(frozen=True)
class FittedLogistic(LinearPredictor):
    """Logistic fits to the stored ``rows``. ``shown`` is a mask of each resample's model terms."""

    rows: DataFrame
    terms: np.ndarray
    shown: np.ndarray
    modes: dict[int, Mode]
    has_prior: bool

    def predict(self, design: Design) -> DataFrame:
        return super().predict(design).withColumn("pred", inverse_logit(col("pred")))

    def predict_interval(self, design: Design, level: float = 0.95) -> DataFrame:
        """Predict with bounds ``pred_lower`` and ``pred_upper``, derived on the log-odds scale.

        Uses a t interval, or the normal approximation to the posterior if there is a prior.
        """
        row_counts = dict(self.rows.groupBy(RESAMPLE).count().collect())
        dofs = (
            row_counts.get(r, 0) - np.isfinite(coefs).sum()
            for r, coefs in enumerate(self.estimates)
        )
        dofs = (np.inf if self.has_prior else int(dof) for dof in dofs)
        quantiles = [critical_value(level, dof) if dof > 0 else None for dof in dofs]
        covariances = [
            self.modes[resample].covariance.tolist() if resample in self.modes else None
            for resample in range(len(self.estimates))
        ]
        terms = array_prepend("features", 1.0)
        covariance = lookup_by_resample(covariances, "array<array<double>>")
        std_error = sqrt(
            _dot(terms, transform(covariance, lambda row: _dot(row, terms)))
        )
        log_odds = col("_log_odds")
        margin = lookup_by_resample(quantiles, "double") * col("_error")
        scored_df = self.with_score(design, "_log_odds").withColumn("_error", std_error)
        return scored_df.select(
            *design.carried,
            inverse_logit(log_odds).alias("pred"),
            inverse_logit(log_odds - margin).alias("pred_lower"),
            inverse_logit(log_odds + margin).alias("pred_upper"),
        )

    def coefficients(self, resample: int = 0) -> DataFrame:
        """Return the coefficient table in term order, with nulls for collinear terms.

        The table is empty if the resample has no training rows.
        """
        if resample not in self.modes:
            return coefficient_table(
                self.rows.sparkSession, [], np.empty(0), np.empty(0)
            )
        mode = self.modes[resample]
        term_mask = self.shown[resample]
        std_errors = np.where(
            np.isnan(mode.estimates), np.nan, np.sqrt(np.diag(mode.covariance))
        )
        columns = (
            self.terms[term_mask],
            mode.estimates[term_mask],
            std_errors[term_mask],
        )
        return coefficient_table(self.rows.sparkSession, *columns)


def _compute_curvatures(
    df: DataFrame, coefs: Mapping[int, np.ndarray]
) -> dict[int, Curvature]:
    """Compute the log likelihood and its derivatives for each resample in ``coefs`` in one pass."""

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        design_matrix = np.column_stack([np.ones(len(batch)), column_to_matrix(batch)])
        truth = batch["truth"].to_numpy()
        for resample, indices in group_indices(batch[RESAMPLE].to_numpy()):
            curvature = binomial_curvature(
                design_matrix[indices], truth[indices], 1, coefs[resample]
            )
            yield resample, np.r_[
                curvature.height, curvature.gradient, curvature.information.ravel()
            ]

    curvatures = {}
    for resample, sums in sum_arrays(
        df.where(col(RESAMPLE).isin(*coefs)), compute_partial_sums
    ).items():
        gradient, *information = sums[1:].reshape(-1, len(coefs[resample]))
        curvatures[resample] = Curvature(sums[0], gradient, np.array(information))
    return curvatures


def _newton_step(
    curvature: Curvature, coefs: np.ndarray, independent: np.ndarray
) -> Mode:
    scale = np.outer(*[np.maximum(np.diag(curvature.information), 1e-100) ** -0.5] * 2)
    inverse = np.linalg.pinv(curvature.information * scale, hermitian=True) * scale
    step = inverse @ curvature.gradient
    estimates = np.full(len(coefs), np.nan)
    covariance = np.zeros((len(coefs), len(coefs)))
    estimates[independent], covariance[np.ix_(independent, independent)] = (
        coefs[independent] + step,
        inverse,
    )
    return Mode(estimates, covariance, bool(step @ curvature.gradient < _TOLERANCE**2))


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
