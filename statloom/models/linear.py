"""Least squares with classical inference.

MLlib's regression fits one model per job and gives no standard errors when terms are collinear.
This module computes the moments of every resample in one pass and drops collinear terms in order.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, exists, expr, sqrt, try_divide

from statloom.functions.expressions import constant
from statloom.models.base import Model
from statloom.models.coefficients import INTERCEPT, LinearPredictor, coefficient_table
from statloom.models.moments import (
    Moments,
    find_independent_columns,
    compute_moments_by_group,
)
from statloom.operators.resampling import RESAMPLE
from statloom.recipes import Design, Dummy, Recipe
from statloom.recipes.transforms import lookup_by_resample
from statloom.storage import create_small_table

# A residual sum of squares below this fraction of the total is treated as an exact fit.
EXACT_FIT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LeastSquares:
    """A least-squares fit. Arrays list the intercept first and use NaN for undefined values."""

    estimates: np.ndarray
    errors: np.ndarray
    n: int
    degrees: int
    residual_squares: float
    total_squares: float

    @classmethod
    def solve(
        cls, moments: Moments, feature_mask: np.ndarray, intercept: bool = True
    ) -> "LeastSquares":
        centre = moments.mean if intercept else np.zeros_like(moments.mean)
        offset = moments.mean - centre
        gram = moments.scatter + moments.n * np.outer(offset, offset)
        independent = find_independent_columns(gram, feature_mask)
        scale = np.outer(*[np.diag(gram)[independent] ** -0.5] * 2)
        inverse = np.linalg.inv(gram[np.ix_(independent, independent)] * scale) * scale
        slopes = inverse @ gram[independent, -1]

        tss = gram[-1, -1]
        rss = tss - slopes @ gram[independent, -1]
        rss = rss if rss > EXACT_FIT_TOLERANCE * tss else 0.0
        dof = moments.n - len(independent) - intercept
        variance = rss / dof if dof > 0 else np.nan

        estimates, std_errors = np.full((2, len(gram)), np.nan)
        estimates[0], estimates[independent + 1] = (
            centre[-1] - slopes @ centre[independent],
            slopes,
        )
        std_errors[0] = np.sqrt(
            variance
            * (1 / moments.n + centre[independent] @ inverse @ centre[independent])
        )
        std_errors[independent + 1] = np.sqrt(variance * np.diag(inverse))
        return cls(estimates, std_errors, moments.n, dof, rss, tss)


@dataclass(frozen=True)
class LinearRegression(Model):
    """Ordinary least squares, by default with an intercept."""

    intercept: bool = True

    def fit(self, train: Design) -> "FittedLinear":
        present = train.present()
        fits = {
            resample: LeastSquares.solve(moments, present[resample], self.intercept)
            for resample, moments in compute_moments_by_group(
                train.fit_rows(), RESAMPLE
            ).items()
        }
        estimates = np.full((len(present), len(train.features) + 1), np.nan)
        for resample, fit in fits.items():
            estimates[resample] = fit.estimates
        term_mask = np.column_stack([np.full(len(present), self.intercept), present])
        terms = np.array([INTERCEPT, *train.names], dtype=object)
        return FittedLinear(estimates, train.rows.sparkSession, terms, term_mask, fits)


@dataclass(frozen=True)
class FittedLinear(LinearPredictor):
    """Linear fits by resample. ``shown`` is a mask of the terms in each resample's model."""

    spark: SparkSession
    terms: np.ndarray
    shown: np.ndarray
    fits: dict[int, LeastSquares]

    def coefficients(self, resample: int = 0) -> DataFrame:
        """Return the coefficient table in term order, with nulls for collinear terms.

        The table is empty if the resample has no training rows.
        """
        if resample not in self.fits:
            return coefficient_table(self.spark, [], np.empty(0), np.empty(0))
        fit = self.fits[resample]
        term_mask = self.shown[resample]
        columns = (
            self.terms[term_mask],
            fit.estimates[term_mask],
            fit.errors[term_mask],
        )
        return coefficient_table(self.spark, *columns, fit.degrees)

    def summary(self) -> DataFrame:
        """Return the residual standard error, R-squared and F statistic for each resample.

        R-squared is uncentred if the model has no intercept.
        """
        sums_df = create_small_table(
            self.spark,
            [
                (r, fit.n, fit.n - int(self.shown[r, 0]), fit.degrees)
                + (fit.residual_squares, fit.total_squares)
                for r, fit in self.fits.items()
            ],
            "resample int, n bigint, total_df bigint, df_residual bigint, rss double, tss double",
        )
        variance = try_divide("rss", "df_residual")
        model_mean_square = try_divide(
            col("tss") - col("rss"), expr("total_df - df_residual")
        )
        return sums_df.select(
            RESAMPLE,
            "n",
            "df_residual",
            sqrt(variance).alias("sigma"),
            (1 - try_divide("rss", "tss")).alias("r_squared"),
            (1 - try_divide(variance * col("total_df"), "tss")).alias("adj_r_squared"),
            try_divide(model_mean_square, variance).alias("f_statistic"),
        )


def leave_group_out(df: DataFrame, recipe: Recipe, group_col: str) -> DataFrame:
    """Return leave-one-group-out least-squares predictions for an integer ``group_col``.

    Moments are additive, so all refits share one pass. ``recipe`` only supplies column roles:
    string predictors are dummy-encoded for each refit, and a row with a level unseen by its refit
    gets no prediction. The output's ``resample`` column identifies the held-out group.
    """
    if recipe.steps:
        raise ValueError(
            "steps would learn from held-out rows here; use ResampledDesign instead"
        )
    design = replace(recipe, steps=[Dummy(one_hot=True)]).prep(df).juice([group_col])
    group_moments = compute_moments_by_group(
        design.fit_rows().where(col(group_col).isNotNull()), group_col
    )

    estimates = np.full((len(group_moments) + 1, len(design.features) + 1), np.nan)
    unseen = [[] for _ in estimates]
    for fold, held_out in enumerate(
        group_moments if len(group_moments) > 1 else (), start=1
    ):
        train_moments = reduce(
            Moments.__add__, (m for key, m in group_moments.items() if key != held_out)
        )
        feature_mask, unseen[fold] = _recode(design, train_moments)
        estimates[fold] = LeastSquares.solve(train_moments, feature_mask).estimates

    fold = array_position(
        constant(list(group_moments), "array<long>"), col(group_col).cast("long")
    )
    has_unseen_level = exists(
        lookup_by_resample(unseen, "array<int>"), lambda i: col("features")[i] == 1
    )
    folds_df = design.rows.withColumn(RESAMPLE, fold.cast("int"))
    scoring_design = replace(
        design,
        rows=folds_df.withColumn("complete", col("complete") & ~has_unseen_level),
    )
    predictions = LinearPredictor(estimates).predict(scoring_design)
    return predictions.select(
        col(group_col).alias(RESAMPLE), *design.ids, "truth", "pred"
    )


def _recode(design: Design, moments: Moments) -> tuple[np.ndarray, list[int]]:
    """Return a feature mask that drops baseline levels, and the indices of unseen levels."""
    feature_mask = np.ones(len(design.features), dtype=bool)
    unseen = []
    has_baseline = set()
    for position, feature in enumerate(design.features):
        if feature.name == feature.source:
            continue
        if moments.mean[position] * moments.n < 0.5:
            unseen.append(position)
        elif feature.source not in has_baseline:
            has_baseline.add(feature.source)
            feature_mask[position] = False
    return feature_mask, unseen
