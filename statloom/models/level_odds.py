"""Logistic regression with a single categorical predictor.

Two counts per level are sufficient statistics, so fitting takes one aggregation and no iteration
over the data. A level with only one class does not affect the estimates for other levels.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, log, sqrt, struct, when

from statloom.functions.distributions import critical_value
from statloom.functions.numbers import inverse_logit
from statloom.models.coefficients import INTERCEPT, with_wald_tests
from statloom.models.logistic import StudentPrior, binomial_curvature, find_modes
from statloom.operators.joins import attach
from statloom.settings import MAX_LEVELS
from statloom.storage import (
    collect_bounded,
    materialize_with_metric,
    create_small_table,
)


@dataclass(frozen=True)
class LevelOdds:
    """Per-level ``events`` and ``others`` counts, and the model's residual degrees of freedom.

    The interval methods return the level, its row count ``n``, ``pred``, ``lower`` and ``upper``.
    """

    counts: DataFrame
    factor: str
    degrees: int

    @classmethod
    def fit(cls, df: DataFrame, factor: str, is_event: Column) -> "LevelOdds":
        counts = (
            df.where(col(factor).isNotNull() & is_event.isNotNull())
            .groupBy(factor)
            .agg(
                count_if(is_event).alias("events"), count_if(~is_event).alias("others")
            )
        )
        materialized, dof = materialize_with_metric(
            counts, F.sum(col("events") + col("others") - 1)
        )
        return cls(materialized, factor, dof)

    def probabilities(self) -> DataFrame:
        """Return a lookup table of each level's maximum likelihood event probability, ``pred``."""
        event_rate = col("events") / (col("events") + col("others"))
        return self.counts.select(self.factor, event_rate.alias("pred"))

    def coefficients(self) -> DataFrame:
        """Return coefficients with Wald tests; both are null for single-class levels.

        The reference level is the first level that has both classes.
        """
        events = col("events")
        non_events = col("others")
        is_mixed = (events > 0) & (non_events > 0)
        log_odds = when(is_mixed, log(events / non_events)).alias("log_odds")
        variance = when(is_mixed, 1 / events + 1 / non_events).alias("variance")
        stats = struct(col(self.factor).alias("level"), log_odds, variance)
        df = attach(
            self.counts, self.counts.where(is_mixed).agg(F.min(stats).alias("base")), []
        )
        is_reference = col(self.factor) == col("base.level")
        log_odds_ratio = log_odds - col("base.log_odds")
        contrast = when(F.abs(log_odds_ratio) <= 1e-9, 0.0).otherwise(log_odds_ratio)
        term_name = concat(lit(f"{self.factor}="), self.factor)
        coef_variance = variance + when(is_reference, 0).otherwise(col("base.variance"))
        return with_wald_tests(
            df.orderBy(self.factor).select(
                when(is_reference, INTERCEPT).otherwise(term_name).alias("term"),
                when(is_reference, log_odds).otherwise(contrast).alias("estimate"),
                sqrt(coef_variance).alias("std_error"),
            )
        )

    def confidence_intervals(self, level: float = 0.95) -> DataFrame:
        """Return observed event rates with t intervals computed on the log-odds scale.

        The bounds are null for single-class levels.
        """
        events = col("events")
        non_events = col("others")
        is_mixed = (events > 0) & (non_events > 0)
        log_odds = when(is_mixed, log(events / non_events))
        se = when(is_mixed, sqrt(1 / events + 1 / non_events))
        margin = critical_value(level, self.degrees) * se
        return self._intervals(
            self.counts, events / (events + non_events), log_odds, margin
        )

    def credible_intervals(
        self, prior: StudentPrior, level: float = 0.95, posterior_mean: bool = False
    ) -> DataFrame:
        """Return intervals from the normal (Laplace) approximation of the posterior at its mode.

        ``pred`` is the probability at the mode or, if ``posterior_mean`` is set, its mean under
        that approximation.
        """
        levels, events, non_events = self._collected()
        modes, std_errors = (
            _laplace_approximation(events, non_events, prior) if levels else ((), ())
        )
        posterior_df = create_small_table(
            self.counts.sparkSession,
            zip(levels, events, non_events, modes, std_errors),
            f"{self.counts.schema.toDDL()}, centre double, error double",
        )
        log_odds, se = col("centre"), col("error")
        nodes, raw_weights = np.polynomial.hermite_e.hermegauss(
            15 if posterior_mean else 1
        )
        weights = (raw_weights / raw_weights.sum()).tolist()
        pred = sum(
            inverse_logit(log_odds + se * z) * w
            for z, w in zip(nodes.tolist(), weights)
        )
        return self._intervals(posterior_df, pred, log_odds, critical_value(level) * se)

    def _intervals(
        self, df: DataFrame, pred: Column, log_odds: Column, margin: Column
    ) -> DataFrame:
        return df.select(
            self.factor,
            (col("events") + col("others")).alias("n"),
            pred.alias("pred"),
            inverse_logit(log_odds - margin).alias("lower"),
            inverse_logit(log_odds + margin).alias("upper"),
        )

    def _collected(self) -> tuple[list, np.ndarray, np.ndarray]:
        """Collect the counts to the driver in level order; there is just one row per coefficient."""
        max_levels = MAX_LEVELS.get(self.counts.sparkSession)
        rows = sorted(
            collect_bounded(self.counts, max_levels, f"levels of {self.factor}")
        )
        events, non_events = (
            np.array([row[1:] for row in rows], dtype=int).reshape(-1, 2).T
        )
        return [row[0] for row in rows], events, non_events


def _laplace_approximation(
    events: np.ndarray, non_events: np.ndarray, prior: StudentPrior
) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's log-odds at the posterior mode, and their standard deviations."""
    design = np.identity(len(events))
    design[:, 0] = 1
    (mode,) = find_modes(
        lambda coefs: {
            0: binomial_curvature(design, events, events + non_events, coefs[0])
        },
        {0: np.ones(len(events), dtype=bool)},
        prior,
        max_steps=500,
    ).values()
    return design @ mode.estimates, np.sqrt(
        ((design @ mode.covariance) * design).sum(axis=1)
    )
