"""Preprocessing steps for feature recipes.

A step fits all resamples at once, each on its own rows. Where ``names`` is optional, it defaults
to every feature of the applicable kind at that point in the recipe.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
from pyspark.sql.functions import avg, col

from statloom.operators.charts import pair_correlations
from statloom.operators.counting import count_by
from statloom.operators.factors import OTHER_LEVEL, pool_rare_levels
from statloom.operators.resampling import RESAMPLE, balance_classes
from statloom.recipes import transforms
from statloom.recipes.training import Training
from statloom.storage import materialize, create_small_table


class Step(Protocol):
    def learn(self, state: Training) -> Training:
        """Fit this step and return the updated training state."""


@dataclass(frozen=True)
class Downsample:
    """Downsample every class to the size of the minority class. Applies to training data only."""

    seed: int

    def learn(self, state: Training) -> Training:
        labeled_df = state.rows.where(state.outcome.number().isNotNull())
        group_cols = [RESAMPLE] if len(state.resamples) > 1 else []
        flagged_df = balance_classes(
            labeled_df, state.ids, state.outcome.name, self.seed, group_cols
        )
        return state.with_rows(materialize(flagged_df.where("kept").drop("kept")))


@dataclass(frozen=True)
class PoolRare:
    """Map unseen levels and those with a relative frequency below ``threshold`` to ``other``."""

    names: Sequence[str] | None = None
    threshold: float = 0.05

    def learn(self, state: Training) -> Training:
        features = state.select("nominal", self.names)
        group_cols = ["position", RESAMPLE]
        counts_df = materialize(
            count_by(state.values(features), [*group_cols, "value"])
        )
        frequent_df = pool_rare_levels(
            counts_df, "value", self.threshold, group_cols
        ).where(col("value") != OTHER_LEVEL)
        return state.then(transforms.Pooled(state.levels(features, frequent_df)))


@dataclass(frozen=True)
class Dummy:
    """Dummy-encode features, dropping the first level in code point order unless ``one_hot``.

    ``levels`` declares a feature's levels instead of inferring them. An unseen level sets no
    indicator, so it is treated as the reference level, unless ``unseen_is_missing`` is set.
    """

    names: Sequence[str] | None = None
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    one_hot: bool = False
    unseen_is_missing: bool = False

    def learn(self, state: Training) -> Training:
        features = state.select("nominal", self.names)
        features_to_fit = [
            feature for feature in features if feature.name not in self.levels
        ]
        observed_df = (
            state.values(features_to_fit)
            .select("position", RESAMPLE, "value")
            .distinct()
        )
        declared_levels = {
            name: [sorted(v)] * len(state.slots) for name, v in self.levels.items()
        }
        levels = state.levels(features_to_fit, observed_df) | declared_levels
        n_dropped_levels = 0 if self.one_hot else 1
        return state.then(
            transforms.Indicators(levels, n_dropped_levels, self.unseen_is_missing)
        )


@dataclass(frozen=True)
class RankLevels:
    """Ordinal-encode levels by mean outcome, so one tree split can separate low from high means."""

    names: Sequence[str] | None = None

    def learn(self, state: Training) -> Training:
        features = state.select("nominal", self.names)
        grouped = state.values(features).groupBy("position", RESAMPLE, "value")
        means_df = grouped.agg(avg("truth").alias("mean")).dropna()
        levels_df = means_df.select("position", RESAMPLE, "mean", "value")
        return state.then(transforms.Ranked(state.levels(features, levels_df)))


@dataclass(frozen=True)
class DropConstant:
    """Drop numeric features with fewer than two distinct values in the training data."""

    names: Sequence[str] | None = None

    def learn(self, state: Training) -> Training:
        summaries = state.summaries(state.select("numeric", self.names))
        constant_resamples = {
            name: [resample for resample in state.slots if not stats[resample].sd]
            for name, stats in summaries.items()
        }
        diagnostics_df = create_small_table(
            state.rows.sparkSession,
            [
                (
                    resample,
                    name,
                    *stats[resample],
                    resample not in constant_resamples[name],
                )
                for name, stats in summaries.items()
                for resample in state.resamples
            ],
            "resample int, feature string, n bigint, mean double, sd double, kept boolean",
        )
        drop_transform = transforms.Dropped(constant_resamples, len(state.slots))
        return state.then(drop_transform).noting(self, diagnostics_df)


@dataclass(frozen=True)
class DropCorrelated:
    """Drop one feature from each pair whose absolute correlation exceeds the threshold.

    All pairs are evaluated at once. The feature with the higher mean absolute correlation is
    dropped; on a tie, the later one is dropped.
    """

    names: Sequence[str] | None = None
    threshold: float = 0.9

    def learn(self, state: Training) -> Training:
        features = state.select("numeric", self.names)
        if len(features) < 2:
            return state
        columns = {str(i): feature.value for i, feature in enumerate(features)}
        pairs_df = pair_correlations(
            state.rows.withColumns(columns), list(columns), [RESAMPLE]
        )
        abs_corr = np.zeros((len(state.slots), len(features), len(features)))
        for resample, a, b, _, corr in pairs_df.collect():
            abs_corr[resample, int(a), int(b)] = abs_corr[resample, int(b), int(a)] = (
                abs(corr or 0)
            )

        mean_corr = abs_corr.sum(axis=2) / (len(features) - 1)
        drop_mask = np.zeros(mean_corr.shape, dtype=bool)
        for r, a, b in np.argwhere(np.triu(abs_corr) > self.threshold):
            drop_mask[r, a if mean_corr[r, a] > mean_corr[r, b] + 1e-9 else b] = True

        diagnostics_df = create_small_table(
            state.rows.sparkSession,
            [
                (
                    r,
                    feature.name,
                    mean_corr[r, i],
                    abs_corr[r, i].max(),
                    drop_mask[r, i],
                )
                for i, feature in enumerate(features)
                for r in state.resamples
            ],
            "resample int, feature string, mean_abs_corr double, max_abs_corr double, "
            "dropped boolean",
        )
        drop_resamples = {
            f.name: np.flatnonzero(mask).tolist()
            for f, mask in zip(features, drop_mask.T)
        }
        drop_transform = transforms.Dropped(drop_resamples, len(state.slots))
        return state.then(drop_transform).noting(self, diagnostics_df)


@dataclass(frozen=True)
class Normalize:
    """Standardize to mean 0 and sample standard deviation 1. Constant features are only centered."""

    names: Sequence[str] | None = None

    def learn(self, state: Training) -> Training:
        summaries = state.summaries(state.select("numeric", self.names)).items()
        means = {name: [s.mean or 0.0 for s in stats] for name, stats in summaries}
        stddevs = {name: [s.sd or 1.0 for s in stats] for name, stats in summaries}
        return state.then(transforms.Scaled(means, stddevs))


@dataclass(frozen=True)
class YearOf:
    """Add the year of a date as a numeric feature, by default named ``DATE_year``."""

    date: str
    name: str | None = None

    def learn(self, state: Training) -> Training:
        (date,) = state.select("date", [self.date])
        return state.then(
            transforms.YearAdded(date.name, self.name or f"{date.name}_year")
        )


@dataclass(frozen=True)
class Remove:
    """Drop the named features."""

    names: Sequence[str]

    def learn(self, state: Training) -> Training:
        drop_resamples = {name: list(state.slots) for name in self.names}
        return state.then(transforms.Dropped(drop_resamples, len(state.slots)))


@dataclass(frozen=True)
class SortFeatures:
    """Sort features by name. The order determines which collinear feature a linear fit drops."""

    def learn(self, state: Training) -> Training:
        return state.then(transforms.Sorted())
