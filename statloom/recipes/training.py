"""Intermediate state of a recipe being fitted, and the aggregations used to fit its steps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, posexplode

from statloom.functions.numbers import sample_sd
from statloom.operators.resampling import RESAMPLE
from statloom.recipes.design import Feature, FeatureKind, Outcome
from statloom.recipes.transforms import LevelsByFeature, Transform
from statloom.settings import MAX_LEVELS
from statloom.storage import collect_bounded


class FeatureSummary(NamedTuple):
    """Summary statistics of a numeric feature's non-null training values in one resample."""

    n: int = 0
    mean: float | None = None
    sd: float | None = None


@dataclass(frozen=True)
class Training:
    """The training rows of all resamples, and the features produced by the steps fitted so far."""

    rows: DataFrame
    outcome: Outcome
    ids: tuple[str, ...]
    resamples: range
    features: tuple[Feature, ...]
    transforms: tuple[Transform, ...] = ()
    findings: Mapping[type, DataFrame] = field(default_factory=dict)
    known_summaries: dict[str, tuple[Column, list[FeatureSummary]]] = field(
        default_factory=dict
    )

    @property
    def slots(self) -> range:
        """The index range for lists indexed by resample number."""
        return range(self.resamples.stop)

    def then(self, transform: Transform) -> "Training":
        features = transform.apply(self.features)
        return replace(
            self, features=features, transforms=(*self.transforms, transform)
        )

    def noting(self, step: object, findings: DataFrame) -> "Training":
        """Return a copy that records the diagnostics behind a step's decision."""
        return replace(self, findings={**self.findings, type(step): findings})

    def with_rows(self, df: DataFrame) -> "Training":
        return replace(self, rows=df, known_summaries={})

    def select(self, kind: FeatureKind, names: Sequence[str] | None) -> list[Feature]:
        """Return the named features, or all available ones of this kind if ``names`` is None."""
        usable = [
            f
            for f in self.features
            if f.kind == kind and len(f.absent) < len(self.slots)
        ]
        if unknown := set(names or ()) - {feature.name for feature in usable}:
            raise ValueError(f"no {kind} features named {sorted(unknown)} at this step")
        return [feature for feature in usable if names is None or feature.name in names]

    def values(self, features: Sequence[Feature]) -> DataFrame:
        """Unpivot features to rows of resample, ``truth``, ``position`` and non-null ``value``."""
        exploded = posexplode(array(*(f.value for f in features))).alias(
            "position", "value"
        )
        long_df = self.rows.select(
            RESAMPLE, self.outcome.number().alias("truth"), exploded
        )
        return long_df.where(col("value").isNotNull())

    def summaries(self, features: Sequence[Feature]) -> dict[str, list[FeatureSummary]]:
        """Return summaries by resample, cached across steps with the same values and rows."""
        cache = self.known_summaries
        uncached = [
            f
            for f in features
            if f.name not in cache or cache[f.name][0] is not f.value
        ]
        if uncached:
            value = col("value")
            grouped = self.values(uncached).groupBy("position", RESAMPLE)
            rows = grouped.agg(count(value), avg(value), sample_sd(value)).collect()
            stats = {
                (position, resample): FeatureSummary(*rest)
                for position, resample, *rest in rows
            }
            for position, feature in enumerate(uncached):
                by_resample = [
                    stats.get((position, r), FeatureSummary()) for r in self.slots
                ]
                cache[feature.name] = (feature.value, by_resample)
        return {feature.name: cache[feature.name][1] for feature in features}

    def levels(self, features: Sequence[Feature], df: DataFrame) -> LevelsByFeature:
        """Collect levels from rows of ``position``, resample and ``value``, sorted by all columns."""
        levels = {feature.name: [[] for _ in self.slots] for feature in features}
        if features:
            limit = (
                MAX_LEVELS.get(df.sparkSession) * len(features) * len(self.resamples)
            )
            for row in sorted(
                collect_bounded(df, limit, "levels; pool the rare ones first")
            ):
                levels[features[row.position].name][row[RESAMPLE]].append(row.value)
        return levels
