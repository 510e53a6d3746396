"""Fitted transforms that apply the parameters learned by recipe steps to features.

Each transform holds plain JSON values so that a fitted recipe can be serialized. A fitted parameter
is a list indexed by resample number, which each row looks up by its ``resample`` column.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_position, col, when

from statloom.functions.expressions import constant, if_else
from statloom.operators.factors import OTHER_LEVEL
from statloom.operators.resampling import RESAMPLE
from statloom.recipes.design import Feature

LevelsByFeature = dict[str, list[list[str]]]


def lookup_by_resample(values: list, data_type: str) -> Column:
    """Return the element of ``values`` for the row's resample."""
    return constant(values, f"array<{data_type}>")[col(RESAMPLE)]


class Transform(ABC):
    """Base class for transformations of the feature list."""

    def apply(self, features: Sequence[Feature]) -> tuple[Feature, ...]:
        return tuple(output for feature in features for output in self.rewrite(feature))

    @abstractmethod
    def rewrite(self, feature: Feature) -> Iterator[Feature]:
        """Yield zero or more features to replace ``feature``."""


@dataclass(frozen=True)
class Pooled(Transform):
    """Replace levels not in ``kept`` with `OTHER_LEVEL`, preserving nulls."""

    kept: LevelsByFeature

    def rewrite(self, feature: Feature) -> Iterator[Feature]:
        if feature.name in self.kept:
            levels = lookup_by_resample(self.kept[feature.name], "array<string>")
            pooled = if_else(
                array_contains(levels, feature.value), feature.value, OTHER_LEVEL
            )
            feature = replace(feature, value=pooled)
        yield feature


@dataclass(frozen=True)
class Indicators(Transform):
    """One-hot encode nominal features as ``NAME=LEVEL``, omitting the first ``skipped`` levels."""

    levels: LevelsByFeature
    skipped: int
    unseen_is_missing: bool

    def rewrite(self, feature: Feature) -> Iterator[Feature]:
        if feature.name not in self.levels:
            yield feature
            return
        known = self.levels[feature.name]
        encoded = [set(levels[self.skipped :]) for levels in known]
        value, output_levels = feature.value, encoded
        if self.unseen_is_missing:
            value = when(
                array_contains(lookup_by_resample(known, "array<string>"), value), value
            )
            # Keep skipped levels, marked absent, to detect unseen values even with only one level.
            output_levels = known
        for level in sorted(set().union(*output_levels)):
            absent = feature.absent | {
                r for r, levels in enumerate(encoded) if level not in levels
            }
            indicator = (value == level).cast("double")
            yield Feature(
                f"{feature.name}={level}", "numeric", indicator, feature.source, absent
            )


@dataclass(frozen=True)
class Ranked(Transform):
    """Ordinal-encode nominal features by each level's 1-based position in ``levels``.

    Unseen levels get the rank of the level that sorts first in code point order.
    """

    levels: LevelsByFeature

    def rewrite(self, feature: Feature) -> Iterator[Feature]:
        if feature.name in self.levels:
            ranked = self.levels[feature.name]
            fallback = [
                levels.index(min(levels)) + 1 if levels else 0 for levels in ranked
            ]
            rank = array_position(
                lookup_by_resample(ranked, "array<string>"), feature.value
            )
            rank = when(rank == 0, lookup_by_resample(fallback, "long")).otherwise(rank)
            feature = replace(feature, kind="numeric", value=rank.cast("double"))
        yield feature


@dataclass(frozen=True)
class Dropped(Transform):
    """Drop features from the listed resamples.

    A feature dropped from every resample is removed, so rows no longer need a value for it.
    """

    resamples: dict[str, list[int]]
    resample_count: int

    def rewrite(self, feature: Feature) -> Iterator[Feature]:
        absent = feature.absent.union(self.resamples.get(feature.name, ()))
        if absent == feature.absent or len(absent) < self.resample_count:
            yield replace(feature, absent=absent)


@dataclass(frozen=True)
class Scaled(Transform):
    """Standardize features by subtracting the mean and dividing by the standard deviation."""

    means: dict[str, list[float]]
    sds: dict[str, list[float]]

    def rewrite(self, feature: Feature) -> Iterator[Feature]:
        if feature.name in self.means:
            centred = feature.value - lookup_by_resample(
                self.means[feature.name], "double"
            )
            scaled = centred / lookup_by_resample(self.sds[feature.name], "double")
            feature = replace(feature, value=scaled)
        yield feature


@dataclass(frozen=True)
class YearAdded(Transform):
    """Extract the year of a date feature and insert it after that feature."""

    date: str
    name: str

    def rewrite(self, feature: Feature) -> Iterator[Feature]:
        yield feature
        if feature.name == self.date:
            year = F.year(feature.value).cast("double")
            yield replace(feature, name=self.name, kind="numeric", value=year)


@dataclass(frozen=True)
class Sorted(Transform):
    """Sort features by name in code point order."""

    def apply(self, features: Sequence[Feature]) -> tuple[Feature, ...]:
        return tuple(sorted(features, key=lambda feature: feature.name))

    def rewrite(self, feature: Feature) -> Iterator[Feature]:
        yield feature


TRANSFORMS = {cls.__name__: cls for cls in Transform.__subclasses__()}
