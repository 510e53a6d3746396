"""Define, fit and apply feature recipes."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from statloom.functions.expressions import column
from statloom.functions.names import unique_names
from statloom.functions.numbers import finite
from statloom.operators.resampling import RESAMPLE
from statloom.recipes.design import Design, Feature, FeatureKind, Outcome
from statloom.recipes.steps import Step
from statloom.recipes.training import Training
from statloom.recipes.transforms import TRANSFORMS, Transform

SINGLE_FIT = range(1)

# Maximum number of features that fit in one generated method the JVM will still compile.
_MAX_INLINE_FEATURES = 8


@dataclass(frozen=True)
class Recipe:
    """Column roles and the preprocessing steps that turn predictors into features.

    ``ids`` identify a row and are passed through unchanged. Only ``predictors`` become features.
    """

    outcome: Outcome
    predictors: Sequence[str]
    ids: Sequence[str]
    steps: Sequence[Step] = ()

    def __post_init__(self) -> None:
        if self.outcome.name in self.predictors:
            raise ValueError(
                f"the outcome {self.outcome.name} cannot also be a predictor"
            )

    def prep(
        self, train_df: DataFrame, resamples: range = SINGLE_FIT
    ) -> "FittedRecipe":
        """Fit the steps in order, each on the output of the previous step.

        With ``resamples``, the input needs a ``resample`` column; each is fitted independently.
        """
        kinds = {name: _infer_feature_kind(train_df, name) for name in self.predictors}
        df = _ensure_resample_column(train_df, resamples)
        ids = tuple(self.ids)
        state = Training(
            df, self.outcome, ids, resamples, _build_raw_features(kinds, resamples)
        )
        for step in self.steps:
            state = step.learn(state)
        fitted_fields = (state.transforms, state.features, state.rows, state.findings)
        return FittedRecipe(self.outcome, kinds, ids, resamples, *fitted_fields)


@dataclass(frozen=True)
class FittedRecipe:
    """An immutable fitted recipe. It is applied as a single projection, so it supports streaming.

    ``findings`` maps each filtering step's class to the statistics it used to select features.
    """

    outcome: Outcome
    predictors: Mapping[str, FeatureKind]
    ids: tuple[str, ...]
    resamples: range
    transforms: tuple[Transform, ...]
    features: tuple[Feature, ...]
    training_rows: DataFrame | None = None
    findings: Mapping[type, DataFrame] = field(default_factory=dict)

    def juice(self, keep: Sequence[str] = ()) -> Design:
        """Return the transformed training data, after any downsampling."""
        if self.training_rows is None:
            raise ValueError("a restored recipe has no training rows")
        return self.bake(self.training_rows, keep)

    def bake(self, df: DataFrame, keep: Sequence[str] = ()) -> Design:
        """Apply the recipe without dropping rows.

        The outcome column is optional. ``keep`` lists extra columns to pass through.
        """
        features = self._used_features()
        if non_numeric := [
            feature.name for feature in features if feature.kind != "numeric"
        ]:
            raise ValueError(
                f"no step turns these predictors into numbers: {non_numeric}"
            )
        truth = self.outcome.number() if self.outcome.name in df.columns else lit(None)
        expr_by_predictor = {feature.source: feature.value for feature in self.features}
        not_null_checks = (expr.isNotNull() for expr in expr_by_predictor.values())
        design_df = _ensure_resample_column(df, self.resamples).select(
            *dict.fromkeys([RESAMPLE, *self.ids, *keep]),
            truth.cast("double").alias("truth"),
            _double_array(list(map(self._cell, features))).alias("features"),
            reduce(Column.__and__, not_null_checks, lit(True)).alias("complete"),
        )
        return Design(design_df, self.ids, features, self.resamples)

    def table(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Apply the recipe, returning one column per feature of any kind, with sanitized names."""
        passthrough_cols = [*self.ids, *keep]
        features = self._used_features()
        names = unique_names(
            (feature.name for feature in features), taken=passthrough_cols
        )
        feature_cols = (
            feature.value.alias(name) for feature, name in zip(features, names)
        )
        return _ensure_resample_column(df, self.resamples).select(
            *passthrough_cols, *feature_cols
        )

    def to_dict(self) -> dict:
        """Serialize the state required by `bake` to a JSON-compatible dict."""
        return {
            "outcome": asdict(self.outcome),
            "predictors": dict(self.predictors),
            "ids": list(self.ids),
            "resamples": [self.resamples.start, self.resamples.stop],
            "transforms": [[type(t).__name__, asdict(t)] for t in self.transforms],
        }

    @classmethod
    def from_dict(cls, data: dict) -> "FittedRecipe":
        """Deserialize a fitted recipe from the output of `to_dict`."""
        resamples = range(*data["resamples"])
        predictors = data["predictors"]
        transforms = tuple(
            TRANSFORMS[name](**params) for name, params in data["transforms"]
        )
        features = _build_raw_features(predictors, resamples)
        for transform in transforms:
            features = transform.apply(features)
        outcome = Outcome(**data["outcome"])
        ids = tuple(data["ids"])
        return cls(outcome, predictors, ids, resamples, transforms, features)

    def _used_features(self) -> tuple[Feature, ...]:
        return tuple(
            f for f in self.features if not f.absent.issuperset(self.resamples)
        )

    def _cell(self, feature: Feature) -> Column:
        absent_resamples = sorted(feature.absent.intersection(self.resamples))
        if not absent_resamples:
            return feature.value
        return when(col(RESAMPLE).isin(absent_resamples), 0.0).otherwise(feature.value)


def _double_array(columns: list[Column]) -> Column:
    """Build an array of doubles, excluding long arrays from whole-stage code generation.

    Appending an empty `transform` makes Spark generate many short methods for the array instead,
    regardless of the session configuration.
    """
    array = F.array(*columns).cast("array<double>")
    codegen_barrier = F.transform(F.array().cast("array<double>"), lambda x: x)
    return (
        array
        if len(columns) <= _MAX_INLINE_FEATURES
        else concat(array, codegen_barrier)
    )


def _infer_feature_kind(df: DataFrame, name: str) -> FeatureKind:
    data_type = df.schema[name].dataType
    if isinstance(data_type, NumericType | BooleanType):
        return "numeric"
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return "date"
    return "nominal"


def _build_raw_features(
    kinds: Mapping[str, FeatureKind], resamples: range
) -> tuple[Feature, ...]:
    converters = {
        "numeric": finite,
        "nominal": lambda n: column(n).cast("string"),
        "date": column,
    }
    unused_resamples = frozenset(range(resamples.start))
    return tuple(
        Feature(n, kind, converters[kind](n), n, unused_resamples)
        for n, kind in kinds.items()
    )


def _ensure_resample_column(df: DataFrame, resamples: range) -> DataFrame:
    return df.withColumn(RESAMPLE, lit(0)) if resamples == SINGLE_FIT else df
