"""Model inputs produced by a recipe: a numeric outcome and a feature array."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from statloom.functions.expressions import column, if_else
from statloom.functions.names import clean_name, unique_names
from statloom.functions.numbers import finite
from statloom.operators.metrics import EVENT_THRESHOLD
from statloom.operators.reshape import FilledMatrix
from statloom.storage import materialize

FeatureKind = Literal["numeric", "nominal", "date"]


@dataclass(frozen=True)
class Outcome:
    """The target column: numeric, or binary with ``event`` as the positive class."""

    name: str
    event: str | None = None
    other: str | None = None

    def __post_init__(self) -> None:
        if (self.event is None) != (self.other is None):
            raise ValueError(
                f"name both classes of {self.name}, or neither for a number"
            )

    def number(self) -> Column:
        """Encode the outcome numerically: ``event`` is 1, ``other`` is 0, unknown classes raise."""
        if self.event is None:
            return finite(self.name)
        label = column(self.name)
        class_error = raise_error(
            concat(lit(f"undeclared class of {self.name}: "), label)
        )
        encoded = when(label == self.event, 1.0).when(label == self.other, 0.0)
        return encoded.when(label.isNotNull(), class_error)

    def predicted_class(self, probability: Column) -> Column:
        """Convert an event probability to a class label using `EVENT_THRESHOLD`."""
        return if_else(probability >= EVENT_THRESHOLD, self.event, self.other)

    def labelled(self, df: DataFrame, probability_col: str | None = None) -> DataFrame:
        """Decode ``truth``, add ``pred_class`` and rename ``pred`` (default: ``pred_EVENT``)."""
        source_cols = {"truth": col("truth"), "pred_class": col("pred")}
        labeled_df = df.withColumns(
            {k: self.predicted_class(v) for k, v in source_cols.items()}
        )
        return labeled_df.withColumnRenamed(
            "pred", probability_col or f"pred_{clean_name(self.event)}"
        )

    def by_class(self, df: DataFrame) -> DataFrame:
        """Replace ``pred``, ``lower`` and ``upper``, where present, with one column per class.

        Output columns are named like ``pred_CLASS``. If ``pred`` is present, add ``pred_class``.
        """
        event, other = unique_names([self.event, self.other])
        complement_cols = {"pred": "pred", "lower": "upper", "upper": "lower"}
        input_cols = [name for name in complement_cols if name in df.columns]
        columns = (
            {"pred_class": self.predicted_class(col("pred"))}
            if "pred" in input_cols
            else {}
        )
        for name in input_cols:
            columns[f"{name}_{event}"] = col(name)
            columns[f"{name}_{other}"] = 1 - col(complement_cols[name])
        return df.withColumns(columns).drop(*input_cols)


@dataclass(frozen=True, eq=False)
class Feature:
    """A named expression over the input row.

    Features are not columns, so their names may contain any text. ``absent`` lists the resamples
    whose training data did not produce this feature. ``source`` is the predictor it derives from.
    """

    name: str
    kind: FeatureKind
    value: Column | None
    source: str
    absent: frozenset[int] = frozenset()


@dataclass(frozen=True)
class Design:
    """A design matrix with ``resample``, ID, ``truth`` and ``features`` (array of doubles) columns.

    All resamples share one array layout. A feature absent from a resample is 0 in its rows. The
    boolean ``complete`` column flags rows with no missing feature values.
    """

    rows: DataFrame
    ids: tuple[str, ...]
    features: tuple[Feature, ...]
    resamples: range

    @classmethod
    def of_matrix(
        cls, matrix: FilledMatrix, outcome: Outcome, ids: Sequence[str]
    ) -> "Design":
        """Build a single-fit design from features already stored as an array of finite numbers."""
        feature_array = column(matrix.cells).cast("array<double>")
        design_df = matrix.rows.withColumns(
            {
                "resample": lit(0),
                "truth": outcome.number(),
                "features": feature_array,
                "complete": feature_array.isNotNull(),
            }
        )
        features = (Feature(name, "numeric", None, name) for name in matrix.levels)
        return cls(design_df.drop(matrix.cells), tuple(ids), tuple(features), range(1))

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def carried(self) -> list[str]:
        """Return the names of the columns passed through to the predictions."""
        return [
            name for name in self.rows.columns if name not in ("features", "complete")
        ]

    def present(self) -> np.ndarray:
        """Return a boolean mask of feature presence, indexed by resample number and feature."""
        mask = [
            [r not in f.absent for f in self.features]
            for r in range(self.resamples.stop)
        ]
        return np.array(mask, dtype=bool)

    def fit_rows(self) -> DataFrame:
        """Return the rows usable for training: complete features and a non-null outcome."""
        return self.rows.where(col("complete") & col("truth").isNotNull())

    def incomplete_rows(self) -> DataFrame:
        """Return the passthrough columns of rows that cannot be scored due to missing features."""
        return self.rows.where(~col("complete")).select(*self.carried)

    def without_holdout(self) -> "Design":
        """Return a copy that excludes the holdout split (resample 0)."""
        resampled_df = self.rows.where(col("resample") > 0)
        return replace(self, rows=resampled_df, resamples=range(1, self.resamples.stop))

    def materialized(self) -> "Design":
        """Return a materialized copy, so models that read it repeatedly avoid recomputation."""
        return replace(self, rows=materialize(self.rows))

    def matrix(self) -> FilledMatrix:
        """Return the feature matrix of a single fit, for inspection in long or wide format."""
        return FilledMatrix(
            self.rows.drop("resample", "truth", "complete"), "features", self.names
        )
