"""Score rows with linear model coefficients and build significance test tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, try_divide, when

from statloom.functions.distributions import p_value
from statloom.recipes import Design
from statloom.recipes.transforms import lookup_by_resample
from statloom.storage import create_small_table

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearPredictor:
    """Coefficients indexed by resample: the intercept, followed by one slope per feature.

    A NaN slope marks a dropped term and is treated as 0. A NaN intercept means no model was fitted.
    """

    estimates: np.ndarray

    def predict(self, design: Design) -> DataFrame:
        return self.with_score(design, "pred").select(*design.carried, "pred")

    def with_score(self, design: Design, output_col: str) -> DataFrame:
        """Add ``output_col``: the intercept plus the dot product of slopes and features.

        The sum is expanded term by term to use codegen; an array aggregate would be interpreted.
        """
        weights = [
            None if np.isnan(b[0]) else np.nan_to_num(b).tolist()
            for b in self.estimates
        ]
        terms = (
            f"get(features, {i}) * get(_weights, {i + 1})"
            for i in range(len(design.names))
        )
        score = when(col("complete"), expr(_balanced_sum(["get(_weights, 0)", *terms])))
        weighted_df = design.rows.withColumn(
            "_weights", lookup_by_resample(weights, "array<double>")
        )
        return weighted_df.withColumn(output_col, score).drop("_weights")


def coefficient_table(
    spark: SparkSession,
    terms: Sequence[str],
    estimates: np.ndarray,
    std_errors: np.ndarray,
    degrees_of_freedom: float = np.inf,
) -> DataFrame:
    """Return each term's estimate and t test, or Wald z test without ``degrees_of_freedom``."""
    statistics = estimates / np.where(std_errors > 0, std_errors, np.nan)
    p_values = [p_value(statistic, degrees_of_freedom) for statistic in statistics]
    schema = "term string, estimate double, std_error double, statistic double, p_value double"
    return create_small_table(
        spark, zip(terms, estimates, std_errors, statistics, p_values), schema
    )


def with_wald_tests(terms_df: DataFrame) -> DataFrame:
    """Add ``statistic`` and ``p_value`` from ``estimate`` and ``std_error``, for any table size."""

    @arrow_udf("double")
    def compute_p_values(statistics: pa.Array) -> pa.Array:
        values = statistics.to_numpy(zero_copy_only=False).tolist()
        return pa.array(map(p_value, values), pa.float64(), from_pandas=True)

    stats_df = terms_df.withColumn("statistic", try_divide("estimate", "std_error"))
    return stats_df.withColumn("p_value", compute_p_values("statistic"))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum of logarithmic nesting depth, so Spark can analyse any number of terms."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
