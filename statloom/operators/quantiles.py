"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module instead
computes cumulative counts in value order and selects the values at the target ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, when

from statloom.functions.expressions import ColumnOrName
from statloom.functions.numbers import finite
from statloom.operators.counting import count_by
from statloom.operators.ordering import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_distribution(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct finite ``value`` per group as ``n``, with ``n_running`` and ``n_total``."""
    finite_df = df.select(*by, finite(value).alias("value")).where(
        col("value").isNotNull()
    )
    return add_running_totals(count_by(finite_df, [*by, "value"]), ["n"], ["value"], by)


def interpolated_quantile(probability: float) -> Column:
    """Build a quantile aggregate expression for the output of `compute_distribution`.

    The quantile is linearly interpolated at rank ``1 + (n-1)*probability``.
    """
    position = (col("n_total") - 1) * float(probability)
    lower, upper = (
        F.min(when(col("n_running") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def compute_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the finite value count ``n`` and one column per named quantile for each group.

    Groups with no finite values are omitted.
    """
    quantile_aggs = (
        interpolated_quantile(p).alias(name) for name, p in probabilities.items()
    )
    count_agg = coalesce(F.sum("n"), lit(0)).alias("n")
    return (
        compute_distribution(df, value, by).groupBy(*by).agg(count_agg, *quantile_aggs)
    )
