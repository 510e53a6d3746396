"""Counts, totals and proportions per group. Null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, count, desc, lit, try_divide

from statloom.functions.expressions import ColumnOrName, column
from statloom.operators.joins import attach
from statloom.operators.ordering import add_row_numbers


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    weight: ColumnOrName | None = None,
    name: str = "n",
) -> DataFrame:
    """Count the rows per key, or sum their non-null weights if ``weight`` is given."""
    count_expr = (
        count("*") if weight is None else coalesce(F.sum(column(weight)), lit(0))
    )
    return df.groupBy(*keys).agg(count_expr.alias(name))


def add_count(
    df: DataFrame,
    keys: Sequence[str],
    weight: ColumnOrName | None = None,
    name: str = "n",
) -> DataFrame:
    """Add the group count to each row. Unlike a window, this never forces a group into one task."""
    return attach(df, count_by(df, keys, weight, name), keys)


def add_share(
    df: DataFrame, amount_col: str, by: Sequence[str], name: str = "proportion"
) -> DataFrame:
    """Add each row's amount as a proportion of its group total."""
    with_total_df = add_count(df, by, amount_col, "_total")
    return with_total_df.withColumn(name, try_divide(amount_col, "_total")).drop(
        "_total"
    )


def rank_by_count(
    df: DataFrame, key: str, by: Sequence[str] = (), weight: ColumnOrName | None = None
) -> DataFrame:
    """Return each value's count ``n`` and rank ``place``, by descending count and then by value."""
    counts_df = count_by(df, [*by, key], weight)
    return add_row_numbers(counts_df, [desc("n"), asc_nulls_last(key)], by, "place")
