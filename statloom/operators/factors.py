"""Collect, encode and order the levels of categorical columns."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, nullif, when

from statloom.functions.expressions import ColumnOrName, column, if_else
from statloom.operators.counting import add_count
from statloom.operators.ordering import add_row_numbers
from statloom.operators.quantiles import compute_quantiles
from statloom.settings import MAX_LEVELS
from statloom.storage import collect_bounded

OTHER_LEVEL = "other"


def collect_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Collect the sorted, distinct non-null values of same-typed columns in a single pass."""
    levels_df = df.unpivot([], list(cols), "name", "level").where(
        col("level").isNotNull()
    )
    limit = MAX_LEVELS.get(df.sparkSession) * len(cols)
    rows = collect_bounded(levels_df.distinct(), limit, f"levels in {', '.join(cols)}")
    return {
        name: sorted(row.level for row in rows if row.name == name) for name in cols
    }


def level_number(value: ColumnOrName, levels: Sequence) -> Column:
    """Return the 1-based index of the value in ``levels``, or null if it is not found."""
    return nullif(array_position(lit(list(levels)), column(value)), lit(0)).cast("int")


def as_level(value: ColumnOrName, levels: Sequence) -> Column:
    """Return the value if it is in ``levels``, otherwise null."""
    return when(column(value).isin(*levels), column(value))


def pool_rare_levels(
    counts_df: DataFrame, level_col: str, threshold: float, by: Sequence[str]
) -> DataFrame:
    """Replace levels whose share of their group is below ``threshold`` with `OTHER_LEVEL`.

    ``counts_df`` is a materialized table with the count ``n`` of each level.
    """
    # Use a decimal: floating-point error could make a level exactly at the threshold count as rare.
    is_common = col("n") >= col("_total") * lit(Decimal(str(threshold)))
    with_total_df = add_count(counts_df, by, "n", "_total")
    return with_total_df.withColumn(
        level_col, if_else(is_common, column(level_col), OTHER_LEVEL)
    ).drop("_total")


def order_levels(df: DataFrame, factor: str, value: ColumnOrName) -> DataFrame:
    """Return each level's count ``n``, ``median`` and rank ``level_no`` by ascending median."""
    medians_df = compute_quantiles(
        df.where(column(factor).isNotNull()), value, {"median": 0.5}, [factor]
    )
    return add_row_numbers(medians_df, ["median", factor], name="level_no")
