"""Select and transform columns by position or data type."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, DoubleType, FloatType

from statloom.functions.expressions import column
from statloom.functions.names import unique_names
from statloom.functions.numbers import is_finite


def columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last`` inclusive, in schema order."""
    return df.columns[df.columns.index(first) : df.columns.index(last) + 1]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def mutate(
    df: DataFrame,
    exprs: Mapping[str, Column],
    drop: Sequence[str] = (),
    before: str | None = None,
) -> DataFrame:
    """Add or replace columns sequentially, so later expressions can reference earlier results.

    ``drop`` lists columns to remove afterwards. ``before`` moves the results ahead of that column.
    """
    for name, expr in exprs.items():
        df = df.withColumn(name, expr)
    df = df.drop(*drop)
    if before is None:
        return df
    other_cols = [name for name in df.columns if name not in exprs]
    index = other_cols.index(before)
    return df.select(*map(column, [*other_cols[:index], *exprs, *other_cols[index:]]))


def across(
    df: DataFrame, cols: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply a column function to each of the given columns."""
    return df.withColumns({name: func(column(name)) for name in cols})


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any of the given columns (default: all)."""
    float_cols = columns_of_type(df, FloatType, DoubleType)
    conditions = (
        is_finite(name) if name in float_cols else column(name).isNotNull()
        for name in (df.columns if cols is None else cols)
    )
    return df.where(reduce(Column.__and__, conditions, lit(True)))


def clean_names(df: DataFrame) -> DataFrame:
    """Give every column a unique snake-case name."""
    return df.toDF(*unique_names(df.columns))
