"""Reshape DataFrames between long and wide formats."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    map_contains_key,
    map_from_entries,
    sequence,
    split,
    struct,
    transform,
    when,
)

from statloom.functions.expressions import column, constant
from statloom.functions.names import unique_names
from statloom.operators.factors import collect_levels
from statloom.operators.joins import join
from statloom.operators.ordering import add_row_numbers
from statloom.storage import materialize, materialize_with_metric, create_small_table


def bind_rows(tables: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, with each table's label in a new first column."""
    labeled_dfs = (
        df.select(lit(label).alias(label_col), "*") for label, df in tables.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs)


def complete(
    df: DataFrame, keys: Sequence[str], expected_keys: Iterable[Sequence]
) -> DataFrame:
    """Return a row for each expected key, with null values for keys missing from ``df``."""
    expected_df = create_small_table(
        df.sparkSession, expected_keys, df.select(*keys).schema.toNullable().toDDL()
    )
    return expected_df.join(df, list(keys), "left")


def separate_longer(df: DataFrame, col_name: str, delimiter: str) -> DataFrame:
    """Explode a delimited string into one row per untrimmed item. A null yields one row."""
    return df.withColumn(
        col_name, explode_outer(split(column(col_name), re.escape(delimiter)))
    )


def pivot_longer(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    index_to: str,
    names_to: str,
    values_to: str,
) -> DataFrame:
    """Unpivot ``value_cols`` into rows holding each column's 1-based index, name and value."""
    long_df = df.unpivot(
        list(map(column, id_cols)), list(map(column, value_cols)), names_to, values_to
    )
    col_index = array_position(
        constant(list(value_cols), "array<string>"), col(names_to)
    )
    return long_df.select(
        *id_cols, col_index.cast("int").alias(index_to), names_to, values_to
    )


def fill_missing_cells(
    df: DataFrame, id_cols: Sequence[str], names_from: str, value_col: str
) -> DataFrame:
    """Expand a long table to every combination of ID and level, filling missing values with 0.

    Levels are indexed in Spark and never collected to the driver, so any cardinality is supported.
    """
    df = materialize(df)
    levels = add_row_numbers(
        df.select(names_from).distinct(), [names_from], name="_level"
    )
    levels, num_levels = materialize_with_metric(levels, count("*"))
    level_index = explode(sequence(lit(1).cast("long"), lit(num_levels)))
    grid_df = df.select(*id_cols).distinct().withColumn("_level", level_index)
    labeled_grid_df = join(grid_df, levels, ["_level"], unique=True).drop("_level")
    return join(
        labeled_grid_df, df, [*id_cols, names_from], "left", unique=True
    ).fillna({value_col: 0})


def pivot_wider(
    df: DataFrame,
    id_cols: Sequence[str],
    names_from: str,
    values_from: str,
    levels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per ID and one column per level (default: all levels, sorted).

    Column names are normalized. A cell is null unless it has exactly one distinct non-null value;
    `find_pivot_conflicts` lists the cells that have more than one.
    """
    levels = collect_levels(df, [names_from])[names_from] if levels is None else levels
    aggs = []
    for level, name in zip(levels, unique_names(map(str, levels), taken=id_cols)):
        value = when(column(names_from) == level, column(values_from))
        aggs.append(when(F.min(value) == F.max(value), F.min(value)).alias(name))
    return df.groupBy(*id_cols).agg(*aggs) if aggs else df.select(*id_cols).distinct()


def find_pivot_conflicts(
    df: DataFrame, id_cols: Sequence[str], names_from: str, values_from: str
) -> DataFrame:
    """Return the cells that `pivot_wider` sets to null because they have conflicting values."""
    return (
        df.groupBy(*id_cols, names_from)
        .agg(
            count(values_from).alias("n_records"),
            F.min(values_from).alias("lowest"),
            F.max(values_from).alias("highest"),
        )
        .where(col("lowest") < col("highest"))
    )


@dataclass(frozen=True)
class FilledMatrix:
    """A dense matrix, where ``cells`` names an array column with one value per level, in order.

    An array keeps the query plan the same size for any number of levels. Unlike column names, it
    also supports levels that differ only in case or punctuation.
    """

    rows: DataFrame
    cells: str
    levels: list[str]

    def added_up(self, by: Column) -> "FilledMatrix":
        """Sum the rows element-wise for each value of ``by``."""
        sums = array(*(F.sum(get(self.cells, i)) for i in range(len(self.levels))))
        cells = sums.cast(self.rows.schema[self.cells].dataType).alias(self.cells)
        return replace(self, rows=self.rows.groupBy(by).agg(cells))

    def long(self, names_to: str, values_to: str) -> DataFrame:
        """Convert to long format with one row per cell, including filled cells."""
        names = constant(self.levels, "array<string>").alias(names_to)
        pairs = arrays_zip(names, column(self.cells).alias(values_to))
        return self.rows.select("*", inline(pairs)).drop(self.cells)

    def wide(self) -> DataFrame:
        """Convert to wide format with one column per level, using unique snake_case names."""
        names = unique_names(self.levels, taken=self.rows.columns)
        level_cols = (column(self.cells)[i].alias(name) for i, name in enumerate(names))
        return self.rows.select("*", *level_cols).drop(self.cells)


def count_matrix(
    df: DataFrame,
    id_cols: Sequence[str],
    names_from: str,
    levels: Sequence[str],
    cells_col: str,
) -> FilledMatrix:
    """Build a matrix of row counts per ID and level. IDs with none of the ``levels`` are omitted.

    One aggregation counts all levels, so each task shuffles one row per ID rather than per cell.
    """
    level_index = array_position(
        constant(list(levels), "array<string>"), column(names_from)
    )
    indexed_df = df.where(column(names_from).isin(*levels)).select(
        *id_cols, level_index.alias("_place")
    )
    counts = array(*(count_if(col("_place") == i + 1) for i in range(len(levels))))
    matrix_df = indexed_df.groupBy(*id_cols).agg(
        counts.cast("array<bigint>").alias(cells_col)
    )
    return FilledMatrix(matrix_df, cells_col, list(levels))


def pivot_filled(
    df: DataFrame,
    id_cols: Sequence[str],
    names_from: str,
    values_from: str,
    levels: Sequence[str],
    cells_col: str,
    fill_value: float = 0,
) -> FilledMatrix:
    """Pivot a table with one row per cell into a dense matrix.

    Only absent cells get ``fill_value``. IDs with none of the ``levels`` are omitted.
    """
    names = constant(list(levels), "array<string>")
    entries = map_from_entries(collect_list(struct(names_from, values_from)))
    grouped = df.where(array_contains(names, column(names_from))).groupBy(*id_cols)
    value_map = col("_present")
    filled_values = transform(
        names,
        lambda level: when(
            map_contains_key(value_map, level), value_map[level]
        ).otherwise(fill_value),
    )
    matrix_df = grouped.agg(entries.alias("_present")).select(
        *id_cols, filled_values.alias(cells_col)
    )
    return FilledMatrix(matrix_df, cells_col, list(levels))
