"""Aggregate data for a pair plot, where each panel's statistic depends on its two column types.

==================  ==========  =================  =================
columns             diagonal    upper triangle     lower triangle
==================  ==========  =================  =================
both numeric        density     correlation        scatter cells
mixed                           box statistics     histogram
both categorical    counts      counts             counts
==================  ==========  =================  =================
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import NumericType

from statloom.functions.expressions import column
from statloom.functions.numbers import finite
from statloom.operators import charts
from statloom.operators.columns import columns_of_type
from statloom.operators.counting import count_by
from statloom.operators.reshape import bind_rows
from statloom.storage import create_small_table

_SCHEMA = (
    "panel string, column_a string, column_b string, subset string, level_a string, "
    "level_b string, x double, y double, statistic string, value double"
)
_PANEL_KEYS = ["column_a", "column_b"]


def build_pair_panels(
    df: DataFrame, cols: Sequence[str], colour: str, cells: int = 30
) -> DataFrame:
    """Return one row per ``statistic`` of each ``panel``, computing same-type panels together.

    ``subset`` is the value of the ``colour`` column, or ``all`` for an overall correlation.
    Categorical values are in ``level_a`` and ``level_b``, and numeric coordinates in ``x``, ``y``.
    """
    numeric_cols = [name for name in cols if name in columns_of_type(df, NumericType)]
    categorical_cols = [name for name in cols if name not in numeric_cols]
    selected_df = df.select(
        *map(column, cols), column(colour).cast("string").alias("subset")
    )

    result_df = create_small_table(df.sparkSession, [], _SCHEMA)
    for panel_type, panel_df, statistics in _iter_panels(
        selected_df, numeric_cols, categorical_cols, cells
    ):
        id_cols = [name for name in panel_df.columns if name in result_df.columns]
        value_cols = [col(name).cast("double").alias(name) for name in statistics]
        long_df = panel_df.unpivot(
            id_cols, value_cols, "statistic", "value"
        ).withColumn("panel", lit(panel_type))
        result_df = result_df.unionByName(long_df, allowMissingColumns=True)
    return result_df


def build_scatter_matrix_panels(
    df: DataFrame, cols: Sequence[str], colour: str, cells: int = 100
) -> DataFrame:
    """Build the ``density`` and ``scatter`` panels for numeric columns, per colour ``subset``.

    Density rows hold a curve point's index ``place_a``, ``x`` and ``density``. Scatter rows hold a
    non-empty cell's indices ``place_a`` and ``place_b``, and its count ``n``. Unused columns are null.
    """
    selected_df = df.select(*map(column, cols), column(colour).alias("subset"))
    diagonal_df = _stack_column_pairs(
        selected_df, ((a, a, finite(a), finite(a)) for a in cols)
    )
    pairs_df = _stack_column_pairs(
        selected_df, ((a, b, finite(a), finite(b)) for a, b in combinations(cols, 2))
    )
    density_df = charts.density_curves(diagonal_df, "a", ["subset"], panel=["column_a"])
    scatter_df = charts.bin_scatter_points(
        pairs_df, "a", "b", ["subset"], cells, _PANEL_KEYS, whole_axes=True
    ).drop("x")
    panels = {
        "density": density_df.withColumnRenamed("point_no", "place_a"),
        "scatter": scatter_df.withColumnsRenamed(
            {"cell_x": "place_a", "cell_y": "place_b"}
        ),
    }
    output_cols = [
        "panel",
        *_PANEL_KEYS,
        "subset",
        "place_a",
        "place_b",
        "n",
        "x",
        "density",
    ]
    return bind_rows(panels, "panel").select(*output_cols)


def add_overall_subset(
    df: DataFrame, label_col: str, name: str = "subset"
) -> DataFrame:
    """Emit each row twice: once in the ``all`` subset and once in its own label's subset."""
    return df.withColumn(name, explode(array(lit("all"), label_col)))


def _iter_panels(
    df: DataFrame, numeric_cols: list[str], categorical_cols: list[str], cells: int
) -> Iterator[tuple[str, DataFrame, Sequence[str]]]:
    def as_string(name: str) -> Column:
        return column(name).cast("string")

    if categorical_cols:
        pairs_df = _stack_column_pairs(
            df,
            (
                (a, b, as_string(a), as_string(b))
                for a, b in product(categorical_cols, categorical_cols)
            ),
        )
        pairs_df = pairs_df.withColumnsRenamed({"a": "level_a", "b": "level_b"})
        yield "counts", count_by(pairs_df, pairs_df.columns), ["n"]
    if numeric_cols:
        diagonal_df = _stack_column_pairs(
            df, ((a, a, finite(a), finite(a)) for a in numeric_cols)
        )
        yield "density", charts.density_curves(
            diagonal_df, "a", ["subset"], panel=_PANEL_KEYS
        ), ["density"]
    if len(numeric_cols) > 1:
        correlations_df = charts.pair_correlations(
            add_overall_subset(df, "subset"), numeric_cols, ["subset"]
        )
        yield "correlation", correlations_df, ["n", "correlation"]
        pairs_df = _stack_column_pairs(
            df, ((a, b, finite(a), finite(b)) for a, b in combinations(numeric_cols, 2))
        )
        yield "scatter", charts.bin_scatter_points(
            pairs_df, "a", "b", ["subset"], cells, _PANEL_KEYS
        ), ["n"]
    if numeric_cols and categorical_cols:
        mixed_df = _stack_column_pairs(
            df,
            (
                (a, b, as_string(a), finite(b))
                for a, b in product(categorical_cols, numeric_cols)
            ),
        )
        mixed_df = mixed_df.withColumnRenamed("a", "level_a")
        group_cols = ["subset", "level_a"]
        yield "box", charts.box_stats(
            mixed_df, "b", [*_PANEL_KEYS, *group_cols]
        ), charts.BOX_STATISTICS
        bins_df = charts.histogram(mixed_df, "b", group_cols, cells, _PANEL_KEYS).where(
            col("n") > 0
        )
        yield "histogram", bins_df.withColumn(
            "x", (col("bin_start") + col("bin_end")) / 2
        ), ["n"]


def _stack_column_pairs(
    df: DataFrame, pairs: Iterable[tuple[str, str, Column, Column]]
) -> DataFrame:
    """Return one row per input row and column pair, with the two values in ``a`` and ``b``."""
    pair_structs = (
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            x.alias("a"),
            y.alias("b"),
        )
        for a, b, x, y in pairs
    )
    return df.select("subset", inline(array(*pair_structs)))
