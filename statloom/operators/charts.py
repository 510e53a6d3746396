"""Aggregate data for statistical charts into tables small enough for any plotting library.

``by`` lists the grouping columns that a chart would map to colour. These groups share one axis,
unless ``panel`` lists facet columns, in which case each panel gets its own axis.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    nullif,
    pi,
    rint,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
)

from statloom.functions.expressions import ColumnOrName, constant
from statloom.functions.numbers import correlation, equal_width_bin, finite, sample_sd
from statloom.operators.counting import count_by
from statloom.operators.joins import attach, join
from statloom.operators.quantiles import (
    QUARTILES,
    compute_distribution,
    interpolated_quantile,
    compute_quantiles,
)
from statloom.storage import materialize

BOX_STATISTICS = ("n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers")

# Bin width and kernel truncation radius for density estimation, as multiples of the bandwidth.
_DENSITY_STEP = 1 / 64
_KERNEL_RADIUS = 12


def histogram(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    bins: int = 30,
    panel: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` per group for every equal-width ``bin`` from minimum to maximum."""
    group_cols = [*panel, *by]
    values_df = _select_finite_values(df, value, group_cols)
    with_range_df = attach(
        values_df, _compute_axis_ranges(values_df, ["value"], panel), panel
    )
    low = col("value_low")
    high = col("value_high")
    binned_df = with_range_df.withColumn(
        "bin", equal_width_bin(col("value"), low, high, bins)
    )

    def bin_edge(index: Column) -> Column:
        return F.round(low + index * (high - low) / bins, 9)

    return (
        count_by(binned_df, [*group_cols, "value_low", "value_high", "bin"])
        .groupBy(*group_cols, low, high)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            *group_cols,
            "bin",
            bin_edge(col("bin") - 1).alias("bin_start"),
            bin_edge(col("bin")).alias("bin_end"),
            coalesce(try_element_at("counts", "bin"), lit(0)).alias("n"),
        )
    )


def bin_scatter_points(
    df: DataFrame,
    x: ColumnOrName,
    y: ColumnOrName,
    by: Sequence[str] = (),
    cells: int = 100,
    panel: Sequence[str] = (),
    whole_axes: bool = False,
) -> DataFrame:
    """Count points per non-empty grid cell (``cell_x``, ``cell_y``), centred on ``x``, ``y``.

    With ``whole_axes``, each axis range also covers rows where the other coordinate is missing.
    """
    values_df = df.select(*panel, *by, finite(x).alias("x"), finite(y).alias("y"))
    points_df = values_df.dropna(subset=["x", "y"])
    grid_df = attach(
        points_df,
        _compute_axis_ranges(values_df if whole_axes else points_df, ["x", "y"], panel),
        panel,
    )
    for axis in "xy":
        low = col(f"{axis}_low")
        high = col(f"{axis}_high")
        cell = equal_width_bin(col(axis), low, high, cells)
        centre = low + (cell - 0.5) * (high - low) / cells
        grid_df = grid_df.withColumns({f"cell_{axis}": cell, axis: centre})
    return count_by(grid_df, [*panel, *by, "cell_x", "cell_y", "x", "y"])


def bin_truth_vs_pred(
    df: DataFrame, by: Sequence[str] = (), cells: int = 100
) -> DataFrame:
    """Bin ``truth`` against ``pred`` and return the count and means of each non-empty grid cell.

    Both axes use the range of ``truth``, so exact predictions lie on the diagonal. Out-of-range
    predictions are clamped to the nearest cell, and null predictions go to a null cell.
    """
    with_range_df = attach(df, _compute_axis_ranges(df, ["truth"], []), [])

    def cell_index(name: str) -> Column:
        index = equal_width_bin(col(name), col("truth_low"), col("truth_high"), cells)
        return when(col(name).isNotNull(), greatest(index, lit(1))).alias(
            f"{name}_cell"
        )

    means = (avg(name).alias(f"mean_{name}") for name in ("truth", "pred"))
    return with_range_df.groupBy(*by, cell_index("truth"), cell_index("pred")).agg(
        count("*").alias("n"), *means
    )


def box_stats(df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact quartiles, whiskers within 1.5 * IQR, and the outlier count per group."""
    distribution_df = compute_distribution(df, value, by)
    quartiles_df = distribution_df.groupBy(*by).agg(
        *(interpolated_quantile(p).alias(name) for name, p in QUARTILES.items())
    )
    fence_offset = 1.5 * (col("q3") - col("q1"))
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        attach(_select_finite_values(df, value, by), quartiles_df, by)
        .groupBy(*by, *QUARTILES)
        .agg(
            count("*").alias("n"),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
        .select(*by, *BOX_STATISTICS)
    )


def density_curves(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str],
    num_points: int = 512,
    panel: Sequence[str] = (),
) -> DataFrame:
    """Estimate Gaussian kernel ``density`` at evenly spaced ``x`` for each non-constant group.

    The bandwidth follows Silverman's rule. Values are pre-aggregated into narrow bins, and each bin
    contributes only to nearby grid points, so kernel evaluation cost does not grow with row count.
    """
    group_cols = [*panel, *by]
    values_df = _select_finite_values(df, value, group_cols)
    ranges_df = _compute_axis_ranges(values_df, ["value"], panel)
    params_df = materialize(
        attach(_compute_bandwidths(values_df, group_cols), ranges_df, panel)
    )
    param_cols = params_df.columns
    bandwidth = col("bandwidth")
    low = col("value_low")
    step = (col("value_high") - low) / (num_points - 1)
    x = low + col("point") * step

    bins_df = (
        join(values_df, params_df, group_cols, unique=True)
        .groupBy(*param_cols, rint(col("value") / (bandwidth * _DENSITY_STEP)))
        .agg(avg("value").alias("centre"), count("*").alias("weight"))
    )
    grid_position = (col("centre") - low) / step
    radius = _KERNEL_RADIUS * bandwidth / step
    first_point = greatest(floor(grid_position - radius), lit(0))
    last_point = least(ceil(grid_position + radius), lit(num_points - 1))
    kernel = exp(-0.5 * ((x - col("centre")) / bandwidth) ** 2) / (
        bandwidth * sqrt(2 * pi())
    )
    contributions_df = bins_df.withColumn(
        "point", explode(sequence(first_point, last_point))
    ).select(*param_cols, "point", (kernel * col("weight") / col("n")).alias("density"))
    baseline_df = params_df.select(
        *param_cols,
        explode(sequence(lit(0), lit(num_points - 1))),
        lit(0.0).alias("density"),
    )
    point_no = (col("point") + 1).cast("int").alias("point_no")
    return (
        contributions_df.union(baseline_df)
        .groupBy(*group_cols, point_no, x.alias("x"), "bandwidth")
        .agg(F.sum("density").alias("density"))
    )


def pair_correlations(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``correlation`` and complete-row count ``n`` per group and column pair."""
    pairs = list(combinations(range(len(cols)), 2))
    labels = constant(list(cols), "array<string>")
    x = col("_values")[col("_a")]
    y = col("_values")[col("_b")]
    pair_indices = constant(
        [{"_a": a, "_b": b} for a, b in pairs], "array<struct<_a:int,_b:int>>"
    )
    return (
        df.select(*by, array(*map(finite, cols)).alias("_values"))
        .select("*", inline(pair_indices))
        .groupBy(*by, "_a", "_b")
        .agg(count(x * y).alias("n"), correlation(x, y).alias("correlation"))
        .select(
            *by,
            labels[col("_a")].alias("column_a"),
            labels[col("_b")].alias("column_b"),
            "n",
            "correlation",
        )
    )


def _select_finite_values(
    df: DataFrame, value: ColumnOrName, group_cols: Sequence[str]
) -> DataFrame:
    return df.select(*group_cols, finite(value).alias("value")).where(
        col("value").isNotNull()
    )


def _compute_axis_ranges(
    df: DataFrame, cols: Sequence[str], panel: Sequence[str]
) -> DataFrame:
    """Return each column's minimum and maximum per panel as ``NAME_low`` and ``NAME_high``."""
    return df.groupBy(*panel).agg(
        *(F.min(name).alias(f"{name}_low") for name in cols),
        *(F.max(name).alias(f"{name}_high") for name in cols),
    )


def _compute_bandwidths(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sd_df = values_df.groupBy(*group_cols).agg(sample_sd(col("value")).alias("sd"))
    robust_sd = nullif((col("q3") - col("q1")) / 1.34, lit(0.0))
    bandwidth = 0.9 * least("sd", robust_sd) * col("n") ** -0.2
    summary_df = attach(
        compute_quantiles(values_df, "value", QUARTILES, group_cols), sd_df, group_cols
    )
    return summary_df.where(col("sd") > 0).select(
        *group_cols, "n", bandwidth.alias("bandwidth")
    )
