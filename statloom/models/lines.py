"""Straight lines of one column on another, as plain aggregates that scale to any number of fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from statloom.functions.distributions import critical_value, p_value
from statloom.functions.numbers import finite
from statloom.models.linear import EXACT_FIT_TOLERANCE
from statloom.operators.joins import attach
from statloom.storage import materialize


def fit_through_origin(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """One least-squares line through the origin per group; ``weight`` counts repeats of a row.

    Gives ``n``, the slope's ``estimate``, ``std_error`` and ``statistic``, the residual standard
    error ``sigma``, the uncentred ``r_squared``, and ``x_squares``, the sum of squares of x.
    """
    rows = _select_finite_pairs(df, x, y, [*by, weight] if weight else by)
    repeats = col(weight) if weight else lit(1)
    products = (
        F.sum(repeats * col(a) * col(b)).alias(a + b) for a, b in ("xx", "xy", "yy")
    )
    sums = rows.groupBy(*by).agg(coalesce(F.sum(repeats), lit(0)).alias("n"), *products)

    estimate = try_divide("xy", "xx")
    residual = col("yy") - estimate * col("xy")
    residual = when(residual < EXACT_FIT_TOLERANCE * col("yy"), 0.0).otherwise(residual)
    sigma = sqrt(try_divide(residual, col("n") - 1))
    std_error = try_divide(sigma, sqrt("xx"))
    return sums.select(
        *by,
        "n",
        estimate.alias("estimate"),
        std_error.alias("std_error"),
        try_divide(estimate, std_error).alias("statistic"),
        sigma.alias("sigma"),
        (1 - try_divide(residual, "yy")).alias("r_squared"),
        col("xx").alias("x_squares"),
    )


def summarise_origin_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row for the line through the origin, with its t test, adjusted R² and F statistic."""
    fit = materialize(fit_through_origin(df, x, y))
    n, statistic = fit.select("n", "statistic").first()
    tail = None if statistic is None else p_value(statistic, n - 1)
    unexplained = try_divide((1 - col("r_squared")) * col("n"), col("n") - 1)
    return fit.select(
        "n",
        "estimate",
        "std_error",
        "statistic",
        lit(tail).cast("double").alias("p_value"),
        "sigma",
        "r_squared",
        (1 - unexplained).alias("adj_r_squared"),
        (col("statistic") ** 2).alias("f_statistic"),
    )


def augment(
    df: DataFrame, fits: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's fitted value, residual, leverage and Cook's distance under `origin_fits`."""
    fitted = col("estimate") * finite(x)
    residual = finite(y) - fitted
    leverage = try_divide(finite(x) * finite(x), "x_squares")
    influence = try_divide(residual**2 * leverage, (col("sigma") * (1 - leverage)) ** 2)
    return attach(df, fits.select(*by, "estimate", "sigma", "x_squares"), by).select(
        *df.columns,
        fitted.alias("fitted"),
        residual.alias("residual"),
        leverage.alias("leverage"),
        influence.alias("cooks_distance"),
    )


def trend_band(
    df: DataFrame, x: str, y: str, points: int = 80, level: float = 0.95
) -> DataFrame:
    """The line with an intercept and its confidence band, at even steps along ``x``.

    There are no rows for fewer than three points or a constant x.
    """
    moments = _select_finite_pairs(df, x, y).agg(
        count("*").alias("n"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
        var_pop("x").alias("var_x"),
        var_pop("y").alias("var_y"),
        covar_pop("x", "y").alias("covariance"),
    )
    line = materialize(moments)
    n = col("n")
    low = col("low")
    high = col("high")
    reach = critical_value(level, line.first().n - 2)

    slope = col("covariance") / col("var_x")
    unexplained = greatest(col("var_y") - slope * col("covariance"), lit(0.0))
    place = low + (col("point_no") - 1) * (high - low) / (points - 1)
    offset = place - col("mean_x")
    fitted = col("mean_y") + slope * offset
    std_error = sqrt(unexplained / (n - 2) * (1 + offset**2 / col("var_x")))
    return (
        line.where((n > 2) & (low < high))
        .withColumn("point_no", explode(sequence(lit(1), lit(points))))
        .select(
            "point_no",
            place.alias("x"),
            fitted.alias("fitted"),
            std_error.alias("std_error"),
            (fitted - reach * std_error).alias("lower_bound"),
            (fitted + reach * std_error).alias("upper_bound"),
        )
    )


def _select_finite_pairs(
    df: DataFrame, x: str, y: str, keep: Sequence[str] = ()
) -> DataFrame:
    return df.select(*keep, finite(x).alias("x"), finite(y).alias("y")).dropna(
        subset=["x", "y"]
    )
