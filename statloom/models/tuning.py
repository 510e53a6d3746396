"""Hyperparameter grids and candidate selection."""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

from statloom.operators.metrics import Metric, summarise_resamples
from statloom.storage import create_small_table

Grid = list[dict[str, int | float]]


def log_spaced_values(low: float, high: float, levels: int) -> list[float]:
    """Return values from ``10**low`` to ``10**high``, evenly spaced on a log scale."""
    return [10 ** (low + (high - low) * step / (levels - 1)) for step in range(levels)]


def evenly_spaced_integers(low: int, high: int, levels: int) -> list[int]:
    """Return evenly spaced values from ``low`` to ``high``, rounded down and deduplicated."""
    return sorted({low + (high - low) * step // (levels - 1) for step in range(levels)})


def regular_grid(params: Mapping[str, Sequence[int | float]]) -> Grid:
    """Return the Cartesian product of the values, with the first parameter varying fastest."""
    combinations = product(*reversed(params.values()))
    return [dict(zip(params, reversed(combination))) for combination in combinations]


def bin_midpoints(low: int, high: int, num_bins: int) -> list[int]:
    """Return the integer midpoint of each equal-width bin in a range."""
    width = (high - low + 1) / num_bins
    return [int(low + (i + 0.5) * width) for i in range(num_bins)]


def space_filling_grid(
    params: Mapping[str, Sequence[int | float]], size: int, seed: int
) -> Grid:
    """Return up to ``size`` distinct candidates that cover each parameter's ordered values evenly.

    Samples random Latin hypercubes and selects the one with the largest minimum distance (maximin).
    """
    rng = np.random.default_rng(seed)
    counts = np.array([len(choices) for choices in params.values()])
    indices = np.arange(size)[:, None] % counts

    def compute_min_distance(hypercube: np.ndarray) -> float:
        distances = np.linalg.norm(
            (hypercube[:, None] - hypercube[None]) / counts, axis=2
        )
        return distances[np.triu_indices(size, 1)].min(initial=np.inf)

    hypercube = max(
        (rng.permuted(indices, axis=0) for _ in range(200)), key=compute_min_distance
    )
    points = (
        tuple(choices[i] for choices, i in zip(params.values(), row))
        for row in hypercube
    )
    return [dict(zip(params, point)) for point in dict.fromkeys(points)]


def summarise_grid(
    estimates: DataFrame, grid: Grid, metrics: Sequence[Metric]
) -> DataFrame:
    """Return each ``candidate`` with its hyperparameters and metric summaries across resamples."""
    types = {
        name: "int" if isinstance(v, int) else "double" for name, v in grid[0].items()
    }
    candidates = create_small_table(
        estimates.sparkSession,
        [
            (n, m.name, *c.values())
            for n, c in enumerate(grid, start=1)
            for m in metrics
        ],
        ", ".join(["candidate int", "metric string", *map(" ".join, types.items())]),
    )
    summary = summarise_resamples(estimates, ["candidate"])
    return candidates.join(summary, ["candidate", "metric"], "left").fillna({"n": 0})


def rank_candidates(
    summary: DataFrame, metric: Metric, key: str = "candidate"
) -> DataFrame:
    """Filter a grid summary to one metric and add a ``place`` rank; ties go to the lower key."""
    rank = row_number().over(
        Window.partitionBy("metric").orderBy(_metric_sort_order(metric), key)
    )
    return summary.where(col("metric") == metric.name).withColumn("place", rank)


def show_best(
    summary: DataFrame, metric: Metric, n: int = 5, key: str = "candidate"
) -> DataFrame:
    """Return the top ``n`` candidates by the given metric."""
    return (
        rank_candidates(summary, metric, key).where(col("place") <= n).orderBy("place")
    )


def _metric_sort_order(metric: Metric) -> Column:
    return (
        desc_nulls_last("mean") if metric.higher_is_better else asc_nulls_last("mean")
    )
