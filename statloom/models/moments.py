"""First and second moments of features and outcome: the sufficient statistics for a linear fit."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from statloom.models.arrays import column_to_matrix, group_indices, sum_arrays

# A sum of squares below this fraction of its uncentred value is treated as numerical noise.
_NOISE_TOLERANCE = 1e-11

# A group key, its row indices within a batch, and the row weights.
Selection = tuple[int, np.ndarray, np.ndarray | float]


@dataclass(frozen=True)
class Moments:
    """Cross-products of ``(1, features, outcome)``.

    Values are shifted by an ``origin`` taken from the data to avoid catastrophic cancellation in
    columns with a large mean and a small variance, such as a year.
    """

    products: np.ndarray
    origin: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products, self.origin)

    @property
    def n(self) -> int:
        return int(self.products[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.origin + self.products[0, 1:] / self.n

    @cached_property
    def scatter(self) -> np.ndarray:
        """The centred cross-products, exactly 0 for a constant column."""
        sums = self.products[0, 1:]
        raw = self.products[1:, 1:]
        centred = raw - np.outer(sums, sums) / self.n
        has_variance = np.diag(centred) > _NOISE_TOLERANCE * np.diag(raw)
        return centred * np.outer(has_variance, has_variance)

    def score(self, coefs: np.ndarray) -> tuple[float, float]:
        """Return a linear model's RMSE and squared correlation (NaN if undefined) on this data."""
        intercept, slopes = coefs[0], coefs[1:]
        truth_ss = self.scatter[-1, -1]
        cross_product = slopes @ self.scatter[:-1, -1]
        pred_ss = slopes @ self.scatter[:-1, :-1] @ slopes
        bias = self.mean[-1] - intercept - slopes @ self.mean[:-1]
        rmse = np.sqrt(
            max(truth_ss - 2 * cross_product + pred_ss, 0) / self.n + bias**2
        )
        is_defined = truth_ss > 0 and pred_ss > 0
        return rmse, (
            min(cross_product**2 / (truth_ss * pred_ss), 1.0) if is_defined else np.nan
        )


def compute_moments_by_group(df: DataFrame, group_col: str) -> dict[int, Moments]:
    """Compute the moments of complete design rows, grouped by an integer column, in one pass."""

    def select_rows(batch: pa.RecordBatch) -> Iterable[Selection]:
        return (
            (key, indices, 1.0)
            for key, indices in group_indices(batch[group_col].to_numpy())
        )

    return compute_weighted_moments(df, group_col, select_rows)


def compute_weighted_moments(
    df: DataFrame,
    selector_col: str,
    select_rows: Callable[[pa.RecordBatch], Iterable[Selection]],
) -> dict[int, Moments]:
    """Compute moments of the weighted subsets ``select_rows`` derives from ``selector_col``."""
    points_df = df.select(
        array_append("features", col("truth")).alias("point"), selector_col
    )
    first_row = points_df.first()
    if first_row is None:
        return {}
    origin = np.array(first_row.point)

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        values = np.column_stack(
            [np.ones(len(batch)), column_to_matrix(batch, "point") - origin]
        )
        for key, indices, weights in select_rows(batch):
            if len(indices):
                subset = values[indices]
                yield key, (subset.T * weights) @ subset

    dim = len(origin) + 1
    sums = sum_arrays(points_df, compute_partial_sums)
    return {
        key: Moments(products.reshape(dim, dim), origin)
        for key, products in sums.items()
    }


def find_independent_columns(gram: np.ndarray, column_mask: np.ndarray) -> np.ndarray:
    """Return the indices of selected columns that are linearly independent of earlier ones."""
    remainder, independent = gram.astype(float), []
    for position in np.flatnonzero(column_mask):
        pivot = remainder[position, position]
        if pivot > 10 * _NOISE_TOLERANCE * gram[position, position]:
            independent.append(position)
            pivot_row = remainder[position, position:].copy()
            remainder[position:, position:] -= np.outer(pivot_row, pivot_row) / pivot
    return np.array(independent, dtype=int)
