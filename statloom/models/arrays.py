"""Utilities for converting numeric arrays between Spark and NumPy."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.storage import TooLargeError

# Maximum number of elements in a `sum_arrays` result, across all groups.
MAX_SUMS = 2**25


def column_to_matrix(
    data: pa.Table | pa.RecordBatch, name: str = "features"
) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    lists = data[name].combine_chunks() if isinstance(data, pa.Table) else data[name]
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def first_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """Map each row to the index of the first row with the same integer values in all columns."""
    rows = np.column_stack([column.astype(np.int64) for column in columns])
    _, first_indices, inverse = np.unique(
        rows, return_index=True, return_inverse=True, axis=0
    )
    return first_indices[inverse]


def keep_freed_memory() -> None:
    """Allocate and free a large block so that glibc retains smaller freed blocks for reuse.

    Otherwise temporary arrays are paged in on every allocation, a quarter of tree training time.
    """
    np.empty(30 * 2**20, np.uint8)


def sum_arrays(
    df: DataFrame,
    partial_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Sum, by key, the model-sized arrays that ``partial_fn`` computes for each batch.

    Each task emits one flattened sum per key, and Spark adds those element-wise, so neither the
    shuffle size per task nor the result grows with the row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for key, partial_sum in partial_fn(batch):
                totals[key] += partial_sum.ravel()
        for key, total in totals.items():
            indices = np.arange(total.size)
            yield pa.record_batch(
                {"key": np.full_like(indices, key), "cell": indices, "value": total}
            )

    partials_df = df.mapInArrow(sum_partition, "key long, cell long, value double")
    sums_df = partials_df.groupBy("key", "cell").agg(F.sum("value").alias("value"))
    table = sums_df.limit(MAX_SUMS + 1).toArrow().sort_by("cell")
    if len(table) > MAX_SUMS:
        raise TooLargeError(
            "too many features and groups for one table of cross-products"
        )
    values = table["value"].to_numpy()
    return {
        key: values[indices] for key, indices in group_indices(table["key"].to_numpy())
    }
