"""Partition binned rows into blocks for batch processing, and pack integers for shuffling."""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from statloom.models.arrays import keep_freed_memory, column_to_matrix, group_indices
from statloom.operators.resampling import RESAMPLE

# Approximate maximum rows per block, and the minimum when splitting further to use idle cores.
_BLOCK_ROWS, _SMALL_BLOCK_ROWS = 2**17, 2**13

# Packed array header: bytes per value, then the number of values.
_HEADER_FORMAT = "<BQ"


class Block(NamedTuple):
    """One resample's rows within a partition: feature-major ``bins`` and the remaining columns."""

    resample: int
    bins: np.ndarray
    columns: dict[str, np.ndarray]


def partition_into_blocks(
    df: DataFrame,
    id_cols: Sequence[str],
    row_counts: dict[int, int],
    blocks_per_partition: int = 1,
) -> DataFrame:
    """Repartition so that each partition has capacity for ``blocks_per_partition`` full blocks.

    Each resample is spread across all cores in as few blocks as possible. ``row_counts`` gives
    the size of each resample, and ``id_cols`` uniquely identify a row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_rows = max([1, *row_counts.values()])
    target_blocks = cores * math.ceil(max_rows / (cores * _BLOCK_ROWS))
    num_buckets = min(target_blocks, 1 + sum(row_counts.values()) // _SMALL_BLOCK_ROWS)
    resample_span = max(row_counts, default=0) - min(row_counts, default=0) + 1
    num_groups = math.ceil(
        resample_span / (blocks_per_partition * num_buckets * _BLOCK_ROWS // max_rows)
    )
    bucket = pmod(xxhash64(*id_cols), lit(num_buckets))
    partition_id = pmod(RESAMPLE, lit(num_groups)) * num_buckets + bucket
    return df.repartitionById(num_groups * num_buckets, partition_id.cast("int"))


def map_blocks(
    df: DataFrame,
    resamples: Iterable[int],
    block_fn: Callable[[Block], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``block_fn`` to each block of ``resamples`` in the output of `partition_into_blocks`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        keep_freed_memory()
        table = pa.Table.from_batches(batches).combine_chunks()
        for resample, indices in group_indices(table[RESAMPLE].to_numpy()):
            block_table = table.take(indices)
            bins = np.ascontiguousarray(column_to_matrix(block_table).T, np.uint8)
            names = block_table.drop_columns([RESAMPLE, "features"]).column_names
            columns = {name: block_table[name].to_numpy() for name in names}
            yield from block_fn(Block(resample, bins, columns))

    return df.where(col(RESAMPLE).isin(list(resamples))).mapInArrow(
        process_partition, schema
    )


def pack(values: np.ndarray) -> bytes:
    """Flatten an integer array, group its bytes by significance, and compress it with zstd."""
    flat = values.astype(f"<u{values.itemsize}", order="C").reshape(-1, 1)
    width = (int(flat.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(flat.view(np.uint8)[:, :width].T)
    header = struct.pack(_HEADER_FORMAT, width, len(flat))
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack(packed: bytes, dtype: str = "<i8") -> np.ndarray:
    """Decode the output of `pack` into a flat array."""
    width, size = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], width * size, "zstd"
    )
    values = np.zeros((size, 1), dtype)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, size)
    ):
        values.view(np.uint8)[:, byte_index] = plane
    return values.ravel()
