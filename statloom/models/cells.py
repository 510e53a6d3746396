"""Partition feature space into cells of bounded size, so no task loads an entire large table.

Nearest-neighbour search needs nearby rows to be colocated. Each resample's training rows start in
one cell. Cells that exceed `CELL_ROWS` are split recursively, using splits learned from a
fixed-size sample, until all fit. The splits are stored in one Spark table per level and route new
rows to their cells. They affect only where work runs, never its result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from statloom.functions.randomness import uniform
from statloom.models.arrays import column_to_matrix, group_indices
from statloom.models.splits import SPLITS_SCHEMA, Splits, build_median_splits
from statloom.operators.counting import count_by
from statloom.operators.joins import join
from statloom.operators.resampling import RESAMPLE
from statloom.settings import BROADCAST_BYTES, CELL_ROWS, SHUFFLE_PARTITIONS
from statloom.storage import materialize, materialize_with_metric

CELL_KEYS = [RESAMPLE, "_cell"]

# Approximate sample size for learning a cell's splits, and the size below which splitting stops.
_SAMPLE_ROWS = 2**14
_MIN_SAMPLED_LEAF_SIZE = 16

_BYTES_PER_NODE = 16

# A cell id encodes its path in this base, with one digit (the leaf index) per subdivision.
_NODES_PER_CUT = 2**15

CellTask = Callable[[pa.Table, pa.Table], pa.Table]
RowRouter = Callable[[Splits, pa.Table], pa.Table]


@dataclass(frozen=True)
class Cells:
    """Materialized training rows with their ``_cell``, and the split levels that assign it."""

    rows: DataFrame
    levels: tuple["_Level", ...]

    @classmethod
    def build(cls, df: DataFrame) -> "Cells":
        """Build cells by splitting on the features that best separate the rows.

        Identical feature vectors cannot be split, so the caller must cap duplicates first.
        """
        df = materialize(_assign_root_cell(df))
        levels = []
        while level := _Level.learn(df, len(levels)):
            df = level.descend(df, _route_to_own_leaf)
            levels.append(level)
        return cls(df, tuple(levels))

    def home(self, df: DataFrame) -> DataFrame:
        """Add the ``_cell`` that contains each row's feature vector."""
        df = _assign_root_cell(df)
        for level in self.levels:
            df = level.descend(df, _route_to_own_leaf)
        return df

    def nearby(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``_cell`` within its ``_radius``, excluding its own."""
        df = _assign_root_cell(df).withColumn("_away", lit(False))
        for level in self.levels:
            df = level.descend(df, _route_to_nearby_leaves)
        return df.where("_away").drop("_away")


def apply_by_cell(
    reference_df: DataFrame,
    query_df: DataFrame,
    cell_fn: CellTask,
    schema: StructType,
    num_shards: int = 1,
    sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Call ``cell_fn`` with each cell's reference rows and a bounded chunk of its query rows.

    To handle skew, query rows are salted into chunks and reference rows are replicated to each.
    There is one call per chunk and shard (``_share``); inputs without that column go to all shards.
    If ``query_df`` holds packed batches, ``sizes_df`` gives each cell's actual row count ``n``.
    """
    spark = query_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_cell_rows = CELL_ROWS.get(spark)
    min_chunks = ceil(col("n") / (2 * max_cell_rows))
    sizes_df = count_by(query_df, CELL_KEYS) if sizes_df is None else sizes_df
    counts_df, num_calls = materialize_with_metric(
        sizes_df, F.sum(min_chunks) * num_shards
    )
    # Use smaller chunks to fill idle cores, down to a size that still justifies copying the cell.
    num_chunks = least(
        min_chunks * max(cores // max(num_calls, 1), 1),
        ceil(col("n") * 32 / max_cell_rows),
    )
    chunks_df = counts_df.select(*CELL_KEYS, num_chunks.alias("_chunks"))
    salt = pmod(xxhash64(*query_df.drop("features").columns), "_chunks")
    all_salts = explode(sequence(lit(0), col("_chunks") - 1))

    # Assign partition ids explicitly, since Spark would coalesce data this small into few tasks.
    num_tasks = min(
        max(num_calls, cores), max(SHUFFLE_PARTITIONS.get(spark), 4 * cores)
    )
    offset = pmod(xxhash64("_cell"), lit(num_tasks)) + col(RESAMPLE) * col("_chunks")
    task_id = pmod(
        (offset + col("_chunk")) * num_shards + col("_share"), lit(num_tasks)
    ).cast("int")

    def partition_and_group(df: DataFrame) -> GroupedData:
        if "_share" not in df.columns:
            df = df.withColumn("_share", explode(sequence(lit(0), lit(num_shards - 1))))
        df = df.withColumn("_task", task_id).drop("_chunks")
        # Re-alias the columns, since cogroup rejects those that both sides derive from one table.
        partitioned_df = df.toDF(*df.columns).repartitionById(num_tasks, "_task")
        return partitioned_df.groupBy("_task", *CELL_KEYS, "_chunk", "_share")

    replicated = partition_and_group(
        join(reference_df, chunks_df, CELL_KEYS, unique=True).withColumn(
            "_chunk", all_salts
        )
    )
    salted = partition_and_group(
        join(query_df, chunks_df, CELL_KEYS, unique=True).withColumn("_chunk", salt)
    )
    return replicated.cogroup(salted).applyInArrow(
        lambda left, right: cell_fn(left, right).select(schema.names), schema
    )


@dataclass(frozen=True)
class _Level:
    """Splits for the cells subdivided at one level, also broadcast when small enough."""

    cuts: DataFrame
    broadcast: Broadcast | None

    @classmethod
    def learn(cls, df: DataFrame, depth: int) -> "_Level | None":
        """Learn splits for oversized cells, or return None if there are none that can be split."""
        spark = df.sparkSession
        max_cell_rows = CELL_ROWS.get(spark)
        oversized_df = count_by(df, CELL_KEYS, name="_size").where(
            col("_size") > max_cell_rows
        )
        oversized_df, num_oversized = materialize_with_metric(oversized_df, count("*"))
        if not num_oversized:
            return None
        splits_df = (
            join(
                df.withColumn("_luck", uniform(depth, "cells", *df.columns)),
                oversized_df,
                CELL_KEYS,
            )
            .where(col("_luck") * col("_size") < _SAMPLE_ROWS)
            .groupBy(*CELL_KEYS)
            .applyInArrow(
                lambda sample: _cut(sample, max_cell_rows),
                f"{RESAMPLE} int, _cell long, {SPLITS_SCHEMA}",
            )
            .where(size("feature") > 1)
        )
        splits_df, size_bytes = materialize_with_metric(
            splits_df, F.sum(size("feature")) * _BYTES_PER_NODE
        )
        if not size_bytes:
            return None
        if size_bytes > BROADCAST_BYTES.get(spark):
            return cls(splits_df, None)
        splits_by_cell = {
            row[:2]: tuple(map(np.array, row[2:])) for row in splits_df.collect()
        }
        return cls(splits_df, spark.sparkContext.broadcast(splits_by_cell))

    def descend(self, df: DataFrame, route_fn: RowRouter) -> DataFrame:
        """Route the rows of each split cell to its child cells, and materialize the result."""
        splits_by_cell = self.broadcast

        def route_with_shuffle(splits: pa.Table, chunk: pa.Table) -> pa.Table:
            return (
                route_fn(Splits.from_row(splits, 0), chunk)
                if len(splits) and len(chunk)
                else chunk
            )

        def route_with_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cell, chunk in _group_by_cell(pa.table(batch)):
                    splits = splits_by_cell.value.get(cell)
                    yield from (
                        route_fn(Splits(*splits), chunk) if splits else chunk
                    ).to_batches()

        if splits_by_cell is None:
            return materialize(
                apply_by_cell(self.cuts, df, route_with_shuffle, df.schema)
            )
        return materialize(df.mapInArrow(route_with_broadcast, df.schema))


def _assign_root_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("_cell", lit(0).cast("long"))


def _group_by_cell(table: pa.Table) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    cells = table["_cell"].to_numpy()
    for resample, resample_indices in group_indices(table[RESAMPLE].to_numpy()):
        for cell, cell_indices in group_indices(cells[resample_indices]):
            yield (resample, cell), table.take(resample_indices[cell_indices])


def _cut(sample: pa.Table, max_cell_rows: int) -> pa.Table:
    sample = sample.sort_by("_luck")
    # Target a size below the limit to allow for sampling error.
    leaf_size = 0.9 * max_cell_rows * len(sample) / sample["_size"][0].as_py()
    leaf_size = max(leaf_size, min(_MIN_SAMPLED_LEAF_SIZE, max_cell_rows))
    splits = build_median_splits(column_to_matrix(sample), leaf_size)
    return pa.table({name: sample[name][:1] for name in CELL_KEYS} | splits.to_row())


def _route_to_own_leaf(splits: Splits, chunk: pa.Table) -> pa.Table:
    return _assign_leaf_cells(chunk, splits.leaves(column_to_matrix(chunk))[0])


def _route_to_nearby_leaves(splits: Splits, chunk: pa.Table) -> pa.Table:
    indices, leaves = splits.other_leaves(
        column_to_matrix(chunk), chunk["_radius"].to_numpy()
    )
    replicas = _replace_column(
        chunk.take(indices), "_away", np.ones(len(indices), dtype=bool)
    )
    return pa.concat_tables(
        [_route_to_own_leaf(splits, chunk), _assign_leaf_cells(replicas, leaves)]
    )


def _assign_leaf_cells(table: pa.Table, leaves: np.ndarray) -> pa.Table:
    return _replace_column(
        table, "_cell", table["_cell"].to_numpy() * _NODES_PER_CUT + leaves
    )


def _replace_column(table: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return table.set_column(
        table.schema.get_field_index(name), table.field(name), [values]
    )
