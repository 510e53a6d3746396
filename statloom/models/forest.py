"""Random forests of fully grown trees, for regression or class probability estimation.

Each split depends on its tree's bootstrap sample, ``mtry`` and ``min_n`` (Breiman 2001). Training
is distributed as in PLANET (Panda et al. 2009): nodes too large for one task are split level by
level using Spark aggregations, then each smaller node's rows are shuffled to a task that finishes
its subtree. Both phases use the split rule in `growth`, so the cutoff does not affect predictions.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    try_divide,
)
from pyspark.sql.types import StructType

from statloom.models.ballots import VOTES_SCHEMA, count_votes, merge_votes
from statloom.models.base import Model
from statloom.models.binning import Binned
from statloom.models.blocks import partition_into_blocks
from statloom.models.cells import CELL_KEYS, CellTask, apply_by_cell
from statloom.models.forest_parts import SUBTREE_SCHEMA, ForestPart, forest_parts
from statloom.operators.counting import count_by
from statloom.operators.resampling import RESAMPLE
from statloom.recipes import Design
from statloom.storage import reduce_materialized, materialize, materialize_and_release

_POSITION_KEYS = ["_block", "_place"]

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

# Tuples of (forest part, per-cell training rows or subtrees, function that computes the votes).
VotingTasks = Iterable[tuple[ForestPart, DataFrame, CellTask]]


@dataclass(frozen=True)
class RandomForest(Model):
    """An averaged ensemble of ``trees`` bootstrap trees, split at up to 255 quantiles per feature.

    Each split considers ``mtry`` random features (by default the square root of the feature count,
    and at most all of them). A node needs at least ``min_n`` rows to be split.
    """

    trees: int = 500
    mtry: int | None = None
    min_n: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.trees, self.min_n, 1 if self.mtry is None else self.mtry) < 1:
            raise ValueError("trees, mtry and min_n must be at least 1")

    def tries(self, width: int) -> int:
        """Return the number of features to consider per split, out of ``width`` in total."""
        return min(self.mtry or math.isqrt(width), width)

    def fit(self, train: Design) -> "FittedForest":
        binned, parts = Binned.learn(train), []
        for part in forest_parts([self], binned, scored={}):
            packed_df = part.deal(binned.rows, training=True)
            keys_df = materialize(
                part.cell_sizes(binned.rows, training=True).select(*CELL_KEYS)
            )
            schema = StructType.fromDDL(SUBTREE_SCHEMA)
            subtrees_df = apply_by_cell(
                packed_df, keys_df, part.grow_and_store, schema, part.shares
            )
            parts.append((part, materialize_and_release(subtrees_df)))
        return FittedForest(binned, parts)

    def fit_predict(self, train: Design, test: Design) -> DataFrame:
        return self.predict_grid([self], train, test).drop("candidate")

    @classmethod
    def predict_grid(
        cls, candidates: Sequence["RandomForest"], train: Design, test: Design
    ) -> DataFrame:
        """Grow and score subtrees in one task. Candidates with equal ``mtry`` reuse and prune them."""
        first = candidates[0]
        if any((c.trees, c.seed) != (first.trees, first.seed) for c in candidates):
            return super().predict_grid(candidates, train, test)
        binned = Binned.learn(train)

        def make_voting_tasks(row_counts: dict[int, int]) -> VotingTasks:
            for part in forest_parts(list(candidates), binned, row_counts):
                yield part, part.deal(binned.rows, training=True), part.grow_and_vote

        return _average_votes(binned, make_voting_tasks, test, len(candidates))


@dataclass(frozen=True)
class FittedForest:
    """A fitted forest: binned training data and forest parts with their materialized subtrees."""

    binned: Binned
    parts: list[tuple[ForestPart, DataFrame]]

    def predict(self, design: Design) -> DataFrame:
        voting_tasks = [
            (part, subtrees_df, part.vote_stored) for part, subtrees_df in self.parts
        ]
        return _average_votes(self.binned, lambda _: voting_tasks, design, 1)


def _average_votes(
    binned: Binned,
    make_voting_tasks: Callable[[dict[int, int]], VotingTasks],
    test: Design,
    num_candidates: int,
) -> DataFrame:
    """Route each row to its cells in every forest part, and average the votes per candidate.

    ``make_voting_tasks`` receives the row count per resample. Parts run sequentially, so only one
    part's packed rows and the running vote totals are on disk at a time.
    """
    passthrough_cols, (indexed_df, row_counts) = test.carried, _bin_and_index_rows(
        binned, test
    )
    features_df = indexed_df.select(RESAMPLE, *_POSITION_KEYS, "features")
    num_blocks = indexed_df.rdd.getNumPartitions()

    def compute_votes(
        part: ForestPart, reference_df: DataFrame, vote_fn: CellTask
    ) -> DataFrame:
        packed_df = part.deal(features_df, training=False)
        sizes_df = part.cell_sizes(features_df, training=False)
        return apply_by_cell(
            reference_df,
            packed_df,
            vote_fn,
            StructType.fromDDL(VOTES_SCHEMA),
            part.shares,
            sizes_df,
        )

    candidate_ids = explode(sequence(lit(0), lit(num_candidates - 1))).alias(
        "_candidate"
    )
    votes_df = test.rows.select(
        *passthrough_cols, candidate_ids, lit(0).alias("_trees"), lit(0).alias("_votes")
    )
    partial_votes = (compute_votes(*task) for task in make_voting_tasks(row_counts))
    if (
        merged_df := reduce_materialized(
            partial_votes, lambda df: merge_votes(df, num_blocks)
        )
    ) is not None:
        totals_df = count_votes(merged_df, num_blocks, num_candidates)
        votes_df = votes_df.union(
            indexed_df.join(totals_df.hint("merge"), _POSITION_KEYS).select(
                *votes_df.columns
            )
        )
    mean = try_divide(F.sum("_votes"), F.sum("_trees"))
    grouped = votes_df.groupBy(
        (col("_candidate") + 1).cast("int").alias("candidate"), *passthrough_cols
    )
    return grouped.agg(binned.decode(mean).alias("pred"))


def _bin_and_index_rows(
    binned: Binned, test: Design
) -> tuple[DataFrame, dict[int, int]]:
    """Return complete rows, binned and indexed by ``_block`` and ``_place``, and resample sizes."""
    df = binned.encode(test.rows.where("complete").drop("complete"))
    df = materialize(df.withColumn("_place", monotonically_increasing_id()))
    row_counts = dict(count_by(df, [RESAMPLE]).collect())
    row_offset = monotonically_increasing_id() % _IDS_PER_PARTITION
    position_cols = {"_block": spark_partition_id(), "_place": row_offset}
    return (
        materialize(
            partition_into_blocks(df, ["_place"], row_counts).withColumns(position_cols)
        ),
        row_counts,
    )
