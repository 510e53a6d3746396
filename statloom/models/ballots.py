"""Aggregate tree votes without creating a Spark row per vote.

A vote record covers one ``_block``, which has ``_seats`` slots, one per (row, candidate) pair.
``_values`` holds three packed arrays: delta-encoded slot indices, tree counts, and vote sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.models.blocks import pack, unpack

VOTES_SCHEMA = "_block int, _seats long, _values array<binary>"
_VOTES_ARROW_SCHEMA = pa.schema(
    {"_block": pa.int32(), "_seats": pa.int64(), "_values": pa.list_(pa.binary())}
)


def make_vote_record(
    block_id: int,
    num_slots: int,
    slots: np.ndarray,
    tree_counts: np.ndarray,
    votes: np.ndarray,
) -> dict:
    """Build a packed vote record for the given ``slots`` of a block, which must be ascending."""
    values = np.diff(slots, prepend=0), tree_counts, votes
    return {"_block": block_id, "_seats": num_slots, "_values": list(map(pack, values))}


def to_vote_table(records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, _VOTES_ARROW_SCHEMA)


def merge_votes(votes_df: DataFrame, num_blocks: int) -> DataFrame:
    """Merge vote records into a single record for each block in the input."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in _sum_votes_by_block(batches):
            yield from to_vote_table([make_vote_record(*sums)]).to_batches()

    return votes_df.repartitionById(num_blocks, "_block").mapInArrow(
        merge_partition, VOTES_SCHEMA
    )


def count_votes(votes_df: DataFrame, num_blocks: int, num_candidates: int) -> DataFrame:
    """Return total ``_trees`` and ``_votes`` per ``_block``, ``_place`` and ``_candidate``."""
    names = ["_block", "_place", "_candidate", "_trees", "_votes"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, _, slots, tree_counts, votes in _sum_votes_by_block(batches):
            columns = [
                np.full(len(slots), block_id),
                *np.divmod(slots, num_candidates),
                tree_counts,
                votes,
            ]
            yield from pa.table(columns, names).to_batches(2**16)

    schema = ", ".join(f"{name} long" for name in names)
    return votes_df.repartitionById(num_blocks, "_block").mapInArrow(
        aggregate_partition, schema
    )


def _sum_votes_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block's vote totals as arguments for `make_vote_record`."""
    totals = {}
    for batch in batches:
        for block_id, num_slots, values in zip(*batch.to_pydict().values()):
            if block_id not in totals:
                totals[block_id] = np.zeros((2, num_slots), np.int64)
            # Resamples that share a block end at different slots, so pad the totals as needed.
            if (padding := num_slots - totals[block_id].shape[1]) > 0:
                totals[block_id] = np.pad(totals[block_id], [(0, 0), (0, padding)])
            slot_deltas, *increments = map(unpack, values)
            slots = slot_deltas.cumsum()
            for total, increment in zip(totals[block_id], increments):
                np.add.at(total, slots, increment)
    for block_id, (tree_counts, votes) in totals.items():
        slots = np.flatnonzero(tree_counts)
        yield block_id, len(tree_counts), slots, tree_counts[slots], votes[slots]
