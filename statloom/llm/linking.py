"""Link similar sets within candidate groups of any size, without materializing all pairs.

Each task processes whole groups and returns only a spanning forest of their links. A group too
large for one task is hash-partitioned into blocks twice with different salts, which connects nearly
all of a true cluster in linear time. Members outside the group's largest cluster are then compared
with that cluster, which catches duplicates that are similar only to their original. Only the
remaining members need a tiled pairwise comparison with the others, so no link is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from statloom.llm.batches import (
    Batches,
    Columns,
    map_groups,
    slice_batches,
    materialize,
)
from statloom.llm.components import EDGE_SCHEMA, connected_components, star_edges
from statloom.llm.hashing import mix
from statloom.llm.ragged import Ragged, run_start_mask
from statloom.llm.repeated import find_repeated_keys
from statloom.operators.joins import attach, join


@dataclass(frozen=True)
class SimilarityLinker:
    """Links nodes whose sets have a Jaccard similarity of at least ``threshold``.

    ``fetch`` adds the ``payload`` of each row's ``node``, and ``sets_of`` converts payloads to sets
    of 64-bit elements. Each task loads about two blocks of ``block_size`` elements.
    """

    fetch: Callable[[DataFrame], DataFrame]
    sets_of: Callable[[pa.Array], Ragged]
    threshold: Fraction
    block_size: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return the `connected_components` of the links between nodes in the same ``group``.

        Each member needs its set's ``size`` and a ``weight``, the payload size in elements.
        """
        large_groups = materialize(
            self._blocks(members, "blocks").where(col("blocks") > 1)
        )
        if large_groups.isEmpty():
            return connected_components(
                self._links(members.withColumn("task", col("group")))
            )
        with_blocks = join(
            members, large_groups, ["group"], "left", unique=True
        ).fillna({"blocks": 1})
        salts = explode(sequence(lit(1), least("blocks", lit(2))))
        block_id = pmod(xxhash64("dealing", "node"), "blocks")
        assignments = with_blocks.withColumn("dealing", salts).withColumn(
            "task", _task("dealing", block_id)
        )
        components = connected_components(self._links(assignments))

        outside, inside = _split_off_largest_cluster(
            with_blocks.where(col("blocks") > 1).drop("blocks"), components
        )
        if outside.isEmpty():
            return components
        components = connected_components(
            components.union(self._links(self._tiles_between(outside, inside)))
        )

        remaining, merged = _split_off_largest_cluster(outside, components)
        if remaining.isEmpty():
            return components
        tiles = self._tiles_among(self._hopeful(remaining))
        tiles = tiles.union(self._tiles_between(remaining, merged))
        return connected_components(components.union(self._links(tiles)))

    def _links(self, assignments: DataFrame) -> DataFrame:
        to_sets, threshold = self.sets_of, self.threshold

        def link_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            nodes = batch["node"].to_numpy()
            parents = link_similar(
                batch["task"].to_numpy(), to_sets(batch["payload"]), threshold
            )
            yield star_edges(nodes, nodes[parents])

        with_payload = self.fetch(assignments.select("task", "node")).select(
            "task", "node", "payload"
        )
        return map_groups(
            with_payload, "task", link_batch, EDGE_SCHEMA, then_by=["node"]
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Filter to members that overlap enough with the rest of their group to possibly match."""
        to_sets = self.sets_of
        keyed = members.withColumn("owner", xxhash64("group", "node"))

        def extract_elements(
            batches: Batches,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in slice_batches(batches, "payload"):
                sets = to_sets(batch["payload"])
                groups, owners = (
                    batch[name].to_numpy()[sets.owners()] for name in ("group", "owner")
                )
                yield sets.values ^ mix(groups), owners

        n_elements = members.agg(F.sum("size")).first()[0]
        shared_counts = (
            find_repeated_keys(self.fetch(keyed), extract_elements, n_elements)
            .groupBy("owner")
            .count()
        )
        scaled_min_overlap = col("size") * self.threshold.numerator
        can_match = col("count") * self.threshold.denominator >= scaled_min_overlap
        return materialize(
            keyed.join(shared_counts, "owner").where(can_match).select(*members.columns)
        )

    def _tiles_between(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Assign nodes to tasks so that every ``left``/``right`` pair in a group shares a task."""
        grid = materialize(
            self._blocks(left, "rows").join(self._blocks(right, "columns"), "group")
        )
        assignments = [
            join(side, grid, ["group"], unique=True)
            .withColumns(
                {
                    axis: _node_block_id(f"{axis}s"),
                    other_axis: _explode_block_ids(f"{other_axis}s"),
                }
            )
            .select(_task("row", "column"), "node")
            for side, axis, other_axis in (
                (left, "row", "column"),
                (right, "column", "row"),
            )
        ]
        return assignments[0].union(assignments[1])

    def _tiles_among(self, members: DataFrame) -> DataFrame:
        """Assign nodes to tasks so that every pair of members in a group shares a task."""
        with_blocks = attach(members, self._blocks(members, "blocks"), ["group"])
        block_pairs = with_blocks.withColumns(
            {"own": _node_block_id("blocks"), "other": _explode_block_ids("blocks")}
        )
        tile = least("own", "other"), greatest("own", "other")
        return block_pairs.select(_task(lit("among"), *tile), "node")

    def _blocks(self, members: DataFrame, output_col: str) -> DataFrame:
        n_blocks = least(ceil(F.sum("weight") / self.block_size), count("*"))
        return members.groupBy("group").agg(n_blocks.alias(output_col))


def link_similar(groups: np.ndarray, sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Return each set's parent in a spanning forest of its group's similarity graph.

    Roots are their own parents. Each iteration compares one seed per group with the group's
    unlinked sets and adds the matches to the frontier of future seeds. A group of near-duplicates
    therefore takes one pass, and sets with too many unique elements are never compared.
    """
    encoded = pa.array(
        sets.values ^ np.repeat(mix(groups), sets.lengths)
    ).dictionary_encode()
    sets, sizes = Ragged(encoded.indices.to_numpy(), sets.offsets), sets.lengths
    shared_counts = sets.count(np.bincount(sets.values)[sets.values] > 1)
    numerator, denominator = threshold.as_integer_ratio()
    is_unlinked = shared_counts * denominator >= sizes * numerator
    groups = np.cumsum(run_start_mask(groups))
    parents = np.arange(len(sets))
    is_in_seed = np.zeros(len(encoded.dictionary), bool)
    group_seeds = np.zeros(groups[-1] + 1, np.int64)
    frontier = candidates = np.empty(0, np.int64)
    while len(unlinked := np.flatnonzero(is_unlinked)):
        seed_pool = np.concatenate(
            [frontier[np.isin(groups[frontier], groups[unlinked])], unlinked]
        )
        seed_indices = np.unique(groups[seed_pool], return_index=True)[1]
        seeds = seed_pool[seed_indices]
        frontier = np.delete(seed_pool, seed_indices)
        group_seeds[groups[seeds]], frontier = seeds, frontier[~is_unlinked[frontier]]
        is_unlinked[seeds] = False
        if not len(unlinked) <= len(candidates) <= 1.25 * len(unlinked):
            candidates = unlinked
            elements = sets.take(unlinked)
        seed_elements = sets.take(seeds).values
        is_in_seed[seed_elements] = True
        overlap = np.add.reduceat(
            is_in_seed[elements.values], elements.starts, dtype=np.int64
        )
        is_in_seed[seed_elements] = False
        union = sizes[candidates] + sizes[group_seeds[groups[candidates]]] - overlap
        linked = candidates[
            is_unlinked[candidates] & (overlap * denominator >= union * numerator)
        ]
        parents[linked], is_unlinked[linked] = group_seeds[groups[linked]], False
        frontier = np.concatenate([frontier, linked])
    return parents


def _split_off_largest_cluster(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split members into those outside their group's largest cluster and those inside it."""
    with_root = members.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    cluster_sizes = with_root.groupBy("group", "root").count()
    largest = cluster_sizes.groupBy("group").agg(
        max_by("root", "count").alias("largest")
    )
    joined = materialize(attach(with_root, largest, ["group"]))
    is_inside = col("root") == col("largest")
    return tuple(
        joined.where(cond).select(*members.columns) for cond in (~is_inside, is_inside)
    )


def _task(*tile: Column | str) -> Column:
    return xxhash64("group", *tile).alias("task")


def _node_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), block_count_col)


def _explode_block_ids(block_count_col: str) -> Column:
    return explode(sequence(lit(0), col(block_count_col) - 1))
