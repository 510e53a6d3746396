"""Near-duplicate document detection with SuperMinHash, LSH banding, verification and union-find.

1. Compute a signature per document and collapse documents with equal shingle sets into one node.
2. Bucket nodes that match on a band of slots. Within each bucket, link the nodes whose full
   signatures pass a similarity prefilter. The connected components are the candidate clusters.
3. Shuffle each candidate's text once, to its cluster, and verify the links on the full shingle
   sets. The connected components of the verified links are the duplicate groups.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id
from xxhash import xxh3_128_digest

from statloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    materialize,
)
from statloom.llm.documents import (
    join_results,
    doc_id,
    doc_key,
    doc_order,
    text_or_empty,
    wrap_rows,
)
from statloom.llm.hashing import mix
from statloom.llm.linking import SimilarityLinker
from statloom.llm.ragged import Ragged
from statloom.llm.repeated import find_repeated_keys
from statloom.llm.superminhash import shingle_sets, compute_signatures
from statloom.operators.joins import attach, join

_DOC_KEYS = ["doc_id", "doc_key"]

# A pair passes the prefilter unless its matching slots fall this many standard deviations short.
_MARGIN_STDDEVS = 5


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    num_bands: int = 32,
    slots_per_band: int = 5,
    block_size: int = 2**20,
) -> DataFrame:
    """Group documents connected by a word-shingle Jaccard similarity of at least ``similarity``.

    Adds ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (true for the
    document with that id). There are no false positives. With the default bands, the false
    negative rate is under 1 in 100,000 for pairs at exactly 0.8, and far lower above that.

    Null texts and texts without words are never linked. Null ids sort last, and a hash breaks ties
    between different texts with the same id. Rows with the same id and text count as one document
    and get the same result. Empty input produces empty output.
    """
    groups = _find_duplicate_groups(
        docs, similarity, shingle_words, num_bands, slots_per_band, block_size
    )
    return join_results(wrap_rows(docs), groups.drop("n_rows"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    num_bands: int = 32,
    slots_per_band: int = 5,
    block_size: int = 2**20,
) -> DataFrame:
    """Return exactly one unchanged row per `group_near_duplicates` group, even if rows repeat."""
    groups = _find_duplicate_groups(
        docs, similarity, shingle_words, num_bands, slots_per_band, block_size
    ).where("kept")
    unique_keys, duplicate_keys = (
        groups.where(f"n_rows {op} 1").select(*_DOC_KEYS) for op in "=>"
    )
    deduplicated = join(wrap_rows(docs), unique_keys, _DOC_KEYS, "left_semi")
    if not duplicate_keys.isEmpty():
        duplicate_rows = join(wrap_rows(docs), duplicate_keys, _DOC_KEYS, "left_semi")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(_DOC_KEYS)
        )
    return deduplicated.select("row.*")


def _find_duplicate_groups(
    docs: DataFrame,
    similarity: float,
    width: int,
    num_bands: int,
    slots_per_band: int,
    block_size: int,
) -> DataFrame:
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    num_slots = num_bands * slots_per_band
    sketches = materialize(_compute_sketches(docs, width, num_slots))
    by_set = sketches.where(col("size") > 0).groupBy("set_id", "size", "signature")
    nodes = by_set.agg(
        F.min(doc_order()).alias("first"), F.max("weight").alias("weight")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    def with_signature(df: DataFrame) -> DataFrame:
        return df.join(nodes.select("node", col("signature").alias("payload")), "node")

    def with_text(df: DataFrame) -> DataFrame:
        keyed_nodes = df.join(
            nodes.select("node", "first.doc_id", "first.doc_key"), "node"
        )
        texts = docs.select(doc_id(), doc_key(), text_or_empty().alias("payload"))
        joined = attach(texts, keyed_nodes, _DOC_KEYS, "inner").drop(*_DOC_KEYS)
        return joined.dropDuplicates(df.columns) if has_duplicate_rows else joined

    documents = sketches.groupBy(*_DOC_KEYS, "set_id", "size").agg(
        count("*").alias("n_rows")
    )
    documents = materialize(documents)
    has_duplicate_rows = documents.where(col("n_rows") > 1).count() > 0

    prefilter_linker = SimilarityLinker(
        with_signature,
        _slot_sets,
        _prefilter_threshold(similarity, num_slots),
        block_size,
    )
    candidate_clusters = prefilter_linker.components(
        _build_lsh_buckets(nodes, num_bands, num_slots)
    )
    root_nodes = candidate_clusters.select(col("root").alias("node"), "root").distinct()
    candidates = candidate_clusters.union(root_nodes).withColumnRenamed("root", "group")
    candidates = materialize(
        candidates.join(nodes.select("node", "size", "weight"), "node")
    )
    exact_linker = SimilarityLinker(
        with_text, partial(shingle_sets, width=width), threshold, block_size
    )

    components = nodes.join(exact_linker.components(candidates), "node", "left")
    components = materialize(
        components.select("set_id", "first", coalesce("root", "node").alias("root"))
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    set_representatives = attach(
        components.drop("first"), representatives, ["root"]
    ).drop("root")
    representative = coalesce("leader", doc_order())
    return materialize(
        attach(documents, set_representatives, ["set_id"]).select(
            *_DOC_KEYS,
            "n_rows",
            col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            (representative == doc_order()).alias("kept"),
        )
    )


def _compute_sketches(docs: DataFrame, width: int, num_slots: int) -> DataFrame:
    """Compute each row's shingle set size, set digest and signature (16 bits per slot)."""

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            truncated_signatures = (
                compute_signatures(sets, num_slots).astype(np.uint16).ravel()
            )
            yield {name: batch[name] for name in _DOC_KEYS} | {
                "size": sets.lengths,
                "weight": np.maximum(
                    sets.lengths, Ragged.of_bytes(batch["text"]).lengths // 6
                ),
                "set_id": list(map(xxh3_128_digest, sets.rows())),
                "signature": Ragged(
                    truncated_signatures, num_slots * np.arange(len(sets) + 1)
                ).to_binary(),
            }

    schema = "doc_id long, doc_key long, size long, weight long, set_id binary, signature binary"
    return map_batches(
        docs.select(doc_id(), doc_key(), text_or_empty()), sketch_batches, schema
    )


def _build_lsh_buckets(nodes: DataFrame, num_bands: int, num_slots: int) -> DataFrame:
    """Return the members of all LSH buckets with at least two nodes."""

    def hash_bands(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            values = Ragged.of_bytes(batch["signature"], np.uint16).values
            keys = mix(np.tile(np.arange(num_bands), len(batch)))
            for slot in values.reshape(len(keys), -1).T:
                keys = mix(keys ^ slot)
            yield keys, np.repeat(batch["owner"].to_numpy(), num_bands)

    node_signatures = nodes.select(col("node").alias("owner"), "signature")
    members = materialize(
        find_repeated_keys(node_signatures, hash_bands, num_bands * nodes.count())
    ).toDF("group", "node")
    return members.withColumns(
        dict.fromkeys(["size", "weight"], lit(num_slots).cast("long"))
    )


def _slot_sets(column: pa.Array) -> Ragged:
    """Encode signatures as sets of (slot, value) pairs, which intersect on matching slots."""
    signatures = Ragged.of_bytes(column, np.uint16)
    slot_indices = np.tile(
        np.arange(signatures.lengths[0], dtype=np.uint64), len(signatures)
    )
    return Ragged(slot_indices << 16 | signatures.values, signatures.offsets)


def _prefilter_threshold(similarity: float, num_slots: int) -> Fraction:
    """Return the minimum Jaccard similarity of two `_slot_sets` required to compare their texts."""
    stddev = math.sqrt(num_slots * similarity * (1 - similarity))
    min_matches = max(
        1, math.floor(num_slots * similarity - _MARGIN_STDDEVS * stddev) - 2
    )
    return Fraction(min_matches, 2 * num_slots - min_matches)
