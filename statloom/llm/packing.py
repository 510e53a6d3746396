"""Pack documents into training windows using Karmarkar-Karp multiway differencing.

Documents are split into full windows and a shorter remainder. Spark hash-partitions the pieces, and
each task packs the remainders into windows of nearly equal load, one bounded batch at a time.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
    xxhash64,
)

from statloom.llm.batches import Batches, Columns, map_batches, slice_batches
from statloom.llm.documents import doc_id, total_text_bytes, text_or_empty
from statloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, runs
from statloom.llm.tokenizing import DocumentEncoder, to_uint32_binary

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_TASK_BYTES = 2**25
_SEQUENCES_PER_TASK = 2**32

# A window in a partial partition, as (total load, item indices).
Window = tuple[int, list[int]]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    batch_pieces: int = 8192,
) -> DataFrame:
    """Tokenize documents and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence (without gaps), and
    its token ``ids`` as little-endian uint32. Only documents longer than a sequence are split.
    Sequence ids are unique but not consecutive. About ``batch_pieces`` pieces are packed at a time.

    Every document ends with ``end_id``, so a null or empty text yields a single-token piece. All
    rows are packed, including duplicates and rows with a null id. Other columns are ignored, and
    empty input gives no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)
    dtype = encoder.dtype

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), capacity
            )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in _rebatch(batches, batch_pieces):
            lengths = batch["length"].to_numpy()
            windows = assign_windows(lengths, capacity)
            yield dict(zip(batch.column_names, batch.columns)) | {
                "sequence_id": next_sequence_id + windows,
                "offset": _offsets_in_windows(windows, lengths),
                "ids": to_uint32_binary(Ragged.of_bytes(batch["ids"], dtype)),
            }
            next_sequence_id += int(windows.max()) + 1

    pieces = map_batches(
        docs.select(doc_id(), text_or_empty()),
        tokenize_and_split,
        f"{_PIECE_SCHEMA}, ids binary",
    )
    piece_hash = xxhash64("doc_id", "start", "ids")
    n_partitions = max(1, math.ceil(total_text_bytes(docs) / _TASK_BYTES))
    # Sort on all columns so that a retried task builds the same sequences.
    shuffled = pieces.repartition(n_partitions, piece_hash).sortWithinPartitions(
        piece_hash, *pieces.columns
    )
    return map_batches(
        shuffled,
        pack_partition,
        f"{_PIECE_SCHEMA}, sequence_id long, offset long, ids binary",
    )


def build_training_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based window index of each piece.

    Differencing starts with the fewest windows that could hold the pieces. Windows within capacity
    are finalized, and the pieces of any overfull windows are repacked into more windows.
    """
    finalized = [[piece] for piece in np.flatnonzero(lengths == capacity).tolist()]
    pending = np.flatnonzero(lengths < capacity).tolist()
    while pending:
        pieces, sizes, pending = pending, lengths[pending].tolist(), []
        for load, items in largest_differencing(
            sizes, math.ceil(sum(sizes) / capacity)
        ):
            if load <= capacity:
                finalized.append([pieces[item] for item in items])
            else:
                pending += [pieces[item] for item in items]
    window_pieces = Ragged.of_rows(finalized, np.int64)
    return window_pieces.owners()[np.argsort(window_pieces.values)]


def largest_differencing(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most ``n_windows`` windows of nearly equal load.

    Each item starts as its own partial partition. The two partitions with the largest difference
    between maximum and minimum load are merged, pairing heavy windows with light ones, until one
    remains. Each is a heap of its non-empty windows, so a merge pops only the windows it combines.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = partitions[0]
        max_load = max(max_load, other_max_load)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        n_merges = len(windows) + len(other_windows) - n_windows
        if n_merges > 0:
            other_windows.sort()
            for i in reversed(range(n_merges)):
                load, items = heapq.heappop(windows)
                items += other_windows[i][1]
                other_windows[i] = (load + other_windows[i][0], items)
                max_load = max(max_load, other_windows[i][0])
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heapreplace(
            partitions, (min_load - max_load, tiebreaker, max_load, windows)
        )
    return partitions[0][3] if partitions else []


def _split_into_pieces(doc_ids: pa.Array, tokens: Ragged, capacity: int) -> Columns:
    piece_counts = -(-tokens.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    pieces = Ragged(
        tokens.values,
        np.append(tokens.starts[doc_indices] + starts, len(tokens.values)),
    )
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": pieces.lengths,
        "doc_tokens": tokens.lengths[doc_indices],
        "ids": pieces.to_binary(),
    }


def _rebatch(batches: Batches, batch_size: int) -> Batches:
    """Yield batches of ``batch_size`` rows.

    A small remainder would pack poorly, so it is merged into the last batch.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > batch_size + batch_size // 2:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def _offsets_in_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(windows, kind="stable")
    batch_offsets = lengths_to_offsets(lengths[order])[:-1]
    window_starts, piece_counts = runs(windows[order])
    offsets = np.empty_like(batch_offsets)
    offsets[order] = batch_offsets - np.repeat(
        batch_offsets[window_starts], piece_counts
    )
    return offsets
