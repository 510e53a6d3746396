"""Find repeated byte strings using the LCP interval tree of an enhanced suffix array.

Suffixes with a common prefix form a longest common prefix (LCP) interval of the suffix array. These
intervals nest into a tree, which is traversed in a single stack-based pass. An interval is a
maximal repeat if it is left-diverse, meaning its suffixes are not all preceded by the same byte.
It contains every occurrence of the repeat, not just adjacent pairs in the array.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from statloom.llm.batches import Batches, Columns, map_batches, slice_batches
from statloom.llm.documents import unwrap_rows, schema_with_row
from statloom.llm.hashing import hash_windows
from statloom.llm.ragged import Ragged, runs
from statloom.llm.repeats import (
    SPANS_TYPE,
    SpanCoverage,
    find_repeat_occurrences,
    with_repeated_spans,
)
from statloom.llm.segments import ByteSymbols, Repeats, RepeatSearch

# Sentinel for differing preceding bytes. Also marks the start of a text, which is always diverse.
_DIVERSE = -1
_SORTED_BYTES = 2**23


def repeat_groups(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_bytes`` bytes.

    Columns: ``repeat_id`` (a digest of the string), ``doc_id``, ``start``, ``length`` and
    ``is_first``. Repeats are maximal within segments shorter than ``2 * min_bytes``, so a longer
    repeat is reported as a chain of overlapping groups. See `remove_repeated_bytes` for edge cases.
    """
    return find_repeat_occurrences(
        docs, RepeatSearch(ByteSymbols, maximal_repeats, min_bytes)
    )


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also starts earlier.

    Occurrences are ordered by document id, then by offset. Adds ``n_bytes``, ``n_removed``, the
    merged ``removed`` spans and the ``kept`` bytes, which are binary because a span boundary may
    split a multi-byte character.

    Nothing is removed from null or short texts. Null ids sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text are treated as one document, not as
    repeats of each other. Empty input produces empty output.
    """
    search = RepeatSearch(ByteSymbols, maximal_repeats, min_bytes)
    rows = with_repeated_spans(docs, search, keep_first=True)

    def remove_spans(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, ["row", "text"]):
            texts = Ragged.of_bytes(batch["row"].field("text"))
            coverage = SpanCoverage(batch["spans"], texts.offsets)
            yield {
                "row": batch["row"],
                "n_bytes": texts.lengths,
                "n_removed": coverage.totals,
                "removed": coverage.lists,
                "kept": texts.without(coverage.starts, coverage.ends).to_binary(),
            }

    schema = schema_with_row(
        rows, f"n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    return unwrap_rows(map_batches(rows, remove_spans, schema), schema.names[1:])


def maximal_repeats(
    texts: Ragged, suffixes: np.ndarray, min_bytes: int
) -> Iterator[Repeats]:
    """Yield maximal repeats among the given suffixes of short texts, in bounded-size chunks."""
    prev_bytes = np.roll(texts.values, 1).astype(np.int16)
    prev_bytes[texts.starts] = _DIVERSE
    blocks = _candidate_blocks(
        hash_windows(texts.values, min_bytes), suffixes, prev_bytes
    )
    chunk_size = _SORTED_BYTES // int(texts.lengths.max())
    for first, count in zip(*runs(blocks.starts // chunk_size)):
        chunk = blocks.values[blocks.offsets[first] : blocks.offsets[first + count]]
        suffix_array, lcp = enhanced_suffix_array(texts, chunk)
        lcp[lcp < min_bytes] = 0
        intervals = list(
            left_diverse_intervals(lcp.tolist(), prev_bytes[suffix_array].tolist())
        )
        lengths, starts, ends = np.array(intervals, np.int64).reshape(-1, 3).T
        yield Repeats(
            lengths,
            Ragged.of_lengths(suffix_array, [len(suffix_array)]).cut(starts, ends),
        )


def enhanced_suffix_array(
    texts: Ragged, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes in lexicographic order and the LCP length of each with its successor."""
    lengths = texts.offsets[texts.rows_at(suffixes) + 1] - suffixes
    width = int(lengths.max()) + 1
    suffix_bytes = sliding_window_view(np.pad(texts.values, (0, width)), width)[
        suffixes
    ]
    suffix_bytes *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    order = np.lexsort((lengths, suffix_bytes.view(f"S{width}").ravel()))
    suffix_bytes = suffix_bytes[order]
    lengths = lengths[order]
    mismatches = suffix_bytes[1:] != suffix_bytes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return suffixes[order], np.append(lcp, 0)


def left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start and end of each left-diverse LCP interval.

    The stack holds the open intervals, each with the byte preceding all its suffixes so far, or
    ``_DIVERSE`` if they differ. When an interval closes, that value propagates to its parent.
    """
    stack = [(0, 0, _DIVERSE)]
    for position, (depth, left_byte) in enumerate(zip(lcp, prev_bytes)):
        start = position
        while stack[-1][0] > depth:
            length, start, interval_byte = stack.pop()
            if left_byte != interval_byte or left_byte == _DIVERSE:
                left_byte = _DIVERSE
                yield length, start, position + 1
        length, interval_start, interval_byte = stack[-1]
        if length < depth:
            stack.append((depth, start, left_byte))
        elif left_byte != interval_byte:
            stack[-1] = (length, interval_start, _DIVERSE)


def _candidate_blocks(
    prefix_hashes: np.ndarray, suffixes: np.ndarray, prev_bytes: np.ndarray
) -> Ragged:
    """Group suffixes by prefix hash, pruning blocks that cannot contain a left-diverse interval."""
    suffixes = suffixes[np.argsort(prefix_hashes[suffixes])]
    run_starts, sizes = runs(prefix_hashes[suffixes])
    blocks = Ragged.of_lengths(suffixes, sizes)
    left_bytes = prev_bytes[suffixes]
    is_diverse = (left_bytes != np.repeat(left_bytes[run_starts], sizes)) | (
        left_bytes == _DIVERSE
    )
    return blocks.take(np.flatnonzero((sizes > 1) & (blocks.count(is_diverse) > 0)))
