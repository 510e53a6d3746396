"""Find repeated word sequences using prefix-partitioned suffix trees.

Suffixes are partitioned by increasingly long prefixes until each group fits a memory budget. The
subtree under each prefix is then built independently, top-down. An internal node is reported as a
maximal repeat if its string depth is at least the window size and it is left-diverse, meaning its
suffixes are not all preceded by the same word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from statloom.llm.batches import Batches, Columns, map_batches, slice_batches
from statloom.llm.documents import unwrap_rows, schema_with_row
from statloom.llm.ragged import Ragged, runs
from statloom.llm.repeats import (
    SPANS_TYPE,
    SpanCoverage,
    find_repeat_occurrences,
    with_repeated_spans,
)
from statloom.llm.segments import Repeats, RepeatSearch, WordSymbols
from statloom.llm.words import Words

_SUBTREE_SUFFIXES = 2**16

# Number of words compared per step when traversing an edge.
_STRIDE = 32


def repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``window`` words.

    Columns: ``repeat_id``, ``doc_id``, ``start`` and ``length`` in words, and ``is_first``. A
    repeat longer than ``2 * window`` words is reported as a chain of overlapping groups.
    """
    return find_repeat_occurrences(docs, RepeatSearch(WordSymbols, deep_nodes, window))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    keep_first: bool = False,
    subtree_suffixes: int = _SUBTREE_SUFFIXES,
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also occurs elsewhere.

    With ``keep_first``, the occurrence with the smallest id and start is retained. Adds
    ``n_words``, ``n_removed``, the merged ``removed`` word spans, and ``kept_text``: the original
    text with only those words and their trailing whitespace removed.

    Nothing is removed from null or short texts; a null text gives an empty ``kept_text``. Rows with
    the same id and text are treated as one document, not as repeats of each other. Null is treated
    as a regular id. Empty input produces empty output.
    """
    search = RepeatSearch(
        WordSymbols, partial(deep_nodes, budget=subtree_suffixes), window
    )
    rows = with_repeated_spans(docs, search, keep_first)

    def remove_spans(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, ["row", "text"]):
            texts = Ragged.of_bytes(batch["row"].field("text"))
            words = Words.of(texts)
            coverage = SpanCoverage(batch["spans"], words.offsets)
            next_word_starts = np.append(words.starts, len(texts.values))[coverage.ends]
            ends = np.minimum(next_word_starts, texts.offsets[coverage.docs + 1])
            deduped_texts = texts.without(words.starts[coverage.starts], ends)
            yield {
                "row": batch["row"],
                "n_words": np.diff(words.offsets),
                "n_removed": coverage.totals,
                "removed": coverage.lists,
                "kept_text": deduped_texts.to_binary().view(pa.string()),
            }

    schema = schema_with_row(
        rows, f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"
    )
    return unwrap_rows(map_batches(rows, remove_spans, schema), schema.names[1:])


def deep_nodes(
    texts: Ragged, suffixes: np.ndarray, window: int, budget: int = _SUBTREE_SUFFIXES
) -> Iterator[Repeats]:
    """Yield maximal repeats of at least ``window`` symbols among the given suffixes."""
    codes = pa.array(texts.values).dictionary_encode().indices.to_numpy()
    # Delimit the texts with unique sentinels so matches cannot cross text boundaries.
    delimited = np.insert(codes, texts.offsets, -1 - np.arange(len(texts) + 1))
    symbols = np.pad(delimited, (0, _STRIDE), constant_values=-1)
    original_positions = np.cumsum(symbols >= 0) - 1
    suffixes = suffixes + texts.rows_at(suffixes) + 1
    for group, depth in prefix_groups(symbols, suffixes, budget, window):
        for depths, nodes in _subtree_levels(symbols, group, depth):
            repeat_idx = np.flatnonzero(depths >= window)
            leaves = nodes.take(repeat_idx)
            yield Repeats(
                depths[repeat_idx],
                Ragged(original_positions[leaves.values], leaves.offsets),
            )


def prefix_groups(
    symbols: np.ndarray, suffixes: np.ndarray, budget: int, max_depth: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield groups of fewer than ``2 * budget`` suffixes, each with its shared prefix length.

    Frequent prefixes are extended one symbol at a time, while rare ones are batched together.
    Extension stops at ``max_depth`` even if the group is over budget, since going further would
    split a repeat's occurrences across groups.
    """
    stack = [(suffixes, 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) <= budget or depth == max_depth:
            yield group, depth
            continue
        parent = Ragged.of_lengths(group, [len(group)])
        children, _ = _expand_children(symbols, parent, np.array([depth]))
        is_rare = children.lengths <= budget
        rare = children.take(np.flatnonzero(is_rare))
        for first, count in zip(*runs(rare.starts // budget)):
            yield rare.values[rare.offsets[first] : rare.offsets[first + count]], depth
        for child in np.flatnonzero(~is_rare):
            stack.append((children.take(np.array([child])).values, depth + 1))


def _subtree_levels(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield the string depths and leaves of a subtree's left-diverse internal nodes, by level.

    Nodes that are not left-diverse are pruned, since none of their descendants can be.
    """
    nodes = Ragged.of_lengths(suffixes, [len(suffixes)])
    depths = np.array([depth])
    while len(nodes):
        left_symbols = symbols[nodes.values - 1]
        is_diverse = (
            left_symbols != np.repeat(left_symbols[nodes.starts], nodes.lengths)
        ) | (left_symbols < 0)
        diverse_idx = np.flatnonzero(
            (nodes.count(is_diverse) > 0) & (nodes.lengths > 1)
        )
        nodes = nodes.take(diverse_idx)
        depths = _follow_edges(symbols, nodes, depths[diverse_idx])
        yield depths, nodes
        nodes, depths = _expand_children(symbols, nodes, depths)


def _follow_edges(symbols: np.ndarray, nodes: Ragged, depths: np.ndarray) -> np.ndarray:
    """Return the depth at which each node's suffixes first differ or end."""
    windows = sliding_window_view(symbols, _STRIDE)
    active_idx = np.arange(len(nodes))
    while len(active_idx):
        leaves = nodes.take(active_idx)
        lookahead = windows[
            leaves.values + np.repeat(depths[active_idx], leaves.lengths)
        ]
        mismatches = (
            lookahead != np.repeat(lookahead[leaves.starts], leaves.lengths, axis=0)
        ) | (lookahead < 0)
        match_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), _STRIDE
        )
        steps = np.minimum.reduceat(match_lengths, leaves.starts)
        depths[active_idx] += steps
        active_idx = active_idx[steps == _STRIDE]
    return depths


def _expand_children(
    symbols: np.ndarray, nodes: Ragged, depths: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the nodes' non-leaf children and the depth of each child's first edge symbol."""
    parents = nodes.owners()
    next_symbols = symbols[nodes.values + depths[parents]]
    order = np.argsort(parents << 32 | next_symbols.view(np.uint32))
    parents = parents[order]
    next_symbols = next_symbols[order]
    run_starts, sizes = runs(parents, next_symbols)
    internal_idx = np.flatnonzero((sizes > 1) & (next_symbols[run_starts] >= 0))
    children = Ragged.of_lengths(nodes.values[order], sizes).take(internal_idx)
    return children, depths[parents[run_starts[internal_idx]]] + 1
