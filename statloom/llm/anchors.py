"""Split texts into overlapping segments so that identical passages share a grouping key.

A window's anchor is its minimizer (lowest-hash substring), so identical windows have the same
anchor. A segment covers a run of consecutive windows that share the same anchor occurrence.
"""

from typing import NamedTuple

import numpy as np

from statloom.llm.hashing import hash_windows
from statloom.llm.ragged import Ragged, run_start_mask

MAX_WINDOW = 2**15

# Process windows in blocks small enough to fit in the CPU cache and use 16-bit positions.
_BLOCK_SIZE = 2**15
_POSITIONS = np.arange(2**16, dtype=np.uint32)


class Segments(NamedTuple):
    """Parallel arrays of each segment's anchor hash, flat symbol offset and window count."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def among(self, anchors: np.ndarray) -> "Segments":
        mask = np.isin(self.anchors, anchors)
        return Segments(*(column[mask] for column in self))


def anchor_width(window: int) -> int:
    """Return a width long enough to make chance matches rare, yet short enough for long runs."""
    return max(1, window // 4)


def expected_segments(n_symbols: int, window: int) -> int:
    return 2 * n_symbols // (window - anchor_width(window) + 2)


def split_into_segments(symbols: Ragged, window: int) -> Segments:
    """Split all rows into segments. Each window of ``window`` symbols belongs to exactly one."""
    width = anchor_width(window)
    n_windows = max(len(symbols.values) - window + 1, 0)
    last_starts = symbols.offsets[1:] - window
    is_boundary = np.zeros(len(symbols.values) + 1, bool)
    is_boundary[symbols.offsets] = is_boundary[
        np.maximum(last_starts + 1, symbols.starts)
    ] = True

    anchors = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    prev_pos = -1
    for offset in range(0, n_windows, _BLOCK_SIZE):
        hashes = hash_windows(
            symbols.values[offset : offset + _BLOCK_SIZE + window - 1], width
        )
        positions = _sliding_argmin(hashes, window - width + 1)
        is_start = run_start_mask(positions)
        is_start[0], prev_pos = offset + int(positions[0]) != prev_pos, offset + int(
            positions[-1]
        )
        local_starts = np.flatnonzero(
            is_start | is_boundary[offset : offset + len(is_start)]
        )
        anchors.append(hashes[positions[local_starts]])
        starts.append(offset + local_starts)

    anchors = np.concatenate(anchors).view(np.int64)
    starts = np.concatenate(starts)
    in_row = starts <= last_starts[symbols.rows_at(starts)]
    return Segments(
        anchors[in_row], starts[in_row], np.diff(starts, append=n_windows)[in_row]
    )


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``span`` hashes, comparing the top 16 bits."""
    minima = (hashes >> 48).astype(np.uint32) << 16 | _POSITIONS[: len(hashes)]
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint16)
