"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized batch processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, gap: int = 0
) -> tuple[np.ndarray, ...]:
    """Sort half-open spans and merge those that overlap or are at most ``gap`` apart."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1] + gap
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls.of_lengths(np.fromiter(chain.from_iterable(rows), dtype), lengths)

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Reinterpret a string or binary column as ``dtype`` values. Nulls become empty rows."""
        filled = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.ListArray, field: str | None = None) -> "Ragged":
        """Convert an array column, or one field of an array of structs. Nulls become empty rows."""
        flat = column.flatten() if field is None else column.flatten().field(field)
        lengths = pc.fill_null(column.value_lengths(), 0).to_numpy()
        return cls.of_lengths(flat.to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"]) -> "Ragged":
        bases = np.cumsum([len(part.values) for part in parts])
        shifted_offsets = (
            part.offsets[1:] + base for part, base in zip(parts[1:], bases)
        )
        offsets = np.concatenate([parts[0].offsets, *shifted_offsets])
        return cls(np.concatenate([part.values for part in parts]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return self.cut(self.offsets[row_indices], self.offsets[row_indices + 1])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return a ragged array with one row per ``[start, end)`` span of ``values``."""
        lengths = ends - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return a copy with the given spans of ``values`` removed.

        Spans must be sorted and disjoint, and must not cross row boundaries.
        """
        bounds = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(bounds, prepend=0, append=len(self.values))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        n_removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Ragged(self.values[keep_mask], self.offsets - n_removed_before)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def window_starts(self, width: int) -> "Ragged":
        """Return the flat start positions of each row's sliding windows of ``width`` values."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged.of_lengths(concat_ranges(self.starts, counts), counts)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        data = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * data.itemsize),
            pa.py_buffer(data.view("u1")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)
