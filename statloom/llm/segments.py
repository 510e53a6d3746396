"""Executor-side substring deduplication: split documents into segments and find repeated spans."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from statloom.llm.anchors import MAX_WINDOW, Segments, split_into_segments
from statloom.llm.batches import SLICE_BYTES, Batches, Columns, slice_batches
from statloom.llm.hashing import hash_windows, mix
from statloom.llm.ragged import Ragged, run_start_mask, merge_spans, concat_ranges, runs
from statloom.llm.words import Words

# Offset each document's positions by this stride so all spans can be merged in a single pass.
_DOC_STRIDE = 2**32


class ByteSymbols:
    """Texts tokenized into UTF-8 bytes."""

    typical_bytes = 1

    def __init__(self, texts: Ragged) -> None:
        self.symbols = texts

    def text_between(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        return self.symbols.cut(starts, ends)


class WordSymbols:
    """Texts tokenized into words, each represented by its 64-bit hash."""

    typical_bytes = 5

    def __init__(self, texts: Ragged) -> None:
        self._words = Words.of(texts)
        self.symbols = self._words.hashes()

    def text_between(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        return self._words.texts.cut(
            self._words.starts[starts], self._words.ends[ends - 1]
        )


class Repeats(NamedTuple):
    """The length of each maximal repeat and the positions of all suffixes that start with it."""

    lengths: np.ndarray
    places: Ragged


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeats of at least ``window`` symbols.

    ``index`` takes rows of symbols, the candidate suffix positions and ``window``, and yields
    their maximal repeats. A position listed twice counts as two occurrences.
    """

    read: type[ByteSymbols] | type[WordSymbols]
    index: Callable[[Ragged, np.ndarray, int], Iterator[Repeats]]
    window: int

    def __post_init__(self) -> None:
        if not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(f"a window must have 1 to {MAX_WINDOW} symbols")

    def anchors(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the segment anchors of each ``text``, paired with its ``owner`` key."""
        for batch in slice_batches(batches):
            symbols = self.read(Ragged.of_bytes(batch["text"])).symbols
            segments = split_into_segments(symbols, self.window)
            yield segments.anchors, batch["owner"].to_numpy()[
                symbols.rows_at(segments.starts)
            ]

    def segment_rows(self, batches: Batches) -> Iterator[Columns]:
        """Yield each document's distinct segments with repeated anchors, salting skewed keys."""
        for batch, texts, segments in self._cut(batches, "anchors"):
            docs = texts.symbols.rows_at(segments.starts)
            ends = segments.starts + segments.windows + self.window - 1
            encoded = (
                texts.text_between(segments.starts, ends)
                .to_binary()
                .dictionary_encode()
            )
            codes = encoded.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            run_starts, counts = runs(codes[order], docs[order])
            starts = (segments.starts - texts.symbols.starts[docs])[order]
            anchors, codes, docs = (
                v[order[run_starts]] for v in (segments.anchors, codes, docs)
            )
            is_skewed = np.isin(anchors, Ragged.of_lists(batch["crowded"]).values)
            salts = mix(batch["cell"].to_numpy()[docs]).view(np.int64)
            yield {
                "key": np.where(is_skewed, anchors ^ salts, anchors),
                "text": encoded.dictionary.take(codes),
                "starts": Ragged.of_lengths(starts, counts).to_lists(),
                "is_crowded": is_skewed,
            } | _take_doc_keys(batch, docs)

    def first_windows(self, batches: Batches) -> Iterator[Columns]:
        """Yield at least the first occurrence per cell of each window with a skewed anchor."""
        for batch, texts, segments in self._cut(batches, "crowded"):
            symbols = texts.symbols
            order = np.argsort(
                _doc_ranks(batch)[symbols.rows_at(segments.starts)], kind="stable"
            )
            positions = concat_ranges(segments.starts[order], segments.windows[order])
            dedup_keys = hash_windows(symbols.values, self.window)[positions]
            dedup_keys ^= mix(batch["cell"].to_numpy())[symbols.rows_at(positions)]
            positions = positions[np.unique(dedup_keys, return_index=True)[1]]
            docs = symbols.rows_at(positions)
            yield {
                "repeat_id": _span_digests(symbols, positions, positions + self.window),
                "start": positions - symbols.starts[docs],
            } | _take_doc_keys(batch, docs)

    def prefixes(self, batches: Batches) -> Iterator[Columns]:
        """Yield prefixes of each segment's suffixes with adjacent symbols (null at boundaries).

        By default, yields every window. If the batch has an ``offsets`` column, yields every
        prefix of at least ``window`` symbols starting at those offsets.
        """
        for batch in slice_batches(batches, size=max(1, SLICE_BYTES // self.window)):
            symbols = self.read(Ragged.of_bytes(batch["text"])).symbols
            if "offsets" in batch.schema.names:
                offsets = Ragged.of_lists(batch["offsets"])
                starts = symbols.starts[offsets.owners()] + offsets.values
                counts = (
                    symbols.offsets[offsets.owners() + 1] - starts - self.window + 1
                )
                starts, ends = np.repeat(starts, counts), concat_ranges(
                    starts + self.window, counts
                )
            else:
                starts = symbols.window_starts(self.window).values
                ends = starts + self.window
            rows, values = symbols.rows_at(starts), symbols.values.astype(np.int64)
            at_start = starts == symbols.starts[rows]
            at_end = ends == symbols.offsets[rows + 1]
            yield {
                "repeat_id": _span_digests(symbols, starts, ends),
                "offset": starts - symbols.starts[rows],
                "length": ends - starts,
                "before": pa.array(values[starts - 1], mask=at_start),
                "after": pa.array(values[ends % len(values)], mask=at_end),
            } | {name: batch[name].take(rows) for name in ("segment", "copies")}

    def all_occurrences(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield a row per maximal repeat occurrence. Requires complete groups of segment rows."""
        segments = _SegmentBatch(self, batch)
        for repeats in segments.repeats():
            groups, positions = np.unique(
                [repeats.places.owners(), repeats.places.values], axis=1
            )
            earliest = segments.earliest(repeats)
            repeat_ids = _span_digests(
                segments.symbols, earliest, earliest + repeats.lengths
            )
            position_idx, copies, starts = segments.spread(positions)
            groups = groups[position_idx]
            yield {
                "repeat_id": repeat_ids.take(groups),
                "start": starts,
                "length": repeats.lengths[groups],
                "is_first": (positions[position_idx] == earliest[groups])
                & run_start_mask(position_idx),
            } | _take_doc_keys(batch, segments.rows[copies])

    def covered_spans(
        self, batch: pa.RecordBatch, keep_first: bool
    ) -> Iterator[Columns]:
        """Yield the spans covered by repeats. Requires complete groups of segment rows."""
        segments = _SegmentBatch(self, batch)
        max_lengths = np.zeros((2, len(segments.symbols.values)), np.int32)
        for repeats in segments.repeats():
            groups = repeats.places.owners()
            positions = repeats.places.values
            lengths = repeats.lengths[groups].astype(np.int32)
            should_remove = (positions != segments.earliest(repeats)[groups]) | (
                not keep_first
            )
            np.maximum.at(
                max_lengths[0], positions[should_remove], lengths[should_remove]
            )
            np.maximum.at(max_lengths[1], positions, lengths)
        for lengths, in_first_copy in zip(max_lengths, (True, False)):
            positions = np.flatnonzero(lengths)
            positions, ends = merge_spans(
                positions, positions + lengths[positions], gap=-1
            )
            spans, copies, starts = segments.spread(positions)
            spans, copies, starts = (
                values[run_start_mask(spans) == in_first_copy]
                for values in (spans, copies, starts)
            )
            rows, starts, ends = merge_spans_by_row(
                segments.rows[copies], starts, starts + (ends - positions)[spans]
            )
            yield {"start": starts, "length": ends - starts} | _take_doc_keys(
                batch, rows
            )

    def _cut(
        self, batches: Batches, anchors_col: str
    ) -> Iterator[tuple[pa.RecordBatch, ByteSymbols | WordSymbols, Segments]]:
        for batch in slice_batches(batches, ["row", "text"], SLICE_BYTES // 2):
            texts = self.read(Ragged.of_bytes(batch["row"].field("text")))
            anchors = Ragged.of_lists(batch[anchors_col]).values
            yield batch, texts, split_into_segments(texts.symbols, self.window).among(
                anchors
            )


def merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each row's spans and return the row indices, starts and ends in sorted order."""
    starts, ends = merge_spans(starts + rows * _DOC_STRIDE, ends + rows * _DOC_STRIDE)
    return starts // _DOC_STRIDE, starts % _DOC_STRIDE, ends % _DOC_STRIDE


class _SegmentBatch:
    """The deduplicated segments of a batch, each with its copies in corpus order."""

    def __init__(self, search: RepeatSearch, batch: pa.RecordBatch) -> None:
        encoded = batch["text"].dictionary_encode()
        starts = Ragged.of_lists(batch["starts"])
        rows = starts.owners()
        order = np.unique(_doc_ranks(batch)[rows] * _DOC_STRIDE + starts.values, True)[
            1
        ]
        self.rows = rows[order]
        self._starts = starts.values[order]
        segments = encoded.indices.to_numpy()[self.rows]
        self._copies = Ragged.of_lengths(
            np.argsort(segments, kind="stable"), np.bincount(segments)
        )
        self.symbols = search.read(Ragged.of_bytes(encoded.dictionary)).symbols
        self._search = search

    def repeats(self) -> Iterator[Repeats]:
        """Find repeats, indexing each segment once and its full suffix twice if duplicated."""
        windows = self.symbols.window_starts(self._search.window).values
        suffixes = np.concatenate(
            [windows, self.symbols.starts[self._copies.lengths > 1]]
        )
        return self._search.index(self.symbols, suffixes, self._search.window)

    def earliest(self, repeats: Repeats) -> np.ndarray:
        """Return, for each repeat, the position whose first copy is earliest in the corpus."""
        positions = repeats.places.values
        first_copies = self._copies.values[
            self._copies.starts[self.symbols.rows_at(positions)]
        ]
        sort_keys = first_copies * _DOC_STRIDE + positions
        return np.minimum.reduceat(sort_keys, repeats.places.starts) % _DOC_STRIDE

    def spread(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Explode positions by segment copy into (position index, copy index, document offset)."""
        segments = self.symbols.rows_at(positions)
        copies = self._copies.take(segments)
        position_idx = copies.owners()
        offsets = positions - self.symbols.starts[segments]
        return (
            position_idx,
            copies.values,
            self._starts[copies.values] + offsets[position_idx],
        )


def _doc_ranks(batch: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of each row's document, ordered by id (nulls last), then by key."""
    ids = batch["doc_id"]
    columns = [
        np.asarray(c) for c in (batch["doc_key"], pc.fill_null(ids, 0), ids.is_null())
    ]
    order = np.lexsort(columns)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(column[order] for column in columns)))
    return ranks


def _take_doc_keys(batch: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: batch[name].take(rows) for name in ("doc_id", "doc_key")}


def _span_digests(symbols: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data = memoryview(symbols.values)
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array(
        (xxh3_128_digest(data[start:end]) for start, end in spans), pa.binary()
    )
