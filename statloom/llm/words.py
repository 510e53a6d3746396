"""Split batches of texts into words on ASCII whitespace (spaces, tabs, line and page breaks)."""

from dataclasses import dataclass

import numpy as np

from statloom.llm.hashing import hash_spans
from statloom.llm.ragged import Ragged


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def is_lexical(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, digits and all non-ASCII bytes."""
    return is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(
        texts.values + is_upper.view(np.uint8) * np.uint8(0x20), texts.offsets
    )


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``texts.values[starts[i]:ends[i]]``; ``offsets`` groups the words by text."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> "Words":
        """Split on whitespace, or into runs of the bytes selected by ``word_mask`` if given."""
        word_mask = ~is_space(texts.values) if word_mask is None else word_mask
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.ends), self.offsets
        )
