"""Fast, deterministic 64-bit hashing of integers, byte spans and sliding windows."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SHORT_SPAN = 48


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with the bijective, well-distributed SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 starting at each offset of a byte array, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each non-empty span. Hashing is vectorized for short spans."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols by repeatedly doubling the covered length."""
    n_windows = len(symbols) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    can_pack = symbols.dtype == np.uint8 and width >= 8
    hashes, covered = (
        (sliding_uint64(symbols) * GOLDEN_GAMMA, 8) if can_pack else (mix(symbols), 1)
    )
    while covered < width:
        step = min(covered, width - covered)
        hashes ^= hashes >> 29
        combined = hashes[:-step] * _FIRST
        combined += hashes[step:]
        combined *= _SECOND
        hashes, covered = combined, covered + step
    return hashes[:n_windows]
