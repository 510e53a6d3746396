"""Minimal perfect hashing by hash-and-displace: map n distinct keys to slots 0 to n - 1.

Keys are hashed into buckets of two on average, each with a 32-bit pilot. A non-negative pilot seeds
the hash that assigns the bucket's slots; a negative one encodes the slot of a single-key bucket.
"""

from itertools import count

import numpy as np

from statloom.llm.hashing import mix
from statloom.llm.ragged import runs

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_slots: int) -> int:
    return n_slots // 2 + 1


def hash_to_buckets(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix(keys, seed=1) % np.uint64(bucket_count(n_slots))).astype(np.int64)


def hash_to_slots(keys: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys map to arbitrary slots."""
    displaced = (mix(keys ^ mix(pilots, seed=2)) % np.uint64(n_slots)).astype(np.int64)
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket, largest first, vectorizing over buckets of equal size."""
    n_slots = len(keys)
    if len(np.unique(keys)) < n_slots:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = hash_to_buckets(keys, n_slots)
    order = np.argsort(buckets, kind="stable")
    keys, buckets = keys[order], buckets[order]
    starts, sizes = runs(buckets)
    pilots = np.zeros(bucket_count(n_slots), PILOT_DTYPE)
    is_occupied = np.zeros(n_slots, bool)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending = starts[sizes == size]
        for pilot in count():
            slots = hash_to_slots(
                keys[pending[:, None] + np.arange(size)], np.array([pilot]), n_slots
            )
            placed = _find_collision_free_rows(slots, is_occupied)
            is_occupied[slots[placed]] = True
            pilots[buckets[pending[placed]]] = pilot
            pending = np.delete(pending, placed)
            if not len(pending):
                break
    pilots[buckets[starts[sizes == 1]]] = ~np.flatnonzero(~is_occupied)
    return pilots


def _find_collision_free_rows(slots: np.ndarray, is_occupied: np.ndarray) -> np.ndarray:
    """Return indices of rows whose slots are free, distinct, and not in an earlier candidate row."""
    candidate_rows = np.flatnonzero(~is_occupied[slots].any(axis=1))
    is_first = np.zeros(slots[candidate_rows].shape, bool)
    is_first.flat[np.unique(slots[candidate_rows], return_index=True)[1]] = True
    return candidate_rows[is_first.all(axis=1)]
