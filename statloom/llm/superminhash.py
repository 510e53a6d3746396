"""Word shingles and their SuperMinHash signatures (Ertl, 2017).

Each set element generates a random permutation of the signature slots and assigns the hash value
``j + u`` to its j-th slot, with u uniform in [0, 1). Each slot keeps its minimum value. An element
with a low value in one slot must have higher values in the others, so the slots sample the set more
evenly than independent hashes do, and the fraction of matching slots estimates Jaccard similarity
with lower variance.
"""

import numpy as np
import pyarrow as pa

from statloom.llm.hashing import hash_windows, mix
from statloom.llm.ragged import Ragged, run_start_mask
from statloom.llm.words import Words, ascii_lower

_EMPTY_SLOT = np.uint64(2**64 - 1)
_SHUFFLED_ELEMENTS = 2**16


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = Words.of(ascii_lower(Ragged.of_bytes(texts))).hashes()
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    starts = Ragged.of_lengths(padded, words.lengths + pad_lengths).window_starts(width)
    shingles = hash_windows(padded, width)[starts.values]
    for doc_shingles in Ragged(shingles, starts.offsets).rows():
        doc_shingles.sort()
    is_first = run_start_mask(shingles, starts.owners())
    return Ragged.of_lengths(shingles[is_first], starts.count(is_first))


def compute_signatures(sets: Ragged, num_slots: int) -> np.ndarray:
    """Return one signature row per set, with j in each value's upper 32 bits and u in the lower.

    Iteration j is vectorized across elements. A set terminates early once every slot holds a value
    below j + 1, which for a large set happens after the first iteration.
    """
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    set_idx = sets.owners()
    slot_dtype = np.min_scalar_type(num_slots)
    for start in range(0, len(set_idx), _SHUFFLED_ELEMENTS):
        chunk = slice(start, start + _SHUFFLED_ELEMENTS)
        elements = sets.values[chunk]
        rows = set_idx[chunk]
        permutations = np.tile(np.arange(num_slots, dtype=slot_dtype), len(rows))
        offsets = num_slots * np.arange(len(rows))
        active_rows = rows[run_start_mask(rows)]
        for j in range(num_slots):
            is_active = signatures[active_rows].max(axis=1) >> 32 >= j
            if not is_active.all():
                active_rows = active_rows[is_active]
                element_mask = np.isin(rows, active_rows, kind="table")
                elements = elements[element_mask]
                rows = rows[element_mask]
                offsets = offsets[element_mask]
            if not len(rows):
                break
            random_bits = mix(elements, seed=j)
            swap_idx = (
                offsets
                + j
                + ((random_bits >> 32) * np.uint64(num_slots - j) >> 32).view(np.int64)
            )
            hash_values = np.uint64(j << 32) | random_bits & np.uint64(2**32 - 1)
            np.minimum.at(
                signatures.reshape(-1),
                rows * num_slots + permutations[swap_idx],
                hash_values,
            )
            permutations[swap_idx] = permutations[offsets + j]
    return signatures
