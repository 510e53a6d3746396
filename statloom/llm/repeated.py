"""Find rare duplicates in a very large set of keys, shuffling 16 bytes per key."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.llm.batches import Batches, Columns, map_batches, map_groups
from statloom.llm.hashing import mix
from statloom.llm.ragged import Ragged, run_start_mask, runs
from statloom.settings import SHUFFLE_PARTITIONS

KeyExtractor = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]

_KEYS_PER_BUCKET = 2**20
_BUCKETS_PER_PARTITION = 8
_MAX_BUFFERED_KEYS = 2**19
_NO_OWNER = -(2**63)


def find_repeated_keys(
    df: DataFrame, extract_keys: KeyExtractor, expected_key_count: int
) -> DataFrame:
    """Return the ``key`` and ``owner`` of every duplicate key, including those within one owner.

    ``df`` must have an integer ``owner`` column. ``extract_keys`` maps its batches to 64-bit keys
    and their owners, about ``expected_key_count`` in total. Records are packed into one binary
    value per bucket for the shuffle.

    A key that repeats within a task's buffer is already a known duplicate. To avoid skew from hot
    keys, its records go to a salted bucket and only one sentinel record, with no owner, goes to
    the key's unsalted bucket.
    """
    n_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
    n_buckets = max(
        _BUCKETS_PER_PARTITION * n_partitions, expected_key_count // _KEYS_PER_BUCKET
    )

    def pack_keys(batches: Batches) -> Iterator[Columns]:
        buffer, n_buffered = [], 0
        for keys, owners in extract_keys(batches):
            buffer.append(np.column_stack([keys.view(np.int64), owners]))
            n_buffered += len(keys)
            if n_buffered >= _MAX_BUFFERED_KEYS:
                yield _pack_by_bucket(np.concatenate(buffer), n_buckets)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _pack_by_bucket(np.concatenate(buffer), n_buckets)

    def find_duplicates(batch: pa.RecordBatch) -> Iterator[Columns]:
        records = _sort_by_key(
            Ragged.of_bytes(batch["records"], np.int64).values.reshape(-1, 2)
        )
        keys, owners = records[
            _duplicate_mask(records[:, 0]) & (records[:, 1] != _NO_OWNER)
        ].T
        is_run_start = run_start_mask(keys, owners)
        yield {"key": keys[is_run_start], "owner": owners[is_run_start]}

    # Bucket assignment depends on which keys share a buffer, so sort to make retries deterministic.
    packed_df = map_batches(
        df.sortWithinPartitions("owner"), pack_keys, "bucket long, records binary"
    )
    return map_groups(packed_df, "bucket", find_duplicates, "key long, owner long")


def _pack_by_bucket(records: np.ndarray, n_buckets: int) -> Columns:
    records = _sort_by_key(records)
    is_redundant = np.zeros(len(records), bool)
    is_redundant[2:] = (records[2:, 0] == records[:-2, 0]) & (
        records[2:, 1] == records[:-2, 1]
    )
    records = records[~is_redundant]
    keys = records[:, 0]
    is_duplicate = _duplicate_mask(records[:, 0])
    sentinel_keys = keys[is_duplicate & run_start_mask(keys)]
    salt = np.bitwise_xor.reduce(keys)
    shuffle_keys = np.concatenate(
        [np.where(is_duplicate, keys ^ salt ^ records[0, 1], keys), sentinel_keys]
    )
    records = np.vstack(
        [
            records,
            np.column_stack([sentinel_keys, np.full_like(sentinel_keys, _NO_OWNER)]),
        ]
    )
    bucket_ids = (mix(shuffle_keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts, bucket_sizes = runs(bucket_ids[order])
    packed_records = Ragged.of_lengths(
        records.take(order, axis=0).ravel(), 2 * bucket_sizes
    )
    return {
        "bucket": bucket_ids[order][bucket_starts],
        "records": packed_records.to_binary(),
    }


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records[:, 0], kind="stable"), axis=0)


def _duplicate_mask(sorted_keys: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(sorted_keys)
    return ~(is_run_start & np.roll(is_run_start, -1))
