"""Token ids in raw shard files, with a minimal perfect hash index for lookup by document key.

A store is a folder containing:

- ``shard-N.bin``: raw little-endian token ids. Documents are sorted by ascending id across the
  shards, so a training job can memory-map the files directly.
- ``index-N.mph``: one index partition, holding its key count, the perfect hash pilots, and one
  `SLOT_DTYPE` record per key. The slot's fingerprint is used to reject keys that are not stored.
- ``keys``: a Parquet table that lists the documents.
- ``store.json``: the token id dtype and the number of index partitions. It is written last.

A document lookup takes three small reads from one index partition, regardless of store size.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, coalesce, col, floor, lit

from statloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    materialize,
)
from statloom.llm.documents import doc_id, doc_key, total_text_bytes, text_or_empty
from statloom.llm.files import create_folder, open_file, published
from statloom.llm.hashing import GOLDEN_GAMMA, mix
from statloom.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    hash_to_buckets,
    find_pilots,
    hash_to_slots,
)
from statloom.llm.ragged import Ragged, runs
from statloom.llm.tokenizing import DocumentEncoder, to_uint32_binary
from statloom.operators.joins import attach
from statloom.operators.ordering import add_row_numbers, add_running_totals

# ``offset`` is a document's token offset within its shard; ``start`` is its global token offset.
_LOCATION_FIELDS = {"start": "<i8", "offset": "<i8", "shard": "<u4", "n_tokens": "<u4"}
SLOT_DTYPE = np.dtype([("fingerprint", "<u8"), *_LOCATION_FIELDS.items()])
_COUNT_DTYPE = np.dtype("<i8")
_READ_IDS = 2**21


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store, keyed by ``doc_id`` and ``copy`` (0 unless ids are duplicated)."""

    folder: str
    dtype: str
    parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        with open_file(f"{folder}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/keys").select("doc_id", "copy")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return the token ids of one document, or None if it is not in the store."""
        fingerprint = _fingerprints(pa.array([doc_id], pa.int64()), pa.array([copy]))
        found, slots = self._look_up(int(fingerprint[0]) % self.parts, fingerprint)
        if not found[0]:
            return None
        return self._read(slots["shard"][0], slots["offset"], slots["n_tokens"]).values

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the key, ``start``, ``n_tokens`` and ``ids`` for each key found in the store.

        Token ids are little-endian uint32. The ``copy`` column of ``keys`` is optional.
        """

        def locate_documents(group: pa.Table) -> pa.Table:
            fingerprints = _fingerprints(group["doc_id"], group["copy"])
            found, slots = self._look_up(group["part"][0].as_py(), fingerprints)
            found_keys = {
                name: group[name].filter(found) for name in ("doc_id", "copy")
            }
            return pa.table(
                found_keys
                | {
                    name: slots[name][found].astype(np.int64)
                    for name in _LOCATION_FIELDS
                }
            )

        def read_tokens(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                _, offsets, shards, counts = (
                    batch[name].to_numpy() for name in _LOCATION_FIELDS
                )
                for run_start, run_length in zip(
                    *runs(shards, np.cumsum(counts) // _READ_IDS)
                ):
                    rows = slice(run_start, run_start + run_length)
                    ids = self._read(shards[run_start], offsets[rows], counts[rows])
                    yield dict(
                        zip(batch.column_names, batch[rows].columns),
                        ids=to_uint32_binary(ids),
                    )

        copy = coalesce("copy", lit(0)) if "copy" in keys.columns else lit(0)
        requested = _with_part(
            keys.select(doc_id(), copy.cast("long").alias("copy")), self.parts
        )
        schema = ", ".join(
            f"{name} long" for name in ("doc_id", "copy", *_LOCATION_FIELDS)
        )
        locations = requested.groupBy("part").applyInArrow(locate_documents, schema)
        # These rows are tiny relative to the reads they trigger, so set an explicit partition
        # count to stop AQE from coalescing partitions.
        num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = locations.repartition(
            num_partitions, floor(col("start") / _READ_IDS)
        )
        schema = "doc_id long, copy long, start long, n_tokens long, ids binary"
        return map_batches(
            partitioned.sortWithinPartitions("start"), read_tokens, schema
        )

    def _look_up(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that are stored, and the slot each key hashes to."""
        with open_file(_index_file(self.folder, part)) as file:
            num_keys = int(
                np.frombuffer(file.read(_COUNT_DTYPE.itemsize), _COUNT_DTYPE)[0]
            )
            if num_keys == 0:
                return np.zeros(len(keys), bool), np.zeros(len(keys), SLOT_DTYPE)
            pilots = _entries(
                file,
                _COUNT_DTYPE.itemsize,
                PILOT_DTYPE,
                hash_to_buckets(keys, num_keys),
            )
            slots_offset = (
                _COUNT_DTYPE.itemsize + bucket_count(num_keys) * PILOT_DTYPE.itemsize
            )
            slots = _entries(
                file, slots_offset, SLOT_DTYPE, hash_to_slots(keys, pilots, num_keys)
            )
        return slots["fingerprint"] == keys, slots

    def _read(self, shard: int, offsets: np.ndarray, counts: np.ndarray) -> Ragged:
        """Read documents' token ids from a shard, merging adjacent documents into one read."""
        width = np.dtype(self.dtype).itemsize
        counts = counts.astype(np.int64)
        run_starts, _ = runs(offsets + counts - np.cumsum(counts))
        spans = zip(
            offsets[run_starts].tolist(), np.add.reduceat(counts, run_starts).tolist()
        )
        with open_file(_shard_file(self.folder, shard)) as file:
            data = b"".join(
                file.read_at(width * size, width * offset) for offset, size in spans
            )
        return Ragged.of_lengths(np.frombuffer(data, self.dtype), counts)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_bytes: int = 2**25,
    part_keys: int = 2**16,
) -> TokenStore:
    """Tokenize the documents into a new store, with about ``shard_bytes`` of text per shard.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Rows are
    not deduplicated: those that share an id get ``copy`` numbers 0, 1, ..., ordered by text hash.
    Null ids sort last. Other columns are ignored, and empty input produces a store with no keys.
    """
    spark = docs.sparkSession
    folder = create_folder(spark, folder)
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    manifest = materialize(_write_shards(docs, folder, encoder, shard_bytes))

    sizes = manifest.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = (col("size_running") - col("size")).alias("before")
    shard_starts = add_running_totals(sizes, ["size"], ["shard"]).select(
        "shard", shard_start
    )
    numbered = add_row_numbers(
        manifest, ["shard", "offset"], by=["doc_id"], name="copy"
    )
    locations = attach(numbered, shard_starts, ["shard"]).withColumns(
        {"copy": col("copy") - 1, "start": col("before") + col("offset")}
    )
    locations = materialize(
        locations.select("doc_id", "copy", *_LOCATION_FIELDS), f"{folder}/keys"
    )

    store = TokenStore(
        folder, encoder.dtype.str, max(1, math.ceil(locations.count() / part_keys))
    )
    _write_index(locations, store)
    with published(f"{folder}/store.json") as file:
        file.write(json.dumps({"dtype": store.dtype, "parts": store.parts}).encode())
    return store


def _write_shards(
    docs: DataFrame, folder: str, encoder: DocumentEncoder, shard_bytes: int
) -> DataFrame:
    def write_shard(batches: Batches) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with published(_shard_file(folder, shard)) as file:
            for batch in slice_batches(chain([first_batch], batches)):
                ids = encoder.encode(batch["text"])
                file.write(ids.values.tobytes())
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(ids), shard),
                    "offset": tokens_written + ids.starts,
                    "n_tokens": ids.lengths,
                }
                tokens_written += len(ids.values)

    order = [asc_nulls_last("doc_id"), "doc_key"]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(total_text_bytes(docs) / shard_bytes))
    sharded = docs.select(doc_id(), doc_key(), text_or_empty()).repartitionByRange(
        num_shards, *order
    )
    schema = "doc_id long, shard long, offset long, n_tokens long"
    return map_batches(sharded.sortWithinPartitions(*order), write_shard, schema)


def _write_index(locations: DataFrame, store: TokenStore) -> None:
    def write_partition(part: pa.Table, rows: pa.Table) -> pa.Table:
        keys = _fingerprints(rows["doc_id"], rows["copy"])
        pilots = find_pilots(np.sort(keys))
        slots = np.zeros(len(keys), SLOT_DTYPE)
        slot_indices = hash_to_slots(
            keys, pilots[hash_to_buckets(keys, len(keys))], len(keys)
        )
        slots["fingerprint"][slot_indices] = keys
        for name in _LOCATION_FIELDS:
            slots[name][slot_indices] = rows[name].to_numpy()
        with published(_index_file(store.folder, part["part"][0].as_py())) as file:
            for section in (np.array([len(keys)], _COUNT_DTYPE), pilots, slots):
                file.write(section.tobytes())
        return part

    all_parts = locations.sparkSession.range(store.parts).toDF("part").groupBy("part")
    cogrouped = all_parts.cogroup(_with_part(locations, store.parts).groupBy("part"))
    cogrouped.applyInArrow(write_partition, "part long").write.format("noop").mode(
        "append"
    ).save()


def _with_part(keys: DataFrame, num_parts: int) -> DataFrame:
    @arrow_udf("long")
    def assign_partition(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprints(doc_ids, copies) % np.uint64(num_parts)).astype(np.int64)
        )

    return keys.withColumn("part", assign_partition("doc_id", "copy"))


def _fingerprints(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    """Hash each key to 64 bits. Injective for copy 0, so unknown ids give no false positives."""
    variant = 2 * np.asarray(copies) + np.asarray(doc_ids.is_null())
    return (
        mix(np.asarray(pc.fill_null(doc_ids, 0)))
        + variant.astype(np.uint64) * GOLDEN_GAMMA
    )


def _entries(
    file: pa.NativeFile, offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Fetch entries at ``indices`` from the array at byte ``offset``, using one range read."""
    low, high = int(indices.min()), int(indices.max())
    data = file.read_at(
        (high - low + 1) * dtype.itemsize, offset + low * dtype.itemsize
    )
    return np.frombuffer(data, dtype)[indices - low]


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _index_file(folder: str, part: int) -> str:
    return f"{folder}/index-{part:08d}.mph"
