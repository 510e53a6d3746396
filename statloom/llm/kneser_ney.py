"""Per-language, byte-level interpolated modified Kneser-Ney models (Chen and Goodman, 1998).

Spark counts the n-grams of all documents and derives continuation counts and three discounts per
order. These give each n-gram's discounted weight and each context's backoff, the probability mass
reserved for the next lower order. Both are stored in sorted arrays keyed by 64-bit hashes, and

    p(byte | context) = weight(context, byte) + backoff(context) * p(byte | shorter context).

Byte-level models need no tokenizer, support every script, and have no out-of-vocabulary symbols.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    least,
    lit,
    log,
    md5,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from statloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    materialize,
)
from statloom.llm.documents import unwrap_rows, text_or_empty
from statloom.llm.hashing import sliding_uint64, mix
from statloom.llm.ragged import Ragged
from statloom.models.arrays import group_indices
from statloom.operators.joins import attach

# Start and end markers for each text. Neither byte occurs in valid UTF-8.
_BEGIN, _END = 0xFF, 0xFE
_UNIFORM_PROBABILITY = 1 / 255

# An entry key is up to seven n-gram bytes plus a high tag byte: the order, plus _BACKOFF if needed.
_TAG_SHIFT, _BACKOFF = 56, 64
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SHARD_ENTRIES = 2**18
_ENTRY_BYTES = 12


def language() -> Column:
    """Hash the ``lang`` column. Null is treated as a separate language."""
    return xxhash64(col("lang").cast("string")).alias("language")


def text_digest() -> Column:
    """Return the MD5 of ``text`` for exact deduplication, treating null as empty."""
    return md5(text_or_empty()).alias("digest")


@dataclass(frozen=True)
class NgramModel:
    """N-gram model with one ``shards`` row of sorted ``keys`` and their ``values`` per hash range."""

    order: int
    shards: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, distinct: bool = False
    ) -> "NgramModel":
        """Fit one model per ``lang`` on all bytes of the ``text`` column.

        With ``distinct``, duplicate texts are counted once per language.
        """
        if not 2 <= order <= 7:
            raise ValueError("the order must be 2 to 7")
        counts = materialize(
            _with_lower_orders(materialize(_count_ngrams(docs, order, distinct)), order)
        )
        shard_bits = max(
            1, math.ceil(math.log2(1 + 2 * counts.count() / _SHARD_ENTRIES))
        )
        entries = _entries(counts).withColumn(
            "shard", shiftright("key", 64 - shard_bits)
        )
        schema = "shard long, size long, keys binary, values binary"
        return cls(
            order,
            materialize(
                entries.groupBy("shard").applyInArrow(_to_sorted_arrays, schema)
            ),
        )

    def with_perplexity(
        self, docs: DataFrame, broadcast_bytes: int = 2**27
    ) -> DataFrame:
        """Add the per-byte ``perplexity`` of each text under the model for its ``lang``.

        Models of at most ``broadcast_bytes`` are broadcast. Larger models stay distributed and are
        joined to the texts' n-grams, which gives the same results but shuffles far more data.
        """
        n_entries = self.shards.agg(F.sum("size")).first()[0] or 0
        if n_entries * _ENTRY_BYTES > broadcast_bytes:
            return self._scored_by_joins(docs)
        order = self.order
        table = self.shards.toArrow().sort_by("shard")
        keys = Ragged.of_bytes(table["keys"].combine_chunks(), np.int64).values
        values = Ragged.of_bytes(table["values"].combine_chunks(), np.float32).values
        broadcast = docs.sparkSession.sparkContext.broadcast((keys, values))

        @arrow_udf("double")
        def compute_perplexity(languages: pa.Array, texts: pa.Array) -> pa.Array:
            batch = pa.record_batch({"language": languages, "text": texts})
            model = SortedHashTable(*broadcast.value)
            slices = slice_batches([batch], size=2 * SLICE_BYTES)
            return pa.array(
                np.concatenate([[], *(model.perplexities(s, order) for s in slices)])
            )

        return docs.withColumn(
            "perplexity", compute_perplexity(language(), text_or_empty())
        )

    def _scored_by_joins(self, docs: DataFrame) -> DataFrame:
        order = self.order
        text_id = struct(language(), text_digest()).alias("text_id")

        def unpack_shards(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "keys"):
                keys = Ragged.of_bytes(batch["keys"], np.int64).values
                yield {
                    "key": keys,
                    "value": Ragged.of_bytes(batch["values"], np.float32).values,
                }

        def count_text_ngrams(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches):
                ngrams = _extract_ngrams(Ragged.of_bytes(batch["text"]), order)
                exploded = pa.table({"row": ngrams.owners(), "gram": ngrams.values})
                aggregated = exploded.group_by(["row", "gram"], False).aggregate(
                    [([], "count_all")]
                )
                rows, ngrams, counts = (
                    column.combine_chunks() for column in aggregated.columns
                )
                yield {
                    "text_id": batch["text_id"].take(rows),
                    "gram": ngrams,
                    "n": counts,
                }

        texts = docs.select(text_id, text_or_empty()).dropDuplicates(["text_id"])
        schema = "text_id struct<language: long, digest: string>, gram long, n long"
        ngram_counts = materialize(
            map_batches(texts, count_text_ngrams, schema)
        ).select("*", "text_id.language")
        entries = map_batches(self.shards, unpack_shards, "key long, value float")
        ngram_probs = _interpolate_probabilities(
            ngram_counts.select("language", "gram").distinct(), entries, order
        )
        mean_log_prob = F.sum(col("n") * log("probability")) / F.sum("n")
        by_text = attach(ngram_counts, ngram_probs, ["language", "gram"]).groupBy(
            "text_id"
        )
        rows = docs.select(text_id, struct("*").alias("row"))
        scored = attach(
            rows, by_text.agg(exp(-mean_log_prob).alias("perplexity")), ["text_id"]
        )
        return unwrap_rows(scored, ["perplexity"])


@dataclass(frozen=True)
class SortedHashTable:
    """In-memory model that looks up values by binary search over sorted hash keys."""

    keys: np.ndarray
    values: np.ndarray

    def perplexities(self, batch: pa.RecordBatch, order: int) -> np.ndarray:
        texts = Ragged.of_bytes(batch["text"])
        result = np.empty(len(batch))
        for lang_hash, rows in group_indices(batch["language"].to_numpy()):
            ngrams = _extract_ngrams(texts.take(rows), order)
            encoded = pa.array(ngrams.values).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy().astype(np.int64)
            log_probs = np.log(self.probabilities(lang_hash, unique_ngrams, order))
            log_likelihoods = np.add.reduceat(
                log_probs[encoded.indices.to_numpy()], ngrams.starts
            )
            result[rows] = np.exp(-log_likelihoods / ngrams.lengths)
        return result

    def probabilities(
        self, lang_hash: int, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the probability of each n-gram's last byte given the preceding bytes."""
        if order == 0:
            return np.full(len(ngrams), _UNIFORM_PROBABILITY)
        suffixes, inverse = np.unique(
            ngrams & (256 ** (order - 1) - 1), return_inverse=True
        )
        lower_order_probs = self.probabilities(lang_hash, suffixes, order - 1)[inverse]
        contexts, inverse = np.unique(ngrams >> 8, return_inverse=True)
        backoffs = self._find(
            contexts ^ ((order + _BACKOFF) << _TAG_SHIFT) ^ lang_hash, 1.0
        )
        weights = self._find(ngrams ^ (order << _TAG_SHIFT) ^ lang_hash, 0.0)
        return weights + backoffs[inverse] * lower_order_probs

    def _find(self, raw_keys: np.ndarray, default: float) -> np.ndarray:
        keys = mix(raw_keys).view(np.int64)
        result = np.full(len(raw_keys), default)
        if len(self.keys):
            order = np.argsort(keys)
            indices = np.minimum(
                np.searchsorted(self.keys, keys[order]), len(self.keys) - 1
            )
            result[order] = np.where(
                self.keys[indices] == keys[order], self.values[indices], default
            )
        return result


def _extract_ngrams(texts: Ragged, order: int) -> Ragged:
    """Return each text's n-grams as integers, one ending at each byte and at the end marker."""
    markers = np.tile([_BEGIN] * (order - 1) + [_END], len(texts))
    positions = np.column_stack(
        [texts.starts] * (order - 1) + [texts.offsets[1:]]
    ).ravel()
    padded = np.insert(texts.values, positions, markers)
    ngrams = sliding_uint64(padded, ">")[: len(padded) - order + 1] >> np.uint64(
        64 - 8 * order
    )
    is_within_text = np.ones(len(ngrams), bool)
    boundaries = texts.offsets[1:-1] + order * np.arange(1, len(texts))
    is_within_text[boundaries[:, None] - np.arange(1, order)] = False
    packed = ngrams.astype(np.uint32) if order <= 4 else ngrams.view(np.int64)
    return Ragged.of_lengths(packed[is_within_text], texts.lengths + 1)


def _count_ngrams(docs: DataFrame, order: int, distinct: bool) -> DataFrame:
    """Count n-grams per language.

    With ``distinct``, counts are divided by each text's number of copies. This is exact and,
    unlike dropping duplicates, avoids shuffling the text.
    """

    def count_batch_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, size=3 * SLICE_BYTES):
            for lang_hash, rows in group_indices(batch["language"].to_numpy()):
                for n_copies, indices in group_indices(
                    batch["copies"].to_numpy()[rows]
                ):
                    texts = Ragged.of_bytes(batch["text"].take(rows[indices]))
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts, order).values, return_counts=True
                    )
                    yield {
                        "language": np.full(len(ngrams), lang_hash),
                        "copies": np.full(len(ngrams), n_copies),
                        "gram": ngrams,
                        "n": counts,
                    }

    texts = docs.select(language(), text_or_empty())
    texts = (
        _with_duplicate_counts(texts)
        if distinct
        else texts.withColumn("copies", lit(1))
    )
    partial_counts = map_batches(
        texts, count_batch_ngrams, "language long, copies long, gram long, n long"
    )
    adjusted_counts = partial_counts.groupBy("language", "gram", "copies").agg(
        expr("sum(n) div copies").alias("n")
    )
    return adjusted_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _with_duplicate_counts(texts: DataFrame) -> DataFrame:
    """Add ``copies``, the total number of occurrences of each text within its language."""
    texts = texts.select("*", text_digest())
    join_keys = ["language", "digest"]
    duplicates = (
        texts.groupBy(*join_keys).agg(count("*").alias("copies")).where("copies > 1")
    )
    return attach(texts, duplicates, join_keys).fillna({"copies": 1}).drop("digest")


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with continuation counts (the number of distinct preceding bytes)."""
    extensions = counts.withColumn("order", _explode_orders(order - 1))
    extensions = (
        extensions.withColumn("gram", _ngram_suffix(col("order") + 1))
        .drop("n")
        .distinct()
    )
    by_suffix = extensions.groupBy(
        "language", "order", _ngram_suffix(col("order")).alias("gram")
    )
    highest_order = counts.withColumn("order", lit(order))
    return highest_order.unionByName(by_suffix.agg(count("*").alias("n")))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3 or more, per language and order."""
    count_freqs = {k: count_if(col("n") == k) for k in (1, 2, 3, 4)}
    ratio = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    estimates = [
        k - (k + 1) * ratio * try_divide(count_freqs[k + 1], count_freqs[k])
        for k in (1, 2, 3)
    ]
    is_valid = (least(*count_freqs.values()) > 0) & (least(*estimates) > 0)
    discounts = when(is_valid, array(*estimates)).otherwise(
        lit(list(_FALLBACK_DISCOUNTS))
    )
    return counts.groupBy("language", "order").agg(discounts.alias("discounts"))


def _entries(counts: DataFrame) -> DataFrame:
    """Compute the ``key`` and ``value`` of every weight and backoff.

    Each window partition is a single context, so it has at most 256 rows.
    """
    context = shiftright("gram", 8)
    context_window = Window.partitionBy("language", "order", context)
    discount = element_at("discounts", least("n", lit(3)).cast("int"))
    total = F.sum("n").over(context_window)
    weighted = attach(
        counts, _estimate_discounts(counts), ["language", "order"]
    ).withColumns(
        {
            "weight": (col("n") - discount) / total,
            "backoff": F.sum(discount).over(context_window) / total,
            "is_first": col("gram") == F.min("gram").over(context_window),
        }
    )
    keyed = weighted.select("*", posexplode(_entry_keys())).where("pos = 0 OR is_first")
    value = when(col("pos") == 0, col("weight")).otherwise(col("backoff"))
    return keyed.select(
        _hash_keys(col("col")).alias("key"), value.cast("float").alias("value")
    )


def _interpolate_probabilities(
    ngrams: DataFrame, entries: DataFrame, order: int
) -> DataFrame:
    """Compute the ``probability`` of each distinct n-gram by joining it to the model entries."""
    levels = ngrams.select(
        "*", col("gram").alias("whole"), _explode_orders(order).alias("order")
    )
    levels = levels.withColumn("gram", _ngram_suffix(col("order")))
    keyed = levels.select("*", posexplode(_entry_keys()))
    joined = attach(
        materialize(keyed.withColumn("key", _hash_keys(col("col")))), entries, ["key"]
    )
    probability = lit(_UNIFORM_PROBABILITY)
    for level in range(1, order + 1):
        weight, backoff = (
            F.max(when((col("order") == level) & (col("pos") == pos), col("value")))
            for pos in (0, 1)
        )
        probability = (
            coalesce(weight, lit(0.0)) + coalesce(backoff, lit(1.0)) * probability
        )
    by_ngram = joined.groupBy("language", col("whole").alias("gram"))
    return by_ngram.agg(probability.alias("probability"))


def _entry_keys() -> Column:
    """Return the unhashed lookup keys for a row's weight and its context's backoff."""
    tagged = (col("gram"), col("order")), (
        shiftright("gram", 8),
        col("order") + _BACKOFF,
    )
    return array(
        *(
            shiftleft(tag.cast("long"), _TAG_SHIFT)
            .bitwiseXOR(ngram)
            .bitwiseXOR(col("language"))
            for ngram, tag in tagged
        )
    )


def _hash_keys(raw_keys: Column) -> Column:
    @arrow_udf("long")
    def hash_column(column: pa.Array) -> pa.Array:
        return pa.array(mix(column.to_numpy()).view(np.int64))

    return hash_column(raw_keys)


def _to_sorted_arrays(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("key")
    keys, values = ([entries[name].to_numpy().tobytes()] for name in ("key", "value"))
    shard = entries["shard"][:1]
    return pa.table(
        {"shard": shard, "size": [len(entries)], "keys": keys, "values": values}
    )


def _explode_orders(max_order: int) -> Column:
    return explode(sequence(lit(1), lit(max_order)))


def _ngram_suffix(length: Column) -> Column:
    return col("gram") % F.pow(lit(256), length).cast("long")
