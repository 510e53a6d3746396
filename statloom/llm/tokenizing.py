"""Tokenization with the tokenizers library, using a word cache to avoid re-encoding words."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import partial
from itertools import chain, compress
from operator import attrgetter
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from statloom.llm.hashing import hash_spans
from statloom.llm.ragged import Ragged
from statloom.llm.words import is_ascii_letter, is_space

Built = TypeVar("Built")

BYTE_BPE = "byte_bpe_50k.json"

_CACHED_BYTES = 2**23
_WORDS_PER_SEQUENCE = 128
_SEQUENCES_PER_CALL = 64

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_ENDS_WORD = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))

# Latin letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 and above.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_PLACEHOLDER_CODE_POINTS = 255 + np.cumsum(~_IS_PRINTABLE)
_BYTE_CHARACTERS = np.where(
    _IS_PRINTABLE, np.arange(256), _PLACEHOLDER_CODE_POINTS
).astype("<u4")
_GET_ID = attrgetter("id")


def tokenizer_file(name: str) -> str:
    """Return the path to ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def task_threads(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.task.cpus", "1"))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that calls ``factory`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create


def load_tokenizer(definition: str, threads: int) -> Tokenizer:
    """Load a tokenizer in a task with a thread limit, as the library defaults to all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_separately(tokenizer: Tokenizer, words: list[str]) -> Ragged:
    """Encode each string independently. The library parallelizes each batch across its threads."""
    step = _WORDS_PER_SEQUENCE
    sequences = [words[start : start + step] for start in range(0, len(words), step)]
    encodings = chain.from_iterable(
        tokenizer.encode_batch(
            sequences[start : start + _SEQUENCES_PER_CALL],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        for start in range(0, len(sequences), _SEQUENCES_PER_CALL)
    )
    ids = [np.empty(0, np.uint32)]
    lengths = [np.empty(0, np.int64)]
    for sequence, encoding in zip(sequences, encodings):
        ids.append(np.array(encoding.ids, np.uint32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(sequence))
        )
    return Ragged.of_lengths(np.concatenate(ids), np.concatenate(lengths))


class WordCache:
    """Cache of token ids by word, cleared when full to bound memory usage.

    Lookups binary-search the hashes and then compare full words, so a collision is only a miss.
    """

    def __init__(self, encode: Callable[[list[str]], Ragged]) -> None:
        self._encode = encode
        self._clear()

    def ids_of(self, words: Ragged) -> Ragged:
        if len(self._words.values) > _CACHED_BYTES:
            self._clear()
        encoded = words.to_binary().dictionary_encode()
        distinct = Ragged.of_bytes(encoded.dictionary)
        hashes = hash_spans(
            np.pad(distinct.values, (0, 1)), distinct.starts, distinct.offsets[1:]
        )
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty_like(order)
        rows[order] = self._rows[slots]
        is_miss = np.asarray(
            pc.not_equal(self._words.take(rows).to_binary(), encoded.dictionary)
        )
        misses = order[is_miss[order]]
        slots = slots[is_miss[order]]
        rows[misses] = len(self._words) + np.arange(len(misses))
        new_words = [
            word.decode(errors="replace")
            for word in encoded.dictionary.take(misses).to_pylist()
        ]
        self._ids = Ragged.stacked([self._ids, self._encode(new_words)])
        self._words = Ragged.stacked([self._words, distinct.take(misses)])
        self._hashes = np.insert(self._hashes, slots, hashes[misses])
        self._rows = np.insert(self._rows, slots, rows[misses])
        return self._ids.take(rows).take(encoded.indices.to_numpy())

    def _clear(self) -> None:
        """Reset to a sentinel (empty word, maximum hash) that keeps every lookup in bounds."""
        self._hashes, self._rows = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._words, self._ids = Ragged.of_rows([[]], np.uint8), Ragged.of_rows(
            [[]], np.uint32
        )


class DocumentEncoder:
    """Encodes documents with a broadcast tokenizer and appends an end-of-document token to each.

    Texts are split into words only for byte-level tokenizers, and only at boundaries where the
    pre-tokenizer also splits, so the token ids match those from encoding the whole text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._by_word = _splits_like_byte_level(json.loads(definition))
        self._end_id = end_id
        self._cache = cache_per_worker(
            spark, _build_word_cache, definition, task_threads(spark), self._by_word
        )

    def encode(self, column: pa.Array) -> Ragged:
        """Return the token ids for each text in the column."""
        texts = Ragged.of_bytes(column)
        boundaries = (
            _find_word_boundaries(texts) if self._by_word else np.unique(texts.offsets)
        )
        ids = self._cache().ids_of(Ragged(texts.values, boundaries))
        offsets = ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        terminated_ids = np.insert(
            ids.values.astype(self.dtype), offsets[1:], self._end_id
        )
        return Ragged(terminated_ids, offsets + np.arange(len(offsets)))


def to_uint32_binary(ids: Ragged) -> pa.Array:
    """Serialize each row of token ids to the output format, little-endian uint32."""
    return Ragged(ids.values.astype("<u4"), ids.offsets).to_binary()


def _build_word_cache(definition: str, threads: int, is_byte_level: bool) -> WordCache:
    encode = _encode_byte_level if is_byte_level else encode_separately
    return WordCache(partial(encode, load_tokenizer(definition, threads)))


def _encode_byte_level(tokenizer: Tokenizer, words: list[str]) -> Ragged:
    """Encode words, calling the model directly for those the pre-tokenizer would not split."""
    is_plain = [_PLAIN_WORD.fullmatch(word) is not None for word in words]
    joined = "\0".join(compress(words, is_plain)).encode()
    mapped = (
        _BYTE_CHARACTERS[np.frombuffer(joined, np.uint8)].tobytes().decode("utf-32-le")
    )
    tokens = map(
        tokenizer.model.tokenize,
        mapped.split(chr(_BYTE_CHARACTERS[0])) if mapped else (),
    )
    plain_ids = Ragged.of_rows(
        [array("I", map(_GET_ID, row)) for row in tokens], np.uint32
    )
    other_ids = encode_separately(
        tokenizer, [w for w, plain in zip(words, is_plain) if not plain]
    )
    plain_first = np.argsort(~np.array(is_plain, bool), kind="stable")
    return Ragged.stacked([plain_ids, other_ids]).take(np.argsort(plain_first))


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace run starts and word-ending punctuation."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80))
    is_boundary[after_multibyte + 2] = ~_IN_WIDE_SPACE[data[after_multibyte]]
    candidates = (
        np.flatnonzero(is_ascii_letter(data[:-1]) & (data[1:] - np.uint8(0x21) < 0x1F))
        + 1
    )
    is_boundary[candidates] = _ENDS_WORD[data[candidates]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_like_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    contents = Ragged.of_rows([token["content"].encode() for token in added], np.uint8)
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and len(_find_word_boundaries(contents)) == len(added) + 1
    )
