"""SentencePiece encoding and decoding built on tokenizers and validated against sentencepiece."""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from sentencepiece import SentencePieceProcessor

from statloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
)
from statloom.llm.documents import unwrap_rows, schema_with_row
from statloom.llm.piece_model import CONTROL, SPACE_MARKER, NORMAL, PieceModel
from statloom.llm.ragged import Ragged, runs
from statloom.llm.tokenizing import (
    WordCache,
    encode_separately,
    load_tokenizer,
    cache_per_worker,
    task_threads,
)

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, verify: bool = True, threads: int | None = None
) -> DataFrame:
    """Tokenize the full ``text`` of each row with a SentencePiece model and add an ``ids`` column.

    Each task uses ``threads`` threads, defaulting to its core count with a minimum of two.
    If no piece can cross a word boundary, each task encodes every distinct word only once.

    ``verify`` adds two columns. ``matches_sentencepiece`` is true if the sentencepiece library
    returns the same ids for every word. ``round_trips`` is true if the ids decode to the exact
    input text, which fails with a lossy normalizer or a literal space marker in the text.

    Null or empty text produces no ids. Rows are encoded independently, so duplicate rows and null
    document ids do not affect the result.
    """
    spark = docs.sparkSession
    serialized = Path(model_path).read_bytes()
    model = PieceModel.parse(serialized)
    by_word = model.encodes_words_apart()
    decoder = _Decoder(model)
    serialized_models = model.tokenizer().to_str(), serialized if verify else None
    get_encoder = cache_per_worker(
        spark,
        _ValidatingEncoder,
        *serialized_models,
        threads or max(2, task_threads(spark)),
    )

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, ["row", "text"]):
            texts = Ragged.of_bytes(batch["row"].field("text"))
            words, doc_offsets = (
                _split_into_words(texts)
                if by_word
                else (texts, np.arange(len(texts) + 1))
            )
            word_ids = get_encoder().cache.ids_of(words)
            ids = Ragged(word_ids.values.view(np.int32), word_ids.offsets[doc_offsets])
            result = {"row": batch["row"], "ids": ids.to_lists()}
            if verify:
                result["matches_sentencepiece"] = _has_no_listed_words(
                    get_encoder().differing, words, doc_offsets
                )
                result["round_trips"] = pc.equal(
                    decoder.bytes_of(ids), texts.to_binary()
                )
            yield result

    wrapped_df = docs.select(struct("*").alias("row"))
    check_fields = (
        ", matches_sentencepiece boolean, round_trips boolean" if verify else ""
    )
    encoded_df = map_batches(
        wrapped_df,
        encode_batches,
        schema_with_row(wrapped_df, f"ids array<int>{check_fields}"),
    )
    return unwrap_rows(encoded_df, encoded_df.columns[1:])


def decode_pieces(
    df: DataFrame, model_path: str, output_col: str = "text"
) -> DataFrame:
    """Decode each row's ``ids`` into ``output_col``, matching the sentencepiece library.

    A null or empty array decodes to an empty string, control ids are skipped, and each invalid
    UTF-8 byte becomes U+FFFD. An array with a null or out-of-vocabulary id decodes to null.
    """
    decoder = _Decoder(PieceModel.parse(Path(model_path).read_bytes()))

    @arrow_udf("string")
    def decode_ids(column: pa.Array) -> pa.Array:
        chunks = zip(*runs(Ragged.of_lists(column).starts // SLICE_BYTES))
        return pa.concat_arrays(
            [decoder.texts_of(column.slice(*chunk)) for chunk in chunks]
        )

    return df.withColumn(output_col, decode_ids("ids"))


class _ValidatingEncoder:
    """Encodes words with the converted tokenizer and records mismatches with the original model."""

    def __init__(
        self, tokenizer_json: str, original: bytes | None, threads: int
    ) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json, threads)
        self._threads = threads
        self._original = original and SentencePieceProcessor(model_proto=original)
        self.cache = WordCache(self._encode)
        self.differing = set()

    def _encode(self, words: list[str]) -> Ragged:
        ids = encode_separately(self._tokenizer, words)
        if self._original is not None and words:
            expected = self._original.encode(words, num_threads=self._threads)
            mismatches = _find_mismatches(ids, Ragged.of_rows(expected, np.uint32))
            self.differing.update(words[i].encode() for i in mismatches)
        return ids


class _Decoder:
    """Decodes a batch of token ids with a vectorized id-to-bytes lookup."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        strip_prefix = model.dummy_prefix or model.squeeze_spaces
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_prefix and piece.kind == NORMAL
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._size = len(surfaces)
        self._surfaces = Ragged.of_rows(surfaces + leading_surfaces, np.uint8)
        self._is_silent = np.array(
            [
                p.kind == CONTROL or (model.squeeze_spaces and p.text == SPACE_MARKER)
                for p in model.pieces
            ]
        )

    def bytes_of(self, ids: Ragged) -> pa.Array:
        """Decode ids to bytes, stripping the dummy prefix up to the first visible piece."""
        lookup_ids = ids.values.astype(np.int64)
        positions, ends = ids.starts, ids.offsets[1:]
        while (in_bounds := positions < ends).any():
            positions = positions[in_bounds]
            ends = ends[in_bounds]
            should_advance = self._is_silent[lookup_ids[positions]]
            lookup_ids[positions] += self._size
            positions = positions[should_advance] + 1
            ends = ends[should_advance]
        piece_bytes = self._surfaces.take(lookup_ids)
        return Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets]).to_binary()

    def texts_of(self, column: pa.ListArray) -> pa.Array:
        ids = Ragged.of_lists(column)
        is_valid = (ids.values >= 0) & (ids.values < self._size)
        text_bytes = self.bytes_of(
            Ragged(np.where(is_valid, ids.values, 0), ids.offsets)
        )
        escaped = (
            text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
        )
        texts = [_ESCAPED_BYTE.sub("�", text) for text in escaped]
        return pa.array(texts, pa.string(), mask=ids.count(~is_valid) > 0)


def _split_into_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split texts into words and return them with each text's offset into the word list.

    One space is dropped at each split, because encoding restores it as the space marker.
    """
    data, marker = texts.values, SPACE_MARKER.encode()
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != marker[-1])
    )
    is_split[texts.offsets] = is_split[texts.offsets - 1] = False
    splits = np.flatnonzero(is_split)
    n_prior_splits = np.searchsorted(splits, texts.offsets)
    word_offsets = np.insert(
        splits - np.arange(len(splits)), n_prior_splits, texts.offsets - n_prior_splits
    )
    return Ragged(data[~is_split[:-1]], word_offsets), n_prior_splits + np.arange(
        len(n_prior_splits)
    )


def _find_mismatches(left: Ragged, right: Ragged) -> np.ndarray:
    return np.flatnonzero(np.asarray(pc.not_equal(left.to_binary(), right.to_binary())))


def _has_no_listed_words(
    listed_words: set[bytes], words: Ragged, doc_offsets: np.ndarray
) -> np.ndarray:
    if not listed_words:
        return np.ones(len(doc_offsets) - 1, bool)
    is_listed = np.asarray(
        pc.is_in(words.to_binary(), pa.array(listed_words, pa.binary()))
    )
    return Ragged(is_listed, doc_offsets).count(is_listed) == 0
