"""Parse a SentencePiece model protobuf and convert it for the tokenizers library."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model fields needed to encode and decode. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, raising on options that cannot be converted exactly."""
        pieces, trainer, normalizer = [], {}, {}
        for field_number, value in _fields(serialized):
            if field_number == _PIECES:
                piece = dict(_fields(value))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(piece[_TEXT].decode(), score, piece.get(_KIND, NORMAL))
                )
            elif field_number in (_TRAINER, _NORMALIZER):
                (trainer if field_number == _TRAINER else normalizer).update(
                    _fields(value)
                )
        if trainer.get(_MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError("only models that mark the start of a word are supported")
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        return cls(
            pieces,
            model_type=trainer.get(_MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with the same normalizer, marker, scores and byte fallback."""
        tokenizer = Tokenizer(
            self._unigram() if self.model_type == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(list(self._splitters()))
        steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Strip(" ", int(self.dummy_prefix))]
        )
        return tokenizer

    def encodes_words_apart(self) -> bool:
        """Return whether encoding word by word always matches encoding the full text."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        has_marker = any(piece.text == SPACE_MARKER for piece in self.pieces)
        return (
            self.dummy_prefix
            and has_marker
            and not spans_words
            and not self.character_map
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeeze_spaces:
            yield normalizers.Replace(Regex(" {2,}"), " ")
            yield normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)

    def _splitters(self) -> Iterator[pre_tokenizers.PreTokenizer]:
        yield pre_tokenizers.Metaspace(SPACE_MARKER, "never", split=False)
        if self.model_type == UNIGRAM:
            # Split literal special-piece names in the text, or tokenizers would match them.
            pattern = "|".join(
                re.escape(text) for text, _, kind in self.pieces if kind != NORMAL
            )
            yield pre_tokenizers.Split(Regex(f"(?={pattern})."), "merged_with_previous")

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        vocab = [(piece.text, piece.score) for piece in self.pieces]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model with one merge for each split of a piece into two other pieces.

        Merges are ranked by the merged piece's score. Ties favor the longer left part, because
        SentencePiece merges the leftmost pair first.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        ranked_merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type in (1, 2, 5):
            size = 8 if wire_type == 1 else 4
            if wire_type == 2:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        if wire_type not in (0, 1, 2, 5) or offset > len(message):
            raise ValueError("this is not a complete SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("this is not a complete SentencePiece model")
