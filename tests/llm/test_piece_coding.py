"""Test rebuilt SentencePiece models against the sentencepiece library on full texts."""

import random
import struct
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from statloom.llm.piece_coding import decode_pieces, encode_pieces
from statloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from statloom.llm.tokenizing import tokenizer_file
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    load_sample_rows,
    add_conflicting_columns,
)


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_piece(text: str, score: float, piece_type: int) -> bytes:
    score_field = b"\x15" + struct.pack("<f", score)
    return encode_proto_field(
        1,
        encode_proto_field(1, text.encode()) + score_field + bytes([0x18, piece_type]),
    )


def build_unigram_model() -> bytes:
    """Build a synthetic unigram model with random scores, byte fallback and space collapsing."""
    rng = random.Random(0)
    stems = [
        "".join(letters) for n in range(4) for letters in product("aeilnt", repeat=n)
    ]
    texts = [marker + stem for stem in stems for marker in ("", "▁") if marker + stem]
    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        encode_piece("<s>", 0, CONTROL),
        encode_piece("</s>", 0, CONTROL),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    pieces += [encode_piece(text, -rng.uniform(2, 12), NORMAL) for text in texts]
    return b"".join(pieces) + encode_proto_field(2, b"\x98\x02\x01")


def edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    parts = [*"a é\n\t▁😀\x00 ā", "  ", "tile", "<s>", "<unk>", "<0x41>", "12", "....."]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600)]
    return list(enumerate(texts + [f"a{' ' * n}b" for n in range(70)], 1000))


@pytest.fixture(scope="module")
def bpe() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture
def unigram(tmp_path) -> str:
    (tmp_path / "unigram.model").write_bytes(build_unigram_model())
    return str(tmp_path / "unigram.model")


def test_bpe_ids_match_sentencepiece(table, small, bpe):
    rows = make_edge_case_rows() + edge_case_rows() + load_sample_rows(small)
    actual = encode_pieces(table(*add_conflicting_columns(rows)), bpe).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    reference = SentencePieceProcessor(model_file=bpe)
    for row in actual:
        assert row.ids == reference.encode(row.text or "")
        assert row.matches_sentencepiece
        assert row.round_trips == ("▁" not in (row.text or ""))
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_unigram_ids_match_sentencepiece(table, unigram):
    reference = SentencePieceProcessor(model_file=unigram)
    for row in encode_pieces(
        table(DOCUMENTS_SCHEMA, edge_case_rows()), unigram
    ).collect():
        assert (row.ids, row.matches_sentencepiece) == (
            reference.encode(row.text),
            True,
        )


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_normalization_matches_sentencepiece(table, tmp_path, rule):
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path = tmp_path / "mapped.model"
    path.write_bytes(build_unigram_model() + normalizer.serialized_model_proto())
    unnormalized_texts = [
        "ＴＩＬＥ ﬁle ①",
        "a\u00a0\u00a0line\u3000",
        "e\u0301 ½ ㍿",
        "\u200bTea\r\nLate",
    ]
    rows = edge_case_rows() + list(enumerate(unnormalized_texts))
    reference = SentencePieceProcessor(model_file=str(path))
    for row in encode_pieces(table(DOCUMENTS_SCHEMA, rows), str(path)).collect():
        assert (row.ids, row.matches_sentencepiece) == (
            reference.encode(row.text),
            True,
        ), row.text


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_decoding_arbitrary_ids_matches_sentencepiece(table, request, kind):
    path = request.getfixturevalue(kind)
    rng = random.Random(2)
    reference = SentencePieceProcessor(model_file=path)
    id_lists = [
        reference.encode(text, add_bos=True, add_eos=True)
        for _, text in edge_case_rows()
    ]
    id_lists += [rng.choices([0, *range(3, 700)], k=6) for _ in range(500)]
    expected = [reference.decode(ids) for ids in id_lists] + ["", "", None, None, None]
    id_lists += [None, [], [5, None], [-1], [10**6]]
    decoded = decode_pieces(
        table("place long, ids array<int>", enumerate(id_lists)), path
    )
    assert collect_sorted_rows(decoded, "place", "text") == list(enumerate(expected))


def test_verification_flags_tokenizer_mismatch(table, bpe, monkeypatch):
    tokenizer = PieceModel.parse(Path(bpe).read_bytes()).tokenizer()
    tokenizer.add_tokens(["elephant"])
    monkeypatch.setattr(PieceModel, "tokenizer", lambda self: tokenizer)
    result = encode_pieces(
        table(DOCUMENTS_SCHEMA, [(1, "a cat"), (2, "an elephant here")]), bpe
    )
    assert collect_sorted_rows(result, "doc_id", "matches_sentencepiece") == [
        (1, True),
        (2, False),
    ]


def test_empty_input_returns_empty_result(table, bpe):
    result = encode_pieces(
        table(f"ids string, {DOCUMENTS_SCHEMA}", []), bpe, verify=False
    )
    assert (result.columns, result.count()) == (["doc_id", "text", "ids"], 0)


@pytest.mark.parametrize(
    "ending", [encode_piece("<tag>", 0, USER_DEFINED), b"\x0a\x7f"]
)
def test_rejects_unsupported_and_truncated_models(ending):
    with pytest.raises(ValueError):
        PieceModel.parse(build_unigram_model() + ending)
