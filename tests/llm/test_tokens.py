"""Test sequence packing and the token store against full-text encoding with `tokenizers`."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statloom.llm.packing import (
    assign_windows,
    largest_differencing,
    pack_documents,
    build_training_sequences,
)
from statloom.llm.perfect_hash import hash_to_buckets, find_pilots, hash_to_slots
from statloom.llm.token_store import TokenStore, write_token_store
from statloom.llm.tokenizing import BYTE_BPE, DocumentEncoder, tokenizer_file
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    load_sample_rows,
    add_conflicting_columns,
)

FRAGMENTS = [*"aZé9'.,!# \n\t\x00\x1c\x85     　😀", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


def encode_full_texts(texts: list[str | None], tokenizer: Tokenizer) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [0] for encoding in encodings]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(BYTE_BPE)


@pytest.fixture(scope="module")
def rows(small) -> list[tuple]:
    return make_edge_case_rows() + load_sample_rows(small)


@pytest.fixture(scope="module")
def encoded(rows, path) -> list[tuple]:
    doc_ids, texts = zip(*rows)
    return list(
        zip(doc_ids, map(tuple, encode_full_texts(texts, Tokenizer.from_file(path))))
    )


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = DocumentEncoder(spark, tokenizer_file(name), end_id=0).encode

    @given(TEXTS)
    @settings(deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        actual = [ids.tolist() for ids in encode(pa.array(texts)).rows()]
        assert actual == encode_full_texts(texts, tokenizer)

    assert_encodings_match()


def test_packs_each_token_once_without_gaps_or_excess_padding(
    table, rows, encoded, path
):
    pieces = pack_documents(
        table(*add_conflicting_columns(rows)), path, batch_pieces=400
    ).collect()
    expected = [
        (doc_id, start, len(ids), ids[start : start + 1024])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 1024)
    ]
    actual = [(p.doc_id, p.start, p.doc_tokens, tuple(unpacked(p.ids))) for p in pieces]
    assert Counter(actual) == Counter(expected)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.length) == (
            seq_lengths[piece.sequence_id],
            len(piece.ids) // 4,
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= 1024
    assert np.mean(list(seq_lengths.values())) > 0.97 * 1024


def test_sequences_are_padded_unless_length_is_power_of_two(table):
    raw_pieces = [(1, 1, [8, 9]), (1, 0, [7]), (2, 0, [5, 6])]
    pieces = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for *position, ids in raw_pieces
    ]
    schema = "sequence_id long, offset long, length long, ids binary"
    actual = collect_sorted_rows(
        build_training_sequences(table(schema, pieces), capacity=8, pad_id=3)
    )
    assert [(n, unpacked(ids)) for _, n, ids in actual] == [
        (3, [7, 8, 9] + [3] * 5),
        (2, [5, 6]),
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40])
def test_largest_differencing_matches_reference(count):
    sizes = random.Random(count).sample(range(1, 10**9), 30)
    partitions = [[0] * (count - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), partitions.pop()[::-1])))
        )
    windows = largest_differencing(sizes, count)
    assert sorted(load for load, _ in windows) == [
        load for load in partitions[0] if load
    ]
    assert all(load == sum(sizes[item] for item in items) for load, items in windows)


def test_assign_windows_adds_windows_on_overflow():
    assert sorted(assign_windows(np.full(10, 6), capacity=10)) == list(range(10))


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(2**40)
    slots = hash_to_slots(keys, find_pilots(keys)[hash_to_buckets(keys, count)], count)
    assert sorted(slots) == list(range(count))


def test_token_store_returns_all_documents_in_order_and_by_key(
    table, rows, encoded, path, tmp_path
):
    docs = table(*add_conflicting_columns(rows))
    store_dir = str(tmp_path / "a store")
    write_token_store(docs, store_dir, path, part_keys=16)
    store = TokenStore.open(store_dir)
    actual = store.fetch(store.keys(docs.sparkSession)).orderBy("start").collect()
    assert Counter((row.doc_id, tuple(unpacked(row.ids))) for row in actual) == Counter(
        encoded
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None, None]
    end_offsets = np.cumsum([row.n_tokens for row in actual])
    assert [row.start for row in actual] == [0, *end_offsets[:-1]]

    raw = b"".join(
        file.read_bytes() for file in sorted(Path(store_dir).glob("shard-*.bin"))
    )
    assert np.frombuffer(raw, "<u2").tolist() == unpacked(
        b"".join(row.ids for row in actual)
    )
    assert all(
        store.get(row.doc_id, row["copy"]).tolist() == unpacked(row.ids)
        for row in actual
    )
    assert all(
        store.get(missing_id) is None for missing_id in range(10**6, 10**6 + 200)
    )
    lookup_keys = table("doc_id int", [(9,), (10**6,), (3,)])
    assert collect_sorted_rows(store.fetch(lookup_keys), "doc_id") == [(3,), (9,)]
    with pytest.raises(FileExistsError):
        write_token_store(docs, store_dir, path)


def test_empty_input_produces_no_pieces_and_empty_store(spark, table, path, tmp_path):
    assert pack_documents(table(DOCUMENTS_SCHEMA, []), path).count() == 0
    store = write_token_store(
        table(DOCUMENTS_SCHEMA, []), str(tmp_path / "store"), path
    )
    assert store.get(1) is None
    assert store.fetch(store.keys(spark)).count() == 0
