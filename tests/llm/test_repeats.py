"""Test byte- and word-level substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm.anchors import split_into_segments
from statloom.llm.ragged import Ragged, concat_ranges
from statloom.llm.suffix_array import (
    maximal_repeats,
    remove_repeated_bytes,
    repeat_groups,
)
from statloom.llm.suffix_tree import (
    deep_nodes,
    prefix_groups,
    remove_repeated_passages,
    repeated_passages,
)
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    add_conflicting_columns,
    words_of,
)

SMALL_TOKEN_SEQUENCES = st.lists(
    st.lists(st.integers(0, 2), min_size=4, max_size=40), min_size=1, max_size=5
)


def rows_with_repeats() -> list[tuple]:
    passage = generate_text(1, 60)
    base = generate_text(2, 200)
    shared = [
        (n, f"{generate_text(100 + n, n)} {passage}\n{generate_text(200 + n, 9)}")
        for n in range(1000, 1040)
    ]
    near_duplicates = [
        (1100 + n, apply_random_edits(base, n, n % 4)) for n in range(24)
    ]
    periodic = [
        (1200, "a" * 101),
        (1201, "ab " * 400),
        (1202, " ".join([generate_text(3, 20)] * 4)),
    ]
    whitespace_variants = [(1300, passage.replace(" ", " \t\n"))]
    split_docs = [
        (1400, generate_text(4, 36)[:150]),
        (1401, generate_text(4, 36)[150:]),
        (1402, generate_text(4, 36)),
    ]
    return (
        make_edge_case_rows()
        + shared
        + near_duplicates
        + periodic
        + whitespace_variants
        + split_docs
    )


def find_repeated_positions(sequences: dict, window: int, keep_first: bool) -> dict:
    def extract_ngrams(symbols):
        return [
            symbols[start : start + window]
            for start in range(len(symbols) - window + 1)
        ]

    counts = Counter(
        ngram for symbols in sequences.values() for ngram in extract_ngrams(symbols)
    )
    seen, masks = set(), {}
    for key, symbols in sequences.items():
        masks[key] = np.zeros(len(symbols), bool)
        for start, ngram in enumerate(extract_ngrams(symbols)):
            if ngram in seen if keep_first else counts[ngram] > 1:
                masks[key][start : start + window] = True
            seen.add(ngram)
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return [tuple(span) for span in edges.reshape(-1, 2).tolist()]


def test_removes_repeated_bytes_after_first_occurrence(table, small, any_size):
    rows = rows_with_repeats() + load_sample_rows(small)
    texts = {row: (row[1] or "").encode() for row in deduplicate_and_sort(rows)}
    expected = find_repeated_positions(texts, 100, keep_first=True)
    actual = remove_repeated_bytes(table(*add_conflicting_columns(rows))).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        mask = expected[row[:2]]
        data = np.frombuffer(texts[row[:2]], np.uint8)
        assert (row.n_bytes, row.n_removed) == (len(data), mask.sum())
        assert [tuple(span) for span in row.removed] == mask_to_spans(mask)
        assert row.kept == data[~mask].tobytes()
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_repeated_word_ngrams(table, small, any_size, keep_first):
    rows = rows_with_repeats() + load_sample_rows(small)
    texts = {row: tuple(words_of(row[1])) for row in deduplicate_and_sort(rows)}
    expected = find_repeated_positions(texts, 35, keep_first)
    docs = table(*add_conflicting_columns(rows))
    actual = remove_repeated_passages(
        docs, keep_first=keep_first, subtree_suffixes=50
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        mask, words = expected[row[:2]], texts[row[:2]]
        assert (row.n_words, row.n_removed) == (len(words), mask.sum())
        assert [tuple(span) for span in row.removed] == mask_to_spans(mask)
        assert words_of(row.kept_text) == [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]
        assert mask.any() or row.kept_text == (row.text or "")


def test_repeat_groups_list_all_occurrences_and_flag_first(table, any_size):
    passage = generate_text(7, 9)
    texts = {
        n: f"{generate_text(n, 3)}{chr(65 + n)}{passage}{chr(65 + n)}".encode()
        for n in range(20)
    }
    docs = table(DOCUMENTS_SCHEMA, [(n, text.decode()) for n, text in texts.items()])
    groups = defaultdict(list)
    for row in repeat_groups(docs, min_bytes=len(passage.encode())).collect():
        assert texts[row.doc_id][row.start : row.start + row.length] == passage.encode()
        groups[bytes(row.repeat_id)].append((row.doc_id, row.is_first))
    assert [sorted(group) for group in groups.values()] == [
        [(n, n == 0) for n in texts]
    ]


@pytest.mark.parametrize(
    ("find", "read", "window"),
    [(repeat_groups, str.encode, 40), (repeated_passages, words_of, 8)],
)
def test_skew_handling_preserves_groups_for_passages_longer_than_window(
    spark, table, find, read, window
):
    passage = generate_text(7, 20)
    texts = {
        n: f"{generate_text(100 + n, n % 7)} {passage} {generate_text(200 + n, n % 5)}"
        for n in range(60)
    }
    texts |= {
        60: texts[3],
        61: passage.replace(" ", "\n"),
        None: f"{passage} {passage}",
    }
    texts |= {n: "a " * (n - 50) for n in range(62, 80)} | {
        80: " ".join([generate_text(8, 12)] * 2)
    }
    docs = table(DOCUMENTS_SCHEMA, [*texts.items(), (5, texts[5])])
    expected = find(docs, window).collect()
    with session_settings(spark, LARGE_DATA_SETTINGS):
        actual = find(docs, window).collect()
    assert (len(set(expected) - set(actual)), len(set(actual) - set(expected))) == (
        0,
        0,
    )

    symbols = {n: read(text) for n, text in texts.items()}
    groups = defaultdict(list)
    for row in actual:
        groups[row.repeat_id].append(row)
    for group in groups.values():
        [first] = [row for row in group if row.is_first]
        repeat = symbols[first.doc_id][first.start : first.start + first.length]
        occurrences = [
            (n, start)
            for n, doc_symbols in symbols.items()
            for start in range(len(doc_symbols))
            if doc_symbols[start : start + first.length] == repeat
        ]
        assert Counter((row.doc_id, row.start) for row in group) == Counter(occurrences)
        assert (first.doc_id, first.start) == occurrences[0]


def test_repeated_passages_use_word_offsets(table):
    docs = table(DOCUMENTS_SCHEMA, [(1, "x a b c y"), (2, "a  b\nc z a b c")])
    actual = collect_sorted_rows(
        repeated_passages(docs, window=3), "doc_id", "start", "length", "is_first"
    )
    assert actual == [(1, 1, 3, True), (2, 0, 3, False), (2, 4, 3, False)]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input_and_replaces_existing_output_column(table, remove):
    result = remove(table(f"{DOCUMENTS_SCHEMA}, N_removed string", []))
    assert [name.lower() for name in result.columns].count("n_removed") == 1
    assert result.count() == 0


def test_text_is_shuffled_once(spark, small):
    result = remove_repeated_passages(spark.read.parquet(f"{small}/documents.parquet"))
    result.collect()
    final_plan = get_physical_plan(result).split("Initial Plan")[0]
    assert "ReusedExchange" in final_plan
    assert final_plan.count("documents.parquet") == 1


@pytest.mark.parametrize(
    "index", [maximal_repeats, deep_nodes, partial(deep_nodes, budget=3)]
)
@given(texts=SMALL_TOKEN_SEQUENCES)
@settings(deadline=None, max_examples=60)
def test_suffix_index_matches_brute_force_maximal_repeats(index, texts):
    symbols = Ragged.of_rows(texts, np.uint8)
    occurrences_by_substring = defaultdict(list)
    for doc_index, (text, offset) in enumerate(zip(texts, symbols.starts.tolist())):
        padded = [("start", doc_index), *text, ("end", doc_index)]
        for start in range(len(text)):
            for end in range(start + 4, len(text) + 1):
                context = padded[start], padded[end + 1]
                occurrences_by_substring[tuple(text[start:end])].append(
                    (offset + start, *context)
                )
    expected = [
        (len(repeat), [position for position, _, _ in occurrences])
        for repeat, occurrences in occurrences_by_substring.items()
        if all(len(set(values)) > 1 for values in zip(*occurrences))
    ]
    actual = [
        (length, sorted(positions.tolist()))
        for repeats in index(symbols, symbols.window_starts(4).values, 4)
        for length, positions in zip(repeats.lengths, repeats.places.rows())
    ]
    assert sorted(actual) == sorted(expected)


def test_frequent_prefixes_are_extended_to_limit_group_size():
    symbols = np.array(random.Random(0).choices([0, 0, 0, 1, 2], k=5000), np.int32)
    groups = list(prefix_groups(symbols, np.arange(4900), budget=100, max_depth=50))
    assert max(len(members) for members, _ in groups) < 200
    assert len({depth for _, depth in groups}) > 3


@pytest.mark.parametrize("window", [1, 7, 100])
def test_each_window_has_one_anchor_shared_by_identical_windows(window):
    rng = random.Random(window)
    block = rng.randbytes(300)
    texts = [rng.randbytes(rng.randint(0, 9000)) + block for _ in range(20)] + [
        b"",
        b"a" * 500,
    ]
    symbols = Ragged.of_rows(texts, np.uint8)
    segments = split_into_segments(symbols, window)
    starts = concat_ranges(segments.starts, segments.windows)
    assert starts.tolist() == symbols.window_starts(window).values.tolist()
    anchors, data = {}, symbols.values.tobytes()
    for start, anchor in zip(starts, np.repeat(segments.anchors, segments.windows)):
        assert anchors.setdefault(data[start : start + window], anchor) == anchor
