"""Tests for text segmentation, tokenization, TF-IDF and document-term matrices."""

import math

import pytest

from statloom.operators import text
from tests.helpers import collect_sorted_rows

WORD_COUNT_ROWS = [(1, "b", 3), (1, "é", 1), (2, "b", 2), (2, "B", 2)]


def test_segmentation_uses_per_document_toc(table, any_size):
    first_book = ["preface", " The\tEnd ", "Start", "start"]
    first_book += ["START", "", None, "THE END ", "THE END", " "]
    lines = [(1, line_no, line) for line_no, line in enumerate(first_book, start=1)]
    lines += [(1, 500, "far on"), (1, 900, "START"), (2, 2, "Other"), (2, 5, "START")]
    df = table("book int, line_no bigint, text string", lines)
    sections_df = text.segment_by_toc(df, "book", range(2, 5), kept_no="kept_no")
    assert collect_sorted_rows(
        sections_df, "book", "line_no", "kept_no", "section", "section_no"
    ) == [
        (1, 5, 1, "START", 2),
        (1, 8, 2, "START", 2),
        (1, 9, 3, "THE END", 1),
        (1, 10, 4, "THE END", 1),
        (1, 500, 5, "THE END", 1),
        (1, 900, 6, "START", 2),
    ]


def test_stop_word_removal_preserves_token_positions(table):
    tokens_df = text.tokenize(
        table("text string", [["The cat, the hat"], [None]]), position="word_no"
    )
    stop_words_df = table("word string", [["the"], ["the"], ["Cat"]])
    assert collect_sorted_rows(text.remove_words(tokens_df, stop_words_df)) == [
        (2, "cat"),
        (4, "hat"),
    ]
    assert collect_sorted_rows(text.remove_words(tokens_df)) == [(2, "cat"), (4, "hat")]


def test_idf_is_unsmoothed(table, any_size):
    tf_idf_df = text.tf_idf(
        table("doc int, word string, n bigint", WORD_COUNT_ROWS), ["doc"]
    )
    assert collect_sorted_rows(tf_idf_df, "doc", "word", "tf", "tf_idf") == [
        (1, "b", 0.75, 0),
        (1, "é", 0.25, pytest.approx(math.log(2) / 4)),
        (2, "B", 0.5, pytest.approx(math.log(2) / 2)),
        (2, "b", 0.5, 0),
    ]


def test_term_matrix_round_trips_word_counts(table, any_size):
    matrix = text.term_matrix(
        table("doc int, word string, n bigint", WORD_COUNT_ROWS), ["doc"]
    )
    vocab = dict(collect_sorted_rows(matrix.vocabulary, "term_id", "word"))
    assert (vocab, matrix.vocabulary_size) == ({0: "B", 1: "b", 2: "é"}, 3)
    actual = [
        (doc, vocab[i], n)
        for doc, ids, counts in collect_sorted_rows(matrix.rows)
        for i, n in zip(ids, counts)
    ]
    assert actual == sorted(WORD_COUNT_ROWS)
    (vector,) = matrix.rows.where("doc = 1").select(text.to_sparse_vector(3)).first()
    assert vector.toArray().tolist() == [0, 3, 1]
