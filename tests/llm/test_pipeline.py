"""Test the pipeline on synthetic cases and check query digests against plain Python and SQL."""

import hashlib
import re
import zlib
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from statloom.llm import plain_sql, queries
from statloom.llm.batches import materialize
from statloom.llm.tokenizing import BYTE_BPE, tokenizer_file
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import apply_random_edits, load_sample_rows, words_of
from tests.llm.test_repeats import find_repeated_positions, mask_to_spans

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = ["kept", "score", "n_words", "row", "others", "a.b"]


def test_each_stage_removes_expected_content(spark, table, medium):
    sample = load_sample_rows(medium, columns=COLUMNS)
    clean_sql = """SELECT text FROM documents JOIN labels USING (doc_id) WHERE lang = 'en'
        AND quality = 1 AND toxic = 0 AND n_chars > 2500 GROUP BY text ORDER BY min(doc_id)"""
    # Reverse the word order of clean texts so the synthetic cases match no other document.
    a, b, c, d, e, *_ = (
        " ".join(words_of(t)[::-1]) for t in run_sql(medium, clean_sql)[0].to_pylist()
    )
    passage = " ".join(words_of(e)[20:80])
    cases = {
        "null": None,
        "junk": a.replace(" ", "#&%* "),
        "toxic": f"{e} stupid worthless idiot",
        "original": a,
        "near copy": apply_random_edits(a, 0, 3),
        "ends with passage": f"{b}\n{passage}",
        "starts with passage": f"{passage} {c}",
        "sent twice": d,
    }
    rows = [
        (5000 + n, text, "en", name, None)
        for n, (name, text) in enumerate(cases.items())
    ]
    schema = ", ".join([SCHEMA, *(f"`{name}` string" for name in EXTRA_COLUMNS)])
    docs = table(
        schema, [(*row, *EXTRA_COLUMNS) for row in [*sample[:150], *rows, rows[-1]]]
    )

    remaining, columns = set(cases), docs.columns
    removed_by_stage = [{"null", "junk"}, {"toxic"}, {"near copy"}, set()]
    for (_, stage), removed in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs, remaining = materialize(stage(spark, docs, medium)), remaining - removed
        assert docs.columns == columns
        assert {
            row.source for row in docs.where("doc_id >= 5000").collect()
        } == remaining
    assert collect_sorted_rows(
        docs.where("doc_id >= 5000"), "doc_id", "text", "n_chars"
    ) == [
        (5003, a, None),
        (5005, f"{b}\n", len(b) + 1),
        (5006, c, len(c)),
        (5007, d, None),
    ]
    assert {row[5:] for row in docs.collect()} == {tuple(EXTRA_COLUMNS)}
    pieces = corpus_pipeline.pack_sequences(spark, docs, medium).where("start = 0")
    assert collect_sorted_rows(pieces, "doc_id") == collect_sorted_rows(docs, "doc_id")


def test_pipeline_handles_empty_input(table, spark, tmp_path):
    table(SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table("doc_id long, toxic int", []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.best_inner_products, plain_sql.TOP_INNER_PRODUCTS),
        (queries.near_duplicate_groups, plain_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passages_removed, plain_sql.REPEATED_PASSAGES_REMOVED),
    ],
    ids=["inner products", "near duplicates", "passages"],
)
def test_query_matches_reference_sql(spark, medium, query, sql):
    assert_same_rows(query(spark, medium).toArrow(), run_sql(medium, sql))


def test_deduplicated_byte_digests_match_reference(spark, small):
    texts = {doc_id: text.encode() for doc_id, text in sorted(load_sample_rows(small))}
    expected = []
    for doc_id, mask in find_repeated_positions(texts, 100, keep_first=True).items():
        retained_bytes = bytes(
            byte for byte, is_removed in zip(texts[doc_id], mask) if not is_removed
        )
        counts = len(mask), mask.sum(), len(mask_to_spans(mask))
        expected.append((doc_id, *counts, hashlib.sha256(retained_bytes).hexdigest()))
    assert collect_sorted_rows(queries.repeated_bytes_removed(spark, small)) == expected


def test_stored_and_packed_token_checksums_match_reference(spark, small):
    def crc(ids):
        return zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))

    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    expected_docs = []
    expected_pieces = []
    start = 0
    for doc_id, text in sorted(load_sample_rows(small)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        expected_docs.append((doc_id, start, len(ids), crc(ids)))
        expected_pieces += [
            (doc_id, n, crc(ids[n : n + 1024])) for n in range(0, len(ids), 1024)
        ]
        start += len(ids)
    assert collect_sorted_rows(queries.stored_token_ids(spark, small)) == expected_docs
    assert (
        collect_sorted_rows(
            queries.packed_pieces(spark, small), "doc_id", "start", "ids_crc32"
        )
        == expected_pieces
    )


def test_readme_example_runs(spark, small, capsys):
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    exec(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1],
        {"spark": spark, "folder": small},
    )
    assert "sequence_id" in capsys.readouterr().out
