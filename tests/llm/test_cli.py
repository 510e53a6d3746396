"""End-to-end tests for each CLI command, from Parquet input to output files."""

import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from statloom.llm.cli import main
from statloom.llm.token_store import TokenStore
from statloom.llm.tokenizing import BYTE_BPE, tokenizer_file
from statloom.llm.warc import read_records
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import generate_text

TEXT = generate_text(1, 60)
SCHEMA = "doc_id long, text string, lang string, toxic int, embedding array<float>"
ROWS = [
    (1, TEXT, "en", 0, [1.0]),
    (2, TEXT, "en", 0, [2.0]),
    (3, "too short", "en", 0, [-1.0]),
]


@pytest.fixture
def paths(table, tmp_path) -> list[str]:
    """Write a table usable as documents, embeddings or pages; return the input and output paths."""
    alias_exprs = "doc_id AS vec_id", "doc_id AS page_id", "lang AS url", "text AS html"
    table(SCHEMA, ROWS).selectExpr("*", *alias_exprs).write.parquet(f"{tmp_path}/input")
    return [f"{tmp_path}/input", f"{tmp_path}/output"]


@pytest.mark.parametrize(
    "command, result, expected",
    [
        ("assess-quality", "kept", [(1, True), (2, True), (3, False)]),
        ("drop-near-copies", "text", [(1, TEXT), (3, "too short")]),
        ("cut-repeated-bytes", "n_removed", [(1, 0), (2, len(TEXT.encode())), (3, 0)]),
        ("cut-repeated-passages", "n_removed", [(1, 60), (2, 60), (3, 0)]),
    ],
)
def test_filter_commands_write_expected_output(spark, paths, command, result, expected):
    main([command, *paths])
    assert (
        collect_sorted_rows(spark.read.parquet(paths[1]), "doc_id", result) == expected
    )


def test_score_toxicity_flags_nothing_without_toxic_examples(spark, paths):
    main(["score-toxicity", *paths, "--examples", paths[0]])
    assert collect_sorted_rows(spark.read.parquet(paths[1]), "predicted") == [(0,)] * 3


def test_existing_output_is_not_overwritten(spark, paths):
    args = ["encode-pieces", *paths, "--model", tokenizer_file("piece_bpe_32k.model")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert (
        collect_sorted_rows(spark.read.parquet(paths[1]), "matches_sentencepiece")
        == [(True,)] * 3
    )


def test_pack_and_store_tokens_preserve_all_token_ids(spark, paths, tmp_path):
    path = tokenizer_file(BYTE_BPE)
    encodings = Tokenizer.from_file(path).encode_batch([row[1] for row in ROWS])
    main(["pack", *paths, "--tokenizer", path, "--capacity", "32"])
    sizes = [
        size
        for (size,) in collect_sorted_rows(spark.read.parquet(paths[1]), "n_tokens")
    ]
    assert (sum(sizes), max(sizes)) == (
        sum(len(encoding.ids) + 1 for encoding in encodings),
        32,
    )
    main(["store-tokens", paths[0], f"{tmp_path}/store", "--tokenizer", path])
    assert TokenStore.open(f"{tmp_path}/store").get(3).tolist() == [
        *encodings[2].ids,
        0,
    ]


def test_archive_writes_revisit_record_for_duplicate(spark, paths):
    main(["archive", *paths])
    record_types = collect_sorted_rows(
        read_records(spark, paths[1]), "page_id", "record_type"
    )
    assert record_types == [(1, "revisit"), (2, "response"), (3, "response")]


def test_search_requires_queries_and_returns_top_matches(spark, paths):
    with pytest.raises(SystemExit):
        main(["search", *paths])
    main(["search", *paths, "--queries", paths[0], "--k", "1", "--scale", "1"])
    assert collect_sorted_rows(spark.read.parquet(paths[1])) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
        (3, 1, 1, -1),
    ]
