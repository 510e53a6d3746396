"""Command-line interface: apply a corpus operator to a Parquet table and write its output."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statloom.llm.ball_tree import quantize, top_inner_products
from statloom.llm.near_duplicates import drop_near_duplicates
from statloom.llm.packing import pack_documents, build_training_sequences
from statloom.llm.piece_coding import encode_pieces
from statloom.llm.quality import assess_quality
from statloom.llm.suffix_array import remove_repeated_bytes
from statloom.llm.suffix_tree import remove_repeated_passages
from statloom.llm.token_store import write_token_store
from statloom.llm.toxicity import score_toxicity, train_toxicity_model
from statloom.llm.warc import write_deduplicated
from statloom.session import build_session
from statloom.storage import spread


def assess(
    docs: DataFrame, output: str, min_words: int = 50, fence: float = 3.0
) -> None:
    """Annotate documents with counts, perplexity and the `kept` quality flag."""
    assess_quality(docs, min_words=min_words, fence=fence).write.parquet(output)


def score(docs: DataFrame, output: str, examples: str, threshold: float = 0.5) -> None:
    """Score toxicity with a model trained on the EXAMPLES table (doc_id, text, toxic)."""
    labelled = docs.sparkSession.read.parquet(examples)
    score_toxicity(
        docs, train_toxicity_model(labelled, labelled), threshold
    ).write.parquet(output)


def drop_copies(docs: DataFrame, output: str, similarity: float = 0.8) -> None:
    """Keep one document per near-duplicate cluster."""
    drop_near_duplicates(docs, similarity).write.parquet(output)


def cut_bytes(docs: DataFrame, output: str, min_bytes: int = 100) -> None:
    """Deduplicate byte substrings, keeping first occurrences, and add the result as `kept`."""
    remove_repeated_bytes(docs, min_bytes).write.parquet(output)


def cut_passages(docs: DataFrame, output: str, window: int = 35) -> None:
    """Remove all occurrences of repeated word passages and add the result as `kept_text`."""
    remove_repeated_passages(docs, window).write.parquet(output)


def encode(docs: DataFrame, output: str, model: str) -> None:
    """Tokenize each text with a SentencePiece model file and add the token `ids`."""
    encode_pieces(docs, model).write.parquet(output)


def pack(docs: DataFrame, output: str, tokenizer: str, capacity: int = 1024) -> None:
    """Tokenize documents and pack them into training sequences."""
    chunks = pack_documents(docs, tokenizer, capacity)
    build_training_sequences(chunks, capacity).write.parquet(output)


def store_tokens(docs: DataFrame, output: str, tokenizer: str) -> None:
    """Write document token ids as raw shards indexed by doc_id."""
    write_token_store(docs, output, tokenizer)


def archive(pages: DataFrame, output: str, min_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) as WARC files with deduplicated payloads."""
    write_deduplicated(pages, output, min_bytes=min_bytes)


def search(
    rows: DataFrame, output: str, queries: str, k: int = 5, scale: int = 256
) -> None:
    """Find the best inner products for QUERIES. Both tables have vec_id and embedding."""
    vector = quantize(col("embedding"), scale).alias("vector")
    query_vectors = rows.sparkSession.read.parquet(queries).select("vec_id", vector)
    top_inner_products(rows.select("vec_id", vector), query_vectors, k).write.parquet(
        output
    )


# Parameters after the first two become CLI options, which are required if they have no default.
COMMANDS = {
    "assess-quality": assess,
    "score-toxicity": score,
    "drop-near-copies": drop_copies,
    "cut-repeated-bytes": cut_bytes,
    "cut-repeated-passages": cut_passages,
    "encode-pieces": encode,
    "pack": pack,
    "store-tokens": store_tokens,
    "archive": archive,
    "search": search,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    input_path = options.pop("input")
    spark = build_session(f"statloom {command}")
    COMMANDS[command](spread(spark.read.parquet(input_path)), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, func in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        command.add_argument("input", help="a Parquet file or folder")
        command.add_argument("output", help="a new folder for the result")
        for param in list(inspect.signature(func).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            default = param.default
            optional_kwargs = {"default": default, "help": f"[{default}]"}
            kwargs = {"required": True} if default is param.empty else optional_kwargs
            command.add_argument(flag, type=param.annotation, **kwargs)
    return parser
