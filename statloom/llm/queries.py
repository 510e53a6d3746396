"""Queries that run each corpus operator on a full table and summarize or checksum its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from statloom.llm.ball_tree import quantize, top_inner_products
from statloom.llm.batches import materialize
from statloom.llm.near_duplicates import group_near_duplicates
from statloom.llm.packing import pack_documents
from statloom.llm.piece_coding import encode_pieces
from statloom.llm.quality import assess_quality
from statloom.llm.suffix_array import remove_repeated_bytes
from statloom.llm.suffix_tree import remove_repeated_passages
from statloom.llm.token_store import write_token_store
from statloom.llm.tokenizing import BYTE_BPE, tokenizer_file
from statloom.llm.toxicity import is_held_out, score_toxicity, train_toxicity_model
from statloom.llm.warc import read_records, resolve_revisits, write_deduplicated
from statloom.llm.window_classifier import WindowClassifier
from statloom.sources.catalog import read_table
from statloom.storage import new_shared_path, spread


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to deduplicated WARC files and read them back as response or revisit records."""
    archive_path = new_shared_path(spark, "archives")
    write_deduplicated(read_table(spark, folder, "pages"), archive_path)
    records_df = resolve_revisits(
        materialize(read_records(spark, archive_path, payloads=False))
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids with the reference and round-trip check results."""
    encoded_df = encode_pieces(
        _read_texts(spark, folder), tokenizer_file("piece_bpe_32k.model")
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", "matches_sentencepiece", "round_trips"
    )


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring and return per-document stats."""
    deduplicated_df = remove_repeated_bytes(_read_texts(spark, folder), min_bytes=100)
    n_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each chunk's position."""
    packed_df = pack_documents(
        _read_texts(spark, folder), tokenizer_file(BYTE_BPE), capacity=1024
    )
    crc = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on five-word shingles."""
    grouped_df = group_near_duplicates(
        _read_texts(spark, folder), similarity=0.85, shingle_words=5
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbors of every 50th embedding by quantized inner product."""
    embeddings_df = read_table(spark, folder, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors_df, vectors_df.where(col("vec_id") % 50 == 0), k=5
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, quality flags, log perplexity and per-language band."""
    assessed_df = assess_quality(_read_texts(spark, folder, "lang")).drop(
        "text", "lang"
    )
    perplexity_cols = ["log_perplexity", "band_low", "band_high"]
    return assessed_df.select(
        *assessed_df.drop(*perplexity_cols).columns, *perplexity_cols
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word passages and return per-document stats."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, folder), window=35)
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids to a token store, fetch them by index and return per-document checksums."""
    path = new_shared_path(spark, "tokens")
    store = write_token_store(
        _read_texts(spark, folder), path, tokenizer_file(BYTE_BPE)
    )
    fetched_df = store.fetch(store.keys(spark))
    return fetched_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    scored_df = score_toxicity(
        _read_texts(spark, folder), toxicity_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, folder: str) -> WindowClassifier:
    """Train a toxicity classifier on the folder's labelled documents, excluding the 20% holdout."""
    train_labels_df = read_table(spark, folder, "labels").where(~is_held_out())
    return train_toxicity_model(read_table(spark, folder, "documents"), train_labels_df)


def _read_texts(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    return spread(
        read_table(spark, folder, "documents").select("doc_id", "text", *extra_cols)
    )
