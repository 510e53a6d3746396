"""Streaming word counts over incoming book lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statloom.operators.counting import count_by
from statloom.operators.text import remove_words, tokenize
from statloom.sources.catalog import read_table, get_stop_words
from statloom.storage import new_shared_path
from statloom.streaming.arrivals import (
    run_available_now,
    deduplicate_stream,
    read_table_stream,
)
from statloom.streaming.live_table import LiveTable


def word_count_table(spark: SparkSession, output: str) -> LiveTable:
    return LiveTable(spark, output, keys="word string", values="n bigint")


def follow_word_counts(
    spark: SparkSession, folder: str, output: str
) -> DataStreamWriter:
    """Build a stream writer that updates `word_count_table` from deduplicated book lines."""
    lines_df = deduplicate_stream(
        read_table_stream(spark, folder, "book_lines"), ["book_id", "line_no"]
    )
    stop_words = get_stop_words(read_table(spark, folder, "lookups"))
    tokens_df = remove_words(tokenize(lines_df.select("text")), stop_words)
    return word_count_table(spark, output).writer(count_by(tokens_df, ["word"]))


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available lines and return the word counts, excluding stop words."""
    output = new_shared_path(spark, "word-counts")
    run_available_now(follow_word_counts(spark, folder, output))
    return word_count_table(spark, output).read()
