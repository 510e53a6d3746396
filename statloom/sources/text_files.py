"""Read plain-text files as numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    when,
)

from statloom.operators.joins import attach
from statloom.storage import materialize

# Matches the book ID in a path: either `.../book_id=12/any-name` or `.../12.txt`.
_BOOK_ID_PATTERN = r"(?<=book_id=)-?[0-9]+(?=/[^/]*\z)|[0-9]+(?=\.txt\z)"


def read_lines(
    spark: SparkSession, path: str, document: Column | None = None
) -> DataFrame:
    """Read all lines, including blank ones, as ``document``, 1-based ``line_no`` and ``text``.

    ``document`` is an expression over the ``file`` column and defaults to the file path. Large
    files are read in parallel, one task per block. The text is never shuffled: each line number is
    the line's position in its block plus the line counts of the file's preceding blocks.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("text"),
    )
    # A second scan could split the files differently, so both branches read the same checkpoint.
    lines = materialize(lines)
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file", "block")
        .agg((cumulative_count - F.max("arrival")).alias("shift"))
        .withColumn("document", col("file") if document is None else document)
    )
    line_no = (col("arrival") + col("shift")).alias("line_no")
    return attach(lines, block_offsets, ["file", "block"]).select(
        "document", line_no, "text"
    )


def read_books(spark: SparkSession, path: str) -> DataFrame:
    """Read ``book_id``, ``line_no`` and ``text`` from one file per book, such as ``12.txt``."""
    raw_id = regexp_extract("file", _BOOK_ID_PATTERN, 0)
    missing_id_error = raise_error(concat(lit("no book number in the path "), "file"))
    book_id = when(raw_id != "", raw_id.cast("long")).otherwise(missing_id_error)
    return read_lines(spark, path, book_id).withColumnRenamed("document", "book_id")
