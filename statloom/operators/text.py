"""Text segmentation, tokenization, TF-IDF weighting and sparse document-term matrices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    get,
    lit,
    log,
    octet_length,
    posexplode,
    sort_array,
    struct,
    to_json,
    upper,
)
from pyspark.sql.types import StructType

from statloom.functions.strings import WORD_PATTERN, squish, words
from statloom.operators.counting import count_by
from statloom.operators.joins import attach, join
from statloom.operators.ordering import (
    BUCKET,
    bucket_by_position,
    bucket_group_column,
    forward_fill,
    add_row_numbers,
    slice_rows,
)
from statloom.settings import TEXT_BYTES
from statloom.storage import materialize, materialize_with_metric, create_small_table

# Per-line overhead in task memory, excluding the text itself.
_LINE_BYTES = 64


@dataclass(frozen=True)
class TextPartitions:
    """A partition count (``number``) that bounds the text per task as the input grows.

    By default, Spark would use a fixed count or coalesce partitions by their compressed size.
    """

    number: int

    @classmethod
    def measure(cls, lines: DataFrame, text_col: str = "text") -> "TextPartitions":
        total_bytes = (
            lines.agg(F.sum(octet_length(text_col).cast("long") + _LINE_BYTES)).first()[
                0
            ]
            or 0
        )
        return cls(math.ceil(total_bytes / TEXT_BYTES.get(lines.sparkSession)))

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition lines or tokens by ``keys``, letting Spark pick the count for small inputs."""
        if self.number <= 1:
            return df.repartition(*keys)
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(cores * math.ceil(self.number / cores), *keys)


def tokenize(
    df: DataFrame,
    text_col: str = "text",
    position: str | None = None,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Explode text into one row per lowercase ``word``.

    If given, ``position`` names an output column for the word's 1-based index.
    """
    other_cols = [name for name in df.columns if name != text_col]
    if position is None:
        return df.select(*other_cols, explode(words(text_col, pattern)).alias("word"))
    tokens = df.select(
        *other_cols, posexplode(words(text_col, pattern)).alias(position, "word")
    )
    return tokens.withColumn(position, col(position) + 1)


def remove_words(tokens: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """Drop rows whose ``word`` is in the lexicon. Supports batch and streaming input.

    The default lexicon is Spark's list of English stop words.
    """
    if lexicon is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
        lexicon = create_small_table(
            tokens.sparkSession, ([word] for word in stop_words), "word string"
        )
    return join(tokens, lexicon.select("word"), ["word"], "left_anti")


def segment_by_toc(
    lines: DataFrame,
    doc_col: str,
    toc_range: range,
    kept_no: str | None = None,
    partitions: TextPartitions | None = None,
) -> DataFrame:
    """Label lines (``line_no``, ``text``) with the ``section`` and ``section_no`` they belong to.

    ``toc_range`` gives the line numbers of the table of contents. A line that equals an uppercased
    title starts that section. Duplicate rows, empty lines and lines before the first heading are
    dropped; ``kept_no`` names an optional row number column for the remaining lines. Long documents
    are split across tasks. ``partitions`` is computed from the input size if not provided.
    """
    text, line_no = col("text"), col("line_no")
    bucketed_df = bucket_by_position(lines.where(text != ""), "line_no", [doc_col])
    toc_entry = struct(
        (line_no - toc_range.start + 1).cast("int").alias("section_no"),
        upper(squish(text)).alias("section"),
    )
    toc_df = (
        bucketed_df.where(line_no.between(toc_range.start, toc_range.stop - 1))
        .groupBy(doc_col)
        .agg(sort_array(collect_set(toc_entry)).alias("_entries"))
        .withColumn("_titles", col("_entries.section"))
    )
    # Replicate the titles to each bucket so all later steps share one shuffle of the text.
    titles = (
        bucketed_df.select(doc_col, BUCKET)
        .distinct()
        .join(toc_df, doc_col)
        .drop(doc_col)
    )
    heading = get("_entries", array_position("_titles", text).cast("int") - 1)
    repartitioned_df = (partitions or TextPartitions.measure(lines)).deal(
        bucketed_df.drop(doc_col), [BUCKET]
    )
    joined_df = repartitioned_df.distinct().join(titles.hint("merge"), BUCKET)
    with_headings_df = joined_df.withColumn("_heading", heading).drop(
        "_entries", "_titles"
    )
    segmented_df = forward_fill(with_headings_df, "_heading", ["line_no"]).where(
        col("_heading").isNotNull()
    )
    if kept_no:
        segmented_df = add_row_numbers(segmented_df, ["line_no"], name=kept_no)
    return segmented_df.select(bucket_group_column(doc_col), "*", "_heading.*").drop(
        "_heading", BUCKET
    )


def contents_titles(lines: DataFrame, doc_col: str, toc_range: range) -> DataFrame:
    """Extract the ``title`` at each of a document's ``toc_range`` positions and match it to lines.

    ``n_headings`` counts the matching lines and ``first_heading`` is their minimum ``line_no``.
    """
    toc_df = slice_rows(
        lines, toc_range.start, toc_range.stop - 1, ["line_no"], [doc_col], "place"
    )
    title_no = (col("place") - toc_range.start + 1).cast("int").alias("title_no")
    title = upper(squish("text")).alias("title")
    titles = materialize(toc_df.select(doc_col, title_no, "line_no", title))
    join_keys = [doc_col, "title"]
    candidates_df = lines.where(col("text") != "").withColumnRenamed("text", "title")
    headings = join(
        candidates_df, titles.select(*join_keys), join_keys, "left_semi"
    ).groupBy(*join_keys)
    heading_stats = headings.agg(
        count("*").alias("n_headings"), F.min("line_no").alias("first_heading")
    )
    return attach(titles, heading_stats, join_keys).fillna({"n_headings": 0})


def tf_idf(counts: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Add ``tf``, unsmoothed ``idf`` and ``tf_idf`` to materialized counts (``word``, ``n``)."""
    doc_lengths = count_by(counts, doc_cols, "n", "_length")
    doc_lengths, num_docs = materialize_with_metric(doc_lengths, count("*"))
    tf = col("n") / col("_length")
    idf = log(num_docs / col("_holders"))
    # If the totals are too large to broadcast, use the input's partition count for the sort.
    num_partitions = counts.rdd.getNumPartitions()
    joined_df = join(
        counts, doc_lengths, doc_cols, unique=True, partitions=num_partitions
    )
    joined_df = attach(
        joined_df,
        count_by(counts, ["word"], name="_holders"),
        ["word"],
        partitions=num_partitions,
    )
    weights = tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf")
    return joined_df.select(*counts.columns, *weights)


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix (ascending ``term_ids`` with ``counts``) and its vocabulary."""

    rows: DataFrame
    vocabulary: DataFrame
    vocabulary_size: int


def term_matrix(counts: DataFrame, doc_cols: Sequence[str]) -> TermMatrix:
    """Build a document-term matrix from materialized counts (``word``, ``n``).

    Term IDs are assigned in sorted word order.
    """
    terms_df = add_row_numbers(
        counts.select("word").distinct(), ["word"], name="term_id"
    )
    terms_df = terms_df.withColumn("term_id", (col("term_id") - 1).cast("int"))
    vocabulary, vocabulary_size = materialize_with_metric(terms_df, count("*"))
    term_counts = join(counts, vocabulary, ["word"], unique=True)
    # Preserve the input's partition count when aggregating by document.
    term_counts = term_counts.repartition(
        max(counts.rdd.getNumPartitions(), 1), *doc_cols
    )
    return TermMatrix(
        build_sparse_rows(term_counts, doc_cols), vocabulary, vocabulary_size
    )


def build_sparse_rows(term_counts: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Aggregate (``term_id``, ``n``) into per-document arrays, bounded by the vocabulary size."""
    entries = sort_array(collect_list(struct("term_id", "n")))
    aggregated_df = term_counts.groupBy(*doc_cols).agg(entries.alias("_cells"))
    return aggregated_df.select(
        *doc_cols,
        col("_cells.term_id").alias("term_ids"),
        col("_cells.n").alias("counts")
    )


def to_sparse_vector(size: int) -> Column:
    """Convert a sparse row to an MLlib vector, using a JSON round trip to stay in the JVM."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        col("term_ids").alias("indices"),
        col("counts").alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
