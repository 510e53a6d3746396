"""Standalone queries over books, stories and their words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import text
from statloom.operators.counting import count_by, rank_by_count
from statloom.operators.ordering import top_rows
from statloom.plans.stories.job import StoryJob
from statloom.sources.catalog import read_table, get_stop_words
from statloom.storage import materialize, spread


def story_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a six-topic model and return the topic distribution of each story."""
    return StoryJob.from_folder(spark, folder).story_topics


def story_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each book into stories by its table of contents and renumber the retained lines."""
    lines_df = StoryJob.from_folder(spark, folder).story_lines(kept_no="kept_no")
    return lines_df.select("book_id", "line_no", "story", "story_no", "kept_no", "text")


def book_contents_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each table of contents by line number, including titles that match no heading."""
    return StoryJob.from_folder(spark, folder).contents_titles


def book_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each line into lowercase words with their positions in the line."""
    return text.tokenize(StoryJob.from_folder(spark, folder).lines, position="word_no")


def story_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank words across all stories by descending frequency, excluding stop words."""
    return rank_by_count(StoryJob.from_folder(spark, folder).tokens, "word")


def story_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TF-IDF score of each word in each story."""
    return StoryJob.from_folder(spark, folder).tf_idf


def story_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's ten most frequent words with their TF-IDF scores."""
    return StoryJob.from_folder(spark, folder).top_words


def story_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stories' sparse document-term count matrix over the full vocabulary."""
    return StoryJob.from_folder(spark, folder).term_matrix


def topic_word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return word probabilities for six fitted topics, flagging each topic's top ten words."""
    return StoryJob.from_folder(spark, folder).topic_words


def learned_topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fitted topic's top seven words by probability, exclusivity, lift and score."""
    return StoryJob.from_folder(spark, folder).topic_labels


def source_distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten words by TF-IDF for each source in ``documents``."""
    documents_df = (
        read_table(spark, folder, "documents").select("source", "text").dropna()
    )
    counts_df = count_by(text.tokenize(spread(documents_df)), ["source", "word"])
    counts_df = text.remove_words(
        counts_df, get_stop_words(read_table(spark, folder, "lookups"))
    )
    tf_idf_df = text.tf_idf(materialize(counts_df), ["source"])
    top_df = top_rows(tf_idf_df, 10, [F.round("tf_idf", 12).desc(), "word"], ["source"])
    return top_df.select("source", "place", "word", "n", "tf_idf")
