"""Segment book lines into stories and fit a topic model to them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from statloom.models.topics import FittedTopics, TopicModel, topic_labels
from statloom.operators import text
from statloom.operators.charts import histogram
from statloom.operators.counting import count_by, rank_by_count
from statloom.operators.joins import attach, flag_members
from statloom.operators.ordering import top_rows
from statloom.plans.job import Job, report, cached_step
from statloom.settings import TASK_ROWS
from statloom.sources.catalog import get_stop_words
from statloom.storage import materialize

# Lines 8 to 19 of a book list the titles of its stories.
TOC_LINE_NUMBERS = range(8, 20)

STORY_KEY = ["book_id", "story"]


@dataclass
class StoryJob(Job):
    """Extract the keywords and topics of each story. Reads ``book_lines`` and ``lookups``.

    ``hero`` is the protagonist's name, which is too frequent in every story to distinguish them.
    """

    topics: int = 6
    hero: str = "orvane"

    @cached_step
    def sent_lines(self) -> DataFrame:
        return self.tables["book_lines"].select("book_id", "line_no", "text")

    @cached_step
    def lines(self) -> DataFrame:
        """Deduplicate the input lines."""
        return self.sent_lines.distinct()

    @cached_step
    def partitions(self) -> text.TextPartitions:
        return text.TextPartitions.measure(self.sent_lines)

    def story_lines(self, kept_no: str | None = None) -> DataFrame:
        """Return non-empty lines from a book's first heading on, with ``story`` and ``story_no``."""
        sections_df = text.segment_by_toc(
            self.sent_lines, "book_id", TOC_LINE_NUMBERS, kept_no, self.partitions
        )
        return sections_df.withColumnsRenamed(
            {"section": "story", "section_no": "story_no"}
        )

    @cached_step
    def tokens(self) -> DataFrame:
        """Tokenize each story and remove stop words."""
        tokens_df = text.tokenize(
            self.story_lines().select(*STORY_KEY, "story_no", "text")
        )
        return text.remove_words(tokens_df, get_stop_words(self.tables["lookups"]))

    @cached_step
    def counts_with_hero(self) -> DataFrame:
        """Count words per story, including the hero's name.

        Rows are partitioned by story so they compress well; only long books are salted by word.
        """
        line_counts_df = count_by(self.sent_lines, ["book_id"])
        long_books_df = line_counts_df.where(col("n") > TASK_ROWS.get(self.spark))
        tokens_df = flag_members(self.tokens, long_books_df, ["book_id"], "_is_long")
        tokens_df = tokens_df.withColumn("_lane", when(col("_is_long"), F.hash("word")))
        partitioned_df = self.partitions.deal(tokens_df, [*STORY_KEY, "_lane"])
        return materialize(
            count_by(partitioned_df, [*STORY_KEY, "story_no", "word", "_lane"]).drop(
                "_lane"
            )
        )

    @cached_step
    def counts(self) -> DataFrame:
        """Return word counts per story, excluding the hero's name."""
        return self.counts_with_hero.where(col("word") != self.hero)

    @cached_step
    def tf_idf(self) -> DataFrame:
        return text.tf_idf(self.counts.drop("story_no"), STORY_KEY)

    @cached_step
    def matrix(self) -> text.TermMatrix:
        return text.term_matrix(self.counts, STORY_KEY)

    @cached_step
    def model(self) -> FittedTopics:
        return TopicModel(self.topics).fit(self.counts, STORY_KEY)

    @report
    def contents_titles(self) -> DataFrame:
        """List each book's table of contents titles and how often each appears as a heading."""
        return text.contents_titles(self.lines, "book_id", TOC_LINE_NUMBERS)

    @report
    def word_counts(self) -> DataFrame:
        """Rank words by descending frequency, excluding stop words."""
        return rank_by_count(self.counts_with_hero, "word", weight="n")

    @report
    def word_counts_without_hero(self) -> DataFrame:
        """Rank words by descending frequency, excluding stop words and the hero's name."""
        return rank_by_count(self.counts, "word", weight="n")

    @report
    def top_words(self) -> DataFrame:
        """Return each story's ten most frequent words with their TF-IDF scores."""
        top_df = top_rows(
            self.partitions.deal(self.tf_idf, STORY_KEY),
            10,
            [desc("n"), "word"],
            STORY_KEY,
        )
        return top_df.select(*STORY_KEY, "place", "word", "n", "tf_idf")

    @report
    def vocabulary(self) -> DataFrame:
        """Return each word's index in the term matrix."""
        return self.matrix.vocabulary

    @report
    def term_matrix(self) -> DataFrame:
        """Return the sparse document-term count matrix, with one row per story."""
        vocab_size = lit(self.matrix.vocabulary_size).alias("vocabulary_size")
        return self.matrix.rows.select(*STORY_KEY, vocab_size, "term_ids", "counts")

    @report
    def topic_words(self) -> DataFrame:
        """Return all topic-word probabilities, flagging each topic's top ten including ties."""
        weights_df = materialize(self.model.word_weights())
        top_df = top_rows(weights_df, 10, [desc("beta")], ["topic"])
        cutoffs_df = top_df.groupBy("topic").agg(F.min("beta").alias("tenth"))
        in_top_ten = (col("beta") >= col("tenth")).alias("in_top_ten")
        return attach(weights_df, cutoffs_df, ["topic"]).select(
            *weights_df.columns, in_top_ten
        )

    @report
    def topic_labels(self) -> DataFrame:
        """Return each topic's top seven words by probability, exclusivity, lift and score."""
        return topic_labels(self.topic_words)

    @report
    def story_topics(self) -> DataFrame:
        """Return the topic distribution of each story."""
        return self.model.document_weights()

    @report
    def topic_share_histogram(self) -> DataFrame:
        """Build a 30-bin histogram of each topic's proportion across stories."""
        return histogram(materialize(self.story_topics), "gamma", ["topic"])
