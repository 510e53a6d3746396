"""Check that larger text inputs increase the partition count rather than the partition size."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from statloom.plans.stories.job import StoryJob
from statloom.sources.catalog import SCHEMAS
from tests.helpers import session_settings


def test_large_corpus_has_no_oversized_partitions(spark, table):
    # Synthetic data: 200 single-story books, with a unique word on each body line.
    lines = spark.range(8000).selectExpr(
        "id div 40 AS book_id",
        "id % 40 + 19 AS line_no",
        "if(id % 40 = 0, 'A', 'w' || id) AS text",
    )
    job = StoryJob(
        spark, {"book_lines": lines, "lookups": table(SCHEMAS["lookups"], [])}
    )
    with session_settings(spark, {"spark.statloom.textBytes": "15000"}):
        for df, n_rows in (
            (job.story_lines(), 8000),
            (job.tf_idf, 8000),
            (job.term_matrix, 200),
        ):
            partition_ids = df.withColumn("part", spark_partition_id()).toPandas().part
            assert (
                len(partition_ids) == n_rows
                and partition_ids.value_counts().max() < n_rows / 10
            )


def test_only_stories_in_long_books_span_multiple_partitions(spark, table):
    # Synthetic data: 19 books of 40 lines and one of 1,240, with a unique word on each body line.
    line_ids = spark.range(2000).selectExpr("least(id div 40, 19) AS book_id", "id")
    lines = line_ids.selectExpr(
        "book_id",
        "id - 40 * book_id + 19 AS line_no",
        "if(line_no = 19, 'A', 'w' || id) AS text",
    )
    job = StoryJob(
        spark, {"book_lines": lines, "lookups": table(SCHEMAS["lookups"], [])}
    )
    settings = {"spark.statloom.textBytes": "15000", "spark.statloom.taskRows": "100"}
    with session_settings(spark, settings):
        counts = job.counts.withColumn("part", spark_partition_id()).toPandas()
    partitions_per_book = counts.groupby("book_id").part.nunique()
    assert counts.n.tolist() == [1] * 2000
    assert set(partitions_per_book.drop(19)) == {1} and partitions_per_book[19] >= 8


@pytest.fixture
def long_text(spark, table):
    """Yield a job with about 40 partitions of text and totals too large to broadcast."""
    # Synthetic data: 400 single-story books, with a unique word on each body line.
    lines = spark.range(8000).selectExpr(
        "id div 20 AS book_id",
        "id % 20 + 19 AS line_no",
        "if(id % 20 = 0, 'A', 'w' || id) AS text",
    )
    settings = {
        "spark.statloom.textBytes": "15000",
        "spark.statloom.broadcastBytes": "1000",
    }
    with session_settings(spark, settings):
        yield StoryJob(
            spark, {"book_lines": lines, "lookups": table(SCHEMAS["lookups"], [])}
        )


def test_tf_idf_shuffle_join_keeps_partitions_small(long_text):
    rows = long_text.tf_idf.withColumn("part", spark_partition_id()).toPandas()
    assert len(rows) == 8000 and rows.part.value_counts().max() < 800
    np.testing.assert_allclose(
        rows.tf_idf, np.where(rows.word == "a", 0, np.log(400) / 20)
    )


def test_top_word_ranking_keeps_partitions_small(long_text):
    rows = long_text.top_words.withColumn("part", spark_partition_id()).toPandas()
    assert len(rows) == 4000 and rows.part.value_counts().max() < 400
    assert rows.word[rows.place == 1].tolist() == ["a"] * 400
