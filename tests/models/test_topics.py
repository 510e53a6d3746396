"""Test topic models on synthetic documents with known topics."""

from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from statloom.models import topics
from statloom.models.topics import TopicModel, topic_labels
from tests.helpers import collect_sorted_rows, session_settings

COUNTS_SCHEMA = "doc int, word string, n bigint"


def test_recovers_known_topics_and_assigns_every_word_a_weight(table, rng):
    topic_rows = [
        (d, f"{'abc'[d % 3]}{w}", rng.integers(1, 9))
        for d in range(90)
        for w in range(10)
    ]
    counts_df = table(
        COUNTS_SCHEMA, topic_rows + [(d, f"rare{d}", 1) for d in range(90)]
    )
    fit = TopicModel(k=3).fit(counts_df, ["doc"])

    gamma = (
        fit.document_weights()
        .toPandas()
        .pivot(index="doc", columns="topic", values="gamma")
    )
    np.testing.assert_allclose(gamma.sum(axis=1), 1)
    dominant_topics = gamma.idxmax(axis=1).to_numpy().reshape(30, 3)
    assert (dominant_topics == dominant_topics[0]).all() and set(
        dominant_topics[0]
    ) == {1, 2, 3}

    beta = (
        fit.word_weights()
        .toPandas()
        .pivot(index="word", columns="topic", values="beta")
    )
    assert beta.shape == (120, 3) and (beta > 0).all(axis=None)
    np.testing.assert_allclose(beta.sum(), 1)
    assert [beta[topic].idxmax()[0] for topic in dominant_topics[0]] == ["a", "b", "c"]


def test_each_token_is_counted_exactly_once(table, rng):
    topic_rows = [
        (d, f"{'abc'[d % 3]}{w}", rng.integers(1, 9))
        for d in range(600)
        for w in range(4)
    ]
    counts_df = table(
        COUNTS_SCHEMA, topic_rows + [(d, f"marker{d}", 1) for d in range(600)]
    )
    fit = TopicModel(k=3, iterations=2).fit(counts_df, ["doc"])
    words = fit.words.toPandas().set_index("word")
    np.testing.assert_allclose(words.expected.map(sum), words.corpus_n)
    assert words.corpus_n.filter(like="marker").tolist() == [1] * 600


def test_empty_corpus_has_no_topics(table):
    fit = TopicModel().fit(table(COUNTS_SCHEMA, []), ["doc"])
    assert fit.document_weights().isEmpty() and fit.word_weights().isEmpty()


def test_labels_weigh_frequency_against_exclusivity_and_break_ties_by_word(table):
    betas = {"common": (0.6, 0.6), "one": (0.39, 0.01), "two": (0.01, 0.39)}
    weights_df = table(
        "topic int, word string, corpus_n bigint, beta double",
        [
            (t, word, int(50 * sum(b)), b[t - 1])
            for word, b in betas.items()
            for t in (1, 2)
        ],
    )
    labels_df = topic_labels(weights_df, n=1).where("topic = 1")
    assert collect_sorted_rows(labels_df, "measure", "word", "weight") == [
        ("frex", "common", pytest.approx(0.8)),
        ("lift", "one", pytest.approx(0.39 / 0.2)),
        ("prob", "common", 0.6),
        ("score", "one", pytest.approx(0.39 * np.log(39) / 2)),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "-1"])
def test_ranking_large_vocabulary_avoids_partition_skew(spark, broadcast_bytes):
    weights_df = spark.range(6000).selectExpr(
        "int(id % 2) + 1 AS topic",
        "'w' || (id div 2) AS word",
        "1 + (id div 2) % 7 AS corpus_n",
        "(1 + pmod(xxhash64(id), 999)) / 1.5e6 AS beta",
    )

    def get_max_partition_fraction(df):
        return (
            df.select(spark_partition_id())
            .toPandas()
            .value_counts(normalize=True)
            .max()
        )

    settings = {
        "spark.statloom.textBytes": "15000",
        "spark.statloom.broadcastBytes": broadcast_bytes,
    }
    with (
        session_settings(spark, settings),
        patch.object(topics, "top_rows", wraps=topics.top_rows) as top_rows_spy,
        patch.object(topics, "attach", wraps=topics.attach) as attach_spy,
    ):
        labels = sorted(topic_labels(weights_df).collect())
        for measure in ("prob", "frex"):
            assert (
                get_max_partition_fraction(
                    top_rows_spy.call_args.args[0].where(col("measure") == measure)
                )
                < 0.1
            )
        assert (
            get_max_partition_fraction(
                attach_spy(*attach_spy.call_args.args, **attach_spy.call_args.kwargs)
            )
            < 0.1
        )
    assert len(labels) == 56 and labels == sorted(topic_labels(weights_df).collect())


def test_postings_use_under_three_bytes_per_count(spark):
    counts_df = spark.range(600_000).selectExpr(
        "int(id div 50) AS doc",
        "string(id % 50) AS word",
        "1 + pmod(xxhash64(id), 4) AS n",
    )
    fit = TopicModel(k=1, iterations=0).fit(counts_df, ["doc"])
    assert fit.postings.toArrow().nbytes < 3 * 600_000
    assert fit.totals.sum() == pytest.approx(counts_df.groupBy().sum("n").first()[0])
    assert (fit.document_weights().count(), fit.vocabulary_size) == (12_000, 50)


def test_null_words_are_ignored(table):
    counts_df = table(
        COUNTS_SCHEMA, [(1, "a", 2), (1, None, 5), (1, "b", 1), (2, None, 3)]
    )
    fit = TopicModel(k=1, iterations=0).fit(counts_df, ["doc"])
    assert collect_sorted_rows(fit.word_weights(), "word", "corpus_n") == [
        ("a", 2),
        ("b", 1),
    ]
    assert collect_sorted_rows(fit.document_weights(), "doc", "gamma") == [(1, 1)]


def test_iteration_leaves_no_shuffle_files(spark, table, any_size):
    counts_df = table(
        COUNTS_SCHEMA, [(d, word, d + 1) for d in range(5) for word in "abc"]
    )
    fit = TopicModel(k=1, iterations=0).fit(counts_df, ["doc"])
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    updated_fit = fit.improved()
    assert not list_shuffle_files() - files_before
    assert collect_sorted_rows(updated_fit.word_weights(), "word", "corpus_n") == [
        (word, 15) for word in "abc"
    ]
