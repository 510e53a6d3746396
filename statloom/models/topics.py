"""Latent Dirichlet allocation (LDA) on word counts, and topic labeling.

Fitting uses batch variational Bayes (Blei, Ng and Jordan 2003) on DataFrames. Documents are
partitioned into blocks, whose counts are packed once. Each iteration joins every block with the
weights of its words, infers topic assignments within a task, and sums the expected counts by word.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    element_at,
    exp,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    try_divide,
)

from statloom.functions.randomness import random_bits, uniform
from statloom.models.arrays import column_to_matrix, sum_arrays
from statloom.models.topic_mixtures import (
    POSTINGS_SCHEMA,
    document_mixtures,
    build_postings,
    word_expectations,
)
from statloom.operators.counting import count_by
from statloom.operators.joins import attach, join
from statloom.operators.ordering import top_rows
from statloom.operators.quantiles import compute_distribution
from statloom.operators.text import TextPartitions
from statloom.storage import (
    materialize,
    materialize_and_release,
    materialize_with_metric,
)

# Weights that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 12

# Target words per block, reduced if needed to give every core a block. A word's weights are
# shuffled once per block and iteration, so blocks are as large as comfortably fits in a task.
_BLOCK_WORDS = 2**22


@dataclass(frozen=True)
class TopicModel:
    """A mixed-membership model with ``k`` topics. Each iteration counts every word exactly once.

    Random initialization often puts two themes in one topic and leaves another empty. To avoid
    this, the model fits ``2 * k`` topics and then merges the most similar ones.
    """

    k: int = 6
    iterations: int = 8
    seed: int = 0

    def fit(self, counts: DataFrame, document_cols: Sequence[str]) -> "FittedTopics":
        """Fit the model to materialized counts ``n`` of each ``word`` in each document."""
        lengths = count_by(counts, document_cols, "n", "n_words")
        indexed_docs = lengths.withColumn("_doc", monotonically_increasing_id())
        documents, total_words = materialize_with_metric(indexed_docs, F.sum("n_words"))
        num_cores = counts.sparkSession.sparkContext.defaultParallelism
        num_blocks = num_cores * max(
            1, math.ceil(total_words / (num_cores * _BLOCK_WORDS))
        )
        block_id = pmod(random_bits(0, "blocks", *document_cols), lit(num_blocks)).cast(
            "int"
        )
        num_partitions = counts.rdd.getNumPartitions()
        postings = materialize_and_release(
            join(
                counts, documents, document_cols, unique=True, partitions=num_partitions
            )
            .select(block_id.alias("block"), "_doc", "word", "n")
            .repartitionById(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(
                lambda word_counts: build_postings(word_counts), POSTINGS_SCHEMA
            )
        )

        initial = (
            exp(uniform(self.seed, f"topic {t}", "word")) for t in range(2 * self.k)
        )
        words = count_by(
            postings.where(col("_uses").isNull()), ["word"], "n", "corpus_n"
        )
        words = words.withColumn("expected", array(*initial))
        fit = FittedTopics(
            documents,
            postings,
            num_blocks,
            *_materialize_with_totals(words, 2 * self.k),
        )
        if total_words:
            for _ in range(self.iterations):
                fit = fit.improved()
            while len(fit.totals) > self.k:
                fit = fit.with_closest_merged()
            fit = fit.improved()
        return fit.regrouped([[topic] for topic in np.argsort(-fit.totals).tolist()])


@dataclass(frozen=True)
class FittedTopics:
    """A fitted topic model.

    ``words`` holds each word's ``expected`` count per topic, and ``totals`` their sums by topic.
    """

    documents: DataFrame
    postings: DataFrame
    blocks: int
    words: DataFrame
    totals: np.ndarray
    vocabulary_size: int

    @property
    def prior(self) -> float:
        """The symmetric Dirichlet prior for the topic-word and document-topic distributions."""
        return 1 / len(self.totals)

    @property
    def masses(self) -> np.ndarray:
        return self.totals + self.prior * self.vocabulary_size

    def word_weights(self) -> DataFrame:
        """Return each word's probability ``beta`` per ``topic``, along with its ``corpus_n``."""
        mass = element_at(lit(self.masses.tolist()), col("topic"))
        beta = ((col("weight") + self.prior) / mass).alias("beta")
        return _unpivot_topic_weights(self.words, col("expected")).select(
            "topic", "word", "corpus_n", beta
        )

    def document_weights(self) -> DataFrame:
        """Return each document's proportion ``gamma`` per ``topic``, along with its ``n_words``."""
        mixtures = self._by_block(document_mixtures, "_doc long, shares array<double>")
        long_df = _unpivot_topic_weights(
            self.documents.join(mixtures, "_doc"), col("shares")
        )
        document_cols = self.documents.drop("n_words", "_doc").columns
        return long_df.select(
            *document_cols, "topic", "n_words", col("weight").alias("gamma")
        )

    def improved(self) -> "FittedTopics":
        """Run one iteration over all documents and return the updated model."""
        partials = self._by_block(
            word_expectations, "word string, n long, expected array<double>"
        )
        sums = array(*(F.sum(col("expected")[t]) for t in range(len(self.totals))))
        words = partials.groupBy("word").agg(
            F.sum("n").alias("corpus_n"), sums.alias("expected")
        )
        words, totals, _ = _materialize_with_totals(words, len(self.totals))
        return replace(self, words=words, totals=totals)

    def with_closest_merged(self) -> "FittedTopics":
        """Merge the pair of topics that gives the smallest loss in word log-likelihood."""
        pairs = list(combinations(range(len(self.totals)), 2))
        first, second = np.transpose(pairs)

        def compute_losses(counts: np.ndarray) -> np.ndarray:
            a, b = counts[:, first], counts[:, second]
            return (_x_log_x(a) + _x_log_x(b) - _x_log_x(a + b)).sum(axis=0)

        def compute_batch_losses(
            batch: pa.RecordBatch,
        ) -> Iterable[tuple[int, np.ndarray]]:
            yield 0, compute_losses(column_to_matrix(batch, "expected"))

        losses = sum_arrays(self.words.select("expected"), compute_batch_losses)[
            0
        ] - compute_losses(self.totals[None])
        closest = pairs[np.argmin(losses)]
        others = ([topic] for topic in range(len(self.totals)) if topic not in closest)
        return self.regrouped([closest, *others])

    def regrouped(self, groups: Sequence[Sequence[int]]) -> "FittedTopics":
        """Return a model with each group of existing topics merged into a single topic."""
        sums = array(
            *(sum(col("expected")[topic] for topic in group) for group in groups)
        )
        totals = np.array([self.totals[list(group)].sum() for group in groups])
        return replace(
            self, words=self.words.withColumn("expected", sums), totals=totals
        )

    def _by_block(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Join the current word weights to the postings and apply ``func`` to each block.

        A word has one row per block and no block is large, so neither shuffle has a hot key.
        """
        block_func = partial(func, prior=self.prior, masses=self.masses)
        weighted = self.postings.drop("_uses").join(self.words.drop("corpus_n"), "word")
        occurrences = self.postings.select("block", "_uses").dropna()
        combined = weighted.unionByName(occurrences, allowMissingColumns=True)
        partitioned = combined.repartitionById(self.blocks, "block")
        return partitioned.groupBy("block").applyInArrow(
            lambda block: block_func(block), schema
        )


def topic_labels(weights: DataFrame, n: int = 7) -> DataFrame:
    """Return each topic's top ``n`` words by four measures, given a DataFrame like `word_weights`.

    ``prob`` is beta itself, ``lift`` is beta divided by the word's relative corpus frequency,
    ``score`` is beta times its log ratio to the word's geometric mean beta across topics, and
    ``frex`` is the harmonic mean of the word's ranks by beta and by exclusivity to the topic
    (Bischof and Airoldi 2012).
    """
    beta = col("beta")
    word_window = Window.partitionBy("word")
    total = try_divide(F.sum("corpus_n"), count_distinct("topic"))
    corpus = weights.agg(total.alias("corpus_total"))
    # All weights are sorted, so scale the partition count with the vocabulary to bound task size.
    partitions = TextPartitions.measure(weights, "word")
    rows = materialize(
        attach(partitions.deal(weights, ["word"]), corpus, []).select(
            "topic",
            "word",
            beta.alias("prob"),
            (beta * col("corpus_total") / col("corpus_n")).alias("lift"),
            (beta * (log(beta) - avg(log(beta)).over(word_window))).alias("score"),
            try_divide(beta, F.sum(beta).over(word_window)).alias("exclusivity"),
        )
    )
    measures = rows.unpivot(
        ["topic", "word"], ["prob", "lift", "score"], "measure", "weight"
    )
    order = [F.round("weight", TIE_DECIMALS).desc(), "word"]
    top = top_rows(
        measures.unionByName(_compute_frex(rows, partitions)),
        n,
        order,
        ["topic", "measure"],
    )
    return top.select("topic", "measure", "place", "word", "weight")


def _materialize_with_totals(
    words: DataFrame, num_topics: int
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the materialized words, the total expected count per topic and the vocabulary size."""
    observation = Observation()
    sums = (
        F.sum(col("expected")[topic]).alias(str(topic)) for topic in range(num_topics)
    )
    materialized = materialize_and_release(
        words.observe(observation, count("*").alias("size"), *sums)
    )
    return (
        materialized,
        np.array([observation.get[str(t)] or 0.0 for t in range(num_topics)]),
        observation.get["size"],
    )


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.where(values > 0, values, 1))


def _unpivot_topic_weights(rows: DataFrame, weights: Column) -> DataFrame:
    long_df = rows.select("*", posexplode(weights).alias("topic", "weight"))
    return long_df.withColumn("topic", col("topic") + 1)


def _compute_frex(rows: DataFrame, partitions: TextPartitions) -> DataFrame:
    group_cols = ["topic", "measure"]
    values = rows.unpivot(
        ["topic", "word"], ["prob", "exclusivity"], "measure", "value"
    )
    values = values.withColumn("value", F.round("value", TIE_DECIMALS))
    inverse_rank = (col("n_total") / col("n_running")).alias("inverse_rank")
    ranks = compute_distribution(values, "value", group_cols).select(
        *group_cols, "value", inverse_rank
    )
    # Spark would reshuffle floating-point join keys using its own partition count.
    join_key = col("value").cast("string")
    values, ranks = (df.withColumn("value", join_key) for df in (values, ranks))
    ranked = attach(values, ranks, [*group_cols, "value"], partitions=partitions.number)
    return (
        partitions.deal(ranked, ["word"])
        .groupBy("topic", "word")
        .agg(lit("frex").alias("measure"), (1 / avg("inverse_rank")).alias("weight"))
    )
