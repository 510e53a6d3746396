"""Test text counts and the Kneser-Ney model against plain Python, and filtering against labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from statloom.llm.kneser_ney import SortedHashTable, NgramModel, language
from statloom.llm.quality import COUNT_COLUMNS, assess_quality, compute_text_counts
from statloom.llm.queries import quality_verdicts
from statloom.llm.ragged import Ragged
from statloom.llm.words import Words
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    add_conflicting_columns,
    words_of,
)

SCHEMA = "doc_id long, text string, lang string"


def counts_of(text: str | None) -> list[int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n, self.discounts[length] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                ratio = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[length] = [0, *estimates]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[bytes]:
        data = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [data[n : n + self.order] for n in range(len(data) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text: str | None) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


@given(st.lists(st.text("ab#é \n\t \x00", max_size=60), min_size=1, max_size=5))
@settings(deadline=None)
def test_text_counts_match_reference(texts):
    actual = compute_text_counts(
        Words.of(Ragged.of_rows([text.encode() for text in texts], np.uint8))
    )
    assert np.transpose([actual[name] for name in COUNT_COLUMNS]).tolist() == list(
        map(counts_of, texts)
    )


@pytest.mark.parametrize("order", [4, 6])
def test_perplexity_matches_reference_with_broadcast_or_join(table, small, order):
    rows = load_sample_rows(small, columns=["doc_id", "text", "lang"])[:12]
    rows += [(1, generate_text(1, 40), None), (2, None, None), (3, "", "en"), rows[0]]
    eval_rows = rows + [(4, "unseen ☃ bytes", "en"), (5, "no such language", "xx")]
    reference_models = {
        lang: ReferenceKneserNeyModel(
            [text for _, text, row_lang in rows if row_lang == lang], order
        )
        for lang in {row[2] for row in eval_rows}
    }
    model = NgramModel.fit(table(SCHEMA, rows), order)
    for limit in (2**27, 0):
        actual = model.with_perplexity(
            table(SCHEMA, eval_rows), broadcast_bytes=limit
        ).collect()
        assert len(actual) == len(eval_rows)
        for row in actual:
            assert row.perplexity == pytest.approx(
                reference_models[row.lang].perplexity(row.text), rel=1e-5
            )

    shards = model.shards.orderBy("shard").collect()
    keys = np.frombuffer(b"".join(shard["keys"] for shard in shards), np.int64)
    values = np.frombuffer(b"".join(shard["values"] for shard in shards), np.float32)
    assert (keys[1:] > keys[:-1]).all()
    english_key = table("lang string", [("en",)]).select(language()).first()[0]
    ngrams = int.from_bytes(b" the "[1 - order :]) << 8 | np.arange(255)
    assert SortedHashTable(keys, values).probabilities(
        english_key, ngrams, order
    ).sum() == pytest.approx(1)


def test_assess_quality_handles_edge_case_rows(table):
    schema, rows = add_conflicting_columns(make_edge_case_rows())
    docs = table(f"{schema}, lang string", [(*row, None) for row in rows])
    actual = assess_quality(docs).collect()
    assert Counter(row[:2] for row in actual) == Counter(make_edge_case_rows())
    for row in actual:
        assert [row[name] for name in COUNT_COLUMNS] == counts_of(row.text)
        assert (row.base_failed, row.kept) == (row.n_words < 50, row.n_words >= 50)
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_empty_input_returns_empty_result(table):
    assert (
        assess_quality(table(f"{SCHEMA}, kept string", [])).where("kept").count() == 0
    )


def test_filter_keeps_high_quality_and_rejects_low_quality_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    result = quality_verdicts(spark, medium).join(labels, "doc_id").toPandas()
    assert not result.kept[result.base_failed].any()
    retention_rates = result[~result.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] > 0.97
    assert retention_rates[0] < 0.5


def test_duplicates_do_not_affect_scores_thresholds_or_filtering(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    baseline = {row[:3]: row for row in assess_quality(docs).collect()}
    source_row = min(row for row in baseline.values() if row.kept and row.lang == "en")
    ids = spark.range(-(docs.count() // 2), 0)
    duplicates = ids.select("id", lit(source_row.text), lit(source_row.lang))
    actual = assess_quality(docs.union(duplicates)).collect()
    assert len(actual) == docs.count() + ids.count()
    expected = [baseline.get(row[:3], source_row) for row in actual]
    assert (
        sum(
            row.kept != expected_row.kept for row, expected_row in zip(actual, expected)
        )
        == 0
    )
    for name in ("log_perplexity", "band_low", "band_high"):
        assert [row[name] for row in actual] == pytest.approx(
            [row[name] for row in expected]
        )


def test_fit_with_distinct_deduplicates_texts_per_language(table, any_size):
    texts = {
        "en": [generate_text(n, 30) for n in range(4)] + [""],
        None: [generate_text(3, 30), generate_text(4, 30)],
    }
    rows = [(0, None, "en")]
    for lang, lang_texts in texts.items():
        rows += [
            (n // 2, text, lang)
            for k, text in enumerate(lang_texts)
            for n in range(1 + k**3)
        ]
    docs = table(SCHEMA, rows)
    reference_models = {lang: ReferenceKneserNeyModel(texts[lang], 4) for lang in texts}
    for row in NgramModel.fit(docs, distinct=True).with_perplexity(docs).collect():
        assert row.perplexity == pytest.approx(
            reference_models[row.lang].perplexity(row.text), rel=1e-5
        )
