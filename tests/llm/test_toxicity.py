"""Test toxicity model gradients against finite differences and scores against held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from statloom.llm.queries import toxicity_scores
from statloom.llm.recurrent import ForwardPass, init_weights
from statloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from statloom.llm.window_classifier import OVERLAP, Spelling
from tests.helpers import reference_roc_auc, collect_sorted_rows, create_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults that share a stem.
INSULTS = ["grobwick", "grobling", "grobface"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n, 150) for n in range(300)]
    for n in range(0, 300, 4):
        texts[n] = (
            f"{generate_text(n, n % 90)} {INSULTS[n % 3]} {generate_text(-n, 60)}"
        )
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (-7, 0),
    ]
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [*enumerate(texts), *make_edge_case_rows()]
    )
    return train_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {n: rng.normal(size=w.shape) for n, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, for_training=True
    ).gradients(logit_grads)
    for values, grads in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs).logits @ logit_grads
            values[index] += 1e-7
            delta = ForwardPass(weights, inputs).logits @ logit_grads - baseline
            assert grads[index] == pytest.approx(delta / 1e-7, abs=1e-4)


@pytest.mark.parametrize("count", [0, 1, 8, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(count):
    windows, _ = Spelling.of(pa.array([" ".join(map(str, range(count)))])).windows()
    assert set(windows.ravel()) - {-1} == set(range(count))
    assert np.array_equal(windows[-OVERLAP:, :-1], windows[:OVERLAP, 1:])


def test_detects_single_insult_anywhere_in_long_text(table, model):
    filler = generate_text(999, 60_000)
    texts = [
        filler,
        f"GROBWICK! {filler}",
        f"{filler} grobling",
        f"{filler} (grobface) {filler}",
    ]
    docs = table(DOCUMENTS_SCHEMA, enumerate(texts))
    assert collect_sorted_rows(score_toxicity(docs, model), "doc_id", "predicted") == [
        *enumerate([0, 1, 1, 1])
    ]
    assert collect_sorted_rows(drop_toxic(docs, model)) == [(0, filler)]


def test_character_features_generalize_to_unseen_words(model):
    related_score, unrelated_score = model.scores(
        pa.array([f"{generate_text(5, 20)} {w}" for w in ("grobwi", "xqzy")])
    )
    assert related_score > 5 * unrelated_score


def test_score_toxicity_handles_edge_case_rows(table, model):
    schema, rows = add_conflicting_columns(make_edge_case_rows())
    docs = table(f"{schema}, score string", [(*row, "old") for row in rows])
    actual = score_toxicity(docs, model).collect()
    assert Counter(row[:2] for row in actual) == Counter(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in actual)
    assert {row.score for row in actual if not row.text} == {0}
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_prediction_is_constant_with_fewer_than_two_classes(table, labels, predicted):
    docs = table(DOCUMENTS_SCHEMA, [(1, generate_text(1, 9)), (2, generate_text(2, 9))])
    scored = score_toxicity(
        docs, train_toxicity_model(docs, table(LABELS_SCHEMA, labels))
    )
    assert collect_sorted_rows(scored, "predicted") == [(predicted,)] * 2


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, medium):
    scores = toxicity_scores(spark, medium)
    result = scores.join(
        spark.read.parquet(f"{medium}/labels.parquet"), "doc_id"
    ).toPandas()
    assert result.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in result.doc_id
    ]
    held_out = result[result.held_out]
    assert reference_roc_auc(held_out.toxic, held_out.score) > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
