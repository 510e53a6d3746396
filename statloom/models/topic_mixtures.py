"""Per-task E-step of the topic model: infer a block's topic assignments with the topics fixed.

A block has one row per ``word`` with its index ``_place``, count ``n`` and ``expected`` counts, plus
rows of packed occurrences in ``_uses``. ``masses`` are the per-topic totals including the ``prior``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statloom.models.arrays import keep_freed_memory, to_list_array, column_to_matrix
from statloom.models.blocks import pack, unpack

POSTINGS_SCHEMA = "block int, word string, n long, _place long, _uses array<binary>"

_NUM_SWEEPS = 25

# Approximate batch size, chosen to fit in the CPU cache. Documents never span batches.
_OCCURRENCES_PER_BATCH = 2**14


def build_postings(word_counts: pa.Table) -> pa.Table:
    """Build the `POSTINGS_SCHEMA` rows of one ``block`` from counts ``n`` per ``word`` and ``_doc``.

    Each ``_uses`` value packs one batch: the document IDs, the number of occurrences per document,
    and the word index and count of each occurrence.
    """
    words = (
        word_counts.group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
        .sort_by("word")
    )
    words = words.rename_columns({"n_sum": "n"}).append_column(
        "_place", [np.arange(len(words))]
    )
    # A null word has no weights. It sorts last, so dropping it keeps the word indices contiguous.
    non_null = word_counts.filter(word_counts["word"].is_valid())
    word_ids = pc.index_in(non_null["word"], words["word"]).to_numpy()
    order = np.lexsort((word_ids, non_null["_doc"].to_numpy()))
    doc_ids, counts = (non_null[name].to_numpy()[order] for name in ("_doc", "n"))
    starts = np.unique(np.searchsorted(doc_ids, doc_ids[::_OCCURRENCES_PER_BATCH]))
    batches = zip(
        *(np.split(values, starts)[1:] for values in (doc_ids, word_ids[order], counts))
    )
    packed = [
        [*map(pack, (*np.unique(ids, return_counts=True), *rest))]
        for ids, *rest in batches
    ]
    packed = pa.table({"_uses": pa.array(packed, pa.list_(pa.binary()))})
    postings = pa.concat_tables([words, packed], promote_options="default")
    return postings.add_column(
        0, "block", pa.repeat(word_counts["block"][0], len(postings))
    )


def word_expectations(block: pa.Table, prior: float, masses: np.ndarray) -> pa.Table:
    """Return each word's count ``n`` in the block and its ``expected`` count per topic."""
    words = _words(block)
    expected = np.zeros((len(masses), len(words)))
    for _, _, word_ids, assignments in _infer_topic_assignments(block, prior, masses):
        for topic_counts, topic_assignments in zip(expected, assignments):
            np.add.at(topic_counts, word_ids, topic_assignments)
    return pa.table(
        {"word": words["word"], "n": words["n"], "expected": _columns(expected)}
    )


def document_mixtures(block: pa.Table, prior: float, masses: np.ndarray) -> pa.Table:
    """Return each document's topic proportions as ``shares``."""
    empty = np.empty(0, np.int64), np.empty((len(masses), 0))
    batches = (batch[:2] for batch in _infer_topic_assignments(block, prior, masses))
    doc_ids, doc_topics = map(np.hstack, zip(empty, *batches))
    return pa.table(
        {"_doc": doc_ids, "shares": _columns(doc_topics / doc_topics.sum(axis=0))}
    )


def digamma(values: np.ndarray) -> np.ndarray:
    """Compute digamma with six recurrence steps and the asymptotic series (DLMF 5.5.2, 5.11.2)."""
    shifted = values + 6
    inv_sq = shifted**-2
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
    )
    return series - sum(1 / (values + step) for step in range(6))


def _words(block: pa.Table) -> pa.Table:
    return block.filter(block["word"].is_valid()).sort_by("_place")


def _infer_topic_assignments(
    block: pa.Table, prior: float, masses: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (document IDs, document-topic counts, word indices, topic assignments) per batch.

    Both matrices have one row per topic. The document-topic counts include the prior, and the
    assignments are the expected counts of each occurrence.
    """
    word_weights = np.exp(
        digamma(column_to_matrix(_words(block), "expected") + prior) - digamma(masses)
    )
    keep_freed_memory()
    for packed in block["_uses"].drop_null().to_pylist():
        doc_ids, lengths, word_ids, counts = map(unpack, packed)
        batch_weights = np.ascontiguousarray(word_weights[word_ids].T)
        starts = lengths.cumsum() - lengths
        doc_topics = np.ones((len(masses), len(doc_ids)))
        for _ in range(_NUM_SWEEPS):
            assignments = np.repeat(np.exp(digamma(doc_topics)), lengths, axis=1)
            assignments *= batch_weights
            assignments *= counts / assignments.sum(axis=0)
            doc_topics = prior + np.add.reduceat(assignments, starts, axis=1)
        yield doc_ids, doc_topics, word_ids, assignments


def _columns(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.T.ravel(), np.full(matrix.shape[1], len(matrix)))
