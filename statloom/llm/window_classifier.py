"""A text classifier that scores overlapping windows of words and takes the maximum score.

The network's input for a word is its word embedding concatenated with the mean embedding of its
character 4-grams, which lets it score out-of-vocabulary words. Labels apply to whole texts, so
training uses the currently highest-scoring window of each text (multiple-instance learning).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from statloom.llm.hashing import GOLDEN_GAMMA, sliding_uint64
from statloom.llm.ragged import Ragged, run_start_mask, concat_ranges
from statloom.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from statloom.llm.words import Words, ascii_lower, is_lexical

WINDOW, OVERLAP = 32, 8

_EMBEDDING, _HIDDEN, _GRAM_BITS = 4, 8, 20
_SCORED_WINDOWS, _TRAINED_WINDOWS = 512, 128
_EPOCHS, _STEPS_PER_EPOCH = 3, 70
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.05
_LABEL_NOISE_RATE = 0.02

# Fraction of words treated as unknown in each training step, so the model learns to use 4-grams.
_WORD_DROPOUT = 0.25

# Minimum document frequency for a word to get its own embedding.
_MIN_TEXTS = 3


@dataclass(frozen=True)
class Spelling:
    """Tokenized texts: ``tokens`` indexes the distinct words, each with a hash and 4-grams."""

    tokens: Ragged
    hashes: np.ndarray
    grams: Ragged

    @classmethod
    def of(cls, column: pa.Array) -> "Spelling":
        texts = ascii_lower(Ragged.of_bytes(column))
        words = Words.of(texts, is_lexical(texts.values))
        encoded = pa.array(words.hashes().values).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        occurrences = np.empty(len(encoded.dictionary), np.int64)
        occurrences[tokens] = np.arange(len(tokens))
        chars = texts.cut(words.starts[occurrences], words.ends[occurrences])
        # Pad each word with zero bytes as boundary markers. Its first 4-gram starts on the padding.
        padded = np.insert(chars.values, np.repeat(chars.offsets, 2), 0)
        starts = concat_ranges(
            chars.starts + 2 * np.arange(len(chars)) + 1, chars.lengths
        )
        grams = (
            sliding_uint64(padded)[starts] & np.uint64(2**32 - 1)
        ) * GOLDEN_GAMMA >> 64 - _GRAM_BITS
        return cls(
            Ragged(tokens, words.offsets),
            encoded.dictionary.to_numpy(),
            Ragged(grams.astype(np.int32), chars.offsets),
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token windows (one per column, padded with -1) and their text indices."""
        lengths = self.tokens.lengths
        stride = WINDOW - OVERLAP
        counts = np.where(
            lengths > 0, np.maximum(-((OVERLAP - lengths) // stride), 1), 0
        )
        text_ids = np.repeat(np.arange(len(counts)), counts)
        starts = self.tokens.starts[text_ids] + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        windows = sliding_window_view(np.pad(self.tokens.values, (0, WINDOW)), WINDOW)[
            starts
        ]
        windows[
            np.arange(WINDOW) >= (self.tokens.offsets[text_ids + 1] - starts)[:, None]
        ] = -1
        return windows.T, text_ids


@dataclass(frozen=True)
class WindowClassifier:
    """Recurrent text classifier over sliding windows of words.

    ``vocabulary`` holds sorted word hashes. ``words`` has one embedding column per hash, plus a
    final column for out-of-vocabulary words.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    network: Weights

    @classmethod
    def fit(
        cls, batches: Sequence[pa.RecordBatch], seed: int = 0
    ) -> "WindowClassifier":
        """Train on batches with a ``text`` column and a 0 or 1 ``label`` column."""
        rng = np.random.default_rng(seed)
        spelling = _merge_spellings([Spelling.of(batch["text"]) for batch in batches])
        labels = np.concatenate([[], *(batch["label"].to_numpy() for batch in batches)])
        model = cls._untrained(spelling, labels, rng)
        windows, text_ids = spelling.windows()
        if len(np.unique(labels[text_ids])) < 2:
            model.network["output"][:] = 0
            model.network["output_bias"][:] = 10 if labels[text_ids].any() else -10
            return model

        adam = Adam(model.network)
        vocab_ids = model._columns(spelling.hashes)
        for epoch in range(_EPOCHS):
            inputs = model._inputs(vocab_ids, spelling.grams)
            if epoch == 0:
                logits = (inputs[0] + inputs[_EMBEDDING])[windows].max(axis=0)
            else:
                logits = model._logits(inputs, windows)
            ranked = np.lexsort((-logits, text_ids))
            top_windows = ranked[run_start_mask(text_ids[ranked])]
            for _ in range(_STEPS_PER_EPOCH):
                minibatch = rng.choice(top_windows, _TRAINED_WINDOWS)
                words, tokens = _reindex_words(windows[:, minibatch])
                masked = np.where(
                    rng.random(len(words)) < _WORD_DROPOUT, -1, vocab_ids[words]
                )
                grams = spelling.grams.take(words)
                targets = labels[text_ids[minibatch]]
                adam.step(
                    model._learn(tokens, masked, grams, targets),
                    _NETWORK_RATE / (1 + epoch),
                )
        return model

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return each text's maximum probability of label 1 over its windows, or 0 if no words."""
        spelling = Spelling.of(column)
        windows, text_ids = spelling.windows()
        logits = self._logits(
            self._inputs(self._columns(spelling.hashes), spelling.grams), windows
        )
        max_scores = np.zeros(len(column))
        np.maximum.at(max_scores, text_ids, sigmoid(logits.astype(float)))
        return max_scores

    @classmethod
    def _untrained(
        cls, spelling: Spelling, labels: np.ndarray, rng: np.random.Generator
    ) -> "WindowClassifier":
        """Initialize a model with zero embeddings, seeding row 0 from `_evidence_scores`."""
        word_doc_freq = np.zeros((2, len(spelling.hashes)), np.int32)
        gram_doc_freq = np.zeros((2, 2**_GRAM_BITS), np.int32)
        for label, tokens in zip(labels.astype(int), spelling.tokens.rows()):
            # Fancy indexing increments duplicate indices only once, giving document frequencies.
            word_doc_freq[label, tokens] += 1
            gram_doc_freq[label, spelling.grams.take(tokens).values] += 1
        vocab_words = np.flatnonzero(word_doc_freq.sum(axis=0) >= _MIN_TEXTS)
        vocab_words = vocab_words[np.argsort(spelling.hashes[vocab_words])]
        word_embeddings = np.zeros((_EMBEDDING, len(vocab_words) + 1), np.float32)
        gram_embeddings = np.zeros((_EMBEDDING, 2**_GRAM_BITS), np.float32)
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        word_embeddings[0, :-1] = _evidence_scores(
            word_doc_freq[:, vocab_words], base_rate
        )
        pos_grams = np.flatnonzero(gram_doc_freq[1])
        gram_embeddings[0, pos_grams] = _evidence_scores(
            gram_doc_freq[:, pos_grams], base_rate
        )
        network = init_weights(2 * _EMBEDDING, _HIDDEN, rng)
        return cls(
            spelling.hashes[vocab_words], word_embeddings, gram_embeddings, network
        )

    def _columns(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.vocabulary, hashes)
        in_vocab = np.append(self.vocabulary, np.uint64(0))[indices] == hashes
        return np.where(in_vocab, indices, len(self.vocabulary))

    def _inputs(self, vocab_ids: np.ndarray, grams: Ragged) -> np.ndarray:
        """Build the feature matrix: one column per word, plus a final zero column for padding."""
        inputs = np.zeros((2 * _EMBEDDING, len(vocab_ids) + 1), np.float32)
        inputs[:_EMBEDDING, :-1] = self.words.take(vocab_ids, axis=1)
        for feature, weights in zip(inputs[_EMBEDDING:, :-1], self.grams):
            feature[:] = (
                np.add.reduceat(weights[grams.values], grams.starts) / grams.lengths
            )
        return inputs

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        features = inputs.T.copy()
        logits = np.empty(windows.shape[1], np.float32)
        for start in range(0, len(logits), _SCORED_WINDOWS):
            batch = slice(start, start + _SCORED_WINDOWS)
            logits[batch] = ForwardPass(
                self.network, features.take(windows[:, batch], axis=0).mT
            ).logits
        return logits

    def _learn(
        self,
        windows: np.ndarray,
        vocab_ids: np.ndarray,
        grams: Ragged,
        labels: np.ndarray,
    ) -> Weights:
        """Update the embeddings in place and return the network's gradients.

        Embeddings use plain SGD, so those of rare words and 4-grams change very little.
        """
        forward = ForwardPass(
            self.network,
            self._inputs(vocab_ids, grams).T[windows].mT,
            for_training=True,
        )
        grads, input_grads = forward.gradients(
            _loss_gradient(forward.logits, labels) / len(labels)
        )
        word_grads = [
            np.bincount(windows.ravel(), row.ravel())
            for row in input_grads.swapaxes(0, 1)
        ]
        updates = (_EMBEDDING_RATE * np.array(word_grads)[:, : len(vocab_ids)]).astype(
            np.float32
        )
        gram_weights = (1 / grams.lengths).astype(np.float32)
        for row in range(_EMBEDDING):
            np.subtract.at(self.words[row], vocab_ids, updates[row])
            gram_updates = np.repeat(
                updates[_EMBEDDING + row] * gram_weights, grams.lengths
            )
            np.subtract.at(self.grams[row], grams.values, gram_updates)
        return grads


def _reindex_words(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words and the windows reindexed into them, with padding indexed last."""
    words = np.unique(windows[windows >= 0])
    return words, np.where(windows >= 0, np.searchsorted(words, windows), len(words))


def _loss_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the gradient of a log loss that models label noise to avoid overfitting to it."""
    probs = sigmoid(logits)
    likelihood = np.where(labels == 1, 1 - _LABEL_NOISE_RATE, _LABEL_NOISE_RATE).astype(
        np.float32
    )
    return probs - probs * likelihood / (
        probs * likelihood + (1 - probs) * (1 - likelihood)
    )


def _evidence_scores(
    doc_freq: np.ndarray, base_rate: float, z_score: float = 3.0
) -> np.ndarray:
    """Score each feature from 0 to 4 by how far its positive rate exceeds ``base_rate``.

    Uses the lower bound of the Wilson interval, so features seen in few texts stay near zero.
    """
    positives = doc_freq[1]
    total = np.maximum(doc_freq.sum(axis=0), 1)
    z2 = z_score**2
    margin = z_score * np.sqrt(positives * (total - positives) / total + z2 / 4)
    return (
        4
        * np.maximum((positives + z2 / 2 - margin) / (total + z2) - base_rate, 0)
        / (1 - base_rate)
    )


def _merge_spellings(parts: list[Spelling]) -> Spelling:
    """Merge per-batch `Spelling` objects into one, deduplicating words across batches."""
    parts = parts or [Spelling.of(pa.array([], pa.string()))]
    offsets = np.cumsum([0] + [len(part.hashes) for part in parts])
    hashes = np.concatenate([part.hashes for part in parts])
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    tokens = [
        Ragged(codes[offset + part.tokens.values], part.tokens.offsets)
        for part, offset in zip(parts, offsets)
    ]
    new_rows = (np.flatnonzero(mask) for mask in np.split(is_new, offsets[1:-1]))
    grams = [part.grams.take(rows) for part, rows in zip(parts, new_rows)]
    return Spelling(Ragged.stacked(tokens), hashes[is_new], Ragged.stacked(grams))
