"""Document quality filtering with count heuristics and per-language n-gram perplexity bands."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, least, log, percentile

from statloom.llm.batches import Columns, slice_batches, materialize
from statloom.llm.documents import (
    join_results,
    doc_id,
    doc_key,
    text_or_empty,
    wrap_rows,
)
from statloom.llm.hashing import hash_windows, mix
from statloom.llm.kneser_ney import NgramModel, language, text_digest
from statloom.llm.ragged import Ragged
from statloom.llm.words import Words, is_lexical, is_space
from statloom.operators.joins import attach

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3


def assess_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    fence: float = 3.0,
    min_margin: float = 0.25,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, ``base_failed``, ``log_perplexity``, its band and a ``kept`` flag.

    The counts cover words, code points in words, the symbols ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words in trigrams that repeat within the text. A document fails
    the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of them are in repeated trigrams.

    Any other document is kept if its log perplexity is between ``band_low`` and ``band_high``:
    boilerplate scores below the band and noise above it. Perplexity is normalized by the number of
    words containing a letter or digit, so punctuation adds to the negative log-likelihood but not
    to the length. The band for each ``lang`` is computed from documents that pass the base rules.
    It extends ``fence`` interquartile ranges beyond the quartiles, and at least ``min_margin``
    times the median on either side of the median. By default, the model is fitted on ``docs``.

    Null and empty texts have zero counts and fail the base rules. A null ``lang`` is treated as a
    separate language. Exact duplicates count once in their language's band and in the default
    model, so they do not affect ``kept``. No rows are dropped, and empty input gives empty output.
    """
    model = model or NgramModel.fit(docs, distinct=True)
    texts_df = docs.select(doc_id(), doc_key(language()), "lang", text_or_empty())
    scored_df = model.with_perplexity(texts_df).withColumn(
        "counts", _text_counts_column(text_or_empty())
    )
    neg_log_likelihood = log("perplexity") * (col("counts.n_bytes") + 1)
    log_perplexity = (neg_log_likelihood / (col("counts.n_lexical") + 1)).alias(
        "log_perplexity"
    )
    count_cols = (f"counts.{name}" for name in COUNT_COLUMNS)
    key_cols = ["doc_id", "doc_key", language(), text_digest()]
    metrics_df = materialize(scored_df.select(*key_cols, *count_cols, log_perplexity))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics_df = metrics_df.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )

    deduplicated_df = metrics_df.where(~col("base_failed")).dropDuplicates(
        ["language", "digest"]
    )
    bands_df = _compute_perplexity_bands(deduplicated_df, fence, min_margin)
    doc_metrics_df = metrics_df.drop("digest").dropDuplicates(["doc_id", "doc_key"])
    joined_df = attach(doc_metrics_df, bands_df, ["language"])
    in_band = col("log_perplexity").between(col("band_low"), col("band_high"))
    results_df = joined_df.drop("language").withColumn(
        "kept", ~col("base_failed") & in_band
    )
    return join_results(wrap_rows(docs, language()), materialize(results_df))


def compute_text_counts(words: Words) -> Columns:
    """Compute the `COUNT_COLUMNS` metrics for each text."""
    texts, data = words.texts, words.texts.values
    is_symbol = np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": texts.lengths
        - texts.count(is_space(data) | (data & 0xC0 == 0x80)),
        "n_symbols": texts.count(is_symbol),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words.hashes()),
    }


def _text_counts_column(text: Column) -> Column:
    """Compute text counts in a scalar UDF, so they share a Python worker with model scoring."""

    @arrow_udf(
        ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lexical", "n_bytes"))
    )
    def compute_counts(texts: pa.Array) -> pa.Array:
        count_batches = []
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            words = Words.of(Ragged.of_bytes(batch["text"]))
            sizes = {
                "n_lexical": _count_lexical_words(words),
                "n_bytes": words.texts.lengths,
            }
            count_batches.append(pa.record_batch(compute_text_counts(words) | sizes))
        return pa.concat_batches(count_batches).to_struct_array()

    return compute_counts(text)


def _count_lexical_words(words: Words) -> np.ndarray:
    is_lexical_word = is_lexical(words.texts.values[words.starts])
    remaining_words = words.texts.cut(
        words.starts[~is_lexical_word], words.ends[~is_lexical_word]
    )
    is_lexical_word[~is_lexical_word] = (
        remaining_words.count(is_lexical(remaining_words.values)) > 0
    )
    return Ragged(is_lexical_word, words.offsets).count(is_lexical_word)


def _count_duplicate_lines(words: Words) -> np.ndarray:
    texts = words.texts
    lines = Words.of(texts, texts.values != ord("\n"))
    bounds = np.column_stack([lines.starts, lines.ends]).ravel()
    lines_and_gaps = Ragged(
        texts.values, np.concatenate([[0], bounds, [len(texts.values)]])
    )
    codes = lines_and_gaps.to_binary().dictionary_encode().indices.to_numpy()[1::2]
    has_word = np.diff(np.searchsorted(words.starts, bounds))[::2] > 0
    line_keys = np.sort((texts.rows_at(lines.starts) << 32 | codes)[has_word])
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    starts = word_hashes.window_starts(_REPEAT_WINDOW)
    window_hashes = hash_windows(word_hashes.values, _REPEAT_WINDOW)[starts.values]
    window_hashes ^= np.repeat(mix(np.arange(len(word_hashes))), starts.lengths)
    codes = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts.values[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(word_hashes.values), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return word_hashes.count(is_covered)


def _compute_perplexity_bands(
    scored_df: DataFrame, fence: float, min_margin: float
) -> DataFrame:
    """Compute the lower and upper log perplexity bounds for each language.

    Rounding limits cardinality, so exact quartiles need little memory at any scale.
    """
    quartiles = percentile(F.round("log_perplexity", 2), [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[i] for i in range(3))
    iqr_margin = fence * (q3 - q1)
    median_margin = min_margin * median
    return scored_df.groupBy("language").agg(
        least(q1 - iqr_margin, median - median_margin).alias("band_low"),
        greatest(q3 + iqr_margin, median + median_margin).alias("band_high"),
    )
