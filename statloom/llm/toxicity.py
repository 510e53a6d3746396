"""Toxicity scoring with a recurrent network trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from statloom.llm.batches import SLICE_BYTES, slice_batches, materialize
from statloom.llm.documents import doc_id, doc_key, text_or_empty
from statloom.llm.window_classifier import WindowClassifier


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the evaluation holdout. Null ids are never held out."""
    return coalesce(crc32(doc_id().cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 20 * 2**20,
    seed: int = 0,
) -> WindowClassifier:
    """Train a classifier on documents with a 0 or 1 label in ``labels`` (``doc_id``, ``toxic``).

    Training uses a random sample of whole texts, capped at ``max_rows`` and ``max_bytes``, with at
    most half of each limit per class. Null ids and labels are ignored, an id with conflicting
    labels is treated as toxic, and rows are deduplicated. With only toxic examples the model
    classifies every text as toxic; with no toxic examples it classifies none as toxic.
    """
    targets = labels.select(doc_id(), col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    targets = targets.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sizes = docs.select(
        doc_id(), doc_key(), octet_length(text_or_empty()).alias("size")
    )
    eligible = materialize(
        sizes.where(col("size") <= max_bytes // 2).distinct().join(targets, "doc_id")
    )
    order = [xxhash64(lit(seed), "doc_key"), "doc_id"]
    clean, toxic = (
        eligible.where(f"label = {n}").orderBy(*order).limit(max_rows // 2)
        for n in (0, 1)
    )
    label_window = Window.partitionBy("label").orderBy(*order)
    candidates = clean.union(toxic).withColumns(
        {
            "place": row_number().over(label_window),
            "so_far": F.sum("size").over(label_window),
        }
    )
    sample = materialize(candidates.where(col("so_far") <= max_bytes // 2))

    texts = docs.select(doc_id(), doc_key(), text_or_empty())
    examples = texts.join(broadcast(sample), ["doc_id", "doc_key"])
    table = examples.select("label", "place", "text").distinct().toArrow()
    sorted_table = table.sort_by([("place", "ascending"), ("label", "ascending")])
    return WindowClassifier.fit(list(slice_batches(sorted_table.to_batches())), seed)


def score_toxicity(
    docs: DataFrame, model: WindowClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1, the maximum over the text's windows) and ``predicted`` columns.

    The score depends only on the text, so duplicate rows and null ids do not affect it. Null
    texts and texts with no words score 0.
    """
    scored = docs.withColumn("score", toxicity_score(docs, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(toxicity_score(docs, model) < threshold)


def toxicity_score(docs: DataFrame, model: WindowClassifier) -> Column:
    """Return a column that scores ``text``. The training sample bounds the broadcast model size."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        classifier = WindowClassifier(**broadcast_params.value)
        batches = slice_batches(
            [pa.record_batch({"text": texts})], size=2 * SLICE_BYTES
        )
        return pa.array(
            np.concatenate([[], *(classifier.scores(b["text"]) for b in batches)])
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when the result is both
    # filtered on and selected.
    return score.asNondeterministic()(text_or_empty())
