"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet in shared storage.
All stages except the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from statloom.functions.expressions import column
from statloom.llm.batches import materialize
from statloom.llm.near_duplicates import drop_near_duplicates
from statloom.llm.packing import pack_documents
from statloom.llm.quality import assess_quality
from statloom.llm.queries import toxicity_model
from statloom.llm.suffix_tree import remove_repeated_passages
from statloom.llm.tokenizing import BYTE_BPE, tokenizer_file
from statloom.llm.toxicity import drop_toxic
from statloom.sources.catalog import read_table
from statloom.storage import spread


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short and repetitive texts, and per-language perplexity outliers."""
    assessed = assess_quality(
        _pack_other_columns(spread(docs), "doc_id", "text", "lang")
    )
    return _restore_columns(assessed.where("kept"), docs.columns)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts using a model trained on ``sf_dir`` labels. Texts with no words are kept."""
    return drop_toxic(spread(docs), toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster."""
    return drop_near_duplicates(spread(docs), similarity=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word passages, dropping documents that lose every word.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    length_cols = [name for name in docs.columns if name == "n_chars"]
    texts = _pack_other_columns(spread(docs), "doc_id", "text", *length_cols)
    deduped = remove_repeated_passages(texts, window=35)
    unchanged = col("n_removed") == 0
    values = {"text": col("kept_text")} | {
        name: length("kept_text") for name in length_cols
    }
    updates = {
        name: when(unchanged, col(name)).otherwise(new) for name, new in values.items()
    }
    retained = deduped.where(unchanged | (col("n_removed") < col("n_words")))
    return _restore_columns(retained.withColumns(updates), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks of token ids into 1,024-token sequences."""
    return pack_documents(spread(docs), tokenizer_file(BYTE_BPE), capacity=1024)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest pass-through columns in a struct so that operator outputs cannot overwrite them."""
    other_cols = map(column, docs.drop(*required_cols).columns)
    return docs.select(*required_cols, struct("doc_id", *other_cols).alias("others"))


def _restore_columns(df: DataFrame, names: list[str]) -> DataFrame:
    nested_cols = df.schema["others"].dataType.names
    return df.select(
        *(col("others")[n].alias(n) if n in nested_cols else n for n in names)
    )
