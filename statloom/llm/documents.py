"""Document key columns and helpers for joining results back to their source rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, plus one terminator byte per text."""
    return (
        docs.agg(F.sum(octet_length(text_or_empty()).cast("long") + 1)).first()[0] or 0
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def doc_key(*extra_keys: Column) -> Column:
    """Return a hash key that distinguishes documents with the same id and avoids hot-key skew."""
    return xxhash64(doc_id(), text_or_empty(), *extra_keys).alias("doc_key")


def doc_order() -> Column:
    """Return a sort key that orders by ``doc_id`` (nulls last), then by ``doc_key``."""
    return struct(isnull("doc_id").alias("is_last"), "doc_id", "doc_key").alias("order")


def wrap_rows(docs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Select ``doc_id`` and ``doc_key``, nesting the input in ``row`` to avoid name collisions."""
    return docs.select(doc_id(), doc_key(*extra_keys), struct("*").alias("row"))


def unwrap_rows(df: DataFrame, result_cols: Iterable[str]) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing same-named fields."""
    result_cols = list(result_cols)
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def join_results(df: DataFrame, results: DataFrame) -> DataFrame:
    """Join `wrap_rows` output to stored results on ``doc_id`` and ``doc_key``, then unwrap it."""
    condition = [df.doc_id.eqNullSafe(results.doc_id), df.doc_key == results.doc_key]
    return unwrap_rows(
        df.join(results, condition), results.drop("doc_id", "doc_key").columns
    )


def schema_with_row(df: DataFrame, result_ddl: str) -> StructType:
    """Build the output schema for a task that passes ``row`` through and adds result columns."""
    return StructType([df.schema["row"], *StructType.fromDDL(result_ddl)])
