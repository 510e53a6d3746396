"""Helpers for running NumPy code on size-bounded Arrow record batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.ragged import runs
from statloom.storage import new_shared_path

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

SLICE_BYTES = 2**20


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` via `mapInArrow`, safely casting the named columns it yields to ``schema``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    pa_schema = to_arrow_schema(spark_schema)

    def apply_and_cast(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in pa_schema.names}
            ).cast(pa_schema)

    return df.mapInArrow(apply_and_cast, spark_schema)


def slice_batches(
    batches: Batches, text_col: str | list[str] = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about ``size`` bytes of text. A longer text is never split.

    Pass a list of names as ``text_col`` to select a nested struct field.
    """
    for batch in batches:
        texts = pc.struct_field(batch.to_struct_array(), text_col)
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        for start, count in zip(*runs(np.cumsum(lengths, dtype=np.int64) // size)):
            yield batch.slice(start, count)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    size: int = 2 * SLICE_BYTES,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition by an integer key and call ``func`` on about ``size`` bytes of complete groups.

    Unlike `applyInArrow`, each call receives many small groups, sorted by key. The caller must
    ensure that group sizes are bounded. If the output depends on batch boundaries, ``then_by``
    must define a total order within each group so that task retries are deterministic.
    """

    def process(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, key, size):
            yield from func(batch)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *then_by), process, schema
    )


def _rebatch_by_group(batches: Batches, key: str, size: int) -> Batches:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        step = max(1, len(batch) * size // max(4 * batch.nbytes, 1))
        for start in range(0, len(batch), step):
            chunk = batch.slice(start, step)
            if buffer_bytes >= size:
                keys = chunk[key].to_numpy()
                group_end = np.searchsorted(
                    keys, buffer[-1][key][-1].as_py(), side="right"
                )
                if group_end < len(chunk):
                    yield pa.concat_batches([*buffer, chunk.slice(0, group_end)])
                    buffer = []
                    buffer_bytes = 0
                    chunk = chunk.slice(group_end)
            buffer.append(chunk)
            buffer_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as compressed Parquet, to shared storage by default, and read it back."""
    spark = df.sparkSession
    path = path or new_shared_path(spark, "table")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
