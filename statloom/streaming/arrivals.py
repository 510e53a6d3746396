"""Helpers for reading tables as file streams and running the streaming queries."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statloom.settings import BATCH_BYTES
from statloom.sources.catalog import SCHEMAS


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` as a stream using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # A glob lets the path be either a single file or a folder that receives new files.
    path_glob = f"{folder}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.get(spark)).parquet(
        path_glob
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key. Duplicates can arrive arbitrarily late, so state never expires.

    Spark shuffles all copies of a row to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def build_append_writer(df: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that appends to ``output/rows`` exactly once, even across restarts."""
    writer = df.writeStream.format("parquet").option("path", f"{output}/rows")
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all new data since the last run, then stop. Use ``start`` to keep running."""
    writer.trigger(availableNow=True).start().awaitTermination()
