"""A table backed by plain Parquet files and kept up to date by a streaming aggregation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from statloom.storage import exists, create_small_table


@dataclass(frozen=True)
class LiveTable:
    """An append-only changelog of totals by batch, where a key's latest entry is its current row.

    Entries are totals rather than deltas, so replaying a batch after a restart is idempotent.
    Files are never overwritten, so reads are safe while the stream runs. A full snapshot is written
    every ``snapshot_every`` batches; readers start from the latest one and skip older batches.
    ``keys`` and ``values`` are the DDL schemas of the key and value columns.
    """

    spark: SparkSession
    folder: str
    keys: str
    values: str
    snapshot_every: int = 50

    def writer(
        self, totals: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataStreamWriter:
        """Build a writer that logs the updated rows of a streaming aggregation.

        ``finish`` receives all rows and derives values that depend on other rows, such as shares.
        """
        return (
            totals.writeStream.outputMode("complete" if finish else "update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda df, batch_id: self.log(finish(df) if finish else df, batch_id)
            )
        )

    def log(self, updates: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the log. A snapshot is committed only once fully written."""
        entries = updates.withColumn("batch", lit(batch_id))
        is_snapshot = (batch_id + 1) % self.snapshot_every == 0
        if is_snapshot:
            snapshot = self._latest(self._entries().unionByName(entries))
            entries = snapshot.withColumn("batch", lit(batch_id))
        entries.write.mode("append").partitionBy("batch").parquet(f"{self.folder}/log")
        if is_snapshot:
            commit_marker = create_small_table(self.spark, [[batch_id]], "batch bigint")
            commit_marker.write.mode("append").parquet(f"{self.folder}/snapshots")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._entries())

    def _entries(self) -> DataFrame:
        snapshot_batch_id = (
            self._stored("snapshots", "batch bigint").agg(F.max("batch")).first()[0]
        )
        changelog = self._stored("log", f"{self.keys}, {self.values}, batch bigint")
        return changelog.where(col("batch") >= (snapshot_batch_id or 0))

    def _latest(self, entries: DataFrame) -> DataFrame:
        keys, values = (
            StructType.fromDDL(ddl).names for ddl in (self.keys, self.values)
        )
        return entries.groupBy(*keys).agg(
            *(max_by(name, "batch").alias(name) for name in values)
        )

    def _stored(self, name: str, schema: str) -> DataFrame:
        if exists(self.spark, f"{self.folder}/{name}"):
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return create_small_table(self.spark, [], schema)
